"""Sales reports over the stored tables.

Reports by product or customer pre-aggregate the order table to one row per product (or
customer) before joining the dimension tables, so the large side shuffles
only partial aggregates and a best-selling product cannot skew a join.
Every limit is a top-k with a full tie-break, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.plans.context import RetailData


def _units_by_product(orders: DataFrame) -> DataFrame:
    """Per product id: summed quantity (nulls skipped), orders with a quantity, orders."""
    return orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("orders_with_qty"),
        F.count(F.lit(1)).alias("orders"))


def top_orders_by_value(data: RetailData, n: int = 10) -> DataFrame:
    """The ``n`` orders of highest quantity x list price, promotions ignored."""
    j = data.orders.select("order_id", "customer_id", "product_id", "quantity").join(
        data.products.select("product_id", "price"), "product_id")
    value = (F.col("quantity") * F.col("price")).cast("decimal(38,4)").alias("total_value")
    return j.select("order_id", "customer_id", value).orderBy(F.desc_nulls_last("total_value"), F.asc("order_id")).limit(n)


def top_customers_by_orders(data: RetailData, n: int = 5) -> DataFrame:
    """The ``n`` stored customers with the most stored orders."""
    counts = (data.orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_of_orders")))
    j = counts.join(data.customers.select("customer_id", "first_name", "last_name"), "customer_id")
    return (j.select("customer_id", "first_name", "last_name", "number_of_orders")
            .orderBy(F.desc("number_of_orders"), F.asc("customer_id")).limit(n))


def top_products_by_revenue(data: RetailData, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest quantity x list price."""
    per_product = _units_by_product(data.orders).join(
        data.products.select("product_id", "product_name", "price"), "product_id")
    agg = per_product.groupBy("product_name").agg(
        F.sum(F.col("price") * F.col("units")).cast("decimal(38,4)").alias("total_amount_sold"))
    return agg.orderBy(F.desc_nulls_last("total_amount_sold"),
                       F.asc_nulls_first("product_name")).limit(n)


def top_rated_products(data: RetailData, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest mean review, no minimum count."""
    per_product = data.reviews.groupBy("product_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n"))
    j = per_product.join(data.products.select("product_id", "product_name"), "product_id")
    agg = j.groupBy("product_name").agg(
        F.min("product_id").alias("product_id"),
        (F.sum("score_sum").cast("double") / F.sum("score_n")).alias("avg_review_rating"))
    return (agg.select("product_id", "product_name", "avg_review_rating")
            .orderBy(F.desc_nulls_last("avg_review_rating"), F.asc_nulls_first("product_name"))
            .limit(n))


def product_sales_rank(data: RetailData) -> DataFrame:
    """Every sold product with its units, most first."""
    j = _units_by_product(data.orders).join(
        data.products.select("product_id", "product_name"), "product_id")
    return (j.select("product_id", "product_name", F.col("units").cast("bigint").alias("quantity_sold"))
            .orderBy(F.desc_nulls_last("quantity_sold"), F.asc("product_id")))


def _by_category(data: RetailData, measure: Column, name: str) -> DataFrame:
    per_product = _units_by_product(data.orders).join(
        data.products.select("product_id", "category_id"), "product_id")
    j = per_product.join(data.categories.select("category_id", "category_name"), "category_id")
    return (j.groupBy("category_id", "category_name").agg(measure.cast("bigint").alias(name))
            .orderBy(F.desc_nulls_last(name), F.asc("category_id")))


def category_sales(data: RetailData) -> DataFrame:
    """Orders (with a quantity) per category, under the name ``total_sold_unit``."""
    return _by_category(data, F.sum("orders_with_qty"), "total_sold_unit")


def category_units(data: RetailData) -> DataFrame:
    """Units sold per category."""
    return _by_category(data, F.sum("units"), "units_sold")


def parent_category_units(data: RetailData) -> DataFrame:
    """Order count per category after joining its subcategories.

    Joining subcategories repeats each order once per subcategory of its
    category; the count is computed as orders x subcategories without
    building the repeated rows.
    """
    per_product = _units_by_product(data.orders).join(
        data.products.select("product_id", "category_id"), "product_id")
    per_cat = per_product.groupBy("category_id").agg(F.sum("orders_with_qty").alias("orders"))
    subs = data.subcategories.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("subs"),
        F.min(F.struct("sub_category_id", "sub_category_name")).alias("first_sub"))
    cats = data.categories.select(F.col("category_id"), F.col("category_name"))
    j = per_cat.join(subs, "category_id").join(cats, "category_id")
    return (j.select(
        F.col("category_id").alias("parent_category_id"),
        F.col("category_name").alias("parent_category_name"),
        F.col("first_sub.sub_category_id").alias("sub_category_id"),
        F.col("first_sub.sub_category_name").alias("sub_category_name"),
        (F.col("orders") * F.col("subs")).cast("bigint").alias("total_sold_units"))
        .orderBy(F.desc("total_sold_units"), F.asc("parent_category_id")))


def daily_category_units(data: RetailData) -> DataFrame:
    """Units per order date and category, without fan-out, by date ascending.

    A product has few orders a day, so orders are added up only once their category is known.
    """
    j = (data.orders.select("order_date", "product_id", "quantity").join(data.products.select("product_id", "category_id"), "product_id")
         .join(data.categories.select("category_id", "category_name"), "category_id"))
    return (j.groupBy("order_date", "category_id", "category_name")
            .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
            .orderBy(F.asc_nulls_first("order_date"), F.asc("category_id")))


# Inclusive 100-wide price buckets with gaps between them, and the catch-all label.
PRICE_BUCKETS = [(lo, lo + 99, f"{lo}-{lo + 99}") for lo in range(0, 1000, 100)]
PRICE_OTHER = "1000+"


def price_bucket(price: Column) -> Column:
    """First matching inclusive bucket; gaps, negatives, nulls and > 999 fall to 1000+."""
    expr = None
    for lo, hi, label in PRICE_BUCKETS:
        cond = (price >= lo) & (price <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(PRICE_OTHER))


def price_bucket_contiguous(price: Column) -> tuple[Column, Column]:
    """Half-open 100-wide buckets with no gaps: (label, sort position)."""
    lo = (F.floor(price / 100) * 100).cast("bigint")
    label = (F.when(price.isNull(), F.lit(None).cast("string"))
             .when(price < 0, F.lit("negative"))
             .when(price >= 1000, F.lit(PRICE_OTHER))
             .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 99).cast("string"))))
    pos = (F.when(price.isNull(), F.lit(None).cast("bigint"))
           .when(price < 0, F.lit(-1).cast("bigint"))
           .when(price >= 1000, F.lit(1000).cast("bigint"))
           .otherwise(lo))
    return label, pos


def price_distribution(data: RetailData) -> DataFrame:
    """Stored products per inclusive list-price bucket, sorted by label text."""
    return (data.products.groupBy(price_bucket(F.col("price")).alias("price_range"))
            .agg(F.count(F.lit(1)).alias("product_count"))
            .orderBy("price_range"))


def price_distribution_contiguous(data: RetailData) -> DataFrame:
    """Stored products per half-open list-price bucket, sorted by bucket."""
    label, pos = price_bucket_contiguous(F.col("price"))
    return (data.products.groupBy(label.alias("price_range"), pos.alias("_pos"))
            .agg(F.count(F.lit(1)).alias("product_count"))
            .orderBy(F.asc_nulls_last("_pos")).drop("_pos"))


def customers_per_city(data: RetailData) -> DataFrame:
    """Address rows of stored customers per city, most first."""
    stored = data.customers.select("customer_id")
    j = data.addresses.select("customer_id", "city").join(stored, "customer_id", "left_semi")
    return (j.groupBy("city").agg(F.count(F.lit(1)).alias("num_customer_id"))
            .orderBy(F.desc("num_customer_id"), F.asc_nulls_first("city")))


REPORTS = {
    "top_orders_by_value": ("rank_order_value", top_orders_by_value),
    "top_customers_by_orders": ("customers_most_orders", top_customers_by_orders),
    "top_products_by_revenue": ("most_profitable_products", top_products_by_revenue),
    "top_rated_products": ("products_highest_reviews", top_rated_products),
    "product_sales_rank": ("product_sales_rank", product_sales_rank),
    "category_sales": ("category_wise_sales", category_sales),
}
