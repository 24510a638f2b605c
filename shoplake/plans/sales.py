"""Sales rows and the chart datasets computed from them.

Two grains of sales rows exist:

* **wide**: customers, their addresses and orders, joined left to products,
  categories, bills, shipments, subcategories, every review by the customer
  and the category's promotions.  Each order repeats once per address,
  bill-shipment pair, subcategory, review and promotion, and revenue is
  inflated accordingly.  ``sales_wide`` returns these rows as they are.
* **order grain**: each stored order once, with one address, bill, shipment,
  the smallest multiplier and the buyer's mean review of the product.

Aggregates over the wide rows do not build them.  ``wide_facts`` has at most
one row per order and place and carries how many wide rows it stands for and
their summed revenue and review scores (eager aggregation: the one-to-many
sides are reduced to counts and sums per join key first).  Summing those
carried measures gives exactly what summing the wide rows gives, with a
shuffle of orders instead of orders times the fan-out.

Both grains produce the *facts* columns that the charts below read, so every
chart function takes either:  city, country, order_date, category_name,
sales_amount, rows, review_sum, review_count, order_rows, order_amount.  The last
two are what a row adds to the order-grain totals, so one pass over the wide facts
compares both grains.  The wide facts keep only the places and dates asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.stats import t_quantile_975
from shoplake.operators.staging import staged
from shoplake.plans.context import RetailData

AMOUNT = "decimal(38,8)"


def _one(df_col: Column) -> Column:
    return F.coalesce(df_col, F.lit(1))


def sales_amount(price: Column, quantity: Column, multiplier: Column) -> Column:
    """price x quantity x multiplier, 1 standing in for a missing multiplier."""
    return (price * quantity * F.coalesce(multiplier, F.lit(1).cast("decimal(5,4)"))).cast(AMOUNT)


def exact_times(amount: Column, factor: Column, scale: int) -> Column:
    """``amount x factor`` at scale 8 without rounding, for an ``amount`` of ``scale`` decimals.

    A decimal product of that many digits would lose decimals, so the whole and
    the fractional part are multiplied separately.
    """
    whole = F.when(amount < 0, F.ceil(amount)).otherwise(F.floor(amount))
    part = (amount % 1).cast(f"decimal({scale + 1},{scale})")
    return (whole * factor).cast("decimal(37,8)") + (part * factor).cast("decimal(37,8)")


def _orders(data: RetailData) -> DataFrame:
    """Stored orders, narrow: what is known by order and customer is joined before the product's texts."""
    return data.orders.select("order_id", "customer_id", "quantity", "order_date",
                              F.col("product_id").alias("o_product_id"))


def _with_product(o: DataFrame, data: RetailData) -> DataFrame:
    """``o`` with the attributes of the ordered product."""
    p = data.products.select(F.col("product_id"), F.col("category_id").alias("p_category_id"),
                             "price", "brand", "product_name")
    return o.join(p, o.o_product_id == p.product_id, "left")


def _with_category(x: DataFrame, data: RetailData) -> DataFrame:
    """Rows that have a product with the name of its category."""
    c = data.categories.select(F.col("category_id").alias("c_category_id"), "category_name")
    return x.join(c, F.col("p_category_id") == F.col("c_category_id"), "left")


# Rows of a customer's orders and reviews that one task joins.
ROWS_TOGETHER = 1 << 20


def _with_reviews(orders: DataFrame, reviews: DataFrame, together: int = ROWS_TOGETHER) -> DataFrame:
    """Every order with every review by its customer, or with none.

    A customer with many of both makes their product in rows. The orders of
    such a customer are dealt over several shares, each of which gets all the
    customer's reviews, so that no task makes much more than ``together`` rows.
    """
    counts = (orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
              .join(reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews")), "customer_id"))
    # At most as many customers as there are rows to make, divided by ``together``.
    busy = staged(counts.where(F.col("orders") * F.col("reviews") > together).select(
        "customer_id", F.ceil(F.col("orders") * F.col("reviews") / together).cast("int").alias("shares")), "busy-customers")
    shares = F.coalesce("shares", F.lit(1))
    dealt = orders.join(busy, "customer_id", "left").withColumn("share", F.pmod(F.xxhash64("order_id"), shares).cast("int"))
    repeated = reviews.join(busy, "customer_id", "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return dealt.drop("shares").join(repeated.drop("shares"), ["customer_id", "share"], "left").drop("share")


def sales_wide(data: RetailData) -> DataFrame:
    """The wide sales rows with promotion-adjusted revenue, fan-out kept.

    Rows multiply last: everything of an order, its revenue included, is known
    before its customer's reviews and then the category's subcategories repeat it.
    """
    cust = data.customer_ids
    addr = data.addresses.select("customer_id", "city", "country")
    b = data.billings.select("billing_id", "order_id")
    s = data.shipments.select("billing_id", "shipment_status")
    sc = data.subcategories.select(F.col("category_id").alias("sc_category_id"), "sub_category_name")
    r = data.reviews.select("customer_id", "review_score")
    pr = data.promotions.select(F.col("category_id").alias("pr_category_id"), "promotion_price")
    shipped = b.join(s, "billing_id", "left").select("order_id", "shipment_status")
    x = _orders(data).join(shipped, "order_id", "left").join(cust, "customer_id").join(addr, "customer_id")
    x = _with_category(_with_product(x, data), data).join(pr, F.col("c_category_id") == F.col("pr_category_id"), "left").withColumn(
        "sales_amount", sales_amount(F.col("price"), F.col("quantity"), F.col("promotion_price")))
    x = _with_reviews(staged(x, "sold-orders"), r).join(sc, F.col("c_category_id") == F.col("sc_category_id"), "left")
    return x.select(
        "customer_id", "city", "country", "quantity", "shipment_status", "price", "brand",
        "sub_category_name", "review_score", "category_name", "product_name", "product_id",
        "promotion_price", "order_date", "sales_amount")


def seller_catalogue(data: RetailData) -> DataFrame:
    """Every stored product with its sellers, category and reviews (left joins)."""
    p = data.products.select("product_id", F.col("category_id").alias("p_category_id"),
                             "product_name")
    pv = data.provides.select(F.col("product_id").alias("pv_product_id"),
                              F.col("seller_id").alias("pv_seller_id"))
    sl = data.sellers.select("seller_id")
    c = data.categories.select(F.col("category_id").alias("c_category_id"), "category_name")
    r = data.reviews.select(F.col("product_id").alias("r_product_id"), "review_score")
    x = (p.join(pv, p.product_id == pv.pv_product_id, "left")
         .join(sl, F.col("pv_seller_id") == sl.seller_id, "left")
         .join(c, F.col("p_category_id") == F.col("c_category_id"), "left")
         .join(r, F.col("product_id") == F.col("r_product_id"), "left"))
    return x.select("category_name", "product_name", "seller_id", "review_score")


def wide_facts(data: RetailData, by: Sequence[str] = ("country", "city", "order_date")) -> DataFrame:
    """Sums of the wide rows by product and ``by``; where ``by`` has a date or place, a sum may come in parts.

    rows         = bill-shipment rows x addresses x subcategories x reviews x promotions
                   (each at least 1, as a left join keeps one unmatched row)
    sales_amount = price x quantity x (sum of multipliers, or 1) x the other factors
    review_sum / review_count = the sum and count of non-null review scores
                   over the same rows.
    order_rows / order_amount = the orders and the order-grain revenue, both with the
                   customer's first address.

    Orders meet their bills, customers and products in this order. What an order
    and its customer add to the factors is multiplied before the product is known, so the
    last join shuffles the product id, ``by`` and the measures that the reader sums.
    """
    places = [c for c in ("country", "city") if c in by]
    ship = data.shipments.groupBy("billing_id").agg(F.count(F.lit(1)).alias("ships"))
    bills = (data.billings.join(ship, "billing_id", "left")
             .groupBy("order_id").agg(F.sum(_one(F.col("ships"))).alias("bill_rows")))
    subs = (data.subcategories.where(F.col("category_id").isNotNull())
            .groupBy("category_id").agg(F.count(F.lit(1)).alias("subs")))
    promos = (data.promotions.where(F.col("category_id").isNotNull())
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("promos"),
                                          F.sum("promotion_price").alias("mult_sum"),
                                          F.min("promotion_price").alias("mult_min")))
    revs = (data.reviews.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("revs"),
                                        F.sum("review_score").alias("rev_sum"),
                                        F.count("review_score").alias("rev_n")))
    by_address = Window.partitionBy("customer_id").orderBy("address_id", "city", "country")
    # Whether a customer is stored is asked of the addresses, of which there are fewer than orders.
    buyers = (data.addresses.where(F.col("customer_id").isNotNull())
              .withColumn("first_address", F.row_number().over(by_address) == 1)
              .groupBy("customer_id", *places).agg(F.count(F.lit(1)).alias("addresses"),
                                                   F.max("first_address").alias("first_address"))
              .join(data.customer_ids, "customer_id", "left_semi")
              .join(revs, "customer_id", "left"))
    bill_rows = _one(F.col("bill_rows")) * F.col("addresses")
    n_rows = bill_rows * _one(F.col("revs"))
    sold = _orders(data).join(bills, "order_id", "left").join(buyers, "customer_id").select(
        "o_product_id", *by, n_rows.alias("rows"), (F.col("quantity") * n_rows).alias("units"),
        (F.coalesce("rev_sum", F.lit(0)) * bill_rows).alias("rev_sum"),
        (F.coalesce("rev_n", F.lit(0)) * bill_rows).alias("rev_n"),
        F.col("first_address").cast("bigint").alias("order_rows"),
        F.when(F.col("first_address"), F.col("quantity")).cast("bigint").alias("order_units"))
    if not by:
        sold = sold.groupBy("o_product_id").agg(*[F.sum(c).alias(c) for c in sold.columns[1:]])
    x = (_with_category(_with_product(sold, data), data)
         .join(subs.withColumnRenamed("category_id", "c_category_id"), "c_category_id", "left")
         .join(promos.withColumnRenamed("category_id", "c_category_id"), "c_category_id", "left"))
    n_subs, n_promos = _one(F.col("subs")), _one(F.col("promos"))

    def amount(units: str, multiplier: str) -> Column:
        return exact_times(F.col("price") * F.col(units), _one(F.col(multiplier)).cast("decimal(15,4)"), 4)

    side = n_subs * n_promos
    return x.select(
        *by, "category_name",
        exact_times(amount("units", "mult_sum"), n_subs.cast("decimal(19,0)"), 8).cast(AMOUNT).alias("sales_amount"),
        (F.col("rows") * side).alias("rows"),
        (F.col("rev_sum") * side).cast("double").alias("review_sum"),
        (F.col("rev_n") * side).alias("review_count"),
        "order_rows", amount("order_units", "mult_min").cast(AMOUNT).alias("order_amount"))


def sales_order_grain(data: RetailData) -> DataFrame:
    """Each stored order of a stored customer with an address, counted once."""
    addr = (data.addresses.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min(F.struct("address_id", "city", "country")).alias("a"))
            .join(data.customer_ids, "customer_id", "left_semi"))
    bill = (data.billings.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min("billing_id").alias("billing_id")))
    ship = (data.shipments.where(F.col("billing_id").isNotNull()).groupBy("billing_id")
            .agg(F.min(F.struct("shipping_id", "shipment_status")).alias("s")))
    promo = (data.promotions.where(F.col("category_id").isNotNull()).groupBy("category_id")
             .agg(F.min("promotion_price").alias("promotion_price")))
    rev = (data.reviews.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
           .groupBy(F.col("customer_id").alias("r_customer_id"),
                    F.col("product_id").alias("r_product_id"))
           .agg(F.avg("review_score").alias("review_score")))
    shipped = bill.join(ship, "billing_id", "left").select("order_id", "s")
    x = (_orders(data).join(shipped, "order_id", "left")
         .join(rev, (F.col("customer_id") == F.col("r_customer_id"))
               & (F.col("o_product_id") == F.col("r_product_id")), "left")
         .join(addr, "customer_id"))
    x = _with_category(_with_product(x, data), data).join(
        promo.withColumnRenamed("category_id", "c_category_id"), "c_category_id", "left")
    return x.select(
        "order_id", "customer_id", F.col("a.city").alias("city"),
        F.col("a.country").alias("country"), "quantity",
        F.col("s.shipment_status").alias("shipment_status"), "price", "brand", "review_score",
        "category_name", "product_name", "product_id", "promotion_price", "order_date",
        sales_amount(F.col("price"), F.col("quantity"), F.col("promotion_price")).alias("sales_amount"))


def order_facts(data: RetailData) -> DataFrame:
    """Order-grain rows in the facts layout."""
    g = sales_order_grain(data)
    return g.select(
        "customer_id", "city", "country", "order_date", "category_name", "product_id",
        "product_name", "price", "quantity", "sales_amount",
        F.lit(1).cast("bigint").alias("rows"),
        F.col("review_score").alias("review_sum"),
        F.when(F.col("review_score").isNotNull(), 1).otherwise(0).cast("bigint").alias("review_count"),
        F.lit(1).cast("bigint").alias("order_rows"), F.col("sales_amount").alias("order_amount"))


def facts(data: RetailData, grain: str = "wide") -> DataFrame:
    if grain == "wide":
        return wide_facts(data)
    if grain == "order":
        return order_facts(data)
    raise ValueError(f"unknown grain {grain!r}")


# ---------------------------------------------------------------------------
# Chart datasets.  Each takes facts of either grain.

def _total(amount: str = "sales_amount") -> Column:
    return F.sum(amount).cast(AMOUNT)


def summed(f: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts added up by country and city, and by order date and category name.

    Every sales chart groups by columns of one of the two, so charts computed
    together read these sums and the facts are computed once.
    """
    sums = staged(f.groupingSets([["country", "city"], ["order_date", "category_name"]],
                                 "country", "city", "order_date", "category_name").agg(
        F.grouping("country").alias("by_day"), *[F.sum(c).alias(c) for c in ("rows", "review_sum", "review_count", "order_rows")],
        *[_total(c).alias(c) for c in ("sales_amount", "order_amount")]), "sales-sums")
    return sums.where("by_day = 0"), sums.where("by_day = 1")


def _with_mean(agg: DataFrame, value: str, name: str) -> DataFrame:
    """Attach the mean of ``value`` over groups where it is not null.

    A window over the aggregated rows (one per group), so the facts are
    aggregated once and not recomputed for the mean.
    """
    return agg.withColumn(name, F.avg(F.col(value).cast("double")).over(Window.partitionBy()))


def revenue_by_category(f: DataFrame) -> DataFrame:
    agg = f.groupBy("category_name").agg(_total().alias("sales_amount"))
    return _with_mean(agg, "sales_amount", "mean_sales")


def city_sales_stats(f: DataFrame) -> DataFrame:
    cities = (f.groupBy("city").agg(_total().alias("total"))
              .where(F.col("total").isNotNull()))
    return cities.agg(F.avg(F.col("total").cast("double")).alias("mean"),
                      F.stddev_samp(F.col("total").cast("double")).alias("sd"))


BAND_OVER = "1. Over the average"
BAND_SLIGHTLY = "2. Slightly below the average"
BAND_BELOW = "3. Below the average"


def city_sales_bands(f: DataFrame) -> DataFrame:
    """Revenue per (country, city) banded against the mean and sd of city totals.

    City totals (by city alone) are summed from the (country, city) totals.
    These are staged, so the facts are aggregated once, and the mean and
    deviation are one row that every group gets.
    """
    agg = staged(f.groupBy("country", "city").agg(_total().alias("sales_amount")), "city-totals")
    total = agg.groupBy("city").agg(F.sum("sales_amount").cast("double").alias("total"))
    x = agg.crossJoin(F.broadcast(total.agg(F.avg("total").alias("mean"), F.stddev_samp("total").alias("sd"))))
    v, m, s = F.col("sales_amount").cast("double"), F.col("mean"), F.col("sd")
    band = (F.when(F.coalesce(v > m, F.lit(False)), F.lit(BAND_OVER))
            .when(F.coalesce(v > m - s, F.lit(False)), F.lit(BAND_SLIGHTLY))
            .when(F.coalesce(v > m - 2 * s, F.lit(False)), F.lit(BAND_BELOW)))
    return x.select("country", "city", "sales_amount", band.alias("color_condition"))


def revenue_by_country(f: DataFrame) -> DataFrame:
    return f.groupBy("country").agg(_total().alias("total_sales_amount"))


COLOR_OVER = "1. Over the average sales by category"
COLOR_BELOW = "2. Below the average sales by category"


def category_reviews_vs_sales(f: DataFrame) -> DataFrame:
    agg = f.groupBy("category_name").agg(
        F.try_divide(F.sum("review_sum"), F.sum("review_count")).cast("double").alias("average_review_score"),
        _total().alias("sales_amount"))
    x = _with_mean(agg, "sales_amount", "_mean")
    v = F.col("sales_amount").cast("double")
    color = (F.when(F.col("sales_amount").isNull(), F.lit(None).cast("string"))
             .when(v > F.col("_mean"), F.lit(COLOR_OVER)).otherwise(F.lit(COLOR_BELOW)))
    return x.select("category_name", "average_review_score", "sales_amount", color.alias("color"))


def daily_category_revenue(f: DataFrame) -> DataFrame:
    agg = f.groupBy("order_date", "category_name").agg(_total().alias("sales_amount"))
    return agg.select(
        "order_date", "category_name", "sales_amount",
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        F.date_format("order_date", "yyyy-MM").alias("year_month"))


def monthly_revenue(f: DataFrame) -> DataFrame:
    daily = daily_category_revenue(f)
    return daily.groupBy("year_month").agg(F.sum("sales_amount").cast(AMOUNT).alias("sales_amount"))


def sales_trend(f: DataFrame) -> DataFrame:
    """Least-squares line of (date, category) revenue on date with a 95% band."""
    pts = (daily_category_revenue(f)
           .where(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull())
           .select(F.unix_date("order_date").cast("double").alias("x"),
                   F.col("sales_amount").cast("double").alias("y"), "order_date"))
    fit = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("xbar"), F.avg("y").alias("ybar"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"))
    slope = F.col("sxy") / F.col("sxx")
    # Points on one date have no slope: every division by their spread gives null.
    fit = (fit.withColumn("sxx", F.nullif("sxx", F.lit(0.0))).withColumn("slope", slope)
           .withColumn("intercept", F.col("ybar") - F.col("slope") * F.col("xbar"))
           .withColumn("s", F.when(F.col("n") > 2, F.sqrt(F.greatest(
               (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2),
               F.lit(0.0)))))
           .withColumn("t", F.when(F.col("n") > 2, t_quantile_975(F.col("n") - 2))))
    dates = pts.select("order_date", "x").distinct()
    x = dates.crossJoin(F.broadcast(fit))
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    half = F.col("t") * F.col("s") * F.sqrt(
        1.0 / F.col("n") + (F.col("x") - F.col("xbar")) ** 2 / F.col("sxx"))
    ok_band = (F.col("n") > 2) & F.col("sxx").isNotNull()
    return x.select(
        "order_date", fitted.alias("fit"),
        F.when(ok_band, fitted - half).alias("lower"),
        F.when(ok_band, fitted + half).alias("upper"),
        "slope", "intercept", F.col("n").cast("bigint").alias("n"),
        F.col("ybar").alias("mean_sales"))


def product_revenue_after_promotion(f: DataFrame) -> DataFrame:
    """Per product: orders, list-price and promotion-adjusted revenue (order grain)."""
    agg = f.groupBy("product_id", "product_name").agg(
        F.sum("rows").cast("bigint").alias("orders"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,4)").alias("gross_amount"),
        _total().alias("net_amount"))
    return agg.orderBy(F.desc_nulls_last("net_amount"), F.asc("product_id"))


def join_fanout_report(f: DataFrame) -> DataFrame:
    """Per category name: order-grain rows, wide rows and their ratio, from the wide facts."""
    agg = f.groupBy("category_name").agg(F.sum("order_rows").cast("bigint").alias("orders"),
                                         F.sum("rows").cast("bigint").alias("wide_rows"))
    return agg.withColumn("fanout", F.when(F.col("orders") != 0,
                                           F.col("wide_rows") / F.col("orders")).cast("double"))


def sales_total_reconciliation(f: DataFrame) -> DataFrame:
    """One row from the wide facts: the totals of both grains, inflation, and whether charts agree."""
    places, days = summed(f)
    x = days.agg(F.sum("rows").cast("bigint").alias("wide_rows"), _total().alias("wide_total"),
                 F.sum("order_rows").cast("bigint").alias("order_rows"), _total("order_amount").alias("order_total"))
    charts = [
        revenue_by_category(days).agg(F.sum("sales_amount").alias("t")),
        city_sales_bands(places).agg(F.sum("sales_amount").alias("t")),
        revenue_by_country(places).agg(F.sum("total_sales_amount").alias("t")),
        daily_category_revenue(days).agg(F.sum("sales_amount").alias("t")),
        monthly_revenue(days).agg(F.sum("sales_amount").alias("t")),
    ]
    for i, c in enumerate(charts):
        x = x.crossJoin(c.select(F.col("t").cast(AMOUNT).alias(f"t{i}")))
    agree = F.lit(True)
    for i in range(len(charts)):
        agree = agree & F.coalesce(F.col(f"t{i}") == F.col("wide_total"),
                                   F.col(f"t{i}").isNull() & F.col("wide_total").isNull())
    return x.select(
        "wide_rows", "wide_total", "order_rows", "order_total",
        F.when(F.col("order_total") != 0,
               F.col("wide_total").cast("double") / F.col("order_total").cast("double"))
        .alias("inflation"),
        agree.alias("charts_agree"))


CHARTS = {
    "revenue_by_category": revenue_by_category,
    "city_sales_stats": city_sales_stats,
    "city_sales_bands": city_sales_bands,
    "revenue_by_country": revenue_by_country,
    "category_reviews_vs_sales": category_reviews_vs_sales,
    "daily_category_revenue": daily_category_revenue,
    "sales_trend": sales_trend,
    "monthly_revenue": monthly_revenue,
}

# The places and dates that a chart groups the facts by, besides category names.
GROUPED_BY = {
    "city_sales_stats": ("city",), "city_sales_bands": ("country", "city"), "revenue_by_country": ("country",),
    "daily_category_revenue": ("order_date",), "sales_trend": ("order_date",), "monthly_revenue": ("order_date",),
}


def chart(data: RetailData, name: str, grain: str = "wide") -> DataFrame:
    """One chart's dataset, from facts that hold no more than it reads."""
    return CHARTS[name](wide_facts(data, GROUPED_BY.get(name, ())) if grain == "wide" else facts(data, grain))
