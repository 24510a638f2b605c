"""Audits of the load and approximate summaries for very large order streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import iso_date
from shoplake.operators.validate import is_empty_row
from shoplake.plans.context import RetailData
from shoplake.schema import ENTITIES
from shoplake.sources.tables import Tables

# Customer columns a later upload may change, in reporting order.
CUSTOMER_DETAIL_COLUMNS = ("email", "first_name", "last_name", "contact_number", "card_number")


def ignored_updates(data: RetailData) -> DataFrame:
    """Later customer upload rows that differ from the stored customer.

    An insert-only load never applies them; this lists each such row with
    the columns it would have changed.
    """
    stored = data.customers.select(
        "customer_id", F.col("uploaded_at").alias("stored_at"),
        *[F.col(c).alias(f"s_{c}") for c in CUSTOMER_DETAIL_COLUMNS])
    rows = data.raw["shoppers"].join(stored, "customer_id")
    later = rows.where(F.col("uploaded_at") > F.col("stored_at"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in CUSTOMER_DETAIL_COLUMNS]))
    return (later.withColumn("changed_columns", changed)
            .where(F.size("changed_columns") > 0)
            .select("customer_id", "upload_file", "changed_columns",
                    F.col("s_card_number").alias("stored_card_number"),
                    F.col("card_number").alias("new_card_number")))


def late_orders_report(data: RetailData, late_after_days: int = 30) -> DataFrame:
    """Per upload month: stored orders, dated ones, late ones and the largest lag."""
    o = data.orders
    lag = F.datediff(F.to_date("uploaded_at"), F.col("order_date"))
    return (o.groupBy(F.date_format("uploaded_at", "yyyy-MM").alias("upload_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("order_date").alias("dated_orders"),
                 F.count_if(lag > late_after_days).alias("late_orders"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def ingest_uploads(tables: Tables) -> DataFrame:
    """Per entity: rows read, empty rows and date texts that do not type."""
    parts = []
    for name, spec in ENTITIES.items():
        df = tables[name]
        bad = F.lit(0)
        for c in spec.date_columns:
            bad = bad + (F.col(c).isNotNull() & iso_date(c).isNull()).cast("int")
        parts.append(df.agg(
            F.lit(name).alias("entity"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(is_empty_row(spec.business_columns)).alias("rows_empty"),
            F.sum(bad).cast("bigint").alias("bad_dates")))
    u = reduce(DataFrame.unionByName, parts)
    return u.select("entity", "rows_read", "rows_empty",
                    F.coalesce("bad_dates", F.lit(0)).cast("bigint").alias("bad_dates"))


def approx_distinct_buyers_by_category(data: RetailData, lg_k: int = 14) -> DataFrame:
    """Approximate distinct buyers per category.

    One HyperLogLog sketch per product is built where the orders are, so the
    join to products and categories moves sketches, not orders; the sketches
    are then merged per category.
    """
    per_product = (data.orders.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sk")))
    j = (per_product.join(data.products.select("product_id", "category_id"), "product_id")
         .join(data.categories.select("category_id", "category_name"), "category_id"))
    return (j.groupBy("category_id", "category_name")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).cast("bigint").alias("buyers")))


def approx_price_quantiles(data: RetailData, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of list price per category."""
    p = data.products.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    agg = p.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"), q.alias("q"))
    return agg.select("category_id", F.col("products").cast("bigint"),
                      F.col("q")[0].cast("decimal(14,4)").alias("p50"),
                      F.col("q")[1].cast("decimal(14,4)").alias("p90"),
                      F.col("q")[2].cast("decimal(14,4)").alias("p99"))


def approx_top_products_by_units(data: RetailData, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units.

    The per-product sums are exact: a grouped sum combines map-side, so even
    a product holding a large share of all orders moves one partial sum per
    task, and any error bound a sketch would offer is met with none.
    """
    o = data.orders.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    units = o.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("est_units"))
    return units.orderBy(F.desc("est_units"), F.asc("product_id")).limit(k)
