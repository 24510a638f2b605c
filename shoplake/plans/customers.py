"""Customers over time: who they are, what they were, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.plans.context import RetailData

RECORD = ("email", "first_name", "last_name", "contact_number", "card_number")


def same_person_groups(shoppers: DataFrame) -> DataFrame:
    """Customer ids joined by a shared email, phone or card, directly or through others.

    Each id is linked to the smallest id that has the same value, never to every
    other one, so a value shared by many ids costs one link per id.
    """
    digits = F.regexp_replace("contact_number", "[^0-9]", "")
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    traits = F.array(F.concat(F.lit("e"), F.when(email != "", email)),
                     F.concat(F.lit("p"), F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))),
                     F.concat(F.lit("c"), F.when(F.col("card_number").rlike(r"\A[0-9]{16}\z"), F.col("card_number"))))
    held = shoppers.select("customer_id", F.explode(F.array_compact(traits)).alias("trait")).distinct()
    first = held.groupBy("trait").agg(F.min("customer_id").alias("first_id"))
    links = held.join(first, "trait").where("customer_id <> first_id").select("customer_id", "first_id")
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


def order_fulfilment_by_month(data: RetailData) -> DataFrame:
    """Orders, and how many of them were billed, had a shipment and were delivered, per order month."""
    shipped = data.shipments.groupBy("billing_id").agg(
        F.max((F.col("shipment_status") == "Delivered").cast("int")).alias("delivered"), F.lit(1).alias("shipped"))
    billed = (data.billings.join(shipped, "billing_id", "left").groupBy("order_id")
              .agg(F.max("shipped").alias("shipped"), F.max("delivered").alias("delivered")))
    orders = data.orders.select("order_id", "order_date").join(
        billed.withColumn("billed", F.lit(1)), "order_id", "left")
    return orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("billed").alias("billed_orders"),
        F.count("shipped").alias("shipped_orders"), F.count_if(F.col("delivered") == 1).alias("delivered_orders"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who ordered again so many months later."""
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    active = (orders.where("customer_id is not null and order_date is not null")
              .select("customer_id", month.alias("month")).distinct())
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = active.groupBy("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return counts.select(name.alias("cohort_month"), "months_after", "customers",
                         (F.col("customers") / size).alias("share"))


def shopper_history(shoppers: DataFrame) -> DataFrame:
    """One row per customer and version of the record; a batch that disagrees about a customer is skipped."""
    record = F.struct(*RECORD)
    states = (shoppers.groupBy("customer_id", "uploaded_at").agg(F.min(record).alias("state"), F.max(record).alias("other"))
              .where(F.col("state").eqNullSafe(F.col("other"))))
    by_time = Window.partitionBy("customer_id").orderBy("uploaded_at")
    before = F.lag("state").over(by_time)
    versions = states.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("starts")
    return versions.select("customer_id", F.row_number().over(by_time).alias("version"), "state.*",
                           F.col("uploaded_at").alias("valid_from"), F.lead("uploaded_at").over(by_time).alias("valid_to"))
