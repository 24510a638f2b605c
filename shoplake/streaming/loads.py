"""Continuous loads of upload files as they land, with Structured Streaming.

``start_load_stream`` watches a landing folder of upload files (Parquet, one
or more per upload batch) and applies each micro-batch with the same
insert-only load as the batch jobs (``plans.loads.load_entity``): a key is
stored once, from the first batch that brings it without conflict, and
never changed.  Each micro-batch is one commit unit of the store, named after
the stream's checkpoint and the micro-batch's number.  After a failure Spark
runs a micro-batch again with the same files, which replaces its own unit and
no other, however the files of an upload batch are spread over micro-batches.

With ``count_units`` each commit of orders also sums the units it added per
order date and product, leaving out late orders, and counts those per upload
file.  The running totals are sums over these small tables, so nothing is kept
in memory between micro-batches and no order is lost to a watermark.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.dates import iso_date
from shoplake.operators import store as st
from shoplake.plans.loads import load_entity
from shoplake.schema import Entity


def start_load_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                      spec: Entity, on_invalid: str | None = None,
                      files_per_trigger: int = 64, available_now: bool = True,
                      count_units: bool = False) -> StreamingQuery:
    """Start the continuous insert-only load of ``spec``'s uploads from ``landing``."""
    uploads = (spark.readStream.schema(spec.struct_type())
               .option("maxFilesPerTrigger", files_per_trigger)
               .option("recursiveFileLookup", "true")
               .parquet(landing))
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def apply(batch: DataFrame, batch_id: int) -> None:
        unit = f"stream-{stream}-{batch_id}"
        status = load_entity(batch, spec, store, on_invalid=on_invalid,
                             status_by=("upload_file",), unit=unit)
        st.write_unit(status, store, f"{spec.name}_status", unit, [str(batch_id)])
        if count_units:
            commit_order_units(spark, store, spec, unit)

    writer = (uploads.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def stream_status(spark: SparkSession, store: str, spec: Entity) -> DataFrame:
    """Per-file status rows of every applied micro-batch."""
    counts = st.read_stored(spark, store, f"{spec.name}_status").drop(st.UNIT)
    return counts.groupBy("upload_file").agg(*[
        F.sum(c).alias(c) for c in counts.columns if c != "upload_file"])


LATENESS_DAYS = 30


def commit_order_units(spark: SparkSession, store: str, spec: Entity, unit: str,
                       lateness_days: int = LATENESS_DAYS) -> None:
    """Sum the orders that commit unit ``unit`` stored.

    An order is late when it was uploaded more than ``lateness_days`` days after
    its order date. Orders without a date are neither late nor counted.
    """
    orders = (st.read_stored(spark, store, spec.name, spec.struct_type()).where(F.col(st.UNIT) == unit)
              .select("quantity", iso_date("order_date").alias("order_date"), "product_id", "upload_file",
                      F.to_date("uploaded_at").alias("uploaded_on"))
              .where("order_date is not null"))
    late = F.datediff("uploaded_on", "order_date") > lateness_days
    sums = orders.groupBy("order_date", "product_id", F.when(late, F.col("upload_file")).alias("late_file"),
                          late.alias("late")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units"))
    st.write_unit(sums, store, f"{spec.name}_units", unit, [unit])


def _counted(spark: SparkSession, store: str, spec: Entity, products: DataFrame,
             categories: DataFrame) -> DataFrame:
    """Committed sums of orders whose product and category are known."""
    return (st.read_stored(spark, store, f"{spec.name}_units").drop(st.UNIT)
            .join(products.select("product_id", "category_id"), "product_id")
            .join(categories.select("category_id", "category_name"), "category_id"))


def daily_units_result(spark: SparkSession, store: str, spec: Entity, products: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Units so far per order date and category, late orders left out."""
    return (_counted(spark, store, spec, products, categories).where("not late")
            .groupBy("order_date", "category_id", "category_name")
            .agg(F.sum("units").cast("bigint").alias("units_sold")))


def late_orders_by_file(spark: SparkSession, store: str, spec: Entity, products: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Per upload file, the orders so far that ``daily_units_result`` leaves out as late."""
    return (_counted(spark, store, spec, products, categories).where("late")
            .groupBy(F.col("late_file").alias("upload_file"))
            .agg(F.sum("orders").cast("bigint").alias("late_orders"),
                 F.sum("units").cast("bigint").alias("late_units")))
