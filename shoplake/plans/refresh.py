"""Jobs that write outputs: the six CSV reports, the chart datasets, and the
whole nightly run (load, validate, export, refresh)."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.staging import side_by_side
from shoplake.plans import quality, reports, sales
from shoplake.plans.context import RetailData
from shoplake.plans.loads import load_entity
from shoplake.schema import ENTITIES
from shoplake.sources.tables import Tables
from shoplake.sources.uploads import CSV_OPTIONS, CSV_WRITE_OPTIONS


def stamp(run_time: dt.datetime) -> str:
    """Run time as it appears in report file names."""
    return run_time.strftime("%Y-%m-%d_%H_%M_%S")


def write_single_csv(df: DataFrame, out_dir: str, file_name: str) -> str:
    """Write ``df`` as one header CSV file named ``file_name`` in ``out_dir``.

    Spark writes folders of part files; the one part file is written to a
    staging folder made for this call, moved to its final name, and the
    staging folder removed.  An existing file of that name is an error: the
    name carries the run time, so a clash means two runs share one stamp.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{file_name}")
    if target.getFileSystem(conf).exists(target):
        raise FileExistsError(f"{out_dir.rstrip('/')}/{file_name} exists; reports are never overwritten")
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (df.coalesce(1).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
     .option("header", "true").csv(staging))
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    fs.rename(parts[0], target)
    fs.delete(src_dir, True)
    return f"{out_dir.rstrip('/')}/{file_name}"


def export_reports(data: RetailData, out_dir: str, run_time: dt.datetime) -> DataFrame:
    """Write the six reports as ``<prefix>_<run stamp>.csv``; one row per report."""
    spark = data.spark

    def export(name: str) -> DataFrame:
        prefix, fn = reports.REPORTS[name]
        file_name = f"{prefix}_{stamp(run_time)}.csv"
        path = write_single_csv(fn(data), out_dir, file_name)
        written = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(path)
        return written.agg(F.lit(name).alias("report"), F.lit(file_name).alias("file_name"), F.count(F.lit(1)).alias("row_count"))

    return reduce(DataFrame.unionByName, side_by_side(partial(export, name) for name in reports.REPORTS))


CHART_DATASETS = (
    "revenue_by_category", "parent_category_units", "city_sales_stats", "city_sales_bands",
    "revenue_by_country", "category_reviews_vs_sales", "daily_category_revenue", "sales_trend",
    "monthly_revenue", "daily_category_units", "price_distribution", "customers_per_city",
)


def chart_datasets(data: RetailData, facts: DataFrame) -> dict[str, DataFrame]:
    """Every chart dataset, the sales ones computed from the given facts in one pass over them."""
    places, days = sales.summed(facts)
    return {
        "revenue_by_category": sales.revenue_by_category(days),
        "parent_category_units": reports.parent_category_units(data),
        "city_sales_stats": sales.city_sales_stats(places),
        "city_sales_bands": sales.city_sales_bands(places),
        "revenue_by_country": sales.revenue_by_country(places),
        "category_reviews_vs_sales": sales.category_reviews_vs_sales(days),
        "daily_category_revenue": sales.daily_category_revenue(days),
        "sales_trend": sales.sales_trend(days),
        "monthly_revenue": sales.monthly_revenue(days),
        "daily_category_units": reports.daily_category_units(data),
        "price_distribution": reports.price_distribution(data),
        "customers_per_city": reports.customers_per_city(data),
    }


def refresh_chart_data(data: RetailData, out_dir: str, grain: str = "wide") -> DataFrame:
    """Write every chart dataset to ``<out_dir>/<dataset>``; one row per dataset."""
    spark = data.spark

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count"))

    datasets = chart_datasets(data, sales.facts(data, grain))
    return reduce(DataFrame.unionByName, side_by_side(partial(write, *dataset) for dataset in datasets.items()))


def stored_data(spark: SparkSession, store: str) -> RetailData:
    """RetailData over the tables a load stored."""
    from shoplake.operators import store as st
    loaded = {name: st.read_stored(spark, store, name, spec.struct_type()).drop(st.UNIT)
              for name, spec in ENTITIES.items()}
    return RetailData(spark, tables=loaded, loaded=True)


def load_all_entities(tables: Tables | dict, store: str,
                      on_invalid: str | None = "reject_batch") -> DataFrame:
    """Validated insert-only load of the twelve entities; one status row each."""
    def load(name: str) -> DataFrame:
        return load_entity(tables[name], ENTITIES[name], store, on_invalid=on_invalid).select(F.lit(name).alias("entity"), "*")

    return reduce(DataFrame.unionByName, side_by_side(partial(load, name) for name in ENTITIES)).select(
        "entity", "rows_read", "rows_empty",
        (F.col("rows_rejected") + F.col("rows_quarantined")).alias("rows_rejected"),
        "rows_conflicting", "rows_existing", "rows_repeated", "rows_inserted")


def nightly_refresh(spark: SparkSession, data_dir: str, work_dir: str,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Load the uploads, check them, export reports and rebuild the charts.

    Uploads are validated row by row: failing rows are quarantined and the
    valid new keys stored.  Reports and charts are then computed from the
    stored tables.  Returns one row per step output with its row count.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tables = Tables(spark, data_dir)
    store = f"{work_dir}/store"
    quality.validation_summary(tables).write.mode("errorifexists").parquet(f"{work_dir}/quality/summary")
    status = load_all_entities(tables, store, on_invalid="quarantine")
    status.write.mode("errorifexists").parquet(f"{work_dir}/load_status")
    data = stored_data(spark, store).pin()
    exported = export_reports(data, f"{work_dir}/reports", run_time)
    charts = refresh_chart_data(data, f"{work_dir}/charts")
    parts = [
        spark.read.parquet(f"{work_dir}/load_status").select(
            F.lit("load").alias("step"), F.col("entity").alias("output"),
            F.col("rows_inserted").alias("rows")),
        exported.select(F.lit("report").alias("step"), F.col("file_name").alias("output"),
                        F.col("row_count").alias("rows")),
        charts.select(F.lit("chart").alias("step"), F.col("dataset").alias("output"),
                      F.col("row_count").alias("rows")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
