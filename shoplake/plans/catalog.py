"""Named jobs: every query of the library as a function of (spark, data_dir).

Each job reads the entity tables of ``data_dir`` and returns a DataFrame.
Jobs that store tables or write files do so under a fresh folder in the
shared checkpoint root (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.rules import EMAIL_COMMON, shopper_rules
from shoplake.operators import store as st
from shoplake.plans import audits, baskets, customers, forecast, loads, nightly, orphans, quality, refresh, reports, sales
from shoplake.plans.context import RetailData
from shoplake.schema import ENTITIES, PRODUCTS, PURCHASES, SHOPPERS
from shoplake.session import new_run_dir
from shoplake.sources.tables import Tables


def _data(spark: SparkSession, data_dir: str) -> RetailData:
    return RetailData(spark, data_dir)


# --- loads -----------------------------------------------------------------

def _stored(spark: SparkSession, store: str, table: str, spec) -> DataFrame:
    return st.read_stored(spark, store, table, spec.struct_type()).drop(st.UNIT)


def first_seen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the order uploads; the stored order table."""
    store = new_run_dir(spark, "first_seen_orders")
    loads.load_entity(Tables(spark, data_dir).purchases, PURCHASES, store,
                      on_invalid=None)
    return loads.typed_orders(_stored(spark, store, "purchases", PURCHASES))


def first_seen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the product uploads; the stored product table."""
    store = new_run_dir(spark, "first_seen_products")
    loads.load_entity(Tables(spark, data_dir).products, PRODUCTS, store,
                      on_invalid=None)
    return loads.typed_products(_stored(spark, store, "products", PRODUCTS))


def first_seen_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the customer uploads; the stored customer table."""
    store = new_run_dir(spark, "first_seen_shoppers")
    loads.load_entity(Tables(spark, data_dir).shoppers, SHOPPERS, store,
                      on_invalid=None)
    return _stored(spark, store, "shoppers", SHOPPERS)


def gated_load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated order load where one failing row rejects its upload file."""
    store = new_run_dir(spark, "gated_load_purchases")
    status = loads.load_entity(Tables(spark, data_dir).purchases, PURCHASES, store,
                               on_invalid="reject_batch",
                               status_by=("upload_file",))
    status.write.mode("errorifexists").parquet(f"{store}/_status/purchases")
    return loads.typed_orders(_stored(spark, store, "purchases", PURCHASES))


def quarantine_load_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer load storing valid new rows and quarantining failing rows."""
    store = new_run_dir(spark, "quarantine_load_shoppers")
    loads.load_entity(Tables(spark, data_dir).shoppers, SHOPPERS, store,
                      on_invalid="quarantine")
    return _stored(spark, store, "shoppers", SHOPPERS)


def release_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that the store gains when .org and .net addresses are allowed after a quarantining load."""
    store = new_run_dir(spark, "release_quarantine")
    loads.load_entity(Tables(spark, data_dir).shoppers, SHOPPERS, store, on_invalid="quarantine")
    return loads.release_quarantine(spark, SHOPPERS, store, shopper_rules(EMAIL_COMMON))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order uploads split into loadable rows and a quarantine with reasons."""
    out = new_run_dir(spark, "quarantine_rows")
    loadable, quarantined = loads.split_quarantine(Tables(spark, data_dir).purchases, PURCHASES)
    loadable.write.mode("errorifexists").parquet(f"{out}/loadable")
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order upload file: whether the whole file passes the order rules."""
    return loads.batch_gate(Tables(spark, data_dir).purchases, PURCHASES)


def upload_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order upload file: every row's class in an unvalidated load."""
    status = loads.load_entity(Tables(spark, data_dir).purchases, PURCHASES,
                               new_run_dir(spark, "upload_file_status"),
                               on_invalid=None, status_by=("upload_file",))
    return status.select("upload_file", "rows_read", "rows_empty", "rows_null_key",
                         "rows_existing", "rows_conflicting", "rows_repeated", "rows_inserted")


def load_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated insert-only load of all twelve entities; one status row each."""
    store = new_run_dir(spark, "load_all_entities")
    return refresh.load_all_entities(Tables(spark, data_dir), store)


def _csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/csv_uploads.parquet")


def ingest_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type every entity's CSV files into a table of its own and profile each column."""
    files = _csv_uploads(spark, data_dir)
    return nightly.column_profile(files, nightly.ingest(files, new_run_dir(spark, "csv_tables")))


def nightly_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an upload root of CSV files into one store; what each night brought per table."""
    run = new_run_dir(spark, "nightly_csv_load")
    return nightly.load(nightly.ingest(_csv_uploads(spark, data_dir), f"{run}/typed"), f"{run}/store")


def late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each night, stored rows that wait for a missing parent and those whose parent has arrived."""
    run = new_run_dir(spark, "late_parents")
    nightly.load(nightly.ingest(_csv_uploads(spark, data_dir), f"{run}/typed"), f"{run}/store")
    return orphans.follow_orphans(spark, f"{run}/store")


def withdraw_upload_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the second night out of the store again; what that changes in each table."""
    run, files = new_run_dir(spark, "withdraw_upload_night"), _csv_uploads(spark, data_dir)
    tables = nightly.ingest(files, f"{run}/typed")
    nights = [row[0] for row in nightly.load(tables, f"{run}/store").select("night").distinct().orderBy("night").limit(2).collect()]
    return nightly.withdraw(spark, tables, f"{run}/store", nights[1] if len(nights) > 1 else None)


def nightly_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by units sold in the store after each night's load, and how each moved."""
    run, files = new_run_dir(spark, "nightly_sales_ranking"), _csv_uploads(spark, data_dir)
    sold = files.where(F.col("file_path").rlike("^(purchases|products)/"))
    nightly.load(nightly.ingest(sold, f"{run}/typed"), f"{run}/store")
    return nightly.ranked_sales(files, f"{run}/store", f"{run}/reports")


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each category's monthly units for the last quarter of 2024, next to what was ordered."""
    return forecast.category_demand_forecast(RetailData(spark, data_dir))


# --- reports -----------------------------------------------------------------

def top_orders_by_value(spark, data_dir):
    return reports.top_orders_by_value(_data(spark, data_dir))


def top_customers_by_orders(spark, data_dir):
    return reports.top_customers_by_orders(_data(spark, data_dir))


def top_products_by_revenue(spark, data_dir):
    return reports.top_products_by_revenue(_data(spark, data_dir))


def top_rated_products(spark, data_dir):
    return reports.top_rated_products(_data(spark, data_dir))


def product_sales_rank(spark, data_dir):
    return reports.product_sales_rank(_data(spark, data_dir))


def category_sales(spark, data_dir):
    return reports.category_sales(_data(spark, data_dir))


def category_units(spark, data_dir):
    return reports.category_units(_data(spark, data_dir))


def parent_category_units(spark, data_dir):
    return reports.parent_category_units(_data(spark, data_dir))


def daily_category_units(spark, data_dir):
    return reports.daily_category_units(_data(spark, data_dir))


def price_distribution(spark, data_dir):
    return reports.price_distribution(_data(spark, data_dir))


def price_distribution_contiguous(spark, data_dir):
    return reports.price_distribution_contiguous(_data(spark, data_dir))


def customers_per_city(spark, data_dir):
    return reports.customers_per_city(_data(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str,
                   run_time: dt.datetime | None = None) -> DataFrame:
    """Write the six reports as stamped CSV files; one row per report."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return refresh.export_reports(_data(spark, data_dir).pin(), new_run_dir(spark, "reports"), run_time)


def refresh_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every chart dataset to its own folder; one row per dataset."""
    return refresh.refresh_chart_data(_data(spark, data_dir).pin(), new_run_dir(spark, "charts"))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run: load, validate, export reports, rebuild chart data."""
    return refresh.nightly_refresh(spark, data_dir, new_run_dir(spark, "nightly"))


# --- sales -------------------------------------------------------------------

def sales_wide(spark, data_dir):
    return sales.sales_wide(_data(spark, data_dir))


def sales_order_grain(spark, data_dir):
    return sales.sales_order_grain(_data(spark, data_dir))


def seller_catalogue(spark, data_dir):
    return sales.seller_catalogue(_data(spark, data_dir))


def _chart(name: str, grain: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return sales.chart(_data(spark, data_dir), name, grain)
    return job


revenue_by_category = _chart("revenue_by_category", "wide")
city_sales_stats = _chart("city_sales_stats", "wide")
city_sales_bands = _chart("city_sales_bands", "wide")
revenue_by_country = _chart("revenue_by_country", "wide")
category_reviews_vs_sales = _chart("category_reviews_vs_sales", "wide")
daily_category_revenue = _chart("daily_category_revenue", "wide")
sales_trend = _chart("sales_trend", "wide")
monthly_revenue = _chart("monthly_revenue", "wide")
revenue_by_category_order_grain = _chart("revenue_by_category", "order")
city_sales_bands_order_grain = _chart("city_sales_bands", "order")
revenue_by_country_order_grain = _chart("revenue_by_country", "order")
category_reviews_vs_sales_order_grain = _chart("category_reviews_vs_sales", "order")
daily_category_revenue_order_grain = _chart("daily_category_revenue", "order")
monthly_revenue_order_grain = _chart("monthly_revenue", "order")
sales_trend_order_grain = _chart("sales_trend", "order")


def product_revenue_after_promotion(spark, data_dir):
    return sales.product_revenue_after_promotion(sales.facts(_data(spark, data_dir), "order"))


def join_fanout_report(spark, data_dir):
    return sales.join_fanout_report(sales.wide_facts(_data(spark, data_dir), by=()))


def sales_total_reconciliation(spark, data_dir):
    return sales.sales_total_reconciliation(sales.wide_facts(_data(spark, data_dir)))


# --- quality -----------------------------------------------------------------

def _check(entity_name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.validate_entity(Tables(spark, data_dir), entity_name)
    return job


validate_shoppers = _check("shoppers")
validate_sellers = _check("sellers")
validate_products = _check("products")
validate_purchases = _check("purchases")
validate_promotions = _check("promotions")
validate_categories = _check("categories")
validate_reviews = _check("reviews")
validate_shipments = _check("shipments")
validate_subcategories = _check("subcategories")
validate_addresses = _check("addresses")


def validation_summary(spark, data_dir):
    return quality.validation_summary(Tables(spark, data_dir))


def names_letters_only(spark, data_dir):
    return quality.names_letters_only(_data(spark, data_dir))


def card_format_audit(spark, data_dir):
    return quality.card_format_audit(Tables(spark, data_dir).shoppers)


def date_format_audit(spark, data_dir):
    return quality.date_format_audit(Tables(spark, data_dir))


def duplicate_keys(spark, data_dir):
    return quality.duplicate_keys(Tables(spark, data_dir))


def conflicting_keys(spark, data_dir):
    return quality.conflicting_keys(Tables(spark, data_dir))


def required_columns(spark, data_dir):
    return quality.required_columns(Tables(spark, data_dir))


def orphan_keys(spark, data_dir):
    return quality.orphan_keys(Tables(spark, data_dir))


# --- audits and approximate summaries ----------------------------------------

def ignored_updates(spark, data_dir):
    return audits.ignored_updates(_data(spark, data_dir))


def late_orders_report(spark, data_dir):
    return audits.late_orders_report(_data(spark, data_dir))


def ingest_uploads(spark, data_dir):
    return audits.ingest_uploads(Tables(spark, data_dir))


def approx_distinct_buyers_by_category(spark, data_dir):
    return audits.approx_distinct_buyers_by_category(_data(spark, data_dir))


def approx_price_quantiles(spark, data_dir):
    return audits.approx_price_quantiles(_data(spark, data_dir))


def approx_top_products_by_units(spark, data_dir):
    return audits.approx_top_products_by_units(_data(spark, data_dir))


def load_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all twelve tables without rules, then read from the log what each batch added."""
    store, tables, history = new_run_dir(spark, "load_status_history"), Tables(spark, data_dir), None
    for name, spec in ENTITIES.items():
        loads.load_entity(tables[name], spec, store, on_invalid=None)
        batches = st.applied_batches(spark, store, name).select(F.lit(name).alias("table_name"), "*")
        history = batches if history is None else history.unionByName(batches)
    return history


def same_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers registered under several ids, found through shared emails, phones and cards."""
    return customers.same_person_groups(Tables(spark, data_dir).shoppers)


def order_fulfilment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month, how many orders were billed, shipped and delivered."""
    return customers.order_fulfilment_by_month(_data(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase, the share of customers who ordered again in each later month."""
    return customers.customer_retention(_data(spark, data_dir).orders)


def shopper_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's record with the time in which it was current."""
    return customers.shopper_history(Tables(spark, data_dir).shoppers)


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five other products that most of its buyers also bought."""
    data = _data(spark, data_dir)
    return baskets.also_bought(data.orders, data.products)
