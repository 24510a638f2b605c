"""The stored view of the retail data that reports and analytics read.

Reports read the tables an insert-only load stores, not the raw uploads:
customers, orders and products as first seen, reviews with exact repeats
once, and the small reference tables as given.  ``RetailData`` builds these
lazily from a data folder (or from DataFrames), so each query plans only the
tables it touches.  ``pin`` writes the loaded tables once to the shared
folder, when many outputs are computed from them in one job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.staging import staged
from shoplake.plans import loads
from shoplake.schema import SHOPPERS
from shoplake.sources.tables import Tables


# The columns of the loaded tables that reports and charts read.
READ_COLUMNS = {
    "orders": ("order_id", "customer_id", "product_id", "quantity", "order_date"),
    "products": ("product_id", "category_id", "product_name", "price", "brand"),
    "customers": ("customer_id", "first_name", "last_name"),
    "reviews": ("review_id", "review_score", "customer_id", "product_id"),
}


class RetailData:
    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 tables: Tables | dict | None = None, loaded: bool = False):
        """``loaded``: the tables are already stored tables (keys unique), so
        they are read as they are instead of being loaded from uploads."""
        self.spark = spark
        self.raw = tables if tables is not None else Tables(spark, data_dir)
        self.loaded = loaded
        self._pinned: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name in self._pinned:
            return self._pinned[name]
        return build()

    @cached_property
    def orders(self) -> DataFrame:
        """Stored orders, order date typed (``first_seen`` of the order uploads)."""
        if self.loaded:
            return self._get("orders", lambda: loads.typed_orders(self.raw["purchases"]))
        return self._get("orders", lambda: loads.first_seen_orders(self.raw["purchases"]))

    @cached_property
    def products(self) -> DataFrame:
        if self.loaded:
            return self._get("products", lambda: loads.typed_products(self.raw["products"]))
        return self._get("products", lambda: loads.first_seen_products(self.raw["products"]))

    @cached_property
    def customers(self) -> DataFrame:
        if self.loaded:
            return self._get("customers", lambda: self.raw["shoppers"])
        return self._get("customers", lambda: loads.first_seen_shoppers(self.raw["shoppers"]))

    @cached_property
    def customer_ids(self) -> DataFrame:
        """The ids of ``customers``."""
        if self.loaded or "customers" in self._pinned:
            return self.customers.select("customer_id")
        return loads.first_seen_keys(self.raw["shoppers"], SHOPPERS)

    @cached_property
    def reviews(self) -> DataFrame:
        """Reviews with exact repeated rows counted once."""
        return self._get("reviews", lambda: self.raw["reviews"].distinct())

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("raw", "spark", "loaded"):
            raise AttributeError(name)
        return self.raw[name]

    def pin(self) -> RetailData:
        """The same data with what reports and charts read of its derived tables built once, for jobs with many outputs."""
        pinned = RetailData(self.spark, tables=self.raw, loaded=self.loaded)
        derived = ("reviews",) if self.loaded else ("orders", "products", "customers", "reviews")
        pinned._pinned = {name: staged(getattr(self, name).select(*READ_COLUMNS[name]), name) for name in derived}
        return pinned
