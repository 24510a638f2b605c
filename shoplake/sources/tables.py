"""Reading entity tables.

Each entity lives as a Parquet table named after it in a data folder.  The
reader conforms it to the entity's declared schema: columns are matched by
name, cast to the declared type, and a declared column the table lacks is
added as a typed null, so later steps never depend on file column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schema import Entity, entity


def conform(df: DataFrame, spec: Entity) -> DataFrame:
    """Select the spec's columns by name, in spec order, with spec types."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for name, typ in spec.columns:
        src = have.get(name.lower())
        if src is None:
            cols.append(F.lit(None).cast(typ).alias(name))
        elif dict(df.dtypes)[src] == typ:
            cols.append(F.col(f"`{src}`").alias(name))
        else:
            cols.append(F.col(f"`{src}`").cast(typ).alias(name))
    return df.select(cols)


# Session setting that spreads every table scan over the cluster by a shuffle.
SPREAD_SCANS = "spark.shoplake.spreadScans"


def read_entity(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One entity's uploads, conformed to its declared schema.

    A table written as one file with one row group is read by a single task.
    Where tables come like that, ``SPREAD_SCANS`` set to ``true`` rebalances them
    after the scan; it is off by default.
    """
    scan = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spark.conf.get(SPREAD_SCANS, "false") == "true":
        scan = scan.hint("rebalance")
    return conform(scan, entity(name))


class Tables:
    """Lazy access to every entity table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_entity(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
