"""Stored tables with an applied-batch log, safe to rerun and to resume.

Layout under a store folder:

* ``<store>/<table>/load_unit=<unit>/attempt=<id>/``: Parquet rows.  A unit
  is one commit of a load; every attempt at writing it goes to a fresh
  attempt folder, so a write never touches what an earlier attempt left.
* ``<store>/_log/<table>/``: one row per applied batch with its unit, the
  attempt that holds its rows and their number, appended only after those rows
  are committed.
* ``<store>/_keys/<table>/key_part=<n>/``: the keys of loaded rows, dealt by
  hash.  A load looks up its own keys in the parts they fall in and leaves the
  others, and the table itself, unread.

Every load is a unit of its own, so it adds to what earlier loads stored. Only
a stream that runs a micro-batch again reuses that micro-batch's unit.

A load writes its rows once, together with counts of the upload rows that stored
nothing; readers leave these out by their column ``inserted``.

Readers see only logged attempts, the latest one per unit.  A run that stops
after writing rows but before logging them leaves an unlogged attempt that
readers ignore; the resumed run writes the unit again as a new attempt and
logs that.  Each batch thus has exactly one application, however often a
load stops and restarts, and nothing is deleted on the way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

UNIT = "load_unit"
ATTEMPT = "attempt"
KEYED = "keyed"
# 0 on what a load only counted; tables written otherwise lack this column.
INSERTED = "inserted"
KEY_PART = "key_part"
# Part of the layout: a key must always fall in the same part.
KEY_PARTS = 256
LOG_SCHEMA = ("load_unit string, batch string, attempt string, logged_at timestamp, rows_inserted bigint, "
              "keyed boolean")


def table_path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def unit_path(store: str, table: str, unit: str) -> str:
    return f"{table_path(store, table)}/{UNIT}={unit}"


def log_path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/_log/{table}"


def keys_path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/_keys/{table}"


def key_part(key: str) -> Column:
    """The part of the key files, from 0 to ``KEY_PARTS`` - 1, that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_PARTS)).cast("int")


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def new_unit() -> str:
    """A commit unit name that no other load has."""
    return "u" + uuid.uuid4().hex


def applied_batches(spark: SparkSession, store: str, table: str) -> DataFrame:
    """(batch, commit_unit, applied_at, rows_inserted) of every logged batch.

    Unit and time are those of the load that first applied the batch; rows that
    a later load added under the same batch name count as well.
    """
    log = _read_or_empty(spark, log_path(store, table), StructType.fromDDL(LOG_SCHEMA))
    return (log.join(committed(spark, store, table), [UNIT, ATTEMPT], "left_semi").groupBy("batch")
            .agg(F.min_by(UNIT, F.struct("logged_at", UNIT)).alias("commit_unit"),
                 F.min("logged_at").alias("applied_at"), F.sum("rows_inserted").alias("rows_inserted")))


def logged_batches(spark: SparkSession, store: str, table: str) -> DataFrame:
    """(load_unit, batch) of every committed unit, from the log alone."""
    log = _read_or_empty(spark, log_path(store, table), StructType.fromDDL(LOG_SCHEMA))
    return log.join(committed(spark, store, table), [UNIT, ATTEMPT], "left_semi").select(UNIT, "batch").distinct()


def read_attempt(spark: SparkSession, store: str, table: str, unit: str, attempt: str, schema: StructType) -> DataFrame:
    """The rows of one attempt, logged or not."""
    return _read_or_empty(spark, f"{unit_path(store, table, unit)}/{ATTEMPT}={attempt}", schema)


def committed(spark: SparkSession, store: str, table: str) -> DataFrame:
    """(load_unit, attempt, keyed): the latest logged attempt of every unit, and whether its keys have files."""
    log = _read_or_empty(spark, log_path(store, table), StructType.fromDDL(LOG_SCHEMA))
    return (log.where(F.col(ATTEMPT).isNotNull()).groupBy(UNIT)
            .agg(F.max_by(F.struct(ATTEMPT, KEYED), F.struct("logged_at", ATTEMPT)).alias("latest"))
            .select(UNIT, f"latest.{ATTEMPT}", F.coalesce(f"latest.{KEYED}", F.lit(False)).alias(KEYED)))


def read_stored(spark: SparkSession, store: str, table: str, schema: StructType | None = None,
                exclude_unit: str | None = None) -> DataFrame:
    """Rows of logged attempts (optionally leaving one unit out), with ``load_unit``.

    ``schema`` gives the row columns; without it they are read from the files.
    """
    if schema is None:
        rows = spark.read.parquet(table_path(store, table))
    else:
        full = StructType(list(schema.fields)).add(INSERTED, "long").add(UNIT, "string").add(ATTEMPT, "string")
        rows = _read_or_empty(spark, table_path(store, table), full)
        rows = rows.where(F.coalesce(INSERTED, F.lit(1)) == 1).drop(INSERTED)
    units = committed(spark, store, table)
    if exclude_unit is not None:
        units = units.where(F.col(UNIT) != exclude_unit)
    return rows.join(units, [UNIT, ATTEMPT], "left_semi").drop(ATTEMPT)


def stored_keys(spark: SparkSession, store: str, table: str, schema: StructType, key: str,
                parts: Sequence[int], exclude_unit: str | None = None) -> DataFrame:
    """The stored keys that fall in ``parts``, optionally without those of one unit.

    Units written without key files are read from the table, so other keys of
    theirs may be among the result.
    """
    units = committed(spark, store, table)
    if exclude_unit is not None:
        units = units.where(F.col(UNIT) != exclude_unit)
    columns = StructType([schema[key]]).add(UNIT, "string").add(ATTEMPT, "string")
    if parts:
        chosen = ",".join(str(part) for part in sorted(parts))
        keys = _read_or_empty(spark, f"{keys_path(store, table)}/{KEY_PART}={{{chosen}}}", columns)
    else:
        keys = spark.createDataFrame([], columns)
    if not units.where(~F.col(KEYED)).isEmpty():
        rows = _read_or_empty(spark, table_path(store, table), columns)
        keys = keys.unionByName(rows.join(units.where(~F.col(KEYED)), [UNIT, ATTEMPT], "left_semi"))
    return keys.join(units, [UNIT, ATTEMPT], "left_semi").select(key)


def write_keys(rows: DataFrame, store: str, table: str, key: str, **same: str) -> None:
    """Write the key files of ``rows``, which name their unit and attempt unless ``same`` gives them for all.

    Sorted keys take less than half the space.
    """
    dealt = rows.select(key, *[c for c in (UNIT, ATTEMPT) if c not in same]).withColumn(KEY_PART, key_part(key)).hint(
        "rebalance", F.col(KEY_PART)).sortWithinPartitions(KEY_PART, key)
    (dealt.select("*", *[F.lit(value).alias(c) for c, value in same.items()])
     .write.mode("append").option("compression", "zstd").partitionBy(KEY_PART).parquet(keys_path(store, table)))


def write_rows(rows: DataFrame, store: str, table: str, unit: str) -> str:
    """Write ``rows`` as a new attempt of commit unit ``unit``; returns the attempt id."""
    attempt = "a" + uuid.uuid4().hex
    (rows.withColumn(UNIT, F.lit(unit)).withColumn(ATTEMPT, F.lit(attempt)).write.mode("append")
     .option("compression", "zstd").partitionBy(UNIT, ATTEMPT).parquet(table_path(store, table)))
    return attempt


def log_unit(spark: SparkSession, store: str, table: str, unit: str,
             batches: Sequence[str] | DataFrame, attempt: str, keyed: bool = False) -> None:
    """Record ``unit``, the batches it applied and the attempt holding its
    rows; called after those rows, and their key files if ``keyed``, commit."""
    if isinstance(batches, DataFrame):
        counted = F.col("rows_inserted") if "rows_inserted" in batches.columns else F.lit(None)
        entries = batches.select(F.lit(unit).alias(UNIT), F.col(batches.columns[0]).cast("string").alias("batch"),
                                 counted.cast("bigint").alias("rows_inserted"))
    else:
        entries = spark.createDataFrame(
            [(unit, b, None) for b in batches] or [(unit, None, None)],
            "load_unit string, batch string, rows_inserted bigint")
    (entries.withColumn(ATTEMPT, F.lit(attempt)).withColumn(KEYED, F.lit(keyed))
     .withColumn("logged_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(log_path(store, table)))


def write_unit(rows: DataFrame, store: str, table: str, unit: str,
               batches: Sequence[str] | DataFrame) -> None:
    """Write a unit's rows as a new attempt, then log it."""
    attempt = write_rows(rows, store, table, unit)
    log_unit(rows.sparkSession, store, table, unit, batches, attempt)


def rewrite(spark: SparkSession, store: str, table: str, schema: StructType, change: Callable[[DataFrame], DataFrame],
            key: str | None = None) -> None:
    """Replace a table's rows by ``change`` of them, which keeps ``load_unit``.

    Every unit gets a new attempt in one write. Readers see the old rows until all of it is logged.
    ``key`` names the key column of a table that loads look keys up in.
    """
    attempt = "a" + uuid.uuid4().hex
    (change(read_stored(spark, store, table, schema)).withColumn(ATTEMPT, F.lit(attempt))
     .write.mode("append").partitionBy(UNIT, ATTEMPT).parquet(table_path(store, table)))
    if key is not None:
        columns = StructType([schema[key]]).add(UNIT, "string").add(ATTEMPT, "string")
        written = _read_or_empty(spark, table_path(store, table), columns)
        write_keys(written.where(F.col(ATTEMPT) == attempt), store, table, key)
    log = _read_or_empty(spark, log_path(store, table), StructType.fromDDL(LOG_SCHEMA))
    entries = log.join(committed(spark, store, table), [UNIT, ATTEMPT], "left_semi")
    (entries.withColumn(ATTEMPT, F.lit(attempt)).withColumn(KEYED, F.lit(key is not None))
     .withColumn("logged_at", F.current_timestamp())
     .select(log.columns).coalesce(1).write.mode("append").parquet(log_path(store, table)))
