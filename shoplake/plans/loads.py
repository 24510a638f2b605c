"""Insert-only loads of the upload tables.

* ``first_seen``: every key stored once, from the first batch that brings it
  without conflict (no rules).
* ``load_entity``: the same with the entity's rules, either rejecting a whole
  batch that holds a failing row (the gate) or quarantining failing rows and
  loading the rest, and with a stored table that makes reruns and restarts
  idempotent (see ``operators.store``).

Every function takes DataFrames or paths and returns DataFrames; the only
actions are the writes of stored tables, quarantine and status.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from shoplake.functions.dates import iso_date
from shoplake.functions.rules import Rule, rules_for
from shoplake.operators import insert_only, store as st
from shoplake.operators.staging import side_by_side, staged
from shoplake.operators.validate import failed_rules, fails, is_empty_row
from shoplake.schema import PRODUCTS, PURCHASES, SHOPPERS, Entity
from shoplake.session import ensure_checkpoint_dir

BATCH_ID = "_batch_id"


def batch_id(spec: Entity) -> Column:
    """Text id of a row's batch; ordered like the batches themselves."""
    if spec.batch_by is None:
        return F.lit("all")
    c = F.col(spec.batch_by)
    if spec.type_of(spec.batch_by).startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def file_split(spec: Entity) -> str | None:
    """Count per upload file inside a batch when files and batches differ."""
    if "upload_file" in spec.column_names and spec.batch_by != "upload_file":
        return "upload_file"
    return None


def loadable(df: DataFrame, spec: Entity) -> DataFrame:
    """Rows that can store a key: not empty and with a key."""
    return df.where(~is_empty_row(spec.business_columns) & F.col(spec.key).isNotNull())


def first_seen_plan(df: DataFrame, spec: Entity,
                    stored_keys: DataFrame | None = None) -> DataFrame:
    """Classification of every (key, batch) of an unvalidated load of ``df``."""
    return insert_only.plan_load(
        loadable(df, spec), spec.key, spec.business_columns, spec.batch_by,
        carry=spec.upload_columns, file_col=file_split(spec), stored_keys=stored_keys)


def first_seen(df: DataFrame, spec: Entity) -> DataFrame:
    """The stored rows of an unvalidated insert-only load, in spec columns."""
    return insert_only.first_agreeing_rows(
        loadable(df, spec), spec.key, spec.business_columns, spec.batch_by,
        carry=spec.upload_columns).select(spec.column_names)


def first_seen_keys(df: DataFrame, spec: Entity) -> DataFrame:
    """The keys of ``first_seen``, once each."""
    return insert_only.first_agreeing_keys(loadable(df, spec), spec.key, spec.business_columns, spec.batch_by)


def typed_orders(rows: DataFrame) -> DataFrame:
    """Stored order rows with the order date typed and its text kept."""
    return rows.select(
        "order_id", "quantity", iso_date("order_date").alias("order_date"),
        F.col("order_date").alias("order_date_text"), "customer_id", "product_id",
        "upload_file", "uploaded_at")


def typed_products(rows: DataFrame) -> DataFrame:
    return rows.select(
        "product_id", "category_id", "product_name", "product_description", "price", "brand",
        iso_date("registration_date").alias("registration_date"),
        F.col("registration_date").alias("registration_date_text"), "upload_file")


def first_seen_orders(purchases: DataFrame) -> DataFrame:
    """Stored orders of the unvalidated load, date typed."""
    return typed_orders(first_seen(purchases, PURCHASES))


def first_seen_products(products: DataFrame) -> DataFrame:
    return typed_products(first_seen(products, PRODUCTS))


def first_seen_shoppers(shoppers: DataFrame) -> DataFrame:
    return first_seen(shoppers, SHOPPERS)


# ---------------------------------------------------------------------------
# Validated loads with a stored table


def _flagged(df: DataFrame, spec: Entity, rules: Sequence[Rule], key_rule: bool) -> DataFrame:
    reasons, failing = failed_rules(rules), fails(rules)
    if key_rule:
        failing = F.col(spec.key).isNull() | failing
        reasons = F.concat(F.array_compact(F.array(
            F.when(F.col(spec.key).isNull(), F.lit("key")))), reasons)
    return (df.withColumn(BATCH_ID, batch_id(spec))
            .withColumn("_empty", is_empty_row(spec.business_columns))
            .withColumn("_fails", failing)
            .withColumn("_reasons", reasons))


def load_entity(df: DataFrame, spec: Entity, store: str, *,
                rules: Sequence[Rule] | None = None,
                on_invalid: str | None = "reject_batch",
                status_by: Sequence[str] = (),
                table: str | None = None,
                unit: str | None = None) -> DataFrame:
    """Validated insert-only load of ``df`` into ``store``; returns the status.

    ``on_invalid``: ``"reject_batch"`` refuses a whole batch holding a failing
    row or a null key; ``"quarantine"`` writes failing rows with their rule
    names to ``<store>/<table>_quarantine`` and loads the others; None loads
    without rules.  Every row is classified against the stored keys, so a rerun
    reports them as existing, and a load that stopped part-way is finished by
    running it again.  ``unit`` names the commit; a stream passes the name of
    its micro-batch, whose own rows are then not taken as stored when it runs
    again.  The status has one row per ``status_by`` group with rows_read,
    rows_empty, rows_null_key, rows_rejected, rows_quarantined and the class counts of the load.
    """
    spark = df.sparkSession
    table = table or spec.name
    rules = list(rules_for(spec.name) if rules is None else rules)
    if on_invalid is None:
        rules = []
    base = _flagged(df, spec, rules, key_rule=on_invalid is not None)
    replayed, unit = unit, unit or st.new_unit()

    # One pass counts the rows of every batch. Status, gate, log and key lookup follow from these few rows.
    filled, failing = ~F.col("_empty"), ~F.col("_empty") & F.col("_fails")
    # The bits of the masks are the parts of the key files that the batch's keys fall in.
    part = st.key_part(spec.key)
    masks = [f"_parts{i}" for i in range(st.KEY_PARTS // 64)]
    found = staged(base.groupBy(*status_by, BATCH_ID).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_empty")).alias("rows_empty"),
        F.count_if(filled & F.col(spec.key).isNull()).alias("_keyless"),
        F.count_if(failing).alias("_failing"),
        *[F.bit_or(F.when(F.col(spec.key).isNotNull() & part.between(64 * i, 64 * i + 63),
                          F.call_function("shiftleft", F.lit(1).cast("bigint"), part % 64))).alias(mask)
          for i, mask in enumerate(masks)]), "upload-counts")

    accepted = filled & ~F.col("_fails")
    rejected = quarantined = F.lit(0)
    candidates = base.where(filled & F.col(spec.key).isNotNull() if on_invalid is None else accepted)
    if on_invalid == "reject_batch":
        refused = found.groupBy(BATCH_ID).agg(F.sum("_failing").alias("_failed")).where("_failed > 0").select(
            BATCH_ID, F.lit(True).alias("_refused"))
        candidates = candidates.join(refused, BATCH_ID, "left_anti")
        found = found.join(refused, BATCH_ID, "left")
        rejected = F.when(F.col("_refused"), F.col("rows_read") - F.col("rows_empty")).otherwise(0)
    elif on_invalid == "quarantine":
        quarantined = F.col("_failing")

    touched = found.agg(*[F.bit_or(mask) for mask in masks]).first()
    parts = [64 * i + bit for i, mask in enumerate(touched) for bit in range(64) if (mask or 0) >> bit & 1]
    # One row per key and batch, written once: the rows to store are among them, and status, keys and log read them.
    groups = _written(insert_only.plan_load(
        candidates, spec.key, spec.business_columns, spec.batch_by,
        carry=spec.upload_columns, file_col=file_split(spec),
        stored_keys=st.stored_keys(spark, store, table, spec.struct_type(), spec.key, parts, exclude_unit=replayed)), spec)
    attempt = st.write_rows(groups, store, table, unit)
    plan = st.read_attempt(spark, store, table, unit, attempt, groups.schema)
    new = plan.where(F.col(st.INSERTED) == 1)

    counts = found.groupBy(*status_by).agg(
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_empty").alias("rows_empty"),
        F.sum(F.col("_keyless") if on_invalid is None else F.lit(0)).alias("rows_null_key"),
        F.sum(rejected).alias("rows_rejected"),
        F.sum(quarantined).alias("rows_quarantined"),
    )
    if status_by:
        by_file = plan if spec.batch_by else plan.withColumn("upload_file", F.lit(None).cast("string"))
        classes = insert_only.class_counts(by_file, status_by)
        status = counts.join(classes, list(status_by), "left")
    else:
        status = counts.crossJoin(insert_only.class_counts(plan))
    status = status.na.fill(0).select(*status_by, *[F.col(c).cast("bigint").alias(c) for c in (
        "rows_read", "rows_empty", "rows_null_key", "rows_rejected", "rows_quarantined",
        "rows_conflicting", "rows_existing", "rows_repeated", "rows_inserted")])
    # The status describes the store as it was before this run: pin it before logging.
    ensure_checkpoint_dir(spark)
    status = status.checkpoint(eager=True)

    # A rerun that inserts nothing leaves the log as it is.
    inserted = (new.select(batch_id(spec).alias(BATCH_ID))
                .groupBy(BATCH_ID).agg(F.count(F.lit(1)).alias("rows_inserted")))
    logged = st.applied_batches(spark, store, table).select(
        F.col("batch").alias(BATCH_ID), F.lit(True).alias("_logged"))
    batches = staged(
        found.select(BATCH_ID).distinct().join(inserted, BATCH_ID, "left").join(logged, BATCH_ID, "left")
        .where(F.col("_logged").isNull() | (F.col("rows_inserted") > 0) | F.lit(replayed is not None))
        .select(BATCH_ID, F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted")), "load-batches")
    if batches.isEmpty():
        return status
    writes = [partial(st.write_keys, new, store, table, spec.key, **{st.UNIT: unit, st.ATTEMPT: attempt})]
    if on_invalid == "quarantine":
        failed = base.where(failing).select(*spec.column_names, F.col("_reasons").alias("failed_rules"))
        writes.append(partial(st.write_rows, failed, store, f"{table}_quarantine", unit))
    _, *quarantine = side_by_side(writes)
    for held in quarantine:
        st.log_unit(spark, store, f"{table}_quarantine", unit, batches.select(BATCH_ID), held)
    st.log_unit(spark, store, table, unit, batches, attempt, keyed=True)
    return status


def _written(plan: DataFrame, spec: Entity) -> DataFrame:
    """The plan in the columns of the stored table, then its counts.

    Groups that store nothing keep only the batch and file they are counted by.
    """
    counted_by = {spec.batch_by: insert_only.BATCH, file_split(spec): file_split(spec)}
    return plan.select(*[
        F.col(counted_by[c]).alias(c) if c in counted_by
        else F.when(F.col("inserted") == 1, F.col(f"{insert_only.ROW}.{c}")).alias(c) for c in spec.column_names],
        "n", "status", st.INSERTED, "repeated")


def split_quarantine(df: DataFrame, spec: Entity,
                     rules: Sequence[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """Non-empty upload rows split into (loadable, quarantine with ``reasons``).

    Reasons are ``key`` for a null key, then the names of failing rules.
    """
    rules = list(rules_for(spec.name) if rules is None else rules)
    base = _flagged(df, spec, rules, key_rule=True).where(~F.col("_empty"))
    loadable = base.where(~F.col("_fails")).select(spec.column_names)
    quarantine = base.where("_fails").select(
        *spec.column_names, F.col("_reasons").alias("reasons"))
    return loadable, quarantine


def batch_gate(df: DataFrame, spec: Entity, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per upload file: non-empty rows, failing rows and whether the file passes."""
    rules = list(rules_for(spec.name) if rules is None else rules)
    base = _flagged(df, spec, rules, key_rule=True)
    agg = base.groupBy("upload_file").agg(
        F.count_if(~F.col("_empty")).alias("rows"),
        F.count_if(~F.col("_empty") & F.col("_fails")).alias("failed_rows"))
    return agg.withColumn("accepted", F.col("failed_rows") == 0)


def new_rows(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key the stored table does not hold (repeats kept)."""
    return batch.join(stored.select(key), key, "left_anti")


def resume_load(uploads: DataFrame, spec: Entity, store: str) -> DataFrame:
    """Finish a load that stopped part-way; returns the status.

    Keys already stored stay as they are and rows written but never logged are
    ignored, so this is the load itself, run again.
    """
    return load_entity(uploads, spec, store, on_invalid=None)


def quarantine_schema(spec: Entity) -> StructType:
    return StructType(list(spec.struct_type().fields)).add("failed_rules", ArrayType(StringType()))


def release_quarantine(spark: SparkSession, spec: Entity, store: str, rules: Sequence[Rule]) -> DataFrame:
    """Recheck an entity's quarantined rows by new ``rules``; returns the rows this adds to the store.

    Rows that now pass leave the quarantine and are loaded in the order of their
    batches: stored keys stay as they are, and a new key is stored from the first
    batch whose released rows agree about it. The others stay, with the rules they
    fail now. Only the quarantine is read, not the uploads.
    """
    table, schema = f"{spec.name}_quarantine", quarantine_schema(spec)
    held = _flagged(st.read_stored(spark, store, table, schema), spec, rules, key_rule=True)
    passing = staged(held.where(~F.col("_fails")).select(spec.column_names), "released-rows")
    unit = st.new_unit()
    load_entity(passing, spec, store, on_invalid=None, unit=unit)
    st.rewrite(spark, store, table, schema, lambda rows: _flagged(rows, spec, rules, key_rule=True).where(
        F.col("_fails")).select(*spec.column_names, F.col("_reasons").alias("failed_rules"), st.UNIT))
    return st.read_stored(spark, store, spec.name, spec.struct_type()).where(F.col(st.UNIT) == unit).drop(st.UNIT)
