"""The batch-ordered, insert-only load, computed in one set-based pass.

Uploads arrive in batches (an upload time, or an upload file).  Applied in
batch order to a store, a batch inserts a key that is not yet stored when all
of that key's rows in the batch agree on the business columns; a key whose
rows disagree is refused in that batch but may be stored by a later batch; a
stored key never changes.

Applying batches one by one would serialise the load on the driver.  Instead
the outcome of every batch is derived at once:

1. deal the rows by key.  This is the only shuffle of the load: most keys
   come once, so combining rows before it would only make them wider.
2. aggregate per (key, batch[, file]): row count, the smallest and largest
   business tuple and the smallest tuple of carried columns.  The business
   tuples are equal exactly when the rows agree, nulls counting as equal, and
   the stored row is then that tuple with the carried one.
3. one window per key: the stored batch is the first agreeing batch that
   comes after nothing already stored.  Earlier batches of the key conflict,
   later ones find it existing.

The result has one row per (key, batch[, file]) with the class of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.staging import staged

BATCH = "_batch"
ROW = "_row"

NEW, CONFLICTING, EXISTING = "new", "conflicting", "existing"


def _by_batch(rows: DataFrame, key: str, business: Sequence[str], batch: Column | str | None,
              carry: Sequence[str], *group: str) -> DataFrame:
    """One row per (key, batch, *group): ``n``, the smallest and largest business tuple and the smallest carried one.

    Carried columns are kept apart, so that a reader who leaves them out does not shuffle them.
    """
    batch_col = F.lit(0) if batch is None else (F.col(batch) if isinstance(batch, str) else batch)
    carried = [F.min(F.struct(*carry)).alias("_carried")] if carry else []
    # Named after the shuffle, so the batch does not travel twice.
    return rows.repartition(key).withColumn(BATCH, batch_col).groupBy(key, BATCH, *group).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*business)).alias("_lo"), F.max(F.struct(*business)).alias("_hi"),
        *carried)


def plan_load(rows: DataFrame, key: str, business: Sequence[str],
              batch: Column | str | None, carry: Sequence[str] = (),
              file_col: str | None = None,
              stored_keys: DataFrame | None = None) -> DataFrame:
    """Classify every (key, batch) group of ``rows``.

    ``rows`` holds only non-empty rows with a non-null key.  ``batch`` orders
    the batches (None: the whole input is one batch).  ``carry`` columns are
    kept on the stored row but do not decide agreement.  ``file_col``, when
    given and distinct from the batch, splits counts per file inside a batch.
    ``stored_keys`` (one column named ``key``) lists keys stored before this
    load; their rows are all ``existing``.

    Output columns: key, _batch, [file_col], n, status, inserted, repeated,
    _row (struct of business + carry columns of the stored row).
    """
    group = [key, BATCH] + ([file_col] if file_col else [])
    carry = [c for c in carry if c not in business]
    g = _by_batch(rows, key, business, batch, carry, *group[2:]).withColumn(ROW, F.struct(
        *[F.col(f"_lo.{c}").alias(c) for c in business], *[F.col(f"_carried.{c}").alias(c) for c in carry]))
    if stored_keys is not None:
        pre = stored_keys.select(F.col(key)).distinct().withColumn("_pre", F.lit(True))
        g = g.join(pre, key, "left").withColumn("_pre", F.coalesce("_pre", F.lit(False)))
    else:
        g = g.withColumn("_pre", F.lit(False))

    by_key = Window.partitionBy(key)
    if file_col:
        by_batch = Window.partitionBy(key, BATCH)
        agree = F.min("_lo").over(by_batch) == F.max("_hi").over(by_batch)
        g = g.withColumn("_agree", agree).withColumn(
            "_first_file", F.col(ROW) == F.min(ROW).over(by_batch))
    else:
        g = g.withColumn("_agree", F.col("_lo") == F.col("_hi")).withColumn(
            "_first_file", F.lit(True))
    first_ok = F.min(F.when(F.col("_agree") & ~F.col("_pre"), F.col(BATCH))).over(by_key)
    g = g.withColumn("_stored_batch", first_ok)
    status = (F.when(F.col("_pre"), F.lit(EXISTING))
              .when(F.col("_stored_batch").isNull() | (F.col(BATCH) < F.col("_stored_batch")),
                    F.lit(CONFLICTING))
              .when(F.col(BATCH) == F.col("_stored_batch"), F.lit(NEW))
              .otherwise(F.lit(EXISTING)))
    g = g.withColumn("status", status)
    inserted = F.when((F.col("status") == NEW) & F.col("_first_file"), 1).otherwise(0)
    g = g.withColumn("inserted", inserted.cast("bigint")).withColumn(
        "repeated", F.when(F.col("status") == NEW, F.col("n") - F.col("inserted"))
        .otherwise(F.lit(0)).cast("bigint"))
    return g.select(*group, "n", "status", "inserted", "repeated", ROW)


def first_agreeing_rows(rows: DataFrame, key: str, business: Sequence[str],
                        batch: Column | str | None, carry: Sequence[str] = ()) -> DataFrame:
    """The stored rows alone, without classifying every batch.

    Per (key, batch) whether the rows agree and the smallest tuples; then per
    key those of the earliest agreeing batch.  Same rows as
    ``stored_rows(plan_load(...))`` for a load into an empty store.
    """
    carry = [c for c in carry if c not in business]
    g = _by_batch(rows, key, business, batch, carry)

    def earliest(part: str) -> Column:
        return F.min(F.when(F.col("_lo") == F.col("_hi"), F.struct(F.col(BATCH), F.col(part)))).alias(part)

    first = g.groupBy(key).agg(earliest("_lo"), *([earliest("_carried")] if carry else []))
    # The key itself, not the row's copy of it: so a join by key needs no further shuffle.
    return first.where(F.col("_lo").isNotNull()).select(
        key, *[f"_lo._lo.{c}" for c in business if c != key], *[f"_carried._carried.{c}" for c in carry if c != key])


def first_agreeing_keys(rows: DataFrame, key: str, business: Sequence[str], batch: Column | str | None) -> DataFrame:
    """The keys alone of ``first_agreeing_rows``, for a reader that needs no more.

    A key that comes once in some batch agrees there. Only the rows of keys that
    never do are compared, so the others are not shuffled with their columns.
    """
    batch_col = F.lit(0) if batch is None else (F.col(batch) if isinstance(batch, str) else batch)
    fewest = (rows.select(key, batch_col.alias(BATCH)).repartition(key).groupBy(key, BATCH).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(key).agg(F.min("n").alias("n")))
    unclear = staged(fewest.where("n > 1").select(key), "repeated-keys")
    compared = first_agreeing_rows(rows.join(unclear, key, "left_semi"), key, business, batch)
    return fewest.where("n = 1").select(key).unionByName(compared.select(key))


def stored_rows(plan: DataFrame) -> DataFrame:
    """The rows a load inserts: one per new key, with its business and carried columns."""
    return plan.where(F.col("inserted") == 1).select(f"{ROW}.*")


def class_counts(plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row counts per class (conflicting, existing, repeated, inserted), grouped by ``by``."""
    def count_of(status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, F.col("n")).otherwise(0))

    return plan.groupBy(*by).agg(
        count_of(CONFLICTING).cast("bigint").alias("rows_conflicting"),
        count_of(EXISTING).cast("bigint").alias("rows_existing"),
        F.sum("repeated").cast("bigint").alias("rows_repeated"),
        F.sum("inserted").cast("bigint").alias("rows_inserted"),
    )
