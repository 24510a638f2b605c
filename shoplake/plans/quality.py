"""Data-quality jobs over the upload tables: rule checks, key checks and
format profiles.  Each is one or a few scans with partial aggregation; key
checks are anti-joins and grouped counts, never collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import date_format_class
from shoplake.functions.rules import LETTERS_ONLY, matches, rules_for
from shoplake.operators.validate import FAILED, is_empty_row, rule_summary, validate
from shoplake.plans.context import RetailData
from shoplake.schema import ENTITIES, FOREIGN_KEYS, entity
from shoplake.sources.tables import Tables

# Columns each entity's check reports (None: all columns), and whether empty
# upload rows are left out before checking.
CHECK_OUTPUT: dict[str, tuple[tuple[str, ...] | None, bool]] = {
    "shoppers": (None, False),
    "sellers": (("seller_id", "seller_name", "contact", "email"), False),
    "products": (None, True),
    "purchases": (None, True),
    "promotions": (("promotion_id", "promotion_price", "category_id"), False),
    "categories": (("category_id", "category_name"), False),
    "reviews": (("review_id", "review_score", "customer_id", "product_id"), False),
    "shipments": (("shipping_id", "billing_id", "shipment_status"), False),
    "subcategories": (("sub_category_id", "sub_category_name", "category_id"), False),
    "addresses": (("address_id", "customer_id", "postal_code"), False),
}


def covered_rows(df: DataFrame, entity_name: str) -> DataFrame:
    """The rows an entity's check covers."""
    return df.where(~is_empty_row(entity(entity_name).business_columns)) if CHECK_OUTPUT[entity_name][1] else df


def checked_rows(df: DataFrame, entity_name: str) -> DataFrame:
    """The rows an entity's check covers, with ``failed_rules``."""
    spec, cols = entity(entity_name), CHECK_OUTPUT[entity_name][0]
    out = validate(covered_rows(df, entity_name), rules_for(entity_name))
    return out.select(*(cols or spec.column_names), FAILED)


def validate_entity(tables: Tables, entity_name: str) -> DataFrame:
    return checked_rows(tables[entity_name], entity_name)


def validation_summary(tables: Tables) -> DataFrame:
    """Per entity and rule: rows checked, rows failing, and the verdicts."""
    parts = []
    for name in CHECK_OUTPUT:
        parts.append(rule_summary(covered_rows(tables[name], name), name, rules_for(name)))
    return reduce(DataFrame.unionByName, parts)


def names_letters_only(data: RetailData) -> DataFrame:
    """Stored customers flagged by whether each name is ASCII letters only."""
    return data.customers.select(
        "customer_id",
        matches("first_name", LETTERS_ONLY).alias("first_name_ok"),
        matches("last_name", LETTERS_ONLY).alias("last_name_ok"))


# Card number text classes, checked in this order.
CARD_CLASSES = (
    ("digits16", r"^[1-9][0-9]{15}\z"),
    ("leading_zero16", r"^0[0-9]{15}\z"),
    ("scientific", r"^[0-9]+(\.[0-9]+)?[Ee][+-]?[0-9]+\z"),
)


def card_format_audit(shoppers: DataFrame) -> DataFrame:
    """Card numbers profiled by text format: rows and distinct customers per class."""
    c = F.col("card_number")
    cls = F.when(c.isNull(), F.lit("missing"))
    for name, pattern in CARD_CLASSES:
        cls = cls.when(c.rlike(pattern), F.lit(name))
    cls = cls.otherwise(F.lit("other_text"))
    return (shoppers.groupBy(cls.alias("format"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("customer_id").alias("distinct_customers")))


def date_format_audit(tables: Tables) -> DataFrame:
    """Every date text column profiled: iso, iso_shape_only, day_first, other, missing."""
    parts = []
    for name in ("purchases", "products", "promotions"):
        spec = entity(name)
        df = tables[name].where(~is_empty_row(spec.business_columns))
        for col in spec.date_columns:
            parts.append(df.select(F.lit(name).alias("table_name"),
                                   F.lit(col).alias("column_name"),
                                   date_format_class(col).alias("format")))
    u = reduce(DataFrame.unionByName, parts)
    return u.groupBy("table_name", "column_name", "format").agg(
        F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(tables: Tables) -> DataFrame:
    """Every key value found in more than one row of its table."""
    parts = []
    for name, spec in ENTITIES.items():
        k = tables[name].where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
            F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        parts.append(k.select(F.lit(name).alias("table_name"),
                              F.col(spec.key).cast("string").alias("key_value"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


CONFLICT_TABLES = ("shoppers", "products", "purchases", "reviews")


def conflicting_keys(tables: Tables) -> DataFrame:
    """Keys whose rows disagree in a business column (several versions)."""
    parts = []
    for name in CONFLICT_TABLES:
        spec = entity(name)
        df = tables[name].where(F.col(spec.key).isNotNull())
        has_file = "upload_file" in spec.column_names
        # Most keys come once and have one version. Only rows of repeated keys
        # are sorted into versions: distinct business tuples.
        repeated = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(spec.key)
        df = df.join(repeated.hint("shuffle_hash"), spec.key, "left_semi")
        per_version = df.groupBy(spec.key, F.struct(*spec.business_columns).alias("_v")).agg(
            F.count(F.lit(1)).alias("n"),
            *([F.min("upload_file").alias("f0"), F.max("upload_file").alias("f1")] if has_file else []))
        agg = per_version.groupBy(spec.key).agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("row_count"),
            *([F.min("f0").alias("first_upload"), F.max("f1").alias("last_upload")] if has_file else
              [F.lit(None).cast("string").alias("first_upload"),
               F.lit(None).cast("string").alias("last_upload")]))
        parts.append(agg.where(F.col("versions") > 1).select(
            F.lit(name).alias("table_name"), F.col(spec.key).cast("string").alias("key_value"),
            F.col("versions").cast("bigint").alias("versions"),
            F.col("row_count").cast("bigint").alias("row_count"), "first_upload", "last_upload"))
    return reduce(DataFrame.unionByName, parts)


REQUIRED_ORDER = ("shoppers", "categories", "products", "promotions", "sellers", "provides",
                  "reviews", "addresses", "subcategories", "billings")


def required_columns(tables: Tables) -> DataFrame:
    """Null counts of every column declared NOT NULL, over non-empty rows."""
    parts = []
    for name in REQUIRED_ORDER:
        spec = entity(name)
        df = tables[name].where(~is_empty_row(spec.business_columns))
        aggs = [F.count(F.lit(1)).alias("rows_checked")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(spec.required)]
        counts = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(spec.required))
        parts.append(counts.selectExpr(
            f"'{name}' as table_name", "rows_checked",
            f"stack({len(spec.required)}, {stack}) as (column_name, null_rows)"))
    u = reduce(DataFrame.unionByName, parts)
    return u.select("table_name", "column_name", F.col("rows_checked").cast("bigint"),
                    F.col("null_rows").cast("bigint"))


def orphan_keys(tables: Tables) -> DataFrame:
    """Per foreign key: child rows and distinct values with no parent key."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        c = tables[child].select(F.col(col).alias("v")).where(F.col("v").isNotNull())
        # Pre-aggregate the child to one row per value before the anti-join.
        per_value = c.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        p = tables[parent].select(F.col(pcol).alias("v")).where(F.col("v").isNotNull())
        orphans = per_value.join(p, "v", "left_anti")
        o = orphans.agg(F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))
        t = per_value.agg(F.sum("n").alias("child_rows"))
        parts.append(o.crossJoin(t).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.col("orphan_values").cast("bigint").alias("orphan_values"),
            F.coalesce("child_rows", F.lit(0)).cast("bigint").alias("child_rows")))
    return reduce(DataFrame.unionByName, parts)
