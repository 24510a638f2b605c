"""Rule evaluation over whole tables.

``validate`` adds, in one projection, the list of rules each row fails.  The
batch verdict and the per-rule summary are single aggregations over the rules
themselves, so checking a table is one scan with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.rules import Rule

FAILED = "failed_rules"


def failed_rules(rules: Sequence[Rule]) -> Column:
    """array<string> of the names of failing rules, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules]))


def fails(rules: Sequence[Rule]) -> Column:
    """Whether a row fails any rule. Much cheaper than listing the rules it fails."""
    return reduce(or_, [F.coalesce(~ok, F.lit(False)) for _, ok in rules], F.lit(False))


def validate(df: DataFrame, rules: Sequence[Rule], column: str = FAILED) -> DataFrame:
    """Every row of ``df`` with ``column`` listing the rules it fails."""
    return df.withColumn(column, failed_rules(rules))


def is_empty_row(business_columns: Sequence[str]) -> Column:
    """True when every business column is null."""
    cond = F.lit(True)
    for c in business_columns:
        cond = cond & F.col(c).isNull()
    return cond


def rule_summary(rows: DataFrame, entity_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rows_checked, rows_failed, rule_passed, entity_passed.

    One aggregation computes all counts; the rules are then unpivoted into rows.
    """
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.count_if(~ok).alias(f"f{i}") for i, (_, ok) in enumerate(rules)]
    counts = rows.agg(*aggs)
    failing = [F.col(f"f{i}") for i in range(len(rules))]
    all_pass = F.greatest(*failing, F.lit(0)) == 0 if failing else F.lit(True)
    counts = counts.withColumn("entity_passed", all_pass)
    stack = ", ".join(f"'{name}', f{i}" for i, (name, _) in enumerate(rules))
    rows = counts.selectExpr(
        "rows_checked", "entity_passed",
        f"stack({len(rules)}, {stack}) as (rule, rows_failed)")
    return rows.select(
        F.lit(entity_name).alias("entity"), "rule", "rows_checked",
        F.col("rows_failed").cast("bigint").alias("rows_failed"),
        (F.col("rows_failed") == 0).alias("rule_passed"), "entity_passed")
