"""Keys whose rows disagree."""

from __future__ import annotations

from shoplake.plans.quality import CONFLICT_TABLES, conflicting_keys
from shoplake.schema import entity


def test_only_rows_of_repeated_keys_are_compared(spark):
    tables = {name: spark.createDataFrame([], entity(name).struct_type()) for name in CONFLICT_TABLES}
    tables["reviews"] = spark.createDataFrame(
        [(1, 5, 7, "p"), (2, 5, 7, "p"), (2, 5, 7, "p"), (3, None, 7, "p"), (3, 4, 7, "p"), (3, 4, 7, "p"), (None, 1, 7, "p"),
         (None, 2, 7, "p")], entity("reviews").struct_type())
    got = conflicting_keys(tables)
    assert [tuple(r) for r in got.collect()] == [("reviews", "3", 2, 3, None, None)]
    found = conflicting_keys({name: df.repartition(2) for name, df in tables.items()})
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
