"""Late parents and withdrawn nights, against plain Python and a load without the night."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.functions.rules import EMAIL_COMMON, shopper_rules
from shoplake.operators import store as st
from shoplake.plans import loads
from shoplake.schema import  SHOPPERS


def test_released_rows_leave_the_quarantine(spark, sf001, tmp_path):
    store, rules = str(tmp_path), shopper_rules(EMAIL_COMMON)
    loads.load_entity(spark.read.parquet(f"{sf001}/shoppers.parquet"), SHOPPERS, store, on_invalid="quarantine")
    held = lambda: st.read_stored(spark, store, "shoppers_quarantine", loads.quarantine_schema(SHOPPERS))
    before = held().count()
    assert loads.release_quarantine(spark, SHOPPERS, store, rules).count() > 0
    after = held().count()
    assert 0 < after < before
    assert held().where(F.array_contains("failed_rules", "email") & F.col("email").rlike("^[a-z.]+@[a-z.]+[.]org$")).isEmpty()
    assert loads.release_quarantine(spark, SHOPPERS, store, rules).count() == 0 and held().count() == after
