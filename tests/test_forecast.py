"""The demand forecast is accurate, complete and blind to later orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.plans.context import RetailData
from shoplake.plans.forecast import category_demand_forecast
from shoplake.sources.tables import Tables


def rows(data):
    return {(r["category_id"], r["year_month"]): r for r in category_demand_forecast(data).collect()}


def test_forecast_beats_last_year_without_later_orders(spark, sf01):
    tables = Tables(spark, sf01)
    full = rows(RetailData(spark, tables=tables))
    assert len(full) == 3 * tables.categories.count()
    missed = sum(abs(r["forecast_units"] - r["units"]) for r in full.values())
    assert missed <= 0.9 * sum(abs(r["last_year_units"] - r["units"]) for r in full.values())
    names = ("purchases", "products", "categories", "reviews", "shoppers")
    earlier = {name: tables[name] for name in names} | {"purchases": tables.purchases.where(F.trim("order_date") < "2024-10-01")}
    cut = rows(RetailData(spark, tables=earlier))
    assert {k: r["forecast_units"] for k, r in cut.items()} == pytest.approx({k: r["forecast_units"] for k, r in full.items()})
    assert all(r["units"] == 0 for r in cut.values())


def test_forecast_without_orders_is_zero(spark, sf01):
    tables = Tables(spark, sf01)
    none = {name: tables[name] for name in ("products", "categories")} | {"purchases": tables.purchases.limit(0)}
    got = rows(RetailData(spark, tables=none))
    assert len(got) == 3 * tables.categories.count()
    assert {(r["units"], r["last_year_units"], r["forecast_units"]) for r in got.values()} == {(0, 0, 0.0)}
