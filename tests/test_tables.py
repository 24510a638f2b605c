"""Reading entity tables: schema conforming and spreading under-split scans."""

from __future__ import annotations

from shoplake.plans import loads
from shoplake.schema import PURCHASES
from shoplake.sources import tables
from tests.frames import rows_of_spark


def test_scans_are_spread_only_on_request(spark, sf001, capsys):
    plain = loads.first_seen_orders(tables.read_entity(spark, sf001, "purchases"))
    spark.conf.set(tables.SPREAD_SCANS, "true")
    try:
        spread = tables.read_entity(spark, sf001, "purchases")
    finally:
        spark.conf.unset(tables.SPREAD_SCANS)
    capsys.readouterr()
    plain.explain(extended=True)
    assert "Rebalance" not in capsys.readouterr().out
    spread.explain(extended=True)
    assert "Rebalance" in capsys.readouterr().out
    assert sorted(rows_of_spark(loads.first_seen_orders(spread))) == sorted(rows_of_spark(plain))


def test_missing_column_reads_as_typed_null(spark):
    df = spark.createDataFrame([(1, 2, "2024-01-02")], "order_id bigint, quantity int, order_date string")
    out = tables.conform(df, PURCHASES)
    assert out.columns == PURCHASES.column_names
    assert dict(out.dtypes)["upload_file"] == "string"
    assert out.where("upload_file is null").count() == 1
