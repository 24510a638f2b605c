"""The command line lists and runs catalog jobs."""

from __future__ import annotations

import os

from shoplake.__main__ import jobs, main


def test_lists_every_catalog_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "revenue_by_category" in names and "first_seen_orders" in names
    assert set(names) == set(jobs())


def test_runs_one_job_to_parquet(spark, sf001, tmp_path):
    out = os.path.join(tmp_path, "out")
    assert main(["run", "top_orders_by_value", sf001, out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["order_id", "customer_id", "total_value"]
    assert got.count() == 10
