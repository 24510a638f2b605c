"""Jobs that write reports and chart data, and approximate summaries within their bounds."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.plans import catalog, reference_sql, refresh, reports
from shoplake.plans.context import RetailData
from shoplake.schema import ENTITIES
from tests.frames import duck

RUN_TIME = dt.datetime(2024, 3, 9, 7, 5, 1)


@pytest.fixture(scope="module")
def data(spark, sf001):
    return RetailData(spark, sf001).pin()


def test_reports_are_stamped_csv_files_in_report_order(spark, data, tmp_path):
    written = {r["report"]: r for r in refresh.export_reports(data, str(tmp_path), RUN_TIME).collect()}
    assert set(written) == set(reports.REPORTS)
    assert sorted(p.name for p in tmp_path.iterdir() if not p.name.startswith(".")) == sorted(
        r["file_name"] for r in written.values())
    for name, (prefix, report) in reports.REPORTS.items():
        want = report(data)
        rows = want.collect()
        assert written[name]["file_name"] == f"{prefix}_2024-03-09_07_05_01.csv"
        assert written[name]["row_count"] == len(rows)
        lines = (tmp_path / written[name]["file_name"]).read_text().splitlines()
        assert [c.strip('"') for c in lines[0].split(",")] == want.columns
        if name == "product_sales_rank":
            units = [int(line.rsplit(",", 1)[1].strip('"')) for line in lines[1:]]
            assert units == sorted(units, reverse=True)
    with pytest.raises(FileExistsError):
        refresh.export_reports(data, str(tmp_path), RUN_TIME)


def test_chart_data_has_every_dataset(spark, data, sf001, tmp_path):
    counts = {r["dataset"]: r["row_count"] for r in refresh.refresh_chart_data(data, str(tmp_path)).collect()}
    con = duck(sf001)
    assert set(counts) == set(refresh.CHART_DATASETS)
    for name, count in counts.items():
        sql = getattr(reference_sql, name.upper())
        assert count == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0], name
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == count


def test_whole_run_reports_on_what_it_stored(spark, sf001, tmp_path):
    got = {(r["step"], r["output"]): r["rows"] for r in
           refresh.nightly_refresh(spark, sf001, str(tmp_path), RUN_TIME).collect()}
    assert {output for step, output in got if step == "load"} == set(ENTITIES)
    stored = refresh.stored_data(spark, f"{tmp_path}/store")
    for name, table in (("purchases", stored.orders), ("products", stored.products), ("shoppers", stored.customers)):
        assert got["load", name] == table.count() > 0
    assert {output for step, output in got if step == "report"} == {
        f"{prefix}_2024-03-09_07_05_01.csv" for prefix, _ in reports.REPORTS.values()}
    assert {output for step, output in got if step == "chart"} == set(refresh.CHART_DATASETS)
    charted = spark.read.parquet(f"{tmp_path}/charts/parent_category_units")
    want = reports.parent_category_units(stored)
    assert charted.exceptAll(want).isEmpty() and want.exceptAll(charted).isEmpty()


def test_load_history_has_every_batch(spark, sf001):
    rows = catalog.load_status_history(spark, sf001).collect()
    con = duck(sf001)
    assert {r["table_name"] for r in rows} == set(ENTITIES) and all(r["commit_unit"] for r in rows)
    for name, batch, sql in (("purchases", "uploaded_at", reference_sql.FIRST_SEEN_ORDERS_QUERY),
                             ("products", "upload_file", reference_sql.FIRST_SEEN_PRODUCTS_QUERY),
                             ("shoppers", "uploaded_at", reference_sql.FIRST_SEEN_SHOPPERS_QUERY)):
        own = sorted((r for r in rows if r["table_name"] == name), key=lambda r: r["batch"])
        assert len(own) == con.execute(f"SELECT count(DISTINCT {batch}) FROM {name}").fetchone()[0]
        assert sum(r["rows_inserted"] for r in own) == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        assert [r["applied_at"] for r in own] == sorted(r["applied_at"] for r in own)


def test_distinct_buyers_are_within_five_percent(spark, data, sf001):
    exact = {r[0]: r[1] for r in (
        data.orders.join(data.products.select("product_id", "category_id"), "product_id")
        .join(data.categories.select("category_id"), "category_id")
        .select("category_id", "customer_id").distinct().groupBy("category_id").agg({"customer_id": "count"})).collect()}
    got = {r["category_id"]: r["buyers"] for r in catalog.approx_distinct_buyers_by_category(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact.items())


def test_price_quantiles_are_within_one_percent_of_rank(spark, data, sf001):
    prices: dict = {}
    for category, price in data.products.where("price is not null").select("category_id", "price").collect():
        prices.setdefault(category, []).append(price)
    got = {r["category_id"]: r for r in catalog.approx_price_quantiles(spark, sf001).collect()}
    assert {c: r["products"] for c, r in got.items()} == {c: len(p) for c, p in prices.items()}
    for category, own in prices.items():
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value, n = got[category][name], len(own)
            assert value in own
            below, upto = sum(p < value for p in own), sum(p <= value for p in own)
            assert below <= q * n + 0.01 * n + 1 and upto >= q * n - 0.01 * n - 1
