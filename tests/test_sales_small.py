"""Sales rows, fan-out and chart statistics on hand-built tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.stats import T975_SMALL_DF, student_t_quantile, t_quantile_975
from shoplake.plans import reports, sales
from shoplake.plans.context import RetailData
from shoplake.schema import ENTITIES

TS = dt.datetime(2024, 1, 1, 6)


def tables(spark, **rows):
    out = {}
    for name, spec in ENTITIES.items():
        out[name] = spark.createDataFrame(rows.get(name, []), spec.struct_type())
    return out


@pytest.fixture
def one_order(spark):
    # Made-up shop: one order worth 100 at list price, a 0.9 multiplier,
    # three subcategories and two reviews by the buyer.
    t = tables(
        spark,
        shoppers=[(1, "a@b.com", "A", "B", "044-07700000000", "1234567890123456", "c1", TS)],
        addresses=[(10, "Leeds", "UK", "AB1 2CD", "1 Road", 1)],
        categories=[(7, "Books", "Printed books")],
        subcategories=[(71, "Novels", 7), (72, "Poems", 7), (73, "Plays", 7)],
        products=[("P1", 7, "Book", "A book", Decimal("50"), "Acme", "2024-01-01", "p1")],
        promotions=[("DC10", Decimal("0.9"), "Ten off", "2024-12-31", 7)],
        purchases=[(100, 2, "2024-01-02", 1, "P1", "o1", TS)],
        reviews=[(1000, 4, 1, "P1"), (1001, 2, 1, "P9")],
    )
    return RetailData(spark, tables=t)


def test_fanout_and_order_grain(one_order):
    wide = sales.sales_wide(one_order)
    assert wide.count() == 6
    total = wide.agg({"sales_amount": "sum"}).collect()[0][0]
    assert total == Decimal("540")
    facts = sales.wide_facts(one_order).collect()
    assert facts[0]["rows"] == 6 and facts[0]["sales_amount"] == Decimal("540")
    assert facts[0]["review_sum"] == 18 and facts[0]["review_count"] == 6
    grain = sales.sales_order_grain(one_order).collect()
    assert len(grain) == 1 and grain[0]["sales_amount"] == Decimal("90")
    assert grain[0]["review_score"] == 4.0


def test_orders_and_reviews_of_a_busy_customer_are_shared_out(spark):
    orders = spark.range(60).select(F.col("id").alias("order_id"), F.when(F.col("id") < 40, 1).otherwise(F.col("id")).alias("customer_id"))
    reviews = spark.range(30).select(F.when(F.col("id") < 25, 1).otherwise(50).alias("customer_id"), F.col("id").alias("review_score"))
    shared = sales._with_reviews(orders, reviews, together=50)
    plain = orders.join(reviews, "customer_id", "left")
    columns = ["order_id", "customer_id", "review_score"]
    assert sorted(map(str, shared.select(columns).collect())) == sorted(map(str, plain.select(columns).collect()))


def test_order_rows_are_shuffled_once_before_they_meet_customers(spark):
    # Two rows of one order and its bill, so that neither side is known to be small.
    t = tables(spark, purchases=[(1, 2, "2024-01-02", 1, "P1", "o1", TS)] * 2, billings=[(5, 1)])
    orders = RetailData(spark, tables=t).orders
    plan = orders.join(t["billings"].hint("merge"), "order_id", "left")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_one_pass_gives_the_totals_of_both_grains(spark):
    # Made-up shop: two addresses and two bills, so that one order of 100 makes four wide rows.
    data = RetailData(spark, tables=tables(
        spark,
        shoppers=[(1, "a@b.com", "A", "B", "044-07700000000", "1234567890123456", "c1", TS)],
        addresses=[(10, "Leeds", "UK", "AB1 2CD", "1 Road", 1), (11, "York", "UK", "AB1 2CD", "2 Road", 1)],
        products=[("P1", 7, "Book", "A book", Decimal("50"), "Acme", "2024-01-01", "p1")],
        purchases=[(100, 2, "2024-01-02", 1, "P1", "o1", TS)], billings=[(5, 100), (6, 100)]))
    got = sales.sales_total_reconciliation(sales.wide_facts(data)).first()
    assert tuple(got) == (4, Decimal("400"), 1, Decimal("100"), 4.0, True)


def test_orders_are_shuffled_by_their_id_only_to_load_them(spark):
    t = tables(spark, purchases=[(1, 2, "2024-01-02", 1, "P1", "o1", TS)] * 2, billings=[(5, 1)], addresses=[(10, "Leeds", "UK", "AB1 2CD", "1 Road", 1)],
               shoppers=[(1, "a@b.com", "A", "B", "044-07700000000", "1234567890123456", "c1", TS)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        charts = sales.monthly_revenue(sales.wide_facts(RetailData(spark, tables=t)))
        plan = charts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One for the orders and one for their bills.
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_charts_shuffle_no_more_of_an_order_than_they_read(spark):
    # Two rows of one made-up order, so that no side is known to be small.
    t = tables(spark, purchases=[(1, 2, "2024-01-02", 1, "P1", "o1", TS)] * 2, addresses=[(10, "Leeds", "UK", "AB1 2CD", "1 Road", 1)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = {name: sales.chart(RetailData(spark, tables=t), name)._jdf.queryExecution().optimizedPlan().toString()
                 for name in ("monthly_revenue", "revenue_by_category")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # What meets the products: the id, the date where it is read, and one measure.
    sold = next(line for line in plans["monthly_revenue"].splitlines() if "AS units#" in line)
    assert re.search(r"Project \[o_product_id#\d+, order_date#\d+, ", sold) and sold.count(" AS ") == 1
    assert re.search(r"Aggregate \[o_product_id#\d+\], \[o_product_id#\d+, sum\(units#", plans["revenue_by_category"])


def test_charts_of_summed_facts_equal_those_of_the_facts(one_order):
    facts = sales.wide_facts(one_order)
    places, days = sales.summed(facts)
    assert sales.revenue_by_country(places).collect() == sales.revenue_by_country(facts).collect()
    assert sales.category_reviews_vs_sales(days).collect() == sales.category_reviews_vs_sales(facts).collect()


def test_weighted_equals_plain_join(one_order):
    plain = sales.sales_wide(one_order).groupBy("category_name").agg({"sales_amount": "sum"})
    weighted = sales.revenue_by_category(sales.wide_facts(one_order))
    assert plain.collect()[0][1] == weighted.collect()[0]["sales_amount"]


def test_reports_on_small_shop(spark):
    t = tables(
        spark,
        products=[("P1", 7, "Thing", "x", Decimal("10"), "Acme", "2024-01-01", "p1")],
        categories=[(7, "Books", "Printed books")],
        purchases=[(1, 2, "2024-01-02", 1, "P1", "o1", TS), (2, 3, "2024-01-02", 1, "P1", "o1", TS)],
    )
    d = RetailData(spark, tables=t)
    assert reports.top_products_by_revenue(d).collect()[0]["total_amount_sold"] == Decimal("50")
    assert reports.category_sales(d).collect()[0]["total_sold_unit"] == 2
    assert reports.category_units(d).collect()[0]["units_sold"] == 5


def test_price_buckets(spark):
    prices = [Decimal(x) if x is not None else None
              for x in ("0", "99", "99.5", "100", "999.5", "1000", "-1", None)]
    t = tables(spark, products=[(f"P{i}", 1, "n", "d", p, "b", "2024-01-01", "f")
                                for i, p in enumerate(prices)])
    d = RetailData(spark, tables=t)
    got = {r[0]: r[1] for r in reports.price_distribution(d).collect()}
    assert got == {"0-99": 2, "100-199": 1, "1000+": 5}
    cont = [(r[0], r[1]) for r in reports.price_distribution_contiguous(d).collect()]
    assert cont == [("negative", 1), ("0-99", 3), ("100-199", 1), ("900-999", 1),
                    ("1000+", 1), (None, 1)]


def test_city_bands_null_rules(spark):
    f = spark.createDataFrame(
        [("UK", "Solo", Decimal("5"))], "country string, city string, sales_amount decimal(38,8)")
    out = sales.city_sales_bands(f).collect()
    assert out[0]["color_condition"] is None
    f = spark.createDataFrame(
        [("UK", c, Decimal(v)) for c, v in [("a", "100"), ("b", "100"), ("c", "100"),
                                             ("d", "100"), ("e", "100"), ("f", "0")]],
        "country string, city string, sales_amount decimal(38,8)")
    bands = {r["city"]: r["color_condition"] for r in sales.city_sales_bands(f).collect()}
    assert bands["a"] == sales.BAND_OVER and bands["f"] is None


def test_trend_exact_line_and_short_series(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    f = spark.createDataFrame([(d, "c", Decimal(10 * i)) for i, d in enumerate(days)],
                              "order_date date, category_name string, sales_amount decimal(38,8)")
    rows = sales.sales_trend(f).collect()
    assert all(abs(r["upper"] - r["lower"]) < 1e-6 for r in rows)
    assert abs(rows[0]["slope"] - 10.0) < 1e-9
    f2 = f.limit(2)
    assert all(r["lower"] is None for r in sales.sales_trend(f2).collect())


def test_t_quantile_table_and_series(spark):
    assert abs(student_t_quantile(0.975, 1) - 12.706204736174698) < 1e-9
    assert abs(student_t_quantile(0.975, 10) - 2.228138851986) < 1e-9
    for v, t in enumerate(T975_SMALL_DF, start=1):
        assert abs(student_t_quantile(0.975, v) - t) < 1e-9
    df = spark.createDataFrame([(v,) for v in (1, 5, 29, 30, 45, 120, 1000)], "v int")
    got = [r[0] for r in df.select(t_quantile_975(df.v)).collect()]
    for v, g in zip((1, 5, 29, 30, 45, 120, 1000), got):
        assert abs(g - student_t_quantile(0.975, v)) < 5e-8


def test_exact_times_keeps_every_decimal(spark):
    cases = [(Decimal("1000000000.1234") * 881, Decimal("0.9001"), Decimal(7)), (Decimal("-12.3456"), Decimal("1.5"), Decimal(10 ** 12))]
    df = spark.createDataFrame(cases, "amount decimal(25,4), factor decimal(15,4), weight decimal(19,0)")
    got = [r[0] for r in df.select(sales.exact_times(sales.exact_times(F.col("amount"), F.col("factor"), 4), F.col("weight"), 8)).collect()]
    assert got == [a * f * w for a, f, w in cases]


def test_trend_on_one_date_and_category_without_reviews_are_null(spark):
    day = dt.date(2024, 1, 1)
    facts = spark.createDataFrame([(day, c, float(n), 0, None) for n, c in enumerate("abc")],
                                  "order_date date, category_name string, sales_amount double, review_count long, review_sum double")
    trend = sales.sales_trend(facts).collect()
    assert len(trend) == 1 and trend[0]["slope"] is None and trend[0]["lower"] is None
    assert [r["average_review_score"] for r in sales.category_reviews_vs_sales(facts).collect()] == [None] * 3
