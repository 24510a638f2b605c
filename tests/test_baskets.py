"""Common buyers against a count of every pair, on random baskets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shoplake.plans.baskets import also_bought, numbered

SALES = "product_id string, customer_id long"


def by_pairs(rows: list[tuple], known: set[str], most: int) -> set[tuple]:
    buyers = defaultdict(set)
    for product, customer in rows:
        if product in known and customer is not None:
            buyers[product].add(customer)
    out = set()
    for product, who in buyers.items():
        common = Counter({other: len(who & them) for other, them in buyers.items() if other != product and who & them})
        ranked = sorted(common.items(), key=lambda item: (-item[1], item[0]))[:most]
        out |= {(product, n, other, count, count / len(who)) for n, (other, count) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("small_basket, side, width", [(100, 2048, 256), (3, 8, 2), (0, 4, 3)])
def test_same_partners_however_baskets_are_counted(spark, small_basket, side, width):
    draw = random.Random(7)
    rows = [(f"p{int(30 * draw.random() ** 2)}", draw.randrange(25)) for _ in range(250)]
    rows += [(f"p{n}", 99) for n in range(30)] * 2 + [("p1", None), ("p2", None), (None, 3), ("gone", 99), ("alone", 500)]
    products = spark.createDataFrame([(f"p{n}",) for n in range(30)] + [("alone",), ("unsold",)], "product_id string")
    known = {r[0] for r in products.collect()}
    got = also_bought(spark.createDataFrame(rows, SALES), products, 4, small_basket, side, width)
    assert {tuple(r) for r in got.collect()} == by_pairs(rows, known, 4)


def test_no_orders(spark):
    assert also_bought(spark.createDataFrame([], SALES), spark.createDataFrame([("p",)], "product_id string")).count() == 0


def test_numbers_follow_the_order_of_the_keys(spark):
    keys = spark.range(1000).selectExpr("cast(id % 700 as string) as k").repartition(7)
    got = numbered(keys, "k").collect()
    assert [r["k"] for r in sorted(got, key=lambda r: r["number"])] == sorted({str(n) for n in range(700)})
    assert sorted(r["number"] for r in got) == list(range(700))


def test_tasks_are_dealt_by_the_pairs_they_make(spark, monkeypatch):
    monkeypatch.setattr("shoplake.plans.baskets.PAIRS_TOGETHER", 200)
    rows = [(f"p{n}", customer) for customer in range(9) for n in range(customer, customer + 10)]
    products = spark.createDataFrame([(f"p{n}",) for n in range(20)], "product_id string")
    got = also_bought(spark.createDataFrame(rows, SALES), products, 3)
    # 9 baskets of 10 products make 900 pairs.
    assert "5), REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in got.collect()} == by_pairs(rows, {f"p{n}" for n in range(20)}, 3)
