"""Customer reports on hand-built rows; all names, addresses and numbers are made up for the test."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from shoplake.plans import customers

SHOPPERS = ("customer_id long, email string, first_name string, last_name string, contact_number string, "
            "card_number string, uploaded_at timestamp")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def test_shared_traits_chain_into_one_person(spark):
    rows = [(1, "a@x.org", None, None, "044-12345678901", None, day(1)), (2, " A@X.org\n", None, None, None, "1" * 16, day(1)),
            (3, None, None, None, None, "1" * 16, day(1)), (4, None, None, None, "+44 12345678901", "2", day(1)),
            (5, "", None, None, "123", "2", day(1)), (6, "", None, None, "123", None, day(1)), (7, "b@x.org", None, None, None, None, day(1)),
            (7, "b@x.org", None, None, None, None, day(2))]
    got = customers.same_person_groups(spark.createDataFrame(rows, SHOPPERS)).collect()
    assert {tuple(r) for r in got} == {(n, 1, 4) for n in (1, 2, 3, 4)} and len(got) == 4


def test_history_has_one_row_per_change(spark):
    def row(key, email, when):
        return (key, email, "f", None, None, None, day(when))
    rows = [row(1, "a", 1), row(1, "a", 2), row(1, "b", 3), row(1, "b", 3), row(1, "a", 5),
            row(1, "x", 4), row(1, "y", 4), row(2, None, 1), row(2, None, 2)]
    got = customers.shopper_history(spark.createDataFrame(rows, SHOPPERS)).collect()
    assert sorted((r["customer_id"], r["version"], r["email"], r["valid_from"], r["valid_to"]) for r in got if r["customer_id"] == 1) == [
        (1, 1, "a", day(1), day(3)), (1, 2, "b", day(3), day(5)), (1, 3, "a", day(5), None)]
    assert [(r["version"], r["email"], r["valid_to"]) for r in got if r["customer_id"] == 2] == [(1, None, None)]


def test_retention_counts_customers_once_a_month(spark):
    rows = [(1, "2023-12-30"), (1, "2024-01-02"), (1, "2024-01-20"), (2, "2023-12-01"), (3, "2024-02-01"), (None, "2024-02-01"), (4, None)]
    orders = spark.createDataFrame(rows, "customer_id long, d string").selectExpr("customer_id", "cast(d as date) order_date")
    assert {tuple(r) for r in customers.customer_retention(orders).collect()} == {
        ("2023-12", 0, 2, 1.0), ("2023-12", 1, 1, 0.5), ("2024-02", 0, 1, 1.0)}


def test_fulfilment_counts_each_order_once(spark):
    orders = spark.createDataFrame([(n, dt.date(2024, 1, n)) for n in (1, 2, 3, 4)] + [(5, None)], "order_id long, order_date date")
    bills = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 3), (14, 99)], "billing_id long, order_id long")
    ships = spark.createDataFrame([(1, 10, "Shipped"), (2, 11, "Delivered"), (3, 12, None), (4, 12, "delivered")],
                                  "shipping_id long, billing_id long, shipment_status string")
    got = customers.order_fulfilment_by_month(SimpleNamespace(orders=orders, billings=bills, shipments=ships)).collect()
    assert {tuple(r) for r in got} == {("2024-01", 4, 3, 2, 1), (None, 1, 0, 0, 0)}
