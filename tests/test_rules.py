"""Rule boundaries on hand-written values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions import rules
from shoplake.functions.dates import date_format_class, iso_date
from shoplake.operators.validate import fails, rule_summary


def _eval(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_email_com_only(spark):
    vals = ["a@b.com", "a@b.org", "a b@c.com", "a@b.com\n", None, "A.B+c@x-y.com", "é@b.com"]
    got = _eval(spark, vals, "v string", rules.matches("v", rules.EMAIL_COM))
    assert got == [True, False, False, False, False, True, False]


def test_not_blank(spark):
    vals = ["x", "", "   ", "\t", None, " \r\n", "a\t"]
    got = _eval(spark, vals, "v string", rules.not_blank("v"))
    assert got == [True, False, False, False, False, False, True]


def test_phones_and_card(spark):
    got = _eval(spark, ["044-07700033597", "04407700033597", "+44 7700033597", "044-0770003359"],
                "v string", rules.matches("v", rules.CUSTOMER_PHONE))
    assert got == [True, False, False, False]
    got = _eval(spark, ["44-07700033597", "4407700033597", None], "v string",
                rules.matches("v", rules.SELLER_PHONE))
    assert got == [True, False, False]
    got = _eval(spark, ["0123456789012345", "123456789012345", "9.94E+15", None], "v string",
                rules.matches("v", rules.CARD_16))
    assert got == [True, False, False, False]


def test_iso_dates(spark):
    vals = ["2024-01-31", "31-01-2024", "2024-02-30", " 2024-02-29 ", "2023/01/05", None]
    got = _eval(spark, vals, "v string", rules.real_iso_date("v"))
    assert got == [True, False, False, True, False, False]
    classes = _eval(spark, vals + ["30-02-2024", ""], "v string", date_format_class("v"))
    assert classes == ["iso", "day_first", "iso_shape_only", "iso", "other", "missing",
                       "other", "other"]
    typed = _eval(spark, ["2024-02-29"], "v string", iso_date("v"))
    assert str(typed[0]) == "2024-02-29"


def test_ranges(spark):
    q = _eval(spark, [0, 1, 10, 11, None], "v int", rules.in_range("v", 1, 10))
    assert q == [False, True, True, False, False]
    s = _eval(spark, [0, 1, 5, 6], "v int", rules.in_range("v", 1, 5))
    assert s == [False, True, True, False]
    m = _eval(spark, [Decimal("0.09"), Decimal("0.1"), Decimal("1.0"), Decimal("1.01")],
              "v decimal(5,4)", rules.in_range("v", Decimal("0.1"), Decimal("1.0")))
    assert m == [False, True, True, False]
    p = _eval(spark, [Decimal("-5"), Decimal("10000"), Decimal("10000.0001"), None],
              "v decimal(14,4)", rules.in_range("v", hi=10000))
    assert p == [True, True, False, False]


def test_length_below(spark):
    got = _eval(spark, ["x" * 49, "x" * 50, "é" * 49, None], "v string", rules.shorter_than("v", 50))
    assert got == [True, False, True, False]


def test_code_and_postcode(spark):
    got = _eval(spark, ["AB12", "xAB12x", "ab12", "XMAS2", None], "v string",
                rules.matches("v", rules.PROMO_CODE))
    assert got == [True, True, False, False, False]
    got = _eval(spark, ["AB1 2CD", "ab1 2cd", "AB12 3CD", "AB12CD", "AB1\n2CD", "A\nB 2CD", None],
                "v string", rules.matches("v", rules.POSTCODE))
    assert got == [True, True, False, False, False, False, False]


def test_shipment_status(spark):
    got = _eval(spark, ["Delivered", "delivered", "Delivered ", "In Transit", "In-Transit", "", None],
                "v string", rules.one_of("v", rules.SHIPMENT_STATUSES))
    assert got == [True, False, False, False, True, False, False]


def test_failed_rules_in_order(spark):
    from shoplake.operators.validate import validate
    df = spark.createDataFrame(
        [("a@b.com", "044-07700033597", "1234567890123456", "A", "B"),
         ("bad", "x", None, " ", "B")],
        "email string, contact_number string, card_number string, first_name string, last_name string")
    out = validate(df, rules.shopper_rules()).select("failed_rules").collect()
    assert [list(r[0]) for r in out] == [[], ["email", "phone", "card", "names"]]
    assert F is not None


def test_failing_rows_are_found_without_listing_their_rules(spark):
    rows = spark.createDataFrame([(1, 5), (2, 9), (3, None)], "review_id long, review_score int")
    checks = rules.rules_for("reviews")
    assert [r[0] for r in rows.select(fails(checks)).collect()] == [False, True, True]
    summary = rule_summary(rows, "reviews", checks)
    assert summary.select("rows_checked", "rows_failed", "entity_passed").collect() == [(3, 2, False)]
    assert "lambda" not in summary._jdf.queryExecution().optimizedPlan().toString()


def test_iso_dates_are_real_days_of_any_year(spark):
    texts = ["2024-02-29", "2023-02-29", "1900-02-29", "0001-01-01", "9999-12-31", "2024-13-01", "2024-1-1", "2024-01-01 10:00", " 2024-01-01\n"]
    got = _eval(spark, texts, "v string", iso_date("v").cast("string"))
    assert got == ["2024-02-29", None, None, "0001-01-01", "9999-12-31", None, None, None, "2024-01-01"]
    plan = spark.createDataFrame([("x",)], "v string").select(iso_date("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "yyyy-MM-dd" not in plan
