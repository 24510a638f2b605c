"""Validation rules as native column expressions.

A rule is a name and a boolean Column that is true when the row passes.
Every builder here returns a Column that is never null: a null input fails.
Patterns end in ``\\z`` rather than ``$`` because Java's ``$`` also accepts a
trailing line break, which the rules must reject.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.dates import iso_date

# Characters removed at both ends before a "not blank" check: space, tab, CR, LF.
BLANK_CHARS = " \t\r\n"

# Patterns of the field rules.
EMAIL_COM = r"^[A-Za-z0-9._&%+-]+@[A-Za-z0-9.-]+\.com\z"     # address ending in .com
EMAIL_COMMON = r"^[A-Za-z0-9._&%+-]+@[A-Za-z0-9.-]+\.(com|org|net)\z"   # the same with .org and .net
CUSTOMER_PHONE = r"^044-[0-9]{11}\z"                          # 044- and 11 digits
SELLER_PHONE = r"^44-[0-9]{11}\z"                             # 44- and 11 digits
CARD_16 = r"^[0-9]{16}\z"                                     # 16 digits, no checksum
LETTERS_ONLY = r"^[A-Za-z]+\z"                                # ASCII letters only
PROMO_CODE = r"[A-Z]{2}[0-9]{2}"                              # anywhere in the code
POSTCODE = r"^[^\r\n]{3} [^\r\n]{3}\z"                        # three, a space, three

# The shipment statuses a shipment may carry.
SHIPMENT_STATUSES = ("In-Transit", "Shipped", "Delivered", "Out for Delivery")

Rule = tuple[str, Column]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def passes(cond: Column) -> Column:
    """Null-safe truth: a null condition fails."""
    return F.coalesce(cond, F.lit(False))


def matches(c: str | Column, pattern: str) -> Column:
    return passes(_col(c).rlike(pattern))


def not_blank(*cols: str | Column) -> Column:
    """Every column is non-null and non-empty after trimming blanks at both ends."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & passes(F.length(F.btrim(_col(c), F.lit(BLANK_CHARS))) > 0)
    return cond


def in_range(c: str | Column, lo=None, hi=None) -> Column:
    """Inclusive range check; either bound may be omitted."""
    x = _col(c)
    cond = x.isNotNull()
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    return passes(cond)


def shorter_than(c: str | Column, n: int) -> Column:
    """Length in characters (code points) is strictly below ``n``."""
    return passes(F.length(_col(c)) < n)


def one_of(c: str | Column, values: Sequence[str]) -> Column:
    return passes(_col(c).isin(list(values)))


def real_iso_date(c: str | Column) -> Column:
    """The trimmed text is ``yyyy-MM-dd`` and a real calendar date."""
    return iso_date(c).isNotNull()


def shopper_rules(email: str = EMAIL_COM) -> list[Rule]:
    return [
        ("email", matches("email", email)),
        ("phone", matches("contact_number", CUSTOMER_PHONE)),
        ("card", matches("card_number", CARD_16)),
        ("names", not_blank("first_name", "last_name")),
    ]


def seller_rules() -> list[Rule]:
    return [
        ("email", matches("email", EMAIL_COM)),
        ("phone", matches("contact", SELLER_PHONE)),
    ]


def product_rules() -> list[Rule]:
    return [
        ("name", not_blank("product_name")),
        ("name_length", shorter_than("product_name", 50)),
        ("description_length", shorter_than("product_description", 100)),
        ("brand", not_blank("brand")),
        ("price", in_range("price", hi=10000)),
        ("date", real_iso_date("registration_date")),
    ]


def purchase_rules() -> list[Rule]:
    return [
        ("date", real_iso_date("order_date")),
        ("quantity", in_range("quantity", 1, 10)),
        ("product", not_blank("product_id")),
    ]


def promotion_rules() -> list[Rule]:
    return [
        ("code", matches("promotion_id", PROMO_CODE)),
        ("multiplier", in_range("promotion_price", Decimal("0.1"), Decimal("1.0"))),
    ]


def category_rules() -> list[Rule]:
    return [
        ("name", not_blank("category_name")),
        ("description_length", shorter_than("category_description", 50)),
    ]


def review_rules() -> list[Rule]:
    return [("score", in_range("review_score", 1, 5))]


def shipment_rules() -> list[Rule]:
    return [("status", one_of("shipment_status", SHIPMENT_STATUSES))]


def subcategory_rules() -> list[Rule]:
    return [("name", not_blank("sub_category_name"))]


def address_rules() -> list[Rule]:
    return [("postcode", matches("postal_code", POSTCODE))]


# Default rule set of each entity; entities without an entry have no rules.
ENTITY_RULES: dict[str, Callable[[], list[Rule]]] = {
    "shoppers": shopper_rules,
    "sellers": seller_rules,
    "products": product_rules,
    "purchases": purchase_rules,
    "promotions": promotion_rules,
    "categories": category_rules,
    "reviews": review_rules,
    "shipments": shipment_rules,
    "subcategories": subcategory_rules,
    "addresses": address_rules,
}


def rules_for(entity_name: str) -> list[Rule]:
    builder = ENTITY_RULES.get(entity_name)
    return builder() if builder else []
