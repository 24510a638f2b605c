"""Every query with reference SQL returns the same rows as the SQL, on the
small scale factor."""

from __future__ import annotations

import os

import pytest

from shoplake.plans import catalog
from shoplake.plans import reference_sql as ref
from tests.conftest import data_root
from tests.frames import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "top_orders_by_value": (catalog.top_orders_by_value, ref.TOP_ORDERS_BY_VALUE),
    "top_customers_by_orders": (catalog.top_customers_by_orders, ref.TOP_CUSTOMERS_BY_ORDERS),
    "top_products_by_revenue": (catalog.top_products_by_revenue, ref.TOP_PRODUCTS_BY_REVENUE),
    "top_rated_products": (catalog.top_rated_products, ref.TOP_RATED_PRODUCTS),
    "product_sales_rank": (catalog.product_sales_rank, ref.PRODUCT_SALES_RANK),
    "also_bought_products": (catalog.also_bought_products, ref.ALSO_BOUGHT_PRODUCTS),
    "category_sales": (catalog.category_sales, ref.CATEGORY_SALES),
    "category_units": (catalog.category_units, ref.CATEGORY_UNITS),
    "parent_category_units": (catalog.parent_category_units, ref.PARENT_CATEGORY_UNITS),
    "daily_category_units": (catalog.daily_category_units, ref.DAILY_CATEGORY_UNITS),
    "price_distribution": (catalog.price_distribution, ref.PRICE_DISTRIBUTION),
    "price_distribution_contiguous": (catalog.price_distribution_contiguous,
                                      ref.PRICE_DISTRIBUTION_CONTIGUOUS),
    "customers_per_city": (catalog.customers_per_city, ref.CUSTOMERS_PER_CITY),
    "sales_wide": (catalog.sales_wide, ref.SALES_WIDE),
    "sales_order_grain": (catalog.sales_order_grain, ref.SALES_ORDER_GRAIN),
    "seller_catalogue": (catalog.seller_catalogue, ref.SELLER_CATALOGUE),
    "revenue_by_category": (catalog.revenue_by_category, ref.REVENUE_BY_CATEGORY),
    "city_sales_stats": (catalog.city_sales_stats, ref.CITY_SALES_STATS),
    "city_sales_bands": (catalog.city_sales_bands, ref.CITY_SALES_BANDS),
    "revenue_by_country": (catalog.revenue_by_country, ref.REVENUE_BY_COUNTRY),
    "category_reviews_vs_sales": (catalog.category_reviews_vs_sales, ref.CATEGORY_REVIEWS_VS_SALES),
    "daily_category_revenue": (catalog.daily_category_revenue, ref.DAILY_CATEGORY_REVENUE),
    "monthly_revenue": (catalog.monthly_revenue, ref.MONTHLY_REVENUE),
    "sales_trend": (catalog.sales_trend, ref.SALES_TREND),
    "revenue_by_category_order_grain": (catalog.revenue_by_category_order_grain,
                                        ref.REVENUE_BY_CATEGORY_ORDER_GRAIN),
    "city_sales_bands_order_grain": (catalog.city_sales_bands_order_grain,
                                     ref.CITY_SALES_BANDS_ORDER_GRAIN),
    "revenue_by_country_order_grain": (catalog.revenue_by_country_order_grain,
                                       ref.REVENUE_BY_COUNTRY_ORDER_GRAIN),
    "category_reviews_vs_sales_order_grain": (catalog.category_reviews_vs_sales_order_grain,
                                              ref.CATEGORY_REVIEWS_VS_SALES_ORDER_GRAIN),
    "daily_category_revenue_order_grain": (catalog.daily_category_revenue_order_grain,
                                           ref.DAILY_CATEGORY_REVENUE_ORDER_GRAIN),
    "monthly_revenue_order_grain": (catalog.monthly_revenue_order_grain,
                                    ref.MONTHLY_REVENUE_ORDER_GRAIN),
    "sales_trend_order_grain": (catalog.sales_trend_order_grain, ref.SALES_TREND_ORDER_GRAIN),
    "product_revenue_after_promotion": (catalog.product_revenue_after_promotion,
                                        ref.PRODUCT_REVENUE_AFTER_PROMOTION),
    "join_fanout_report": (catalog.join_fanout_report, ref.JOIN_FANOUT_REPORT),
    "sales_total_reconciliation": (catalog.sales_total_reconciliation,
                                   ref.SALES_TOTAL_RECONCILIATION),
    "validate_shoppers": (catalog.validate_shoppers, ref.VALIDATE["shoppers"]),
    "validate_sellers": (catalog.validate_sellers, ref.VALIDATE["sellers"]),
    "validate_products": (catalog.validate_products, ref.VALIDATE["products"]),
    "validate_purchases": (catalog.validate_purchases, ref.VALIDATE["purchases"]),
    "validate_promotions": (catalog.validate_promotions, ref.VALIDATE["promotions"]),
    "validate_categories": (catalog.validate_categories, ref.VALIDATE["categories"]),
    "validate_reviews": (catalog.validate_reviews, ref.VALIDATE["reviews"]),
    "validate_shipments": (catalog.validate_shipments, ref.VALIDATE["shipments"]),
    "validate_subcategories": (catalog.validate_subcategories, ref.VALIDATE["subcategories"]),
    "validate_addresses": (catalog.validate_addresses, ref.VALIDATE["addresses"]),
    "validation_summary": (catalog.validation_summary, ref.validation_summary()),
    "names_letters_only": (catalog.names_letters_only, ref.NAMES_LETTERS_ONLY),
    "card_format_audit": (catalog.card_format_audit, ref.CARD_FORMAT_AUDIT),
    "date_format_audit": (catalog.date_format_audit, ref.DATE_FORMAT_AUDIT),
    "duplicate_keys": (catalog.duplicate_keys, ref.DUPLICATE_KEYS),
    "conflicting_keys": (catalog.conflicting_keys, ref.CONFLICTING_KEYS),
    "required_columns": (catalog.required_columns, ref.REQUIRED_COLUMNS),
    "orphan_keys": (catalog.orphan_keys, ref.ORPHAN_KEYS),
    "ignored_updates": (catalog.ignored_updates, ref.IGNORED_UPDATES),
    "late_orders_report": (catalog.late_orders_report, ref.LATE_ORDERS_REPORT),
    "ingest_uploads": (catalog.ingest_uploads, ref.INGEST_UPLOADS),
    "approx_top_products_by_units": (catalog.approx_top_products_by_units,
                                     ref.APPROX_TOP_PRODUCTS_BY_UNITS),
    "batch_gate": (catalog.batch_gate, ref.BATCH_GATE),
    "quarantine_rows": (catalog.quarantine_rows, ref.QUARANTINE_ROWS),
    "upload_file_status": (catalog.upload_file_status, ref.UPLOAD_FILE_STATUS),
    "first_seen_orders": (catalog.first_seen_orders, ref.FIRST_SEEN_ORDERS_QUERY),
    "first_seen_products": (catalog.first_seen_products, ref.FIRST_SEEN_PRODUCTS_QUERY),
    "first_seen_shoppers": (catalog.first_seen_shoppers, ref.FIRST_SEEN_SHOPPERS_QUERY),
    "gated_load_purchases": (catalog.gated_load_purchases, ref.GATED_LOAD_PURCHASES),
    "quarantine_load_shoppers": (catalog.quarantine_load_shoppers, ref.QUARANTINE_LOAD_SHOPPERS),
    "release_quarantine": (catalog.release_quarantine, ref.RELEASE_QUARANTINE),
}


_CONNECTIONS: dict[str, object] = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


# sf0.001: the smallest generated scale; odd: a small copy with nulls,
# repeated rows and repeated keys.
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(_con(data_dir), sql, df.columns)
    assert_same_rows(got, want, f"{name} on {folder}")
