"""Declared schema of the twelve retail entities.

One spec per entity holds its table name, column types, key, how its uploads
are cut into batches, its date-text columns, the columns the stored schema
declares NOT NULL and its foreign keys.  Everything else (readers, rules,
loads, key checks) is driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

# Columns that describe an upload rather than the business record.
UPLOAD_COLUMNS = ("upload_file", "uploaded_at", "night")


@dataclass(frozen=True)
class Entity:
    name: str                                # table name of the uploads
    columns: tuple[tuple[str, str], ...]     # (column, Spark SQL type), in file order
    key: str                                 # primary key column
    batch_by: str | None = None              # column whose equal values form one batch
    date_columns: tuple[str, ...] = ()       # dates kept as text in the uploads
    required: tuple[str, ...] = ()           # declared NOT NULL
    foreign_keys: tuple[tuple[str, str, str], ...] = ()   # (column, parent entity, parent column)


    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def business_columns(self) -> list[str]:
        """Every column that is not upload bookkeeping."""
        return [c for c in self.column_names if c not in UPLOAD_COLUMNS]

    @property
    def upload_columns(self) -> list[str]:
        return [c for c in self.column_names if c in UPLOAD_COLUMNS]

    def struct_type(self) -> StructType:
        return StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


SHOPPERS = Entity(
    "shoppers",
    (("customer_id", "bigint"), ("email", "string"), ("first_name", "string"),
     ("last_name", "string"), ("contact_number", "string"), ("card_number", "string"),
     ("upload_file", "string"), ("uploaded_at", "timestamp_ntz")),
    key="customer_id", batch_by="uploaded_at",
    required=("email", "first_name", "last_name", "contact_number"),
)

ADDRESSES = Entity(
    "addresses",
    (("address_id", "bigint"), ("city", "string"), ("country", "string"),
     ("postal_code", "string"), ("detailed_address", "string"), ("customer_id", "bigint")),
    key="address_id",
    required=("address_id", "city", "country", "postal_code", "detailed_address"),
    foreign_keys=(("customer_id", "shoppers", "customer_id"),),
)

CATEGORIES = Entity(
    "categories",
    (("category_id", "bigint"), ("category_name", "string"), ("category_description", "string")),
    key="category_id",
    required=("category_id", "category_name", "category_description"),
)

SUBCATEGORIES = Entity(
    "subcategories",
    (("sub_category_id", "bigint"), ("sub_category_name", "string"), ("category_id", "bigint")),
    key="sub_category_id",
    required=("sub_category_id",),
    foreign_keys=(("category_id", "categories", "category_id"),),
)

PRODUCTS = Entity(
    "products",
    (("product_id", "string"), ("category_id", "bigint"), ("product_name", "string"),
     ("product_description", "string"), ("price", "decimal(14,4)"), ("brand", "string"),
     ("registration_date", "string"), ("upload_file", "string")),
    key="product_id", batch_by="upload_file", date_columns=("registration_date",),
    required=("product_id",),
    foreign_keys=(("category_id", "categories", "category_id"),),
)

PROMOTIONS = Entity(
    "promotions",
    (("promotion_id", "string"), ("promotion_price", "decimal(5,4)"),
     ("promotion_description", "string"), ("promo_expiration_date", "string"),
     ("category_id", "bigint")),
    key="promotion_id", date_columns=("promo_expiration_date",),
    required=("promotion_id",),
    foreign_keys=(("category_id", "categories", "category_id"),),
)

SELLERS = Entity(
    "sellers",
    (("seller_id", "bigint"), ("seller_name", "string"), ("contact", "string"), ("email", "string")),
    key="seller_id",
    required=("seller_id", "seller_name", "contact", "email"),
)

PROVIDES = Entity(
    "provides",
    (("seller_id", "bigint"), ("product_id", "string"), ("provide_id", "bigint")),
    key="provide_id",
    required=("provide_id",),
    foreign_keys=(("seller_id", "sellers", "seller_id"), ("product_id", "products", "product_id")),
)

PURCHASES = Entity(
    "purchases",
    (("order_id", "bigint"), ("quantity", "int"), ("order_date", "string"),
     ("customer_id", "bigint"), ("product_id", "string"),
     ("upload_file", "string"), ("uploaded_at", "timestamp_ntz")),
    key="order_id", batch_by="uploaded_at", date_columns=("order_date",),
    foreign_keys=(("product_id", "products", "product_id"),
                  ("customer_id", "shoppers", "customer_id")),
)

BILLINGS = Entity(
    "billings",
    (("billing_id", "bigint"), ("order_id", "bigint")),
    key="billing_id",
    required=("billing_id",),
    foreign_keys=(("order_id", "purchases", "order_id"),),
)

SHIPMENTS = Entity(
    "shipments",
    (("shipping_id", "bigint"), ("billing_id", "bigint"), ("shipment_status", "string")),
    key="shipping_id",
    foreign_keys=(("billing_id", "billings", "billing_id"),),
)

REVIEWS = Entity(
    "reviews",
    (("review_id", "bigint"), ("review_score", "int"), ("customer_id", "bigint"),
     ("product_id", "string")),
    key="review_id",
    required=("review_id",),
    foreign_keys=(("product_id", "products", "product_id"),
                  ("customer_id", "shoppers", "customer_id")),
)

# Entities in load order: parents before children.
ENTITIES: dict[str, Entity] = {e.name: e for e in (
    SHOPPERS, ADDRESSES, CATEGORIES, SUBCATEGORIES, PRODUCTS, PROMOTIONS,
    SELLERS, PROVIDES, PURCHASES, BILLINGS, SHIPMENTS, REVIEWS)}

# Foreign keys in a fixed reporting order (child, column, parent, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "category_id", "categories", "category_id"),
    ("promotions", "category_id", "categories", "category_id"),
    ("subcategories", "category_id", "categories", "category_id"),
    ("provides", "seller_id", "sellers", "seller_id"),
    ("provides", "product_id", "products", "product_id"),
    ("purchases", "product_id", "products", "product_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("purchases", "customer_id", "shoppers", "customer_id"),
    ("reviews", "customer_id", "shoppers", "customer_id"),
    ("addresses", "customer_id", "shoppers", "customer_id"),
    ("shipments", "billing_id", "billings", "billing_id"),
    ("billings", "order_id", "purchases", "order_id"),
)


def entity(name: str) -> Entity:
    return ENTITIES[name]
