"""Specs of the retail warehouse: geography, product hierarchy, customers, sales and the
per-sale location hierarchy."""

from __future__ import annotations

from starloom.specs import Column, EntitySpec, Parent

ID = Column("id", "int", nullable=False)


def _text(name: str, width: int = 256) -> Column:
    return Column(name, "text", width=width)


COUNTRY = EntitySpec(
    "country", "country_lu", (ID, _text("country_desc")),
)
REGION = EntitySpec(
    "region", "region_lu",
    (ID, Column("country_id", "int"), _text("region_desc")),
    parents=(Parent("country", "country_id"),),
)
STORE = EntitySpec(
    "store", "store_lu",
    (ID, Column("region_id", "int"), _text("store_desc")),
    parents=(Parent("region", "region_id"),),
)
CATEGORY = EntitySpec(
    "category", "category_lu", (ID, _text("category_desc", 1024)),
)
SUBCATEGORY = EntitySpec(
    "subcategory", "subcategory_lu",
    (ID, Column("category_id", "int"), _text("subcategory_desc")),
    parents=(Parent("category", "category_id"),),
)
PRODUCT = EntitySpec(
    "product", "product_lu",
    (ID, Column("subcategory_id", "int"), _text("product_desc")),
    parents=(Parent("subcategory", "subcategory_id"),),
)
CUSTOMER = EntitySpec(
    "customer", "customer_lu",
    (
        ID,
        _text("customer_first_name"),
        _text("customer_middle_name"),
        _text("customer_last_name"),
        _text("customer_address"),
    ),
    merge_rule="refresh_audit",
)
SALES = EntitySpec(
    "sales", "sales_trxn",
    (
        ID,
        Column("store_id", "int", nullable=False),
        Column("product_id", "int", nullable=False),
        Column("customer_id", "int"),
        Column("transaction_time", "time"),
        Column("quantity", "int"),
        Column("amount", "money"),
        Column("discount", "money"),
    ),
    parents=(
        Parent("store", "store_id", on_missing="fail"),
        Parent("product", "product_id", on_missing="fail"),
        Parent("customer", "customer_id", on_missing="null"),
    ),
)
LOCATION_HIERARCHY = EntitySpec(
    "location_hierarchy", "location_hierarchy",
    (
        ID,
        Column("sales_id", "int"),
        Column("store_id", "int"),
        Column("region_id", "int"),
        Column("country_id", "int"),
    ),
    parents=(
        Parent("sales", "sales_id", on_missing="null"),
        Parent("store", "store_id", on_missing="null"),
        Parent("region", "region_id", on_missing="null"),
        Parent("country", "country_id", on_missing="null"),
    ),
    merge_rule="keys_only",
    key_name="location_key",
    key_order=("id", "sales_key", "store_key", "region_key", "country_key"),
)

# The eight tables of the source database, in load order.
SOURCE_ENTITIES = (COUNTRY, REGION, STORE, CATEGORY, SUBCATEGORY, PRODUCT, CUSTOMER, SALES)
ENTITIES = {e.name: e for e in (*SOURCE_ENTITIES, LOCATION_HIERARCHY)}

# Declared references between source tables: (child, fk column, parent).
FOREIGN_KEYS = (
    ("region", "country_id", "country"),
    ("store", "region_id", "region"),
    ("subcategory", "category_id", "category"),
    ("product", "subcategory_id", "subcategory"),
    ("sales", "store_id", "store"),
    ("sales", "product_id", "product"),
    ("sales", "customer_id", "customer"),
)


def entity(name: str) -> EntitySpec:
    return ENTITIES[name]
