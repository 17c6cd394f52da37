"""Declared schemas of the nine raw marketplace extracts.

Declaring them avoids an inference pass over every file and pins the types
that the cleaning rules rely on (time columns arrive as text, money as
double, zip prefixes as integers).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, TS = StringType(), IntegerType(), DoubleType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "shop_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "shop_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Raw extract -> name of its Silver table.
SILVER_NAMES = {
    "shop_orders": "orders",
    "order_items": "order_items",
    "order_payments": "payments",
    "order_reviews": "reviews",
    "shop_customers": "customers",
    "shop_sellers": "sellers",
    "shop_products": "products",
    "category_translation": "product_category_translation",
    "geolocation": "geolocation",
}
