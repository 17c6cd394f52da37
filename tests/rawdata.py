"""Tiny raw tables built inside the tests.

Every id, place and amount here is made up for the tests.  Each builder
fills only the columns a test cares about; the others get plain defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.schemas import RAW_SCHEMAS

DEFAULTS = {
    "shop_orders": {"order_status": "delivered", "order_purchase_timestamp": "2017-03-01 10:00:00",
                    "order_approved_at": "2017-03-01 11:00:00", "order_delivered_carrier_date": "2017-03-02 10:00:00",
                    "order_delivered_customer_date": "2017-03-05 10:00:00",
                    "order_estimated_delivery_date": "2017-03-10 00:00:00"},
    "order_items": {"order_item_id": 1, "shipping_limit_date": None, "price": 10.0, "freight_value": 1.0},
    "order_payments": {"payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 1,
                       "payment_value": 11.0},
    "order_reviews": {"review_score": 5, "review_creation_date": "2017-03-06 00:00:00",
                      "review_answer_timestamp": "2017-03-07 00:00:00"},
    "shop_customers": {"customer_zip_code_prefix": 1000, "customer_city": "sao paulo", "customer_state": "SP"},
    "shop_sellers": {"seller_zip_code_prefix": 1000, "seller_city": "sao paulo", "seller_state": "SP"},
    "shop_products": {"product_category_name": "cama", "product_weight_g": 100, "product_length_cm": 10,
                      "product_height_cm": 10, "product_width_cm": 10},
    "category_translation": {},
    "geolocation": {"geolocation_lat": -23.5, "geolocation_lng": -46.6, "geolocation_city": "sao paulo",
                    "geolocation_state": "SP"},
}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    full = [tuple({**DEFAULTS[name], **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def marketplace(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """All nine raw tables; unspecified ones get one plain row each."""
    base = {
        "shop_orders": [{"order_id": "o1", "customer_id": "c1"}],
        "order_items": [{"order_id": "o1", "product_id": "p1", "seller_id": "s1"}],
        "order_payments": [{"order_id": "o1"}],
        "order_reviews": [{"review_id": "r1", "order_id": "o1"}],
        "shop_customers": [{"customer_id": "c1", "customer_unique_id": "u1"}],
        "shop_sellers": [{"seller_id": "s1"}],
        "shop_products": [{"product_id": "p1"}],
        "category_translation": [{"product_category_name": "cama", "product_category_name_english": "bed"}],
        "geolocation": [{"geolocation_zip_code_prefix": 1000}],
    }
    base.update(tables)
    return {name: table(spark, name, rows) for name, rows in base.items()}
