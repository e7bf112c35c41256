"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from dealvault import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


# The six seed products and three rule sheets of the original demo set-up.
SEED = [
    (1, "Kem chống nắng Hapas SPF50", "Skincare", "Hapas", 4.5, "15000000.00", "250000.00", 60),
    (2, "Serum Obagi Vitamin C", "Beauty", "Obagi", 4.8, "25000000.00", "1200000.00", 21),
    (3, "Sữa rửa mặt Loreal Paris", "Skincare", "Loreal", 4.2, "8000000.00", "180000.00", 44),
    (4, "Kem dưỡng Hapas Anti-Aging", "Skincare", "Hapas", 4.6, "12000000.00", "320000.00", 38),
    (5, "Toner Obagi Professional", "Skincare", "Obagi", 4.7, "18000000.00", "890000.00", 20),
    (6, "Mascara Loreal Volume", "Makeup", "Loreal", 4.3, "6000000.00", "150000.00", 40),
]
SEED_RULES = [
    ("Hapas", 1, "brand", "CONTAINS", "Hapas", "AND"),
    ("Hapas", 2, "category", "EQUALS", "Skincare", "AND"),
    ("Hapas", 3, "price", "GREATER_THAN", "100000", "AND"),
    ("Obagi", 1, "brand", "CONTAINS", "Obagi", "AND"),
    ("Obagi", 2, "product_name", "CONTAINS", "serum", "OR"),
    ("Obagi", 3, "category", "IN", "Skincare,Beauty", "AND"),
    ("Loreal", 1, "brand", "CONTAINS", "Loreal", "AND"),
    ("Loreal", 2, "category", "EQUALS", "Skincare", "AND"),
    ("Loreal", 3, "price", "BETWEEN", "50000,500000", "AND"),
]


def product_row(pid, name, category, brand, rating, revenue, price, quantity, updated="2025-01-15 10:00:00", month="2025-01"):
    return (
        pid, name, f"{name} description", category, brand, rating, None, f"{brand} Store", None,
        Decimal(revenue), month, Decimal(price), quantity, ts("2025-01-01 00:00:00"), ts(updated),
    )


def seed_products(spark):
    return spark.createDataFrame([product_row(*r) for r in SEED], schemas.PRODUCTS)


def rules_df(spark, rows=SEED_RULES):
    return spark.createDataFrame(rows, schemas.RULES)


def image(pid=1, name="Kem chống nắng Hapas SPF50", price=250000.0, revenue="15000000.00", category="Skincare",
          brand="Hapas", when="2025-02-01 08:00:00", **extra):
    out = {
        "product_base_id": pid, "product_name": name, "product_description": "d", "category": category,
        "brand": brand, "product_rating": 4.5, "product_image": None, "shop_name": "s", "shop_link": None,
        "revenue": revenue, "month": "2025-02", "price": price, "quantity": 5,
    }
    if when is not None:
        out["change_timestamp"] = when
    out.update(extra)
    return out


def message(offset, payload, partition=0, key="1", at="2025-02-01 09:00:00"):
    value = payload if (payload is None or isinstance(payload, str)) else json.dumps(payload, ensure_ascii=False)
    return (key, value, partition, offset, ts(at))


def messages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGES)
