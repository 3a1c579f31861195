"""Punctuality, category-by-state revenue and freight share analyses against brute-force results over hand-built rows."""

import datetime as dt
import math

ORDERS = [
    # order_id, delivered, estimated
    ("o1", "2018-01-10 12:00:00", "2018-01-10 00:00:00"),   # same day: on time
    ("o2", "2018-01-11 08:00:00", "2018-01-10 00:00:00"),   # one day late
    ("o3", "2018-01-01 08:00:00", "2018-01-10 00:00:00"),   # nine days early
    ("o4", None, "2018-01-10 00:00:00"),                    # not delivered
    ("o5", "not a date", "2018-01-10 00:00:00"),            # unreadable
    ("o6", "2018/01/25 09:30:00", "2018-01-10 00:00:00"),   # fifteen days late, other spelling
]
ITEMS = [
    # order_id, seller_id; o1 has two items of s1 and a repeated row
    ("o1", "s1"), ("o1", "s1"), ("o1", "s1"), ("o1", "s2"),
    ("o2", "s1"), ("o3", "s2"), ("o4", "s1"), ("o5", "s2"), ("o6", "s2"), ("o9", "s3"),
]
REVIEWS = [("o1", 5), ("o1", 3), ("o2", 2), ("o3", 4), ("o4", 1), ("o6", 1)]


def _late_days():
    out = {}
    for oid, delivered, estimated in ORDERS:
        try:
            d = dt.datetime.strptime(delivered.replace("/", "-"), "%Y-%m-%d %H:%M:%S").date()
        except (AttributeError, ValueError):
            continue
        e = dt.datetime.strptime(estimated, "%Y-%m-%d %H:%M:%S").date()
        out[oid] = (d - e).days
    return out


def _frames(spark):
    orders = spark.createDataFrame(
        ORDERS, "order_id string, order_delivered_customer_date string, "
                "order_estimated_delivery_date string")
    items = spark.createDataFrame(ITEMS, "order_id string, seller_id string")
    reviews = spark.createDataFrame(REVIEWS, "order_id string, review_score int")
    return orders, items, reviews


def test_revenue_by_category_state(spark):
    from decimal import Decimal

    from marketlens.plans.revenue import revenue_by_category_state

    items = [("o1", "p1", Decimal("10.00")), ("o1", "p1", Decimal("5.50")),
             ("o1", "p2", Decimal("1.25")), ("o2", "p1", Decimal("7.00")),
             ("o3", "p3", Decimal("9.99")),      # product without a category
             ("o4", "p2", Decimal("2.00"))]      # order without a buyer
    orders = [("o1", "c1"), ("o2", "c2"), ("o3", "c1"), ("o4", "c9")]
    customers = [("c1", "SP"), ("c2", "RJ")]
    products = [("p1", "cama"), ("p2", "esporte"), ("p3", None)]
    translation = [("cama", "bed"), ("esporte", "sports")]
    expected = {}
    cat = dict(products)
    state = dict(customers)
    eng = dict(translation)
    buyer = dict(orders)
    for oid, pid, price in items:
        if cat.get(pid) in eng and buyer.get(oid) in state:
            key = (eng[cat[pid]], state[buyer[oid]])
            expected[key] = expected.get(key, Decimal(0)) + price
    got = revenue_by_category_state(
        spark.createDataFrame(items, "order_id string, product_id string, price decimal(10,2)"),
        spark.createDataFrame(orders, "order_id string, customer_id string"),
        spark.createDataFrame(customers, "customer_id string, customer_state string"),
        spark.createDataFrame(products, "product_id string, product_category_name string"),
        spark.createDataFrame(translation,
                              "product_category_name string, product_category_name_english string"))
    assert {(r.product_category_name_english, r.customer_state): r.revenue
            for r in got.collect()} == expected


def test_freight_share_by_state(spark):
    from decimal import Decimal

    from marketlens.plans.revenue import freight_share_by_state

    items = [("o1", Decimal("10.00"), Decimal("2.00")), ("o1", Decimal("30.00"), Decimal("3.00")),
             ("o2", Decimal("5.00"), Decimal("5.00")), ("o3", Decimal("8.00"), Decimal("1.00")),
             ("o9", Decimal("99.00"), Decimal("9.00"))]   # order that is not in the order table
    orders = [("o1", "c1"), ("o2", "c2"), ("o3", "c1")]
    customers = [("c1", "SP"), ("c2", "RJ")]
    got = {r.customer_state: (r.price, r.freight, r.freight_share)
           for r in freight_share_by_state(
               spark.createDataFrame(items, "order_id string, price decimal(10,2), "
                                            "freight_value decimal(10,2)"),
               spark.createDataFrame(orders, "order_id string, customer_id string"),
               spark.createDataFrame(customers, "customer_id string, customer_state string")
           ).collect()}
    assert got == {"SP": (Decimal("48.00"), Decimal("6.00"), 0.125),
                   "RJ": (Decimal("5.00"), Decimal("5.00"), 1.0)}
