"""Nested order records, stage tracking and the freight model against plain versions."""

import datetime as dt
import random

import numpy as np
import pytest

from compare import duck

from marketlens.plans import freight, records
from marketlens.streaming.tracking import order_stages


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_order_records_hold_every_part_once(spark, request, folder, scratch):
    data = request.getfixturevalue(folder)
    con = duck(data)
    found = {row.order_id: row for row in records.order_records_job(spark, data, out=scratch).collect()}
    orders = con.execute("SELECT DISTINCT order_id, order_status, customer_id FROM market_orders").fetchall()
    buyers = {row[0]: row[1:] for row in con.execute(
        "SELECT customer_id, customer_unique_id, customer_state FROM customers").fetchall()}
    assert found.keys() == {row[0] for row in orders}
    for order_id, status, customer_id in orders:
        row = found[order_id]
        assert (row.order_status, row.customer_unique_id, row.customer_state) == (
            status, *buyers.get(customer_id, (None, None)))
    for name, table, columns in (
            ("items", "order_items", "order_item_id, product_id, seller_id, price, freight_value"),
            ("payments", "order_payments",
             "payment_sequential, payment_type, payment_installments, payment_value"),
            ("reviews", "order_reviews",
             "review_id, review_score, review_comment_title, review_comment_message")):
        expected = {order_id: [] for order_id in found}
        for order_id, *values in con.execute(
                f"SELECT DISTINCT order_id, {columns} FROM {table} ORDER BY order_id, 2").fetchall():
            if order_id in expected:
                expected[order_id].append(tuple(values))
        for order_id, row in found.items():
            parts = [tuple(part[column] for column in columns.split(", ")) for part in row[name]]
            assert parts == expected[order_id]


def test_reports_in_any_order_and_a_restart(spark, tmp_path):
    # Invented reports; the third one of some orders is missing.
    start, chance = dt.datetime(2022, 3, 1), random.Random(4)
    reports = [(f"o{i}", stage, start + dt.timedelta(hours=i - 5 * stage))
               for i in range(60) for stage in range(1, i % 4 + 2) if (i + stage) % 7]
    chance.shuffle(reports)
    log, base = f"{tmp_path}/log", f"{tmp_path}/base"
    parts = [reports[:50], reports[50:] + reports[:9]]
    for part in parts:
        spark.createDataFrame(part, "order_id string, stage int, time timestamp_ntz").repartition(3) \
            .write.mode("append").parquet(log)
        found = {row.order_id: tuple(row)[1:] for row in order_stages(spark, log, base).collect()}
        known = reports[:50] if part is parts[0] else reports
        expected = {order_id: (*max((stage, time) for key, stage, time in known if key == order_id),
                               len({stage for key, stage, _ in known if key == order_id}))
                    for order_id, *_ in known}
        assert found == expected


def test_freight_model_against_least_squares(spark, sf01):
    rows = duck(sf01).execute("""
        WITH z AS (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat,
                          median(geolocation_lng) AS lng FROM geolocation
                   WHERE NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
                     AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 GROUP BY 1)
        SELECT 1, 2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))),
               product_weight_g, product_length_cm, product_height_cm, product_width_cm, price,
               freight_value
        FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT * FROM market_orders) USING (order_id)
        JOIN customers USING (customer_id) JOIN sellers USING (seller_id) JOIN products USING (product_id)
        JOIN z a ON a.zip = customer_zip_code_prefix JOIN z b ON b.zip = seller_zip_code_prefix""").fetchall()
    table = np.array([row for row in rows if None not in row], dtype=float)
    x, y = table[:, :-1], table[:, -1]
    beta, (rss,), *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(rss / (len(y) - 7) * np.diag(np.linalg.inv(x.T @ x)))
    found = freight.freight_cost_model_job(spark, sf01).collect()
    assert [row.term for row in found] == ["intercept", *freight.TERMS]
    assert np.allclose([row.estimate for row in found], beta, rtol=1e-7)
    assert np.allclose([row.std_error for row in found], errors, rtol=1e-7)
    assert {row.n for row in found} == {len(y)}
    assert np.isclose(found[0].r_squared, 1 - rss / ((y - y.mean()) ** 2).sum())


def test_freight_of_equal_or_no_items(spark):
    columns = ", ".join(f"{term} double" for term in ["freight_value", *freight.TERMS])
    same = spark.createDataFrame([(3.0, 5.0, 1.0, 2.0, 3.0, 4.0, 9.0)] * 20, columns)
    rows = freight.freight_cost_model(same).collect()
    assert [row.estimate is not None for row in rows] == [True] + [False] * 6
    assert all(row.std_error is row.p_value is row.r_squared is None and row.n == 20 for row in rows)
    rows = freight.freight_cost_model(same.where("km > 9")).collect()
    assert len(rows) == 7 and all(row.estimate is None and row.n == 0 for row in rows)
