"""Property tests: random timestamp spellings, and results that do not depend on
partitioning or row order."""

import datetime as dt
import decimal
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.plans import customers, revenue
from marketlens.sources.tables import MarketTables

SEPARATORS = st.sampled_from(["-", "/", " ", "T", ":", ".", "--", " _ "])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(1900, 1, 1),
                                       max_value=dt.datetime(2100, 12, 31)),
                          st.lists(SEPARATORS, min_size=5, max_size=5), st.booleans()),
                min_size=40, max_size=40))
def test_any_separators_parse(spark, cases):
    rows, want = [], []
    for stamp, seps, compact in cases:
        stamp = stamp.replace(microsecond=0)
        if compact:
            text = stamp.strftime("%Y%m%d%H%M%S")
        else:
            parts = [f"{stamp.year:04d}", f"{stamp.month:02d}", f"{stamp.day:02d}",
                     f"{stamp.hour:02d}", f"{stamp.minute:02d}", f"{stamp.second:02d}"]
            text = parts[0] + "".join(s + p for s, p in zip(seps, parts[1:]))
        rows.append((text,))
        want.append(stamp)
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_timestamp("s")).collect()]
    assert got == want


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _shuffled(df, seed):
    return df.orderBy(F.rand(seed)).repartition(5)


def test_results_do_not_depend_on_partitioning_or_order(spark, odd):
    t = MarketTables(spark, odd)
    cust, orders, items = (t.clean("customers"), t.clean("market_orders"),
                           t.clean("order_items"))
    base = revenue.customer_state_spend(cust, orders, items)
    moved = revenue.customer_state_spend(_shuffled(cust, 1), _shuffled(orders, 2),
                                         _shuffled(items, 3))
    assert _rows(base) == _rows(moved)
    assert _rows(customers.top_cities(cust)) == _rows(customers.top_cities(_shuffled(cust, 4)))
    raw_items = t.raw("order_items")
    first = customers.order_first_item(raw_items)
    again = customers.order_first_item(_shuffled(raw_items, 5))
    assert _rows(first) == _rows(again)


def test_random_rows_keep_totals(spark):
    rng = random.Random(11)
    # made-up orders and items with repeated rows for the test
    orders = [(f"o{i}", f"c{i % 7}", "2022-03-0%d 10:00:00" % (1 + i % 9)) for i in range(60)]
    items = [(f"o{rng.randrange(60)}", n, f"{rng.randrange(1, 500)}.{rng.randrange(100):02d}")
             for n in range(1, 200)]
    o = spark.createDataFrame(orders + orders[:5],
                              "order_id string, customer_id string, order_purchase_timestamp string")
    i = spark.createDataFrame(items + items[:7], "order_id string, order_item_id int, price string") \
        .withColumn("price", F.col("price").cast("decimal(18,2)"))
    daily = revenue.daily_revenue(o.dropDuplicates(), i.dropDuplicates())
    total = daily.agg(F.sum("revenue")).first()[0]
    assert total == sum(decimal.Decimal(p) for _, _, p in items)
