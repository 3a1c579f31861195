import pytest

from marketlens.plans.seller_ratings import seller_ratings


def _rated(spark, items, reviews):
    rows = seller_ratings(spark.createDataFrame(items, "order_id string, seller_id string"),
                          spark.createDataFrame(reviews, "order_id string, review_score int"))
    return {row.seller_id: tuple(row)[1:] for row in rows.collect()}


def test_one_bad_review_weighs_less_than_many(spark):
    items = [("a", "new"), ("shared", "new"), ("shared", "old"), ("unrated", "quiet")] \
        + [(f"o{i}", "old") for i in range(40)] + [(f"g{i}", "good") for i in range(40)]
    reviews = [("a", 1), ("shared", 1), ("unrated", None), ("unknown", 1)] \
        + [(f"o{i}", 2) for i in range(40)] + [(f"g{i}", 5) for i in range(40)]
    found = _rated(spark, items + items[:1], reviews)
    general = (1 + 40 * 2 + 40 * 5) / 81
    assert set(found) == {"new", "old", "good"}
    assert found["new"] == pytest.approx((1, 1, 1.0, (1 + 10 * general) / 11))
    assert found["old"] == pytest.approx((40, 40, 2.0, (80 + 10 * general) / 50))
    assert found["old"][3] < found["new"][3] < found["good"][3]


def test_no_reviews(spark):
    assert _rated(spark, [("a", "s")], []) == {}
