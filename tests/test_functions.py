import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions import distributions as d
from marketlens.functions.text import words
from marketlens.functions.timestamps import (is_bad_timestamp, parse_timestamp,
                                             with_parsed_timestamps)

CASES = [
    ("2021-01-07 15:43:28", "2021-01-07 15:43:28", False),
    ("2021/01/07 15:43:28", "2021-01-07 15:43:28", False),
    ("2021-01-07T15:43:28", "2021-01-07 15:43:28", False),
    ("20210107 154328", "2021-01-07 15:43:28", False),
    ("20210107154328", "2021-01-07 15:43:28", False),
    ("NA", None, True),
    ("pending", None, True),
    ("0000-00-00 00:00:00", None, True),
    ("31/02/2022 10:00:00", None, True),
    ("2022-02-28 10:00:60", None, True),
    ("2024-02-29 23:59:59", "2024-02-29 23:59:59", False),
    ("2023-02-29 00:00:00", None, True),
    ("", None, False),
    (None, None, False),
    ("  ", None, True),
]


def test_parse_timestamp_rule(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    got = df.select(parse_timestamp("s").cast("string").alias("t"),
                    is_bad_timestamp("s").alias("bad")).collect()
    for (text, want, bad), row in zip(CASES, got):
        assert row["t"] == want, text
        assert row["bad"] == bad, text


def test_staged_parse_agrees_with_column_parse(spark):
    df = spark.createDataFrame([(c[0], c[0]) for c in CASES], "a string, b string")
    staged = with_parsed_timestamps(df, ["a", "b"], bad_count="bad").collect()
    for (text, want, bad), row in zip(CASES, staged):
        assert (None if row["a"] is None else str(row["a"])) == want
        assert row["bad"] == 2 * int(bad)


def test_words_keep_accents_and_split_punctuation(spark):
    # made-up review text for the test
    text = "Ótimo   produto!! Chegou rápido,não gostei d'isso 😀 CAFÉ café\r\nnº_1 2.5"
    row = spark.createDataFrame([(text,), (None,)], "t string") \
        .select(words("t").alias("w")).collect()
    assert row[0]["w"] == ["ótimo", "produto", "chegou", "rápido", "não", "gostei", "d", "isso",
                           "café", "café", "nº_1", "2", "5"]
    assert row[1]["w"] == []


@pytest.mark.parametrize("x,df,want", [(3.841458820694124, 1, 0.05), (10.0, 3, 0.0185661354630),
                                       (0.0, 4, 1.0)])
def test_chi2_tail(x, df, want):
    assert math.isclose(d.chi2_sf(x, df), want, rel_tol=1e-9, abs_tol=1e-12)


def test_f_and_t_tails():
    assert math.isclose(d.f_sf(3.0, 2, 20), 0.07253815028640584, rel_tol=1e-9)
    assert math.isclose(d.t_two_sided(2.0, 10), 0.07338803477074045, rel_tol=1e-9)
    assert math.isclose(d.t_quantile(0.975, 10), 2.228138851986273, rel_tol=1e-9)
    # large degrees of freedom approach the normal distribution
    assert math.isclose(d.t_quantile(0.975, 1e7), 1.959963984540054, rel_tol=1e-5)


def test_tail_udfs_handle_nulls(spark):
    df = spark.createDataFrame([(3.841458820694124, 1.0), (None, 1.0)], "x double, k double")
    got = [r[0] for r in df.select(d.chi2_sf_udf("x", "k")).collect()]
    assert math.isclose(got[0], 0.05, rel_tol=1e-9) and got[1] is None


def test_words_on_a_column_expression(spark):
    df = spark.createDataFrame([("A b",)], "t string")
    assert df.select(F.size(words(F.col("t")))).first()[0] == 2


def test_tails_stay_accurate_for_very_many_degrees_of_freedom():
    df = 1e9
    for z, tail in ((-1.959964, 0.975), (0.0, 0.5), (1.959964, 0.025)):
        assert math.isclose(d.chi2_sf(df + z * math.sqrt(2 * df), df), tail, abs_tol=2e-5)
        assert math.isclose(d.f_sf(math.exp(2 * z / math.sqrt(df)), df, df), tail, abs_tol=2e-5)
    assert math.isclose(d.t_two_sided(1.959964, 1e12), 0.05, abs_tol=1e-7)
    assert math.isclose(d.t_quantile(0.975, 1e9), 1.959964, abs_tol=1e-6)
