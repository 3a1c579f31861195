"""One name for the many spellings of a city."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from marketlens.session import output_dir, ship_package
from marketlens.sources.sinks import write_and_read, write_table
from marketlens.sources.tables import MarketTables

#: The characters that Unicode counts as white space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_OUTER = re.compile(f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$")
_INNER = re.compile(f"[{WHITE_SPACE}]+")


def _spelling(text: str) -> str:
    return _OUTER.sub("", text)


def _place(text: str) -> str:
    letters = unicodedata.normalize("NFD", text.lower())
    plain = "".join(c for c in letters if not unicodedata.category(c).startswith("M"))
    return _INNER.sub(" ", _spelling(plain))


@pandas_udf(StringType())
def spelling_udf(text: pd.Series) -> pd.Series:
    """Text without its outer white space."""
    return text.map(_spelling)


@pandas_udf(StringType())
def place_udf(text: pd.Series) -> pd.Series:
    """Text in lower case, without accents, and with single spaces."""
    return text.map(_place)


def city_spellings(records: DataFrame) -> DataFrame:
    """Recorded texts (state, text) with their place, spelling and number of records.

    Equal texts are counted first, so Python sees each of them once.
    """
    ship_package(records.sparkSession)
    texts = records.where("text is not null").groupBy("state", "text").agg(
        F.count(F.lit(1)).alias("records"))
    return texts.select("state", "text", place_udf("text").alias("place"),
                        spelling_udf("text").alias("spelling"), "records").where("place <> ''")


def city_names(spellings: DataFrame) -> DataFrame:
    """The most frequent spelling of every place; ties go to the last in binary order."""
    counts = spellings.groupBy("state", "place", "spelling").agg(F.sum("records").alias("records"))
    return counts.groupBy("state", "place").agg(
        F.max(F.struct("records", "spelling"))["spelling"].alias("city"),
        F.count(F.lit(1)).alias("spellings"), F.sum("records").alias("records"))


def city_names_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Name every city; ``lookup`` beside the result leads from each recorded text to it."""
    base = out or output_dir(spark, "city_names")
    t = MarketTables(spark, data_dir)
    records = [t.raw(table).select(F.col(f"{prefix}_state").alias("state"),
                                   F.col(f"{prefix}_city").alias("text"))
               for table, prefix in (("customers", "customer"), ("sellers", "seller"),
                                     ("geolocation", "geolocation"))]
    spellings = write_and_read(
        city_spellings(records[0].unionByName(records[1]).unionByName(records[2])),
        f"{base}/spellings")
    names = write_and_read(city_names(spellings), f"{base}/names")
    named = names.select(F.col("state").alias("s"), F.col("place").alias("p"), "city")
    write_table(spellings.join(named, F.col("state").eqNullSafe(F.col("s")) & (
        F.col("place") == F.col("p"))).select("state", "text", "city"), f"{base}/lookup")
    return names
