"""The first cleaning applied to raw extracts.

The extracts come from CSV files, where an empty text field is simply empty
while the text ``NA`` marks a missing value.  The cleaning rule therefore:

* treats a NULL text cell as ``''`` (present, merely blank);
* treats the exact text ``NA`` as missing;
* treats a NULL (or NaN) number as missing;
* drops every row with a missing cell.

Timestamps are still text at this point, so undelivered orders survive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from marketlens.sources.schemas import MISSING_TEXT


def blank_nulls(df: DataFrame) -> DataFrame:
    """Replace NULL text by ``''`` in every string column."""
    return df.select([
        F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def missing_cell(df: DataFrame) -> Column:
    """Boolean column: the row has at least one missing cell under the CSV rule."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            checks.append(F.coalesce(c == F.lit(MISSING_TEXT), F.lit(False)))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            checks.append(c.isNull() | F.isnan(c))
        else:
            checks.append(c.isNull())
    if not checks:
        return F.lit(False)
    return reduce(lambda a, b: a | b, checks)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no missing cell, NULL text blanked to ``''``."""
    return blank_nulls(df.filter(~missing_cell(df)))


def incomplete_rows(df: DataFrame) -> DataFrame:
    """The rows that :func:`drop_incomplete` removes, kept as read."""
    return df.filter(missing_cell(df))
