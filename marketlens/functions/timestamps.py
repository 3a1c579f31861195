"""Parsing of the text timestamps found in the raw extracts.

The order, item and review extracts keep their timestamps as text, written by
several systems: ``2021-01-07 15:43:28``, ``2021/01/07 15:43:28``,
``2021-01-07T15:43:28``, ``20210107 154328`` and junk such as ``NA``,
``pending`` or ``0000-00-00 00:00:00``.  The rule used everywhere:

* the text parses when its digits give year, month, day, hour, minute and
  second in that order, either as six digit runs separated by any runs of
  non-digits, or as exactly fourteen digits with no usable separators;
* the six numbers must form a valid calendar time, otherwise the value is NULL;
* NULL and ``''`` give NULL.  Anything else that does not parse is *bad*.

No time zone is applied: the result is ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Exactly six digit runs, with any non-digits around and between them.
_SIX_RUNS = r"^\D*(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D*$"
#: Fourteen digits read as yyyyMMddHHmmss.
_FOURTEEN = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$"
_FIELDS = "$1 $2 $3 $4 $5 $6"


def _fields(text: Column) -> Column:
    """Array of the six numeric fields as text, or NULL when the rule does not apply."""
    digits = F.regexp_replace(text, r"\D", "")
    canon = (F.when(text.rlike(_SIX_RUNS), F.regexp_replace(text, _SIX_RUNS, _FIELDS))
             .when(F.length(digits) == 14, F.regexp_replace(digits, _FOURTEEN, _FIELDS)))
    return F.split(canon, " ")


def _make(parts: list[Column]) -> Column:
    # make_timestamp accepts second = 60 as a roll-over; a calendar time does not
    return F.when(parts[5] < 60, F.try_make_timestamp_ntz(*parts))


def parse_timestamp(text: Column | str) -> Column:
    """Parse marketplace timestamp text into ``timestamp_ntz`` (NULL when invalid)."""
    text = F.col(text) if isinstance(text, str) else text
    fields = _fields(text)
    return _make([F.get(fields, i).try_cast("int") for i in range(6)])


def is_bad_timestamp(text: Column | str) -> Column:
    """True when the text is present and not '' but does not parse."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "") & parse_timestamp(text).isNull()


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.timestamp_diff("SECOND", earlier, later) / F.lit(86400.0)


def elapsed_hours(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return F.timestamp_diff("SECOND", earlier, later) / F.lit(3600.0)


def with_parsed_timestamps(df: DataFrame, columns: list[str], bad_count: str | None = None
                           ) -> DataFrame:
    """Replace text columns by parsed ``timestamp_ntz`` columns in staged projections.

    Each field's numeric parts are extracted once, in a projection of their
    own, and reused by the next one; this keeps the generated code of wide
    parses (several timestamp columns at once) small enough for whole-stage
    code generation.  With ``bad_count`` a column counting the fields that
    are present, not '', and unparsable is added.
    """
    others = [c for c in df.columns if c not in columns]
    stage1 = df.select(*others, *columns,
                       *[_fields(F.col(c)).alias(f"__f_{c}") for c in columns])
    stage2 = stage1.select(
        *others, *columns,
        *[F.get(F.col(f"__f_{c}"), i).try_cast("int").alias(f"__p{i}_{c}")
          for c in columns for i in range(6)])
    stage3 = stage2.select(
        *others, *columns,
        *[_make([F.col(f"__p{i}_{c}") for i in range(6)]).alias(f"__ts_{c}") for c in columns])
    outs = []
    if bad_count:
        bad = [(F.col(c).isNotNull() & (F.col(c) != "") & F.col(f"__ts_{c}").isNull()).cast("int")
               for c in columns]
        total = bad[0]
        for b in bad[1:]:
            total = total + b
        outs.append(total.alias(bad_count))
    result = stage3.select(*others, *[F.col(f"__ts_{c}").alias(c) for c in columns], *outs)
    return result.select(*df.columns, *([bad_count] if bad_count else []))
