"""Building blocks for the SQL statements that state what analyses return.

The statements are written for DuckDB over the raw extracts registered as
views under their table names.  They restate the two shared rules -- the CSV
cleaning rule and the timestamp parsing rule -- so that every check applies
them independently of the Spark code.
"""

from pyspark.sql.types import DoubleType, FloatType, StringType

from marketlens.sources.schemas import RAW_SCHEMAS


def parse_ts(expr: str) -> str:
    """SQL for the timestamp rule applied to text ``expr``."""
    runs = f"regexp_extract_all({expr}, '[0-9]+')"
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    spans = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]
    parts = []
    for i, (start, length) in enumerate(spans, start=1):
        parts.append(
            f"TRY_CAST(CASE WHEN len({runs}) = 6 THEN {runs}[{i}] "
            f"WHEN length({digits}) = 14 THEN substr({digits}, {start}, {length}) END AS INTEGER)")
    y, mo, d, h, mi, s = parts
    return (f"(CASE WHEN {s} < 60 THEN TRY(make_timestamp({y}, {mo}, {d}, {h}, {mi}, {s})) END)")


def missing(table: str) -> str:
    """SQL condition: the row has a missing cell under the cleaning rule."""
    parts = []
    for f in RAW_SCHEMAS[table].fields:
        if isinstance(f.dataType, StringType):
            parts.append(f"coalesce({f.name} = 'NA', false)")
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            parts.append(f"({f.name} IS NULL OR isnan({f.name}))")
        else:
            parts.append(f"{f.name} IS NULL")
    return "(" + " OR ".join(parts) + ")"


def clean(table: str) -> str:
    """Subquery: the table under the CSV cleaning rule, one copy per repeated row."""
    fields = RAW_SCHEMAS[table].fields
    cols, missing = [], []
    for f in fields:
        if isinstance(f.dataType, StringType):
            cols.append(f"coalesce({f.name}, '') AS {f.name}")
            missing.append(f"coalesce({f.name} = 'NA', false)")
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(f.name)
            missing.append(f"({f.name} IS NULL OR isnan({f.name}))")
        else:
            cols.append(f.name)
            missing.append(f"{f.name} IS NULL")
    return (f"(SELECT DISTINCT {', '.join(cols)} FROM {table} "
            f"WHERE NOT ({' OR '.join(missing)}))")


def unique(table: str) -> str:
    """Subquery: the table as read, one copy per repeated row."""
    return f"(SELECT DISTINCT * FROM {table})"
