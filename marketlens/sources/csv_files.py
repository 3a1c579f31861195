"""The raw extracts as CSV files.

UTF-8 with a header line, commas, and quotes where a field needs them; a quoted
field can hold line breaks.  Text comes back exactly as it was written.  The text
``NA`` is missing in any column, an empty number is missing, and empty text is ''.

A file is read by as many tasks as it has blocks.  Whether a line break ends a record
depends on the quotes before it in the whole file, so a first scan counts the quotes of each
block.  With their running sums every task can tell where its records begin; the few
records that cross a border between blocks are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketlens.session import ship_package
from marketlens.sources.schemas import PROFILED_TABLES, RAW_SCHEMAS
from marketlens.sources.sinks import write_and_read

MISSING = "NA"

#: No field reads like this, so the reader leaves the rules for missing cells to us.
_NEVER = "\u0001never\u0001"

#: Parts of a record within one block: all of it, its end, blocks in between, its begin.
WHOLE, END, BETWEEN, BEGIN = range(4)


class RecordAssembler:
    """Joins the lines of one block to records; ``inside`` says whether it starts in a field."""

    def __init__(self, inside: bool, header: bool):
        self._inside, self._header = inside, header
        self._lines = pa.array([], pa.string())
        self._began_before = inside

    def add(self, lines: pa.Array) -> tuple[pa.Array, list[int]]:
        """Records that are complete now, and the part that each is."""
        lines = pa.concat_arrays([self._lines, lines])
        quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + self._inside
        ends = np.flatnonzero(quotes % 2 == 0) + 1
        done = int(ends[-1]) if len(ends) else 0
        records = pc.binary_join(pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], ends]), pa.int32()), lines.slice(0, done)), "\n")
        parts = [WHOLE] * len(records)
        self._lines = lines.slice(done)
        if parts:
            self._inside = False
            if self._began_before:
                parts[0], self._began_before = END, False
            elif self._header:
                records, parts = records.slice(1), parts[1:]
            self._header = False
        return records, parts

    def rest(self) -> tuple[pa.Array, list[int]]:
        """The record that the block leaves open."""
        if not len(self._lines):
            return self._lines, []
        text = "\n".join(self._lines.to_pylist())
        return pa.array([text]), [BETWEEN if self._began_before else BEGIN]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of a CSV file or a folder of them as text (``value``), without header lines."""
    ship_package(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    counts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block of the file system, however many lines it has.
    inside = {(row.file, row.block): row.odd == 1 for row in counts.select(
        "file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("odd"))
        .collect()}
    shared = spark.sparkContext.broadcast(inside)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, assembler = None, None

        def rows(found: tuple[pa.Array, list[int]]) -> pa.RecordBatch:
            records, parts = found
            return pa.RecordBatch.from_arrays(
                [records, pa.array([at[0]] * len(parts), pa.string()),
                 pa.array([at[1]] * len(parts), pa.int64()), pa.array(parts, pa.int32())],
                ["value", "file", "block", "part"])

        for batch in batches:
            blocks = batch.column(2).to_numpy()
            files = pc.dictionary_encode(batch.column(1)).indices.to_numpy()
            turns = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(files) != 0)) + 1
            for start, end in zip([0, *turns], [*turns, batch.num_rows]):
                if start == end:
                    continue
                here = batch.column(1)[int(start)].as_py(), int(blocks[start])
                if here != at:
                    if assembler:
                        yield rows(assembler.rest())
                    at, assembler = here, RecordAssembler(shared.value[here], here[1] == 0)
                yield rows(assembler.add(batch.column(0).slice(start, end - start)))
        if assembler:
            yield rows(assembler.rest())

    found = lines.mapInArrow(run, "value string, file string, block bigint, part int")
    # At most two parts for each block.
    order = Window.partitionBy("file").orderBy("block", "part")
    parts = found.where(F.col("part") != WHOLE).withColumn(
        "record", F.sum((F.col("part") == BEGIN).cast("int")).over(order))
    joined = parts.groupBy("file", "record").agg(F.array_sort(F.collect_list(
        F.struct("block", "part", "value"))).alias("parts"))
    return found.where(F.col("part") == WHOLE).select("value").unionByName(
        joined.select(F.array_join("parts.value", "\n").alias("value"))).where("value <> ''")


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One extract from a CSV file or a folder of part files, with its declared types."""
    schema = RAW_SCHEMAS[name]
    text = StructType([StructField(field.name, StringType()) for field in schema])
    options = {"multiLine": "true", "quote": '"', "escape": '"', "lineSep": "\n",
               "nullValue": _NEVER, "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1", "mode": "FAILFAST"}
    rows = read_records(spark, path).select(
        F.from_csv("value", text.toDDL(), options).alias("row")).select("row.*")

    def typed(field: StructField):
        cell = F.coalesce(F.col(field.name), F.lit(""))
        known = F.when(cell != MISSING, cell)
        if isinstance(field.dataType, StringType):
            return known.alias(field.name)
        number = known.try_cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            number = F.when(~F.isnan(number), number)
        return number.alias(field.name)

    return rows.select(*map(typed, schema))


def describe_columns(df: DataFrame, table: str) -> DataFrame:
    """Type, rows, missing cells, distinct values and characters of every column.

    One scan turns the cells into (column, value) pairs, which are counted together, so a value
    that fills much of a column is one pair.
    """
    def pair(place: int, field: StructField):
        cell = F.col(f"`{field.name}`")
        # Adding zero makes both zeros of floating columns one value.
        cell = cell + 0.0 if isinstance(field.dataType, DoubleType) else cell
        return F.struct(F.lit(place).alias("place"), cell.cast("string").alias("value"))

    cells = df.select(F.explode(F.array(*map(pair, range(len(df.columns)), df.schema))).alias("cell"))
    values = cells.groupBy("cell.place", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("place").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
        .alias("missing"), F.count("value").alias("distinct_values"),
        F.sum(F.char_length("value") * F.col("n")).alias("characters"))
    columns = df.sparkSession.createDataFrame(
        [(place, table, field.name, field.dataType.simpleString())
         for place, field in enumerate(df.schema)],
        "place int, table_name string, column_name string, type string")

    def number(name: str):
        return F.coalesce(name, F.lit(0)).alias(name)

    return columns.join(counts, "place", "left").select(
        "table_name", "column_name", "type", *map(number, ("rows", "missing", "distinct_values")),
        F.when(F.col("type") == "string", F.coalesce("characters", F.lit(0))).alias("characters"))


def import_csv(spark: SparkSession, csv_dir: str, out: str) -> DataFrame:
    """Read ``<csv_dir>/<extract>.csv`` for the nine extracts and write typed tables.

    The tables lie in ``out`` as ``<extract>.parquet``, where every job of this
    library can read them.  Returns one row per table and column.
    """
    return reduce(DataFrame.unionByName, [
        describe_columns(write_and_read(read_csv(spark, f"{csv_dir}/{name}.csv", name),
                                        f"{out}/{name}.parquet"), name)
        for name in PROFILED_TABLES])
