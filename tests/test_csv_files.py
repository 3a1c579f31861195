"""CSV files in many blocks against Python's csv module."""

import csv
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.sources.csv_files import (BEGIN, BETWEEN, END, WHOLE, RecordAssembler,
                                          describe_columns, read_csv)

CELLS = ["", "NA", "a,b", 'say "so"', "two\nlines", "\n", '"', "\r\n mixed", " padded ", "é🙂", '",\n"']


def assemble(text, cuts):
    """Records of a text that is cut into blocks at these lines."""
    lines = text.split("\n")
    bounds = sorted({0, len(lines), *(cut % len(lines) for cut in cuts)})
    records, inside = [], False
    for start, end in zip(bounds, bounds[1:]):
        block = lines[start:end]
        assembler = RecordAssembler(inside, header=start == 0)
        found = [assembler.add(pa.array(part, pa.string())) for part in (block[:1], block[1:])]
        for values, parts in [*found, assembler.rest()]:
            for value, part in zip(values.to_pylist(), parts):
                if part in (WHOLE, BEGIN):
                    records.append(value)
                else:
                    assert part in (END, BETWEEN)
                    records[-1] += "\n" + value
        inside ^= sum(line.count('"') for line in block) % 2 == 1
    return records


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(CELLS), min_size=2, max_size=3), min_size=1, max_size=8),
       st.lists(st.integers(0, 60), max_size=6))
def test_records_do_not_depend_on_blocks(rows, cuts):
    written = [",".join('"' + cell.replace('"', '""') + '"' for cell in row) for row in rows]
    assert assemble("\n".join(["one,two", *written]), cuts) == written


@pytest.mark.parametrize("parts", [1, 3])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, parts):
    # Invented reviews whose texts hold quotes, commas and line breaks.
    chance = random.Random(3)
    rows = [[f"r{i}", f"o{i}", str(i % 5 + 1), chance.choice(CELLS),
             "\n".join(chance.choices(CELLS, k=chance.choice([1, 2, 60]))), "2022-01-01", ""]
            for i in range(3000)]
    for part in range(parts):
        with open(tmp_path / f"part-{part}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(["id", "order", "score", "title", "message", "created", "answered"])
            writer.writerows(rows[part::parts])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = read_csv(spark, str(tmp_path), "order_reviews")
        assert found.rdd.getNumPartitions() > 20
        read = {row.review_id: row for row in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(read) == len(rows)
    for review_id, order_id, score, title, message, created, answered in rows:
        expected = [None if cell == "NA" else cell for cell in (title, message, created, answered)]
        assert list(read[review_id]) == [review_id, order_id, int(score), *expected]


def test_columns_are_counted(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (1, "é🙂", -0.0), (None, "", 2.5), (2, "a", None)],
                               "`a.b` int, t string, d double")
    found = {row.column_name: tuple(row)[3:] for row in describe_columns(df, "x").collect()}
    assert found == {"a.b": (4, 1, 2, None), "t": (4, 0, 3, 4), "d": (4, 1, 2, None)}
    assert {row.rows for row in describe_columns(df.where("d > 9"), "x").collect()} == {0}
