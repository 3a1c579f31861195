"""Ranking, encoding, sampling and splitting operators.

None of these moves an unbounded table through one task: global orders are
computed by range partitioning plus per-partition offsets, samples by hash
buckets, and top-k by Spark's ordered limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order (end it with a key) so the result is
    deterministic.  Spark plans ``orderBy().limit(k)`` as a per-task top-k
    followed by a merge of k rows per task; the final numbering sees at most
    ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """Best ``n`` rows per group, ties kept: rank = 1 + rows strictly better."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).filter(F.col(rank_col) <= n)


def share_of_total(df: DataFrame, value: str, out: str = "pct") -> DataFrame:
    """Append ``100 * value / sum(value)``; the total is one aggregated row."""
    total = df.agg(F.sum(value).alias("_total"))
    return (df.crossJoin(F.broadcast(total))
            .withColumn(out, F.try_divide(F.col(value) * F.lit(100.0), F.col("_total")))
            .drop("_total"))


#: Target number of distinct values numbered in one range partition.
CODES_PER_PARTITION = 1_000_000


def dense_codes(values: DataFrame, column: str, code_col: str = "code",
                partitions: int | None = None) -> DataFrame:
    """1-based codes of the distinct non-NULL values of ``column`` in binary order.

    Works for any number of distinct values: they are range partitioned and
    numbered within each partition, and each partition's offset is the
    running total of the row counts of the partitions before it (one small
    row per partition).
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    if partitions is None:
        # each range partition is numbered in one window group: keep groups
        # near a million values whatever the number of distinct values
        n = distinct.count()
        partitions = max(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                         -(-n // CODES_PER_PARTITION))
    shared_dir(values.sparkSession)  # registers a checkpoint folder when none is set
    # Range bounds come from a sample: checkpoint so that the numbering and
    # the partition sizes are computed from one and the same split.
    ranged = (distinct.repartitionByRange(partitions, column)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(column)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(column, (F.col("_local") + F.col("_offset")).cast("int").alias(code_col)))


def encode(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Append the 1-based binary-order code of ``column``; NULL stays NULL."""
    codes = dense_codes(df, column, code_col)
    return df.join(codes, column, "left")


def _round_half_even(x: float) -> int:
    return int(round(x))


def exact_sample(df: DataFrame, key: str, fraction: float, seed: int = 123,
                 flag_col: str | None = None) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows (half to even), drawn without replacement.

    Each row gets a 64-bit hash of ``(seed, key)``; the sample is the rows with
    the smallest hashes, ties by key.  It therefore depends only on the seed and
    the keys, never on partitioning or row order.  The last hash that belongs to
    it is found 16 bits at a time, by counting the rows of each value (at most
    65,536 small rows reach the driver), and the sample is a filter on it.

    With ``flag_col`` every row is returned with a boolean membership column
    instead of only the sampled rows.
    """
    hashed = df.select(key, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"))
    cut, need = 0, None
    for shift in (48, 32, 16, 0):
        same = F.shiftrightunsigned("_h", shift + 16) == cut if shift < 48 else F.lit(True)
        part = F.shiftrightunsigned("_h", shift).bitwiseAND(F.lit(0xFFFF)).alias("_b")
        counts = sorted((row["_b"], row["count"])
                        for row in hashed.where(same).groupBy(part).count().collect())
        if need is None:
            need = _round_half_even(fraction * sum(count for _, count in counts))
            if need == 0:
                break
        for value, count in counts:
            if need <= count:
                break
            need -= count
        cut = cut << 16 | value
    if need:
        last = cut - (1 << 64) if cut >> 63 else cut
        ties = hashed.where(F.col("_h") == last).select(key).orderBy(key).limit(need)
        last_key = ties.agg(F.max(key)).first()[0]
        # Hashes are ordered as unsigned numbers, which flipping the sign bit makes comparable.
        sign = -(1 << 63)
        own = F.xxhash64(F.lit(seed), F.col(key))
        member = (own.bitwiseXOR(F.lit(sign)) < F.lit(last ^ sign)) | (
            (own == last) & (F.col(key) <= F.lit(last_key)))
    else:
        member = F.lit(False)
    return df.withColumn(flag_col, member) if flag_col else df.where(member)


def chronological_split(df: DataFrame, keys: list[str], pos: str = "pos",
                        train_fraction: float = 0.9, out: str = "split") -> DataFrame:
    """Rows with ``pos <= floor(train_fraction * n)`` are 'train', the rest 'test'."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n * F.lit(train_fraction))
    return df.withColumn(out, F.when(F.col(pos) <= cut, "train").otherwise("test"))


def running_positions(df: DataFrame, order: list[Column], amount: str) -> DataFrame:
    """Append the 1-based ``position`` in ``order``, the ``running`` sum of ``amount`` up to and
    including the row, and its ``total``.

    Rows are range partitioned; what lies before a partition follows from one small row for
    each, so no task sees them all.  ``order`` must leave no ties.
    """
    spark = df.sparkSession
    shared_dir(spark)  # registers a checkpoint folder when none is set
    # Range bounds come from a sample: both uses must see one and the same split.
    ranged = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order) \
        .withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
    offsets = parts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("_part").orderBy(*order)
    until = within.rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumns({"_row": F.row_number().over(within), "_until": F.sum(amount).over(until)}) \
        .join(F.broadcast(offsets), "_part").select(
            *df.columns, (F.col("_row") + F.col("_rows")).alias("position"),
            (F.col("_until") + F.col("_before")).alias("running"), "total")
