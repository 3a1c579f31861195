"""Statistical tests and summaries computed from Spark aggregates.

Every test here reduces the data with one or two aggregation passes to a
handful of sufficient statistics per group; only those rows reach the
pandas UDFs that evaluate p-values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.distributions import (chi2_sf_udf, f_sf_udf, t_quantile_udf,
                                                t_two_sided_udf)
from marketlens.session import ship_package


def value_histogram(df: DataFrame, group: str, value: str) -> DataFrame:
    """Counts per (group, value): the compact input of the order-statistic summaries."""
    return df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics of an integer-valued column per group.

    Quartiles interpolate linearly at position p*(n-1) of the sorted values;
    whiskers are the most extreme values within 1.5 IQR of the quartiles;
    outliers are counted beyond them.  The values are first reduced to a
    (group, value, count) histogram, so memory depends on the number of
    distinct values, not on the number of rows.
    """
    hist = value_histogram(df, group, value)
    quart = (hist.groupBy(group)
             .agg(F.sum("_w").alias("n"),
                  F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                               F.col("_w")).alias("_q")))
    quart = quart.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value)
    whiskers = (hist.join(quart, group)
                .groupBy(group, "n", "q1", "median", "q3")
                .agg(F.min(F.when(v >= lo, v)).cast("int").alias("lower_whisker"),
                     F.max(F.when(v <= hi, v)).cast("int").alias("upper_whisker"),
                     F.sum(F.when((v < lo) | (v > hi), F.col("_w")).otherwise(0))
                     .alias("_out")))
    # values outside the whiskers are exactly those beyond the 1.5 IQR fences
    return whiskers.select(group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                           F.col("_out").cast("long").alias("outliers"))


def anova_one_way(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way analysis of variance of ``value`` across ``group`` (one row)."""
    ship_package(df.sparkSession)
    per_group = (df.where(F.col(value).isNotNull()).groupBy(group)
                 .agg(F.count(F.lit(1)).alias("ni"),
                      F.avg(F.col(value).cast("double")).alias("mi"),
                      F.var_pop(F.col(value).cast("double")).alias("vi")))
    totals = per_group.agg(
        F.count(F.lit(1)).cast("int").alias("groups"),
        F.sum("ni").alias("n"),
        (F.sum(F.col("ni") * F.col("mi")) / F.sum("ni")).alias("grand"),
        F.sum(F.col("ni") * F.col("vi")).alias("ss_within"))
    between = (per_group.crossJoin(totals.select("grand"))
               .agg(F.sum(F.col("ni") * (F.col("mi") - F.col("grand")) ** 2).alias("ss_between")))
    res = totals.crossJoin(between)
    df_b = (F.col("groups") - 1).cast("int")
    df_w = (F.col("n") - F.col("groups")).cast("long")
    f = F.try_divide(F.col("ss_between") / df_b, F.col("ss_within") / df_w)
    return (res.select("groups", "n", df_b.alias("df_between"), df_w.alias("df_within"),
                       "ss_between", "ss_within", f.alias("f"))
            .withColumn("p_value", f_sf_udf("f", F.col("df_between").cast("double"),
                                            F.col("df_within").cast("double"))))


def welch_t_test(df: DataFrame, in_first: Column, value: str,
                 names: tuple[str, str] = ("first", "second"), level: float = 0.95) -> DataFrame:
    """Welch two-sample t test of ``value``: rows where ``in_first`` against the rest."""
    ship_package(df.sparkSession)
    a, b = names
    x = F.col(value).cast("double")
    one = df.where(F.col(value).isNotNull()).select(in_first.alias("_g"), x.alias("_x"))
    stats = one.agg(
        F.count(F.when(F.col("_g"), 1)).alias(f"n_{a}"),
        F.count(F.when(~F.col("_g"), 1)).alias(f"n_{b}"),
        F.avg(F.when(F.col("_g"), F.col("_x"))).alias(f"mean_{a}"),
        F.avg(F.when(~F.col("_g"), F.col("_x"))).alias(f"mean_{b}"),
        F.var_samp(F.when(F.col("_g"), F.col("_x"))).alias("_v1"),
        F.var_samp(F.when(~F.col("_g"), F.col("_x"))).alias("_v2"))
    u1 = F.col("_v1") / F.col(f"n_{a}")
    u2 = F.col("_v2") / F.col(f"n_{b}")
    with_u = stats.withColumn("_u1", u1).withColumn("_u2", u2)
    se = F.sqrt(F.col("_u1") + F.col("_u2"))
    diff = F.col(f"mean_{a}") - F.col(f"mean_{b}")
    dof = F.try_divide((F.col("_u1") + F.col("_u2")) ** 2,
                       F.col("_u1") ** 2 / (F.col(f"n_{a}") - 1)
                       + F.col("_u2") ** 2 / (F.col(f"n_{b}") - 1))
    res = with_u.select(f"n_{a}", f"n_{b}", f"mean_{a}", f"mean_{b}",
                        F.try_divide(diff, se).alias("t"), dof.alias("df"),
                        diff.alias("_diff"), se.alias("_se"))
    crit = t_quantile_udf(F.lit(0.5 + level / 2), F.col("df"))
    return (res.withColumn("p_value", t_two_sided_udf("t", "df"))
            .withColumn("_crit", crit)
            .withColumn("ci_low", F.col("_diff") - F.col("_crit") * F.col("_se"))
            .withColumn("ci_high", F.col("_diff") + F.col("_crit") * F.col("_se"))
            .drop("_diff", "_se", "_crit"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` in one aggregation pass.

    ``r`` is NULL when either column is constant.
    """
    # A constant column can get a tiny deviation from rounding, so its extremes decide.
    varies = {name: F.min(name) < F.max(name) for name in columns}
    exprs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            exprs.append(F.when(varies[a] & varies[b], r).alias(f"{a}|{b}"))
    wide = df.agg(*exprs)
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            r = F.col(f"`{a}|{b}`")
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
            if a != b:
                pairs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                      r.alias("r")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def chi_square_independence(df: DataFrame, row: str, col: str,
                            names: tuple[str, str] = ("row_values", "col_values")) -> DataFrame:
    """Pearson chi-square test of independence of two categorical columns.

    Every distinct value is a category and every cell of the R x C table
    counts, empty ones included.  The statistic is computed without building
    the table: sum((O-E)^2/E) = N * sum(O^2/(R*C)) - N over the non-empty
    cells.  For a 2x2 table Yates' correction is applied; there |O-E| is the
    same in all four cells, so it is read from one cell and
    sum(1/E) = N * sum(1/R) * sum(1/C).
    """
    ship_package(df.sparkSession)
    rn, cn = names
    cells = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("_o"))
    rows = cells.groupBy(row).agg(F.sum("_o").alias("_rsum"))
    cols = cells.groupBy(col).agg(F.sum("_o").alias("_csum"))
    r_stats = rows.agg(F.count(F.lit(1)).alias(rn), F.min("_rsum").alias("min_r"),
                       F.sum(1.0 / F.col("_rsum")).alias("inv_r"), F.min(row).alias("_r0"),
                       F.min_by("_rsum", row).alias("_row0_n"), F.sum("_rsum").alias("n"))
    c_stats = cols.agg(F.count(F.lit(1)).alias(cn), F.min("_csum").alias("min_c"),
                       F.sum(1.0 / F.col("_csum")).alias("inv_c"), F.min(col).alias("_c0"),
                       F.min_by("_csum", col).alias("_col0_n"))
    sums = (cells.join(rows, row).join(cols, col)
            .agg(F.sum(F.col("_o").cast("double") ** 2 / (F.col("_rsum") * F.col("_csum"))).alias("_s")))
    scal = r_stats.crossJoin(c_stats).crossJoin(sums)
    corner = (cells.join(F.broadcast(scal.select("_r0", "_c0")),
                         (F.col(row) == F.col("_r0")) & (F.col(col) == F.col("_c0")))
              .agg(F.coalesce(F.sum("_o"), F.lit(0)).alias("_o00")))
    res = scal.crossJoin(corner)
    n = F.col("n")
    plain = n * F.col("_s") - n
    dev = F.abs(F.col("_o00") - F.col("_row0_n") * F.col("_col0_n") / n)
    yates = (dev - 0.5) ** 2 * n * F.col("inv_r") * F.col("inv_c")
    is_2x2 = (F.col(rn) == 2) & (F.col(cn) == 2)
    stat = F.when(is_2x2, yates).otherwise(plain)
    dof = ((F.col(rn) - 1) * (F.col(cn) - 1)).cast("long")
    out = res.select("n", rn, cn, stat.alias("chi_square"), dof.alias("df"),
                     (F.col("min_r") * F.col("min_c") / n).alias("min_expected"))
    return (out.withColumn("p_value", chi2_sf_udf("chi_square", F.col("df").cast("double")))
            .select("n", rn, cn, "chi_square", "df", "p_value", "min_expected"))


def z_scores(df: DataFrame, columns: list[str], suffix: str = "_z") -> DataFrame:
    """Standardise columns with their mean and sample standard deviation.

    The statistics are one aggregated row broadcast to every task; a column
    with zero or undefined deviation gives NULL z values.
    """
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
                   *[F.when(F.min(c) < F.max(c), F.stddev_samp(F.col(c).cast("double")))
                     .alias(f"_s_{c}") for c in columns])
    out = df.crossJoin(F.broadcast(stats))
    for c in columns:
        sd = F.col(f"_s_{c}")
        out = out.withColumn(c + suffix, F.when(sd > 0, (F.col(c).cast("double")
                                                         - F.col(f"_m_{c}")) / sd))
    return out.drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


