"""Aggregates and statistics: counts, group moments, the binary t-test, correlations,
histograms, box statistics and scatter grids.

Every report is one or two grouped aggregates. Rows are unpivoted with ``inline`` when
several groupings share one pass, and partial aggregation runs before each shuffle, so
hot groups cost one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.functions.distributions import p_value


def _num(c: str) -> Column:
    return F.col(c).cast("double")


def value_counts(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per value of ``key`` (NULL is a value)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, key: Column | str, target: str, key_name: str | None = None) -> DataFrame:
    """(key, n, mean_<target>) per key."""
    k = F.col(key) if isinstance(key, str) else key
    if key_name:
        k = k.alias(key_name)
    return df.groupBy(k).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias(f"mean_{target}"))


def unpivot_keys(df: DataFrame, keys: dict[str, Column], value: str, key_type: str = "string",
                 extra: Sequence[str] = ()) -> DataFrame:
    """(dimension, group_value, value, *extra): one row per input row and key expression."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), expr.cast(key_type).alias("group_value"),
                 F.col(value).alias(value), *[F.col(e).alias(e) for e in extra])
        for name, expr in keys.items()
    ])))


def group_moments(df: DataFrame, flags: Sequence[str], target: str) -> DataFrame:
    """(flag, value, n, mean, sd, se) per flag and non-NULL value; NULL values join no group."""
    long = unpivot_keys(df, {f: F.col(f) for f in flags}, target, key_type="boolean")
    long = long.where(F.col("group_value").isNotNull())
    moments = long.groupBy("dimension", "group_value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("mean"), F.stddev_samp(target).alias("sd"))
    return moments.select(
        F.col("dimension").alias("flag"), F.col("group_value").alias("value"), "n", "mean", "sd",
        (F.col("sd") / F.sqrt(F.col("n").cast("double"))).alias("se"))


def binary_t_test(df: DataFrame, flags: Sequence[str], target: str, alpha: float = 0.10) -> DataFrame:
    """Welch's t statistic with pooled degrees of freedom, per two-valued column.

    abs_t = |m1 - m2| / sqrt(s1^2/n1 + s2^2/n2), dof = n1 + n2 - 2, p two-sided. The
    verdict is significant when p < ``alpha`` (abs_t above the 0.95 quantile of t(dof)).
    Not two-valued: 'column not binary' with NULL statistics. A group with fewer than 2
    rows or a zero denominator: NULL abs_t, p and verdict, dof still given.
    """
    spark = df.sparkSession
    moments = group_moments(df, flags, target)
    per_flag = moments.groupBy("flag").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.max(F.when(F.col("value"), F.col("n"))).alias("n1"),
        F.max(F.when(F.col("value"), F.col("mean"))).alias("m1"),
        F.max(F.when(F.col("value"), F.col("sd"))).alias("s1"),
        F.max(F.when(~F.col("value"), F.col("n"))).alias("n2"),
        F.max(F.when(~F.col("value"), F.col("mean"))).alias("m2"),
        F.max(F.when(~F.col("value"), F.col("sd"))).alias("s2"),
    )
    names = spark.createDataFrame([(f,) for f in flags], "flag string")
    joined = names.join(F.broadcast(per_flag), "flag", "left")
    binary = F.coalesce(F.col("n_values"), F.lit(0)) == 2
    se2 = F.col("s1") ** 2 / F.col("n1") + F.col("s2") ** 2 / F.col("n2")
    valid = binary & (F.col("n1") >= 2) & (F.col("n2") >= 2) & (se2 > 0)
    abs_t = F.when(valid, F.abs(F.col("m1") - F.col("m2")) / F.sqrt(se2))
    dof = F.when(binary, F.col("n1") + F.col("n2") - 2).cast("long")
    stats = joined.select("flag", binary.alias("binary"), abs_t.alias("abs_t"), dof.alias("dof"))
    with_p = stats.withColumn("p", F.when(F.col("abs_t").isNotNull(), p_value(F.col("abs_t"), F.col("dof").cast("double"))))
    verdict = (F.when(~F.col("binary"), F.lit("column not binary"))
               .when(F.col("p").isNull(), F.lit(None).cast("string"))
               .when(F.col("p") < alpha, F.lit("Variable significant"))
               .otherwise(F.lit("Variable not significant")))
    return with_p.select("flag", "abs_t", "dof", "p", verdict.alias("verdict"))


def _pearson(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    r = F.when(ok, sxy / F.sqrt(sxx * syy))
    # Rounding can push |r| a hair past 1 for exactly collinear columns.
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


_SUMS = ("n", "x", "y", "xx", "yy", "xy")


def _pair_sums(cols: Sequence[str], shift: np.ndarray):
    """One row for each pair of columns with the sums of a task over rows where both are present."""
    first, second = np.triu_indices(len(cols))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros((len(cols), len(cols))) for name in _SUMS}
        for batch in batches:
            values = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in cols]) - shift
            there = np.column_stack([batch[c].is_valid().to_numpy(zero_copy_only=False) for c in cols]).astype(float)
            values = np.where(there > 0, values, 0.0)
            squares = values * values
            for name, left, right in (("n", there, there), ("x", values, there), ("y", there, values), ("xx", squares, there),
                                      ("yy", there, squares), ("xy", values, values)):
                sums[name] += left.T @ right
        yield pa.RecordBatch.from_pydict({"a": pa.array(first, pa.int32()), "b": pa.array(second, pa.int32())}
                                         | {name: pa.array(total[first, second]) for name, total in sums.items()})
    return rows


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, n, r) for each two of ``cols``, and each with itself, over rows where both are non-NULL (pair by pair).

    Each task multiplies its rows' values and their presence into one matrix of sums for all pairs, so no row is copied and a task sends
    one row for each pair. Values are taken relative to about their mean, a whole number, which keeps sums of whole numbers exact and
    others precise. r is NULL when n < 2 or either column is constant there. Booleans count as 1 and 0.
    """
    spark = df.sparkSession
    numbers = df.select(*[_num(c).alias(f"c{i}") for i, c in enumerate(cols)])
    means = numbers.agg(*[F.avg(c) for c in numbers.columns]).first()
    shift = np.round([m or 0.0 for m in means])
    sums = numbers.mapInArrow(_pair_sums(numbers.columns, shift), "a int, b int, " + ", ".join(f"{name} double" for name in _SUMS))
    total = sums.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in _SUMS])
    names = spark.createDataFrame([(i, a, j, b) for i, a in enumerate(cols) for j, b in enumerate(cols[i:], i)],
                                  "a int, col_a string, b int, col_b string")
    # About the mean, a constant column's squares are rounding errors of its squares.
    about = lambda square, one, other: F.col(square) - F.col(one) * F.col(other) / F.nullif(F.col("n"), F.lit(0.0))
    varied = lambda square, one: F.when(about(square, one, one) > 1e-13 * F.col(square), about(square, one, one)).otherwise(0.0)
    out = names.join(F.broadcast(total), ["a", "b"], "left")
    return out.select("col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      _pearson(F.col("n"), varied("xx", "x"), varied("yy", "y"), about("xy", "x", "y")).alias("r"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, over rows with no NULL in any column.

    The diagonal is 1 for a non-constant column and NULL otherwise; r(a, b) = r(b, a).
    """
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    complete = df.where(keep)
    upper = pairwise_correlations(complete, cols)
    forward = F.struct(F.col("col_a"), F.col("col_b"), F.col("r"))
    mirrored = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), F.col("r"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(forward)).otherwise(F.array(forward, mirrored))
    return upper.select(F.inline(both))


def histogram(df: DataFrame, col: str, low: int, high: int, bins: int) -> DataFrame:
    """(bin, frequency) over equal-width bins [lo, hi), the last one closed at ``high``.

    NULL and out-of-range values are dropped; every bin appears, empty ones with 0;
    ``bin`` is the left edge.
    """
    spark = df.sparkSession
    width = (high - low) / bins
    v = F.col(col)
    kept = df.where(v.isNotNull() & (v >= low) & (v <= high))
    idx = F.least(F.floor((v - F.lit(low)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = kept.groupBy(idx.alias("i")).agg(F.count(F.lit(1)).alias("frequency"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("i"))
    out = all_bins.join(F.broadcast(counts), "i", "left")
    edge = (F.lit(low) + F.col("i") * F.lit(width))
    edge = edge.cast("int") if float(width).is_integer() and isinstance(low, int) else edge
    return out.select(edge.alias("bin"), F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency")).orderBy("bin")


def value_histogram(long: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """(dimension, group_value, value, cnt): equal values counted once per group.

    Repartitioned on (dimension, group_value) so the statistics and the whisker pass that
    follow reuse one partitioning. A group's size here is its number of distinct values.
    """
    counted = (long.where(F.col("group_value").isNotNull() & F.col(value).isNotNull())
               .groupBy("dimension", "group_value", value).agg(F.count(F.lit(1)).alias("cnt")))
    n = partitions or long.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return counted.repartition(int(n), "dimension", "group_value")


def box_stats_from_histogram(hist: DataFrame, value: str) -> DataFrame:
    """Quartiles (linear interpolation at p (n - 1)), mean and whiskers per group.

    lo is the smallest value not below q1 - 1.5 iqr, capped at q1; hi the largest not
    above q3 + 1.5 iqr, at least q3.
    """
    v = F.col(value)
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt"))
    stats = hist.groupBy("dimension", "group_value").agg(
        F.sum("cnt").alias("n"),
        (F.sum(v.cast("decimal(38,0)") * F.col("cnt")).cast("double") / F.sum("cnt")).alias("mean"),
        q.alias("q"),
    ).select("dimension", "group_value", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3"), "mean")
    iqr = F.col("q3") - F.col("q1")
    fenced = hist.join(stats, ["dimension", "group_value"]).groupBy("dimension", "group_value").agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * iqr, v)).alias("lo_in"),
        F.max(F.when(v <= F.col("q3") + 1.5 * iqr, v)).alias("hi_in"))
    out = stats.join(fenced, ["dimension", "group_value"])
    return out.select(
        "dimension", "group_value", F.col("n").cast("long").alias("n"), "q1", "median", "q3", "mean",
        F.least(F.col("lo_in").cast("double"), F.col("q1")).alias("lo"),
        F.greatest(F.col("hi_in").cast("double"), F.col("q3")).alias("hi"))


def box_stats(long: DataFrame, value: str) -> DataFrame:
    """Box statistics of ``value`` per (dimension, group_value) from unpivoted rows."""
    return box_stats_from_histogram(value_histogram(long, value), value)


def box_outliers(long: DataFrame, stats: DataFrame, value: str, row_cols: Sequence[str],
                 broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Rows whose value lies strictly outside their group's whiskers.

    The outlying (group, value) combinations are found on the per-group histogram first;
    rows are then matched on (dimension, group_value, value), which spreads a hot group
    over its outlying values instead of sending all its rows to one task.
    """
    hist = value_histogram(long, value)
    keys = ["dimension", "group_value", value]
    outlying = (hist.join(stats.select("dimension", "group_value", "lo", "hi"), ["dimension", "group_value"])
                .where((F.col(value) < F.col("lo")) | (F.col(value) > F.col("hi"))).select(*keys))
    outlying = outlying.checkpoint(eager=True)
    side = F.broadcast(outlying) if outlying.count() <= broadcast_max_rows else outlying
    rows = long.where(F.col("group_value").isNotNull())
    return rows.join(side, keys, "left_semi").select("dimension", "group_value", *row_cols)


def approx_box_stats(long: DataFrame, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact n and mean with approximate quartiles, in one mergeable-sketch aggregate.

    Each task builds a quantile summary per group (rank error about n / accuracy) and only
    the summaries are shuffled, so even a group holding a third of all rows stays cheap.
    """
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    agg = (long.where(F.col("group_value").isNotNull() & v.isNotNull())
           .groupBy("dimension", "group_value")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(v.cast("decimal(38,0)")).alias("total"), q.alias("q")))
    return agg.select("dimension", "group_value", F.col("n").cast("long").alias("n"),
                      F.col("q")[0].cast("double").alias("q1"), F.col("q")[1].cast("double").alias("median"),
                      F.col("q")[2].cast("double").alias("q3"),
                      (F.col("total").cast("double") / F.col("n")).alias("mean"))


def scatter_density(df: DataFrame, x_steps: dict[str, int], y: str, y_step: int) -> DataFrame:
    """(x_name, x_bin, y_bin, n): counts on grids of y against each x, floor-binned.

    One pass: each row yields one (x_name, x_bin, y_bin) per grid, then one count.
    """
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("x_name"), F.floor(F.col(x) / F.lit(step)).cast("long").alias("x_bin"),
                 F.floor(F.col(y) / F.lit(y_step)).cast("long").alias("y_bin"))
        for x, step in x_steps.items()
    ])))
    kept = cells.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return kept.groupBy("x_name", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
