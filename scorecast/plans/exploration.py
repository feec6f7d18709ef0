"""The numbers behind the exploration charts, as distributed aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.functions import calendar as cal
from scorecast.operators import ordering
from scorecast.operators import stats as st
from scorecast.plans import common


def subreddit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.value_counts(common.train(spark, data_dir), "subreddit")


def mean_score_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    df = common.train(spark, data_dir)
    out = st.group_mean(df, cal.hour_of_day("created_utc"), "score", key_name="hour")
    return out.select("hour", "n", F.col("mean_score"))


def mean_score_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    df = common.train(spark, data_dir)
    out = st.group_mean(df, cal.day_name("created_utc"), "score", key_name="day_of_week")
    return out.select("day_of_week", "n", "mean_score")


def score_moments_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.group_moments(common.train(spark, data_dir), preset.FLAGS, preset.LABEL)


def binary_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.binary_t_test(common.train(spark, data_dir), preset.FLAGS, preset.LABEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.correlation_matrix(common.train(spark, data_dir), preset.CORRELATION_MATRIX_COLUMNS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric feature columns of the train feature table."""
    from scorecast.plans.encoding import build_features

    train = build_features(spark, data_dir).where(F.col("split") == "train")
    cols = preset.FEATURE_CORRELATION_COLUMNS
    return st.pairwise_correlations(train, cols).where(F.col("col_a") != F.col("col_b"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.histogram(common.train(spark, data_dir), preset.LABEL, preset.HIST_LOW, preset.HIST_HIGH,
                        preset.HIST_BINS)


def box_keys(dimensions: list[str]) -> dict[str, Column]:
    """Key expression per box-plot dimension, as text."""
    derived = {
        "day_of_week": cal.day_name("created_utc"),
        "hour": cal.hour_of_day("created_utc").cast("string"),
    }
    return {d: derived.get(d, F.col(d)) for d in dimensions}


def _box_long(df: DataFrame, dimensions: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    return st.unpivot_keys(df, box_keys(dimensions), preset.LABEL, extra=extra)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.box_stats(_box_long(common.train(spark, data_dir), preset.BOX_DIMENSIONS), preset.LABEL)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _box_long(common.train(spark, data_dir), preset.OUTLIER_DIMENSIONS, extra=("id",))
    stats = st.box_stats(long, preset.LABEL)
    return st.box_outliers(long, stats, preset.LABEL, ["id", preset.LABEL])


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_box_stats(_box_long(common.train(spark, data_dir), preset.BOX_DIMENSIONS), preset.LABEL)


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.scatter_density(common.train(spark, data_dir), preset.SCATTER_X_STEPS, preset.LABEL,
                              preset.SCATTER_Y_STEP)


def sorted_head(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    """First rows in author order (NULL last), then id, then score."""
    order = [F.asc_nulls_last("author"), F.asc("id"), F.asc("score")]
    head = ordering.sorted_head(common.train(spark, data_dir).select("author", "id", "score"), order, n)
    return head.select("position", "author", "id", "score")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    order = [F.asc("id"), F.asc("score"), F.asc_nulls_last("title")]
    head = ordering.sorted_head(common.test(spark, data_dir).select("id", "score", "title"), order, n)
    return head.select("position", "id", "score", "title")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations, score histogram, box statistics by six keys and two scatter grids, as
    one long table: (section, dimension, group_value, stat, value)."""
    def as_long(df: DataFrame, section: str, dim: Column, group: Column, stats: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(section).alias("section"), dim.cast("string").alias("dimension"),
                     group.cast("string").alias("group_value"), F.lit(s).alias("stat"),
                     F.col(s).cast("double").alias("value"))
            for s in stats])))

    corr = as_long(correlation_matrix(spark, data_dir), "correlation", F.col("col_a"), F.col("col_b"), ["r"])
    hist = as_long(score_histogram(spark, data_dir), "score_histogram", F.lit("score"), F.col("bin"), ["frequency"])
    box = as_long(box_stats(spark, data_dir), "box_stats", F.col("dimension"), F.col("group_value"),
                  ["n", "q1", "median", "q3", "mean", "lo", "hi"])
    grid = as_long(scatter_density(spark, data_dir), "scatter_density", F.col("x_name"),
                   F.concat_ws(",", F.col("x_bin").cast("string"), F.col("y_bin").cast("string")), ["n"])
    return corr.unionByName(hist).unionByName(box).unionByName(grid)


# Expected-result SQL (DuckDB dialect, tables registered under their names) for tests.
_TRAIN = "SELECT * FROM submissions WHERE created_utc >= 1141171200 AND created_utc < 1143849600"
_TEST = "SELECT * FROM submissions WHERE created_utc >= 1143849600 AND created_utc < 1146441600"

SUBREDDIT_COUNTS_SQL = f"SELECT subreddit, CAST(count(*) AS BIGINT) AS n FROM ({_TRAIN}) GROUP BY subreddit"

MEAN_SCORE_BY_HOUR_SQL = f"""
SELECT CAST(((created_utc % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n, avg(score) AS mean_score
FROM ({_TRAIN}) GROUP BY 1"""

MEAN_SCORE_BY_DAY_SQL = f"""
SELECT dayname(make_timestamp(created_utc * 1000000)) AS day_of_week,
       CAST(count(*) AS BIGINT) AS n, avg(score) AS mean_score
FROM ({_TRAIN}) GROUP BY 1"""

SCORE_MOMENTS_BY_FLAG_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS flag, {f} AS value, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean,
               stddev_samp(score) AS sd, stddev_samp(score) / sqrt(count(*)) AS se
        FROM ({_TRAIN}) WHERE {f} IS NOT NULL GROUP BY {f}"""
    for f in preset.FLAGS)

SCORE_HISTOGRAM_SQL = f"""
WITH b AS (SELECT CAST(range AS INTEGER) AS i FROM range(24)),
     c AS (SELECT least(CAST(floor(score / 25.0) AS INTEGER), 23) AS i, count(*) AS f
           FROM ({_TRAIN}) WHERE score >= 0 AND score <= 600 GROUP BY 1)
SELECT CAST(b.i * 25 AS INTEGER) AS bin, CAST(coalesce(c.f, 0) AS BIGINT) AS frequency
FROM b LEFT JOIN c USING (i)"""

SCATTER_DENSITY_SQL = f"""
SELECT 'created_utc' AS x_name, CAST(floor(created_utc / 3600.0) AS BIGINT) AS x_bin,
       CAST(floor(score / 25.0) AS BIGINT) AS y_bin, CAST(count(*) AS BIGINT) AS n
FROM ({_TRAIN}) WHERE created_utc IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'num_comments', CAST(floor(num_comments / 10.0) AS BIGINT), CAST(floor(score / 25.0) AS BIGINT),
       CAST(count(*) AS BIGINT)
FROM ({_TRAIN}) WHERE num_comments IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2, 3"""

_BOX_LONG = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({e} AS VARCHAR) AS group_value, score, id FROM ({_TRAIN})"
    for d, e in [("author", "author"), ("domain", "domain"), ("subreddit", "subreddit"),
                 ("subreddit_type", "subreddit_type"),
                 ("day_of_week", "dayname(make_timestamp(created_utc * 1000000))"),
                 ("hour", "((created_utc % 86400 + 86400) % 86400) // 3600")])

BOX_STATS_SQL = f"""
WITH l AS ({_BOX_LONG}),
s AS (SELECT dimension, group_value, CAST(count(*) AS BIGINT) AS n,
             quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
             quantile_cont(score, 0.75) AS q3, avg(score) AS mean
      FROM l WHERE group_value IS NOT NULL GROUP BY 1, 2),
w AS (SELECT l.dimension, l.group_value,
             min(CASE WHEN score >= q1 - 1.5 * (q3 - q1) THEN score END) AS lo_in,
             max(CASE WHEN score <= q3 + 1.5 * (q3 - q1) THEN score END) AS hi_in
      FROM l JOIN s USING (dimension, group_value) GROUP BY 1, 2)
SELECT dimension, group_value, n, q1, median, q3, mean,
       least(CAST(lo_in AS DOUBLE), q1) AS lo, greatest(CAST(hi_in AS DOUBLE), q3) AS hi
FROM s JOIN w USING (dimension, group_value)"""

BOX_OUTLIERS_SQL = f"""
WITH b AS ({BOX_STATS_SQL}), l AS ({_BOX_LONG})
SELECT l.dimension, l.group_value, l.id, l.score
FROM l JOIN b USING (dimension, group_value)
WHERE l.dimension IN ('author', 'domain', 'subreddit') AND (l.score < b.lo OR l.score > b.hi)"""

SORTED_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY author ASC NULLS LAST, id, score) AS INTEGER) AS position,
       author, id, score
FROM ({_TRAIN}) ORDER BY author ASC NULLS LAST, id, score LIMIT 300"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id, score, title ASC NULLS LAST) AS INTEGER) AS position,
       id, score, title
FROM ({_TEST}) ORDER BY id, score, title ASC NULLS LAST LIMIT 5"""


def _corr_sql(a: str, b: str, source: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(regr_count({y}, {x}) AS BIGINT) AS n,
       CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END AS r
FROM {source}"""


_MATRIX = preset.CORRELATION_MATRIX_COLUMNS
_COMPLETE = f"({_TRAIN}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _MATRIX)
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT col_a, col_b, r FROM ({_corr_sql(a, b, '(SELECT * FROM ' + _COMPLETE + ')')})"
    for a in _MATRIX for b in _MATRIX)
