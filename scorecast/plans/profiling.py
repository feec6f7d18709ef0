"""Profiling the raw columns of the train month and deciding what to prune.

Every job here reads one shared profile: one pass over the table, whatever the number
of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.operators import profile as pf
from scorecast.plans import common


def train_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.column_profile(common.train(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, NULLs, distinct values, NULL share and largest-group share per column."""
    return train_profile(spark, data_dir).select(
        "column_name", "n_rows", "n_null", "n_distinct", "null_share", "top_share")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.null_profile(common.train(spark, data_dir)).select("column_name", "n_null")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_profile(spark, data_dir).select("column_name", "n_distinct")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    p = train_profile(spark, data_dir)
    return p.where(pf.is_constant(p)).select("column_name")


def placeholder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    p = train_profile(spark, data_dir)
    return p.where(pf.is_placeholder(p)).select("column_name")


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pf.null_profile(common.train(spark, data_dir))
    return p.where(pf.is_sparse(preset.SPARSE_SHARE)).select("column_name", "null_share")


def dominant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    p = train_profile(spark, data_dir)
    return p.where(pf.is_dominant(preset.DOMINANT_SHARE)).select("column_name", "top_share")


def prune_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column with its drop reason, or NULL when kept."""
    return pf.prune_reasons(train_profile(spark, data_dir), preset.EMBED_COLUMNS, preset.REDUNDANT_COLUMNS,
                            preset.NEVER_DROP, preset.SPARSE_SHARE, preset.DOMINANT_SHARE)


def prune_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dropped column with the first matching reason."""
    return prune_reasons(spark, data_dir).where(F.col("reason").isNotNull()).select("column_name", "reason")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values per column, for very large dumps."""
    return pf.approx_distinct_counts(common.train(spark, data_dir))


# Expected-result SQL (DuckDB dialect, tables registered under their names) for tests: one
# SELECT per raw column of the submissions schema, unioned.
def _raw_fields() -> list[tuple[str, str]]:
    from scorecast.sources.submissions import SUBMISSIONS_DDL

    fields, depth, start = [], 0, 0
    for i, ch in enumerate(SUBMISSIONS_DDL + ","):
        depth += ch == "<"
        depth -= ch == ">"
        if ch == "," and depth == 0:
            name, dtype = SUBMISSIONS_DDL[start:i].strip().split(" ", 1)
            fields.append((name, dtype))
            start = i + 1
    return fields


def _raw_columns() -> list[str]:
    return [name for name, _ in _raw_fields()]


_TRAIN = "SELECT * FROM submissions WHERE created_utc >= 1141171200 AND created_utc < 1143849600"


def _per_column(select: str) -> str:
    return f"WITH t AS ({_TRAIN}) " + " UNION ALL ".join(select.format(c=c) for c in _raw_columns())


COLUMN_PROFILE_SQL = _per_column("""
SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("{c}") AS BIGINT) AS n_null,
       CAST(count(DISTINCT "{c}") AS BIGINT) AS n_distinct,
       CAST(count(*) - count("{c}") AS DOUBLE) / count(*) AS null_share,
       CAST((SELECT max(k) FROM (SELECT count(*) AS k FROM t GROUP BY "{c}")) AS DOUBLE) / count(*) AS top_share
FROM t""")

NULL_COUNTS_SQL = _per_column("""
SELECT '{c}' AS column_name, CAST(count(*) - count("{c}") AS BIGINT) AS n_null FROM t""")

DISTINCT_COUNTS_SQL = _per_column("""
SELECT '{c}' AS column_name, CAST(count(DISTINCT "{c}") AS BIGINT) AS n_distinct FROM t""")

CONSTANT_COLUMNS_SQL = f"""
SELECT column_name FROM ({COLUMN_PROFILE_SQL}) WHERE n_rows > 0 AND n_distinct + (n_null > 0)::INT = 1"""

SPARSE_COLUMNS_SQL = f"SELECT column_name, null_share FROM ({COLUMN_PROFILE_SQL}) WHERE null_share >= 0.8"

DOMINANT_COLUMNS_SQL = f"SELECT column_name, top_share FROM ({COLUMN_PROFILE_SQL}) WHERE top_share >= 0.9"

_TWO_GROUPS = 'count(DISTINCT "{c}") + CAST(count(*) > count("{c}") AS INTEGER) = 2'
_PLACEHOLDER_TEXT = (
    "SELECT '{c}' AS column_name FROM t HAVING " + _TWO_GROUPS
    + """ AND ((count(*) > count("{c}") AND bool_or("{c}" = ''))
         OR (count(*) = count("{c}") AND bool_or("{c}" = '[deleted]') AND bool_or("{c}" = '')))""")
_PLACEHOLDER_LIST = (
    "SELECT '{c}' AS column_name FROM t HAVING " + _TWO_GROUPS
    + """ AND count(*) > count("{c}") AND bool_or(len("{c}") = 0)""")

PLACEHOLDER_COLUMNS_SQL = f"WITH t AS ({_TRAIN}) " + " UNION ALL ".join(
    (_PLACEHOLDER_TEXT if dtype == "string" else _PLACEHOLDER_LIST).format(c=name)
    for name, dtype in _raw_fields() if dtype == "string" or dtype.startswith("array<"))
