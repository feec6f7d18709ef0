"""SQL-callable URL functions: ``entro(s)`` and ``digit(s)``.

They are SQL functions with expression bodies, so a query calling them is planned and
code-generated like any built-in; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Entropy of the characters of s after stripping outer white space (see functions.text).
ENTROPY_SQL = r"""
aggregate(
  array_sort(regexp_extract_all(
    regexp_replace(s, '^[\\s\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+|[\\s\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+$', ''),
    '(?s).', 0)),
  named_struct('prev', CAST(NULL AS STRING), 'run', 0, 'n', 0, 'acc', CAST(0.0 AS DOUBLE)),
  (st, ch) -> IF(ch = st.prev,
                 named_struct('prev', ch, 'run', st.run + 1, 'n', st.n + 1, 'acc', st.acc),
                 named_struct('prev', ch, 'run', 1, 'n', st.n + 1,
                              'acc', st.acc + IF(st.run > 1, st.run * log2(st.run), 0.0))),
  st -> IF(st.n > 0, log2(st.n) - (st.acc + IF(st.run > 1, st.run * log2(st.run), 0.0)) / st.n, 0.0))
"""

DIGITS_SQL = r"regexp_count(s, '\\p{Nd}')"


def register_url_functions(spark: SparkSession) -> None:
    """Register ``entro`` and ``digit`` as temporary SQL functions of the session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION entro(s STRING) RETURNS DOUBLE RETURN {ENTROPY_SQL}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION digit(s STRING) RETURNS INT RETURN {DIGITS_SQL}")
