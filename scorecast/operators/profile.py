"""Column profiling and the pruning rules, from one pass over the table.

The table is unpivoted to (column, value) pairs and counted per pair. That one aggregate
feeds every rule: NULL counts, distinct counts, the largest group and the placeholder
checks. Partial aggregation runs before the shuffle, so a hot value (for instance a
column that is NULL on most rows) costs one row per task, not one per input row.

Values are compared by content: scalars by their text form, lists and structs by their
JSON form (NULL stays NULL, an empty list is '[]', a struct of NULL fields is '{}').
Values longer than ``digest_over`` characters are compared by their MD5 digest, which
bounds the shuffle width for long texts; two different values would have to share a
128-bit digest to be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

_PROFILE_SCHEMA = "column_index int, column_name string, kind string"


def _kind(dtype) -> str:
    if isinstance(dtype, StringType):
        return "text"
    if isinstance(dtype, ArrayType):
        return "list"
    if isinstance(dtype, (StructType, MapType)):
        return "struct"
    return "scalar"


def _value_key(c: Column, kind: str, digest_over: int | None) -> Column:
    text = F.to_json(c) if kind in ("list", "struct") else c.cast("string")
    if kind == "scalar" or digest_over is None:
        return text
    return F.when(F.length(text) <= digest_over, F.concat(F.lit("v"), text)).otherwise(
        F.concat(F.lit("h"), F.md5(text)))


def _key_literal(kind: str, raw: str, digest_over: int | None) -> str:
    return raw if kind == "scalar" or digest_over is None else "v" + raw


def column_profile(df: DataFrame, digest_over: int | None = 64) -> DataFrame:
    """One row per column of ``df``.

    Columns: column_name, kind, n_rows, n_null, n_distinct (non-NULL values), n_groups
    (distinct values with NULL as one), null_share, top_share (largest group, NULL included,
    over n_rows), and has_empty_text / has_deleted / has_empty_list placeholder flags.
    An empty table gives zero counts and NULL shares.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    kinds = [_kind(f.dataType) for f in fields]
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("c"), _value_key(F.col(f"`{f.name}`"), k, digest_over).alias("v"))
        for i, (f, k) in enumerate(zip(fields, kinds))
    ])))
    counts = pairs.groupBy("c", "v").agg(F.count(F.lit(1)).alias("cnt"))
    empty_text = F.lit(_key_literal("text", "", digest_over))
    deleted = F.lit(_key_literal("text", "[deleted]", digest_over))
    empty_list = F.lit(_key_literal("list", "[]", digest_over))
    per_column = counts.groupBy("c").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("cnt")).otherwise(F.lit(0))).alias("n_null"),
        F.count("v").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_groups"),
        F.max("cnt").alias("top"),
        F.max(F.col("v") == empty_text).alias("has_empty_text"),
        F.max(F.col("v") == deleted).alias("has_deleted"),
        F.max(F.col("v") == empty_list).alias("has_empty_list"),
    )
    names = spark.createDataFrame([(i, f.name, k) for i, (f, k) in enumerate(zip(fields, kinds))], _PROFILE_SCHEMA)
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    joined = names.join(F.broadcast(per_column), names.column_index == per_column.c, "left")
    return joined.select(
        "column_index", "column_name", "kind",
        n_rows.alias("n_rows"),
        F.coalesce(F.col("n_null"), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce(F.col("n_groups"), F.lit(0)).cast("long").alias("n_groups"),
        F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double")).alias("null_share"),
        F.try_divide(F.col("top").cast("double"), F.col("n_rows").cast("double")).alias("top_share"),
        (F.col("kind") == "text") & F.coalesce(F.col("has_empty_text"), F.lit(False)),
        (F.col("kind") == "text") & F.coalesce(F.col("has_deleted"), F.lit(False)),
        (F.col("kind") == "list") & F.coalesce(F.col("has_empty_list"), F.lit(False)),
    ).toDF("column_index", "column_name", "kind", "n_rows", "n_null", "n_distinct", "n_groups",
           "null_share", "top_share", "has_empty_text", "has_deleted", "has_empty_list")


def is_constant(profile: DataFrame) -> Column:
    """Exactly one distinct value, NULL counting as a value."""
    return (F.col("n_rows") > 0) & (F.col("n_groups") == 1)


def is_placeholder(profile: DataFrame) -> Column:
    """Values are exactly {NULL, ''}, {NULL, []} or {'[deleted]', ''}."""
    two = (F.col("n_rows") > 0) & (F.col("n_groups") == 2)
    has_null = F.col("n_null") > 0
    return two & (
        (has_null & F.col("has_empty_text"))
        | (has_null & F.col("has_empty_list"))
        | (~has_null & F.col("has_deleted") & F.col("has_empty_text"))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, n_rows, n_null, null_share) per column, from one aggregate that shuffles one row per task."""
    n = F.count(F.lit(1)).alias("n_rows")
    counts = df.agg(n, *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(df.columns)])
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), F.col(f"null_{i}").alias("n_null"))
                     for i, c in enumerate(df.columns)])
    return counts.select(F.inline(each)).withColumn(
        "null_share", F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double")))


def is_sparse(threshold: float) -> Column:
    return (F.col("n_rows") > 0) & (F.col("null_share") >= F.lit(threshold))


def is_dominant(threshold: float) -> Column:
    return (F.col("n_rows") > 0) & (F.col("top_share") >= F.lit(threshold))


def prune_reasons(profile: DataFrame, embed: list[str], redundant: list[str], never_drop: list[str],
                  sparse_share: float, dominant_share: float) -> DataFrame:
    """Every column with the first matching drop reason, or NULL when it is kept.

    Order: single_or_placeholder, embed, sparse, dominant, redundant. ``never_drop``
    columns always get NULL.
    """
    name = F.col("column_name")
    reason = (
        F.when(name.isin(never_drop), F.lit(None).cast("string"))
        .when(is_constant(profile) | is_placeholder(profile), F.lit("single_or_placeholder"))
        .when(name.isin(embed), F.lit("embed"))
        .when(is_sparse(sparse_share), F.lit("sparse"))
        .when(is_dominant(dominant_share), F.lit("dominant"))
        .when(name.isin(redundant), F.lit("redundant"))
    )
    return profile.select("column_index", "column_name", reason.alias("reason"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the non-NULL distinct values of every column, in one pass.

    Rows are unpivoted to (column, value) and one sketch is kept per column and task; only
    the fixed-size sketches are shuffled, so the cost does not grow with the number of
    distinct values.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    kinds = [_kind(f.dataType) for f in fields]
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("column_index"), _value_key(F.col(f"`{f.name}`"), k, None).alias("v"))
        for i, (f, k) in enumerate(zip(fields, kinds))
    ])))
    sketches = pairs.groupBy("column_index").agg(F.approx_count_distinct("v", rsd).alias("n_distinct_approx"))
    names = spark.createDataFrame([(i, f.name, k) for i, (f, k) in enumerate(zip(fields, kinds))], _PROFILE_SCHEMA)
    out = names.join(F.broadcast(sketches), "column_index", "left")
    return out.select("column_name", F.coalesce(F.col("n_distinct_approx"), F.lit(0)).cast("long").alias("n_distinct_approx"))
