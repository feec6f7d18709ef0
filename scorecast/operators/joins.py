"""Joining a keyed lookup table onto a large table without losing or multiplying rows.

A lookup has one row per key. Three strategies, chosen by size and key frequency:

* The lookup's rows and the length of its texts are measured first; at or under ``broadcast_max_bytes`` it is
  broadcast and the large side is never shuffled.
* Otherwise both sides are shuffled on the key and merged. This is asked for by a hint, as Spark estimates a checkpointed lookup
  by the compressed files it came from, and would send hundreds of megabytes to every task. When the lookup carries the number of
  rows per key (``freq``), keys that hold at least ``hot_share`` of all rows are split:
  their rows on the large side get one of ``salt_buckets`` salts and the lookup row is
  copied once per salt, so one hot key is spread over many tasks. Hot keys are few by
  construction (at most 1 / hot_share of them), so the set used to mark them is small.
* Spark's adaptive skew-join splitting stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_BYTES = 64 << 20
HOT_SHARE = 0.001
SALT_BUCKETS = 64


def _key_condition(left_key: str, right_key: str, null_safe: bool) -> Column:
    left, right = F.col(left_key), F.col(right_key)
    return left.eqNullSafe(right) if null_safe else left == right


def measured_bytes(lookup: DataFrame) -> int:
    """About how much memory the rows of a lookup take: their texts, and 16 bytes for each column."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in lookup.dtypes if kind in ("string", "binary")]
    rows, length = lookup.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)))).first()
    return rows * 16 * len(lookup.columns) + (length or 0)


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, *, null_safe: bool = False,
                freq: str | None = None, total_rows: int | None = None,
                broadcast_max_bytes: int = BROADCAST_MAX_BYTES, hot_share: float = HOT_SHARE,
                salt_buckets: int = SALT_BUCKETS, salt_cols: list[str] | None = None) -> DataFrame:
    """Left-join ``lookup`` (unique ``key``) onto ``df``: every row of ``df`` kept once.

    ``null_safe`` lets a NULL key match the lookup's NULL-key row. The lookup's other
    columns are appended; the key column is not repeated. The lookup should be a written
    or checkpointed table, so counting it does not recompute it.
    """
    prefix = "__lookup_"
    right = lookup.select(*[F.col(c).alias(prefix + c) for c in lookup.columns])
    rkey = prefix + key
    value_cols = [c for c in lookup.columns if c != key]
    out_cols = [F.col(c) for c in df.columns] + [F.col(prefix + c).alias(c) for c in value_cols]
    if measured_bytes(lookup) <= broadcast_max_bytes:
        joined = df.join(F.broadcast(right), _key_condition(key, rkey, null_safe), "left")
        return joined.select(*out_cols)
    if freq is None:
        joined = df.join(right.hint("merge"), _key_condition(key, rkey, null_safe), "left")
        return joined.select(*out_cols)
    if total_rows is None:
        total_rows = int(lookup.agg(F.sum(freq)).first()[0] or 0)
    hot_min = max(2, int(total_rows * hot_share))
    rfreq = F.col(prefix + freq)
    # At most 1 / hot_share keys can reach hot_min rows, so this side is bounded.
    hot = lookup.where(F.col(freq) >= hot_min).select(F.col(key).alias("__hot_key"), F.lit(True).alias("__hot"))
    marked = df.join(F.broadcast(hot), _key_condition(key, "__hot_key", null_safe), "left").drop("__hot_key")
    spread = F.xxhash64(*[F.col(c) for c in (salt_cols or df.columns)])
    left = marked.withColumn("__salt", F.when(F.col("__hot"), F.pmod(spread, F.lit(salt_buckets))).otherwise(F.lit(0)))
    salts = F.when(rfreq >= hot_min, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    right_salted = right.withColumn("__rsalt", F.explode(salts))
    cond = _key_condition(key, rkey, null_safe) & (F.col("__salt") == F.col("__rsalt"))
    return left.join(right_salted.hint("merge"), cond, "left").select(*out_cols)
