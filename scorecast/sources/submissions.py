"""The submission dumps and their side tables.

Parquet carries its own schema. Line-delimited JSON is always read with the declared
schema below: inference costs a full extra scan and lets the two months disagree.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorecast import preset

_EMBED = "struct<content: string, width: bigint, height: bigint, scrolling: boolean>"
_MEDIA = "struct<type: string, provider_name: string, title: string, html: string>"

# Raw submission record: id first, then the rest alphabetically, as the dumps hold them.
SUBMISSIONS_DDL = ", ".join([
    "id string", "archived boolean", "author string", "author_cakeday boolean",
    "author_flair_background_color string", "author_flair_css_class string",
    "author_flair_richtext array<string>", "author_flair_text string", "author_flair_text_color string",
    "author_flair_type string", "brand_safe boolean", "can_gild boolean", "contest_mode boolean",
    "created_utc bigint", "distinguished string", "domain string", "edited boolean", "gilded bigint",
    "hidden boolean", "hide_score boolean", "is_crosspostable boolean", "is_reddit_media_domain boolean",
    "is_self boolean", "is_video boolean", "link_flair_css_class string", "link_flair_richtext array<string>",
    "link_flair_text string", "link_flair_text_color string", "link_flair_type string", "locked boolean",
    f"media {_MEDIA}", f"media_embed {_EMBED}", "no_follow boolean", "num_comments bigint",
    "num_crossposts bigint", "over_18 boolean", "parent_whitelist_status string", "permalink string",
    "post_hint string",
    "preview struct<enabled: boolean, image_urls: array<string>, source_width: bigint, source_height: bigint>",
    "retrieved_on bigint", "rte_mode string", "score bigint", f"secure_media {_MEDIA}",
    f"secure_media_embed {_EMBED}", "selftext string", "send_replies boolean", "spoiler boolean",
    "stickied boolean", "subreddit string", "subreddit_id string", "subreddit_name_prefixed string",
    "subreddit_type string", "suggested_sort string", "thumbnail string", "thumbnail_height bigint",
    "thumbnail_width bigint", "title string", "url string", "whitelist_status string",
])

# The cleaned table, shared by both months.
CLEAN_DDL = ", ".join([
    "id string", "split string", "created_utc bigint", "title string", "url string", "author string",
    "domain string", "subreddit string", "subreddit_type string", "whitelist_status string",
    "num_comments bigint", "score bigint", "brand_safe boolean", "can_gild boolean",
    "is_crosspostable boolean", "no_follow boolean", "over_18 boolean",
])
CLEAN_COLUMNS = [part.split(" ")[0] for part in CLEAN_DDL.split(", ")]


@lru_cache(maxsize=None)
def clean_schema() -> StructType:
    """The cleaned table's schema (needs an active session to parse)."""
    return StructType.fromDDL(CLEAN_DDL)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str = SUBMISSIONS_DDL) -> DataFrame:
    """Line-delimited JSON with a declared schema; never inferred."""
    return spark.read.schema(schema).json(path)


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions")


def split_label(time: Column | str = preset.TIME) -> Column:
    """'train' for the train month, 'test' for the test month, NULL for any other time."""
    t = F.col(time) if isinstance(time, str) else time
    return (F.when((t >= preset.TRAIN_START) & (t < preset.TEST_START), F.lit("train"))
            .when((t >= preset.TEST_START) & (t < preset.TEST_END), F.lit("test")))


def in_months(df: DataFrame, start: int, end: int, time: str = preset.TIME) -> DataFrame:
    """Rows with start <= time < end; a plain range that reaches the Parquet scan."""
    return df.where((F.col(time) >= start) & (F.col(time) < end))


def train_rows(df: DataFrame) -> DataFrame:
    return in_months(df, preset.TRAIN_START, preset.TEST_START)


def test_rows(df: DataFrame) -> DataFrame:
    return in_months(df, preset.TEST_START, preset.TEST_END)


def both_months(df: DataFrame) -> DataFrame:
    """Rows of either month, tagged with their split."""
    return in_months(df, preset.TRAIN_START, preset.TEST_END).withColumn("split", split_label())
