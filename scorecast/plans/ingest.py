"""Reading the raw dump files into the cleaned tables that every later job starts from."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast import preset
from scorecast.operators import columns as cols
from scorecast.plans import common
from scorecast.session import run_path
from scorecast.sources import dumps, sinks
from scorecast.sources import submissions as src

CLEAN_FIELDS = {name: kind for name, kind in (part.split(" ") for part in src.CLEAN_DDL.split(", ")) if name != "split"}


def ingest(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the posts of both months to ``path``/posts and the bad lines to ``path``/quarantine; return both tables as written.

    ``lines`` has line_id, dump_file and line. Posts of other months and blank lines go to neither. Repeated posts stay.
    """
    spark = lines.sparkSession
    with dumps.repeated_keys_allowed(spark):
        parsed = dumps.parse_lines(lines.select("line_id", "dump_file", "line"), CLEAN_FIELDS).persist(StorageLevel.DISK_ONLY)
        posts = cols.fill_nulls(src.both_months(parsed.where("good")), preset.FILL_VALUES)
        sinks.write_table(posts.select("line_id", *src.CLEAN_COLUMNS), f"{path}/posts", partition_by=["split"])
        sinks.write_table(parsed.where("not good").select("line_id", "dump_file", "line"), f"{path}/quarantine")
        parsed.unpersist()
    posts = sinks.read_back(spark, f"{path}/posts", schema=f"line_id bigint, {src.CLEAN_DDL}")
    return posts.select("line_id", *src.CLEAN_COLUMNS), sinks.read_back(spark, f"{path}/quarantine")


def ingest_json_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned posts of the raw dump lines; bad lines are set aside in a quarantine table beside them."""
    return ingest(common.side_table(spark, data_dir, "dump_lines"), run_path(spark, "ingest_json_dumps"))[0]


def dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the raw dumps with the types it takes and the files they occur in, to notice when a writer changes."""
    return dumps.field_types(common.side_table(spark, data_dir, "dump_lines"))


CRAWL_ORDER = ("retrieved_on", "num_comments", "score")  # the latest crawl has the highest, NULL being lowest


def latest_crawls(crawls: DataFrame) -> DataFrame:
    """One row of each id: the latest crawl. What still ties is decided by the other columns, so that reruns agree.

    Tasks reduce their own crawls first, so an id that is crawled very often costs one row for each task.
    """
    others = [name for name in crawls.columns if name not in ("id", *CRAWL_ORDER)]
    latest = crawls.groupBy("id").agg(F.max(F.struct(*CRAWL_ORDER, *others)).alias("latest"))
    return latest.select("id", "latest.*").select(*crawls.columns)


def merge(submissions: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write the latest crawl of every post, from the monthly table and the good lines of the daily dumps, to ``path``; return it as written."""
    spark = lines.sparkSession
    columns = ["id", "retrieved_on", *[name for name in CLEAN_FIELDS if name != "id"]]
    with dumps.repeated_keys_allowed(spark):
        daily = dumps.parse_lines(lines, CLEAN_FIELDS, unchecked=("retrieved_on",)).where("good")
        crawls = submissions.select(*columns).union(daily.select(*columns))
        sinks.write_table(latest_crawls(cols.fill_nulls(crawls, preset.FILL_VALUES)), path)
    return sinks.read_back(spark, path)


def merge_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post once, as last crawled, so that repeated crawls no longer weigh on averages and models."""
    return merge(common.submissions(spark, data_dir), common.side_table(spark, data_dir, "dump_lines"), run_path(spark, "merge_dumps"))


# Expected-result SQL (DuckDB dialect, tables registered under their names) for tests.
_STRINGS, _FLAGS = ([name for name, kind in CLEAN_FIELDS.items() if kind == wanted] for wanted in ("string", "boolean"))
_TYPE = "coalesce(json_type(line, '$.{}'), 'NULL')".format
_GOOD = " AND ".join([
    "json_type(line) = 'OBJECT'", f"{_TYPE('id')} = 'VARCHAR'",
    f"({_TYPE('created_utc')} IN ('BIGINT', 'UBIGINT') OR regexp_full_match(line->>'$.created_utc', '-?[0-9]+'))",
    *[f"{_TYPE(name)} IN ('NULL', 'VARCHAR')" for name in _STRINGS], *[f"{_TYPE(name)} IN ('NULL', 'BOOLEAN')" for name in _FLAGS],
    *[f"{_TYPE(name)} IN ('NULL', 'BIGINT', 'UBIGINT')" for name in ("num_comments", "score")]])
_VALUES = ", ".join(f"CAST(line->>'$.{name}' AS {kind}) AS {name}" for name, kind in CLEAN_FIELDS.items())
INGEST_JSON_DUMPS_SQL = f"""
WITH valid AS MATERIALIZED (SELECT line_id, line FROM dump_lines WHERE json_valid(line)),
posts AS (SELECT line_id, {_VALUES} FROM valid WHERE {_GOOD})
SELECT line_id, id, CASE WHEN created_utc < {preset.TEST_START} THEN 'train' ELSE 'test' END AS split,
       {', '.join(f"coalesce({n}, 'no_status') AS {n}" if n == 'whitelist_status' else n for n in CLEAN_FIELDS if n != 'id')}
FROM posts WHERE created_utc >= {preset.TRAIN_START} AND created_utc < {preset.TEST_END}"""


_OTHERS = [name for name in CLEAN_FIELDS if name != "id"]
_LATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in [*CRAWL_ORDER, *[name for name in _OTHERS if name not in CRAWL_ORDER]])
MERGE_DUMPS_SQL = f"""
WITH valid AS MATERIALIZED (SELECT line FROM dump_lines WHERE json_valid(line)),
crawls AS (
  SELECT id, retrieved_on, {', '.join(_OTHERS)} FROM submissions
  UNION ALL
  SELECT id, retrieved_on, {', '.join(_OTHERS)} FROM (
    SELECT {_VALUES}, CASE WHEN regexp_full_match(line->>'$.retrieved_on', '-?[0-9]+') THEN TRY_CAST(line->>'$.retrieved_on' AS BIGINT) END AS retrieved_on
    FROM valid WHERE {_GOOD})),
filled AS (SELECT * REPLACE (coalesce(whitelist_status, 'no_status') AS whitelist_status) FROM crawls)
SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_FIRST}) = 1"""
