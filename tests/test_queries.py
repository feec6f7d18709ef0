"""Each job against its expected-result SQL in DuckDB, on the smallest tables and on the odd copy."""

import math
import os

import duckdb
import pytest

from scorecast.plans import cleaning, encoding, exploration, ingest, monitoring, profiling, scalars

CASES = [
    (exploration.subreddit_counts, exploration.SUBREDDIT_COUNTS_SQL),
    (exploration.mean_score_by_hour, exploration.MEAN_SCORE_BY_HOUR_SQL),
    (exploration.mean_score_by_day, exploration.MEAN_SCORE_BY_DAY_SQL),
    (exploration.score_moments_by_flag, exploration.SCORE_MOMENTS_BY_FLAG_SQL),
    (exploration.score_histogram, exploration.SCORE_HISTOGRAM_SQL),
    (exploration.scatter_density, exploration.SCATTER_DENSITY_SQL),
    (exploration.box_stats, exploration.BOX_STATS_SQL),
    (exploration.box_outliers, exploration.BOX_OUTLIERS_SQL),
    (exploration.sorted_head, exploration.SORTED_HEAD_SQL),
    (exploration.preview_rows, exploration.PREVIEW_ROWS_SQL),
    (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL),
    (encoding.target_prior, encoding.TARGET_PRIOR_SQL),
    (encoding.lookup_pairs, encoding.LOOKUP_PAIRS_SQL),
    (encoding.category_index, encoding.CATEGORY_INDEX_SQL),
    (encoding.window_target_mean, encoding.WINDOW_TARGET_MEAN_SQL),
    (encoding.target_mean_lookup, encoding.TARGET_MEAN_LOOKUP_SQL),
    (encoding.domain_frequency, encoding.DOMAIN_FREQUENCY_SQL),
    (encoding.common_domain_flag, encoding.COMMON_DOMAIN_FLAG_SQL),
    (encoding.common_domain_lookup, encoding.COMMON_DOMAIN_LOOKUP_SQL),
    (encoding.subreddit_index_lookup, encoding.SUBREDDIT_INDEX_LOOKUP_SQL),
    (encoding.test_lookup_encoding, encoding.TEST_LOOKUP_ENCODING_SQL),
    (encoding.one_hot_subreddit, encoding.ONE_HOT_SUBREDDIT_SQL),
    (encoding.one_hot_aligned, encoding.ONE_HOT_ALIGNED_SQL),
    (encoding.unseen_key_counts, encoding.UNSEEN_KEY_COUNTS_SQL),
    (encoding.feature_model_lookups, encoding.FEATURE_MODEL_LOOKUPS_SQL),
    (ingest.ingest_json_dumps, ingest.INGEST_JSON_DUMPS_SQL),
    (ingest.merge_dumps, ingest.MERGE_DUMPS_SQL),
    (encoding.past_score_features, encoding.PAST_SCORE_FEATURES_SQL),
    (monitoring.enrichment_backlog, monitoring.ENRICHMENT_BACKLOG_SQL),
    (cleaning.split_train_test, cleaning.SPLIT_TRAIN_TEST_SQL),
    (cleaning.label_projection, cleaning.LABEL_PROJECTION_SQL),
    (cleaning.null_whitelist_rows, cleaning.NULL_WHITELIST_ROWS_SQL),
    (cleaning.drop_preset_columns, cleaning.DROP_PRESET_COLUMNS_SQL),
    (cleaning.fill_whitelist_status, cleaning.FILL_WHITELIST_STATUS_SQL),
    (cleaning.indicator_columns, cleaning.INDICATOR_COLUMNS_SQL),
    (cleaning.table_shape, cleaning.TABLE_SHAPE_SQL),
    (cleaning.clean_dumps, cleaning.CLEAN_DUMPS_SQL),
    (cleaning.feature_sink_roundtrip, cleaning.CLEAN_DUMPS_SQL),
    (scalars.title_translation, scalars.TITLE_TRANSLATION_SQL),
    (scalars.word_count, scalars.WORD_COUNT_SQL),
    (scalars.text_length, scalars.TEXT_LENGTH_SQL),
    (scalars.avg_word_length, scalars.AVG_WORD_LENGTH_SQL),
    (scalars.tokenize_title, scalars.TOKENIZE_TITLE_SQL),
    (scalars.lexicon_sentiment, scalars.LEXICON_SENTIMENT_SQL),
    (scalars.url_entropy, scalars.URL_ENTROPY_SQL),
    (scalars.digit_count, scalars.DIGIT_COUNT_SQL),
    (scalars.sql_url_functions, scalars.SQL_URL_FUNCTIONS_SQL),
    (scalars.epoch_timestamp, scalars.EPOCH_TIMESTAMP_SQL),
    (scalars.day_name, scalars.DAY_NAME_SQL),
    (scalars.hour_of_day, scalars.HOUR_OF_DAY_SQL),
    (scalars.week_day, scalars.WEEK_DAY_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    (profiling.constant_columns, profiling.CONSTANT_COLUMNS_SQL),
    (profiling.placeholder_columns, profiling.PLACEHOLDER_COLUMNS_SQL),
    (profiling.sparse_columns, profiling.SPARSE_COLUMNS_SQL),
    (profiling.dominant_columns, profiling.DOMINANT_COLUMNS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("submissions", "translations", "entity_counts", "lexicon", "dump_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_expected_sql(spark, tables, job, sql):
    folder, con = tables
    df = job(spark, folder)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    assert _rows(df.collect()) == _rows(expected)
