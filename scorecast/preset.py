"""Names, periods, thresholds and grids specific to the submission dumps.

Everything else in the package takes column names and values as arguments; this module
is the one place that fixes them for the monthly submission workflow.
"""

from __future__ import annotations

# Months by created_utc (epoch seconds, UTC): [start, end).
TRAIN_START = 1141171200  # 2006-03-01 00:00:00 UTC
TEST_START = 1143849600  # 2006-04-01 00:00:00 UTC
TEST_END = 1146441600  # 2006-05-01 00:00:00 UTC

ROW_KEY = "id"
LABEL = "score"
TIME = "created_utc"

# Columns dropped by the fixed preset: 30 found single-valued or empty, 10 sparse, 5 redundant.
PRESET_SINGLE_VALUED = [
    "archived", "author_flair_background_color", "author_flair_css_class", "author_flair_richtext",
    "author_flair_text", "contest_mode", "distinguished", "edited", "gilded", "hidden", "hide_score",
    "is_reddit_media_domain", "is_self", "is_video", "link_flair_css_class", "link_flair_richtext",
    "link_flair_text", "link_flair_text_color", "link_flair_type", "locked", "media", "media_embed",
    "num_crossposts", "rte_mode", "secure_media", "secure_media_embed", "selftext", "send_replies",
    "spoiler", "stickied",
]
PRESET_SPARSE = [
    "thumbnail", "thumbnail_height", "thumbnail_width", "post_hint", "preview", "author_cakeday",
    "retrieved_on", "author_flair_text_color", "suggested_sort", "author_flair_type",
]
PRESET_REDUNDANT = ["parent_whitelist_status", "subreddit_id", "subreddit_name_prefixed", "permalink", "id"]
PRESET_DROP = PRESET_SINGLE_VALUED + PRESET_SPARSE + PRESET_REDUNDANT

# Hand-written lists used by the learned pruning plan.
EMBED_COLUMNS = ["media_embed", "secure_media_embed"]
REDUNDANT_COLUMNS = ["parent_whitelist_status", "subreddit_id", "subreddit_name_prefixed", "permalink"]
NEVER_DROP = ["id", "score"]

# Pruning thresholds.
SPARSE_SHARE = 0.8
DOMINANT_SHARE = 0.9

# The cleaned table, in output order.
CLEAN_COLUMNS = [
    "id", "created_utc", "title", "url", "author", "domain", "subreddit", "subreddit_type",
    "whitelist_status", "num_comments", "score", "brand_safe", "can_gild", "is_crosspostable",
    "no_follow", "over_18",
]
FILL_VALUES = {"whitelist_status": "no_status"}

FLAGS = ["brand_safe", "can_gild", "is_crosspostable", "no_follow", "over_18"]

# Indicator columns: output name -> (source column, value).
INDICATORS = {
    "public": ("subreddit_type", "public"),
    "archived": ("subreddit_type", "archived"),
    "all_ads": ("whitelist_status", "all_ads"),
    "promo_adult_nsfw": ("whitelist_status", "promo_adult_nsfw"),
}

COMMON_DOMAIN_MIN_ROWS = 20  # a domain is common with strictly more train rows than this

# Histogram of scores: 24 bins of width 25 over [0, 600].
HIST_LOW, HIST_HIGH, HIST_BINS = 0, 600, 24

# Box statistics: dimension -> how to derive its key.
BOX_DIMENSIONS = ["author", "domain", "subreddit", "subreddit_type", "day_of_week", "hour"]
OUTLIER_DIMENSIONS = ["author", "domain", "subreddit"]

# Scatter grids: x column -> x step; score step is shared.
SCATTER_X_STEPS = {"created_utc": 3600, "num_comments": 10}
SCATTER_Y_STEP = 25

# Correlations.
CORRELATION_MATRIX_COLUMNS = ["brand_safe", "can_gild", "is_crosspostable", "no_follow", "num_comments", "over_18", "score"]
FEATURE_CORRELATION_COLUMNS = [
    "score", "num_comments", "brand_safe", "can_gild", "is_crosspostable", "no_follow", "over_18",
    "title_sentiment", "avg_author_score", "domain_avg_score", "wordCount", "length_of_title",
    "avg_word_length", "hour", "week_day", "entropy", "no_of_digits", "url_length", "public",
    "archived", "all_ads", "promo_adult_nsfw", "domaincount", "commondomain",
]

# Model inputs in order; the one-hot block expands to one entry per train subreddit.
ONEHOT_BLOCK = "subreddit_onehot"
MODEL_INPUTS = [
    "all_ads", "archived", "avg_word_length", "brand_safe", "can_gild", "entropy", "hour",
    "is_crosspostable", "length_of_title", "no_follow", "no_of_digits", "num_comments", "over_18",
    "promo_adult_nsfw", "public", ONEHOT_BLOCK, "title_ner_counts", "title_sentiment", "url_length",
    "week_day", "wordCount",
]
PCA_COMPONENTS = 6

SEED = 2006
FOLDS = 10

LINEAR_BASELINE = {"maxIter": 1000, "regParam": 0.3, "elasticNetParam": 0.8}
FOREST_BASELINE = {"numTrees": 20, "maxDepth": 5, "maxBins": 32}
TREE_BASELINE = {"maxDepth": 5, "maxBins": 32}

# Tuning grids: (output column, estimator param, values); the first varies slowest.
LINEAR_GRID = [("reg_param", "regParam", [0.3, 0.5, 1.0, 2.0, 4.0]),
               ("elastic_net_param", "elasticNetParam", [0.1, 0.2, 0.4, 0.8])]
FOREST_GRID = [("num_trees", "numTrees", [2, 4, 8, 16]), ("max_depth", "maxDepth", [2, 4, 8, 16])]
TREE_GRID = [("max_bins", "maxBins", [16, 32, 64, 128]), ("max_depth", "maxDepth", [2, 4, 8, 16])]

HASHED_TF_BUCKETS = 15
WORD2VEC_SIZE = 5
