"""scorecast: from raw link-submission dumps to tuned score regressors, as Spark jobs.

Subpackages:

* ``sources``   -- reading the monthly dumps and side tables, month split, table sinks.
* ``functions`` -- column expressions (text, URL and calendar features) and SQL functions.
* ``operators`` -- DataFrame-to-DataFrame building blocks: profiling, pruning, lookups,
  joins, statistics, ordering and encoders.
* ``models``    -- feature vectors, PCA, regressors, metrics and cross-validated tuning.
* ``plans``     -- whole jobs wired from the pieces above, each taking ``(spark, data_dir)``.
* ``streaming`` -- restartable Structured Streaming versions of the scoring jobs.
"""

__version__ = "0.1.0"
