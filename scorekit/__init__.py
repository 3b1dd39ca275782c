"""scorekit: Spark jobs for cleaning, profiling, gating and reporting model-evaluation results.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can push filters into the Parquet scan, prune columns and fuse
projections.  The ``plans`` package composes them into the jobs a data team runs over the
five evaluation tables (``models``, ``eval_runs``, ``epoch_scores``, ``metric_text`` and
``score_grid``); ``streaming`` holds the incremental versions of the ingest and alerting jobs.
"""

__version__ = "0.1.0"
