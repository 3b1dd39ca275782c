"""Every job with DuckDB SQL returns what DuckDB computes from the same tables.

Runs on the smallest scale and on the odd copy of the tables (NULLs, repeated rows and
repeated keys).  Jobs are found by name in the ``scorekit.plans`` modules.
"""

from __future__ import annotations

import pytest

from compare import compare
from scorekit.plans import answers, comparisons, curves, evaluation, ingest, matrices, metrics, duckdb_sql, registry

MODULES = (evaluation, curves, matrices, metrics, registry, ingest, comparisons, answers)
SQL = duckdb_sql()
# The batch-by-batch merge replays about 180 daily batches; once is enough.
SMALL_ONLY = {"upsert_eval_runs"}


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def test_every_sql_file_names_a_job():
    for name in SQL:
        job(name)


CASES = [(name, "sf0.001") for name in SQL] + [(name, "odd") for name in SQL if name not in SMALL_ONLY]


@pytest.mark.parametrize("name, folder", CASES)
def test_job_matches_duckdb_sql(spark, test_data_dir, name, folder):
    data_dir = f"{test_data_dir}/{folder}"
    diffs = compare(job(name)(spark, data_dir), data_dir, SQL[name])
    assert not diffs, "\n".join(diffs)
