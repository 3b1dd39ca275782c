"""Jobs over the evaluation tables.  Each takes a SparkSession and the folder holding the
tables (``<data_dir>/<table>.parquet``) and returns a lazy DataFrame; jobs with side
outputs also take the folder to write them to.

Beside the job modules lie ``<job>.sql`` files: DuckDB SQL over the same tables (each
registered as a view under its name) that states what the job returns.  The test suite
runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def duckdb_sql() -> dict[str, str]:
    """Job name to the DuckDB SQL stating its result."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
