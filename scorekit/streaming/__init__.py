"""Incremental versions of the ingest, cleaning, alerting and tracking jobs (Structured Streaming).

Every job takes a streaming DataFrame (typically ``spark.readStream.schema(...).parquet(folder)``
over a landing folder that an upstream feed fills in arrival order), starts a query that keeps
its progress in a checkpoint folder, and writes to sink folders from which the current result
is read back with the matching ``read_*`` function.  Sinks are idempotent per micro-batch id,
so a batch replayed after a failure or restart replaces its own output instead of adding to it.
"""

__all__ = [
    
    
    
    
]
