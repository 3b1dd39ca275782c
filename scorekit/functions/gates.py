"""The release decision rules as column expressions.

The two gates differ in more than their constants: the standard gate ships at exactly the
latency limit and sends an accurate run with unknown latency back to training, while the
strict gate needs latency strictly below the limit and calls any other accurate run
"accurate but too slow".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pass_flag(score: Column, threshold: float = 0.8) -> Column:
    """Two-valued: true when the score reaches the threshold, false otherwise (also for NULL/NaN)."""
    return F.coalesce((score >= F.lit(threshold)) & ~F.isnan(score), F.lit(False))


def pass_status(score: Column, threshold: float = 0.9) -> Column:
    """'pass' at or above the threshold, otherwise 'fail'."""
    return F.when(pass_flag(score, threshold), F.lit("pass")).otherwise(F.lit("fail"))


def release_gate(accuracy: Column, latency: Column, min_accuracy: float = 0.85,
                 max_latency: float = 100) -> Column:
    """'ship it' (accurate, latency at most the limit), 'too slow', else 'keep training'."""
    ok = pass_flag(accuracy, min_accuracy)
    return (
        F.when(ok & (latency <= F.lit(max_latency)), F.lit("ship it"))
        .when(ok & (latency > F.lit(max_latency)), F.lit("too slow"))
        .otherwise(F.lit("keep training"))
    )


def release_gate_strict(accuracy: Column, latency: Column, min_accuracy: float = 0.9,
                        max_latency: float = 300) -> Column:
    """'ship it' (accurate, latency below the limit), 'accurate but too slow', else 'keep training'."""
    ok = pass_flag(accuracy, min_accuracy)
    return (
        F.when(ok & F.coalesce(latency < F.lit(max_latency), F.lit(False)), F.lit("ship it"))
        .when(ok, F.lit("accurate but too slow"))
        .otherwise(F.lit("keep training"))
    )
