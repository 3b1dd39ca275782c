"""Pass flags, pass status and the two release gates as DataFrame operators.

Each adds one column and keeps every row; see :mod:`scorekit.functions.gates` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions import gates


def pass_flag(df: DataFrame, col: str, threshold: float = 0.8, out: str = "passed") -> DataFrame:
    """Add a two-valued flag: ``col >= threshold``; false for NaN and NULL, never NULL."""
    return df.withColumn(out, gates.pass_flag(F.col(col), threshold))


def pass_status(df: DataFrame, col: str, threshold: float = 0.9, out: str = "status") -> DataFrame:
    """Add 'pass' at or above ``threshold``, otherwise 'fail' (NaN and NULL included)."""
    return df.withColumn(out, gates.pass_status(F.col(col), threshold))


def release_gate(df: DataFrame, accuracy: str, latency: str, min_accuracy: float = 0.85,
                 max_latency: float = 100, out: str = "decision") -> DataFrame:
    """Add 'ship it' (accurate, latency at most the limit), 'too slow' (accurate, above it)
    or 'keep training' (otherwise, also for unknown accuracy or latency)."""
    return df.withColumn(out, gates.release_gate(F.col(accuracy), F.col(latency), min_accuracy, max_latency))


def release_gate_strict(df: DataFrame, accuracy: str, latency: str, min_accuracy: float = 0.9,
                        max_latency: float = 300, out: str = "decision") -> DataFrame:
    """Add 'ship it' (accurate, latency below the limit), 'accurate but too slow' (any other
    accurate row, unknown latency included) or 'keep training'."""
    return df.withColumn(out, gates.release_gate_strict(F.col(accuracy), F.col(latency), min_accuracy, max_latency))
