"""Joins of a large table with a small one, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.session import materialize

#: Largest row count a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
#: Largest estimated size in bytes of a side that is broadcast.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024

_FIXED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
          T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType)


def _bytes_of(name: str, dtype: T.DataType) -> Column:
    """An estimate of one cell's size: 8 bytes for fixed-width values, the length of text
    and binary, and 8 bytes per element of arrays and maps plus their text."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, _FIXED):
        return F.lit(8)
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)) + F.lit(8)
    return F.lit(16)


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows and estimated bytes of ``df``, from one aggregate."""
    size = reduce(lambda a, b: a + b, [_bytes_of(f.name, f.dataType) for f in df.schema.fields], F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size.cast("long")), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS, small_is_derived: bool = False,
               null_safe: bool = False, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it has at most ``max_rows``
    rows and an estimated size of at most ``max_bytes``.

    A derived ``small`` (an aggregate of a large table) is first written to the shared
    checkpoint folder so that measuring it does not recompute it.  Beyond the bounds the
    join is a shuffle join; adaptive execution then splits skewed keys.  With ``null_safe``
    a NULL key matches a NULL key (a NULL group is a group of its own).
    """
    keys = [on] if isinstance(on, str) else list(on)
    if small_is_derived:
        small = materialize(small)
    rows, size = measure(small)
    if rows <= max_rows and size <= max_bytes:
        small = F.broadcast(small)
    if not null_safe:
        return big.join(small, on=keys, how=how)
    renamed = small.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in small.columns])
    cond = reduce(lambda a, b: a & b, [big[c].eqNullSafe(renamed[f"_k_{c}"]) for c in keys])
    return big.join(renamed, on=cond, how=how).drop(*[f"_k_{c}" for c in keys])
