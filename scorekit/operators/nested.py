"""Nested values: arrays, records, maps and label sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_array(df: DataFrame, col: str, threshold: float = 0.8, out: str = "kept") -> DataFrame:
    """Elements at or above ``threshold`` in their order, repeats kept, NULL and NaN dropped."""
    def keep(x: Column) -> Column:
        return (x >= F.lit(threshold)) & ~F.isnan(x.cast("double"))
    return df.withColumn(out, F.filter(F.col(col), keep))


def array_length(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Number of elements (repeats counted); NULL for a NULL array."""
    return df.withColumn(out, F.when(F.col(col).isNotNull(), F.size(col)))


def label_set(c: Column) -> Column:
    """Distinct non-NULL strings sorted by code point; NULL for a NULL list."""
    return F.array_sort(F.array_distinct(F.filter(c, lambda x: x.isNotNull())))


def pack(df: DataFrame, cols: Sequence[str], kind: str, out: str = "packed") -> DataFrame:
    """Nest columns as a ``list``, ``tuple``/``record`` (struct), ``map`` (name to value) or ``set``.

    Collections hold one type, so a set or list of mixed columns is built from their text.
    """
    cs = [F.col(c) for c in cols]
    types = {df.schema[c].dataType for c in cols}
    if kind in ("list", "set") and len(types) > 1:
        cs = [c.cast("string") for c in cs]
    if kind == "list":
        expr = F.array(*cs)
    elif kind in ("tuple", "record"):
        expr = F.struct(*cs)
    elif kind == "map":
        if len(types) > 1:
            cs = [c.cast("string") for c in cs]
        expr = F.create_map(*[x for name, c in zip(cols, cs) for x in (F.lit(name), c)])
    elif kind == "set":
        expr = label_set(F.array(*cs))
    else:
        raise ValueError(f"unknown kind {kind!r}; use list, tuple, record, map or set")
    return df.withColumn(out, expr)


def lookup(df: DataFrame, col: str, key, out: str | None = None) -> DataFrame:
    """Read one key of a record or map column.  A key the record lacks, or a map key absent
    from a row, is an error rather than NULL; a NULL record or value gives NULL."""
    dtype = df.schema[col].dataType
    out = out or str(key)
    if isinstance(dtype, T.StructType):
        if key not in dtype.fieldNames():
            raise KeyError(f"{col} has no field {key!r}; fields are {dtype.fieldNames()}")
        return df.withColumn(out, F.col(col).getField(key))
    if isinstance(dtype, T.MapType):
        m = F.col(col)
        present = F.map_contains_key(m, F.lit(key))
        value = F.when(m.isNull(), F.lit(None)).when(present, F.element_at(m, F.lit(key))).otherwise(
            F.raise_error(F.lit(f"key {key!r} is absent from {col}"))
        )
        return df.withColumn(out, value.cast(dtype.valueType))
    raise TypeError(f"{col} is {dtype.simpleString()}, not a record or map")


def explode_distinct(df: DataFrame, col: str, by: Sequence[str] = (), out: str = "label") -> DataFrame:
    """Distinct ``(by..., element)`` pairs of an array column; NULL elements skipped."""
    return df.select(*by, F.explode(col).alias(out)).where(F.col(out).isNotNull()).distinct()
