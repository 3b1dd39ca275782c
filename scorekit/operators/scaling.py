"""Min-max scaling and constant scaling.

The bounds of :func:`normalise` are one aggregate.  Without groups that is a single row,
joined to every row by a broadcast cross join; with groups the per-group bounds are joined
back on the group key behind a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.operators.joins import join_small


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    xd = x.cast("double")
    return F.when(xd.isNull() | F.isnan(xd), F.lit(None).cast("double")).when(
        hi == lo, F.lit(0.0)
    ).otherwise((xd - lo) / (hi - lo))


def normalise_bounds(df: DataFrame, col: str, minimum: float, maximum: float, out: str | None = None) -> DataFrame:
    """``(x - minimum) / (maximum - minimum)`` with fixed bounds, not clamped; equal bounds give 0.0."""
    return df.withColumn(out or f"{col}_scaled", _scaled(F.col(col), F.lit(float(minimum)), F.lit(float(maximum))))


def normalise(df: DataFrame, col: str, minimum: float | None = None, maximum: float | None = None,
              by: Sequence[str] = (), out: str | None = None) -> DataFrame:
    """Min-max scaling; each omitted bound is the data's minimum or maximum (per ``by`` group).

    A bound of 0 is a real bound.  Missing values stay NULL; equal bounds give 0.0.
    """
    out = out or f"{col}_norm"
    if minimum is not None and maximum is not None:
        return normalise_bounds(df, col, minimum, maximum, out)
    x = F.col(col).cast("double")
    x = F.nanvl(x, F.lit(None).cast("double"))
    aggs = []
    if minimum is None:
        aggs.append(F.min(x).alias("_lo"))
    if maximum is None:
        aggs.append(F.max(x).alias("_hi"))
    bounds = df.groupBy(*by).agg(*aggs)
    if minimum is not None:
        bounds = bounds.withColumn("_lo", F.lit(float(minimum)))
    if maximum is not None:
        bounds = bounds.withColumn("_hi", F.lit(float(maximum)))
    if by:
        joined = join_small(df, bounds, on=list(by), how="left", small_is_derived=True, null_safe=True)
    else:
        joined = df.crossJoin(F.broadcast(bounds))  # exactly one row
    return joined.withColumn(out, _scaled(F.col(col), F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def safe_divide(df: DataFrame, numerator: str, denominator: str, default: float = 0.0,
                out: str = "ratio") -> DataFrame:
    """True division of two columns in double precision, ``default`` where it is impossible.

    Numbers and booleans take part; a column of any other type (text, for instance) makes
    every result the default, decided from the schema rather than by casting the text.  A
    zero divisor or a NULL operand gives the default; a NaN operand gives NaN.
    """
    from pyspark.sql import types as T

    from scorekit.functions.numbers import numeric_or_none
    from scorekit.functions.numbers import safe_divide as divide

    types = [df.schema[c].dataType for c in (numerator, denominator)]
    if not all(numeric_or_none(t) for t in types):
        return df.withColumn(out, F.lit(float(default)).cast(T.DoubleType()))
    return df.withColumn(out, divide(F.col(numerator), F.col(denominator), default))


def scale(df: DataFrame, col: str, factor: float = 100, out: str | None = None) -> DataFrame:
    """Multiply by a constant (each element, for an array column); NaN becomes NULL."""
    c = F.col(col)
    from pyspark.sql import types as T
    if isinstance(df.schema[col].dataType, T.ArrayType):
        expr = F.transform(c, lambda v: v.cast("double") * F.lit(float(factor)))
    else:
        cd = c.cast("double")
        expr = F.when(~F.isnan(cd), cd * F.lit(float(factor)))
    return df.withColumn(out or f"{col}_scaled", expr)
