"""Reading the evaluation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _same_shape(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        if [f.name for f in declared.fields] != [f.name for f in found.fields]:
            return False
        return all(_same_shape(a.dataType, b.dataType) for a, b in zip(declared.fields, found.fields))
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_shape(declared.elementType, found.elementType)
    if isinstance(declared, T.MapType) and isinstance(found, T.MapType):
        return _same_shape(declared.keyType, found.keyType) and _same_shape(declared.valueType, found.valueType)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return declared == found


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one evaluation table with its declared schema.

    With ``check`` the files' own schema (footer metadata only, no data is read) must have
    the declared columns, in order, with the declared types; otherwise a ``ValueError``
    names the difference.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    if check:
        found = spark.read.parquet(path).schema
        if not _same_shape(schema, found):
            raise ValueError(
                f"table {name} at {path} has schema {found.simpleString()}, "
                f"expected {schema.simpleString()}"
            )
    return spark.read.schema(schema).parquet(path)


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns (all of them by default).

    pandas treats NaN as a missing value; Spark sorts NaN above every number, so a
    missing score would otherwise rank first.
    """
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    targets = set(floating if columns is None else columns)
    return df.select(*[
        F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])


def load_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               nan_as_null: bool = True) -> DataFrame:
    """Read a Parquet table, optionally with a declared schema, with NaN cells as NULL.

    Pass ``nan_as_null=False`` for a selective job that filters on a floating column:
    the raw column keeps the comparison pushable into the Parquet scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return nan_to_null(df) if nan_as_null else df
