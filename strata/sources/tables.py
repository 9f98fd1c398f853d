"""Typed tables stored as Parquet: reading by name, conforming to a schema, writing and checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.time import ntz


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Bind ``df`` to a declared schema by name: cast every column to its declared type, fill
    columns the input lacks from ``defaults`` (else NULL). An explicit NULL stays NULL."""
    defaults = dict(defaults or {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by position, ignoring the input's names (INSERT ... SELECT semantics)."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)])


def insert_rows(spark: SparkSession, schema: T.StructType, rows: list[tuple], columns: list[str],
                load_time: dt.datetime | None = None) -> DataFrame:
    """Literal rows for a named subset of columns; other columns NULL, ``load_time`` filled
    when the schema has one and it was not given."""
    given = T.StructType([schema[c] for c in columns])
    df = spark.createDataFrame(rows, given)
    defaults = {}
    if "load_time" in schema.names and "load_time" not in columns and load_time is not None:
        defaults["load_time"] = ntz(load_time)
    return conform(df, schema, defaults)


def enforce_text_limits(df: DataFrame, limits: Mapping[str, int], table: str) -> DataFrame:
    """Fail the job when a text value is longer than its declared length (in characters).

    The check is a filter, so the failure happens while the write runs and before the
    output is committed.
    """
    ok = F.lit(True)
    for col, limit in limits.items():
        too_long = F.coalesce(F.length(col) > limit, F.lit(False))
        ok = ok & F.when(too_long, F.raise_error(F.lit(f"{table}.{col} longer than {limit} characters"))
                         ).otherwise(F.lit(True))
    return df.where(ok)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame reading what was written (cuts the
    lineage). Existing folders are not replaced unless ``mode`` says so."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(rows: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Add rows to the table stored at ``path``, which is created if it doesn't exist, and return the
    whole table. Columns bind to the declared schema by position; equal rows are all kept, so
    appending the same rows twice stores them twice."""
    bind_by_position(rows, schema).write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)
