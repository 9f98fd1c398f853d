"""Tables declared in the session's catalog: column types, and defaults for columns that an insert omits."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sql_literal(value: dt.datetime | int | str) -> str:
    """A value as SQL text, for use as a default; texts are taken as SQL expressions."""
    return f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S.%f}'" if isinstance(value, dt.datetime) else str(value)


class DeclaredTable:
    """A Parquet table at ``path``, known to the session's catalog under a name of its own.

    ``defaults`` gives SQL expressions for columns that an insert omits; other omitted columns become
    NULL, and a NULL that is given stays one. Rows stored at the path by an earlier session are part of
    the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, defaults: Mapping[str, str] | None = None,
                 name: str = "declared"):
        self.spark, self.path, self.schema = spark, path, schema
        self.name = f"{name}_{uuid.uuid4().hex[:12]}"
        given = defaults or {}
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {given[f.name]}" if f.name in given else "")
                            for f in schema.fields)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet LOCATION '{location}'")

    def set_default(self, column: str, value: dt.datetime | int | str) -> None:
        """Later inserts that omit ``column`` store this value."""
        self.spark.sql(f"ALTER TABLE {self.name} ALTER COLUMN `{column}` SET DEFAULT {sql_literal(value)}")

    def insert(self, rows: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Append rows, giving only ``columns`` (by default all); equal rows are all kept."""
        names = ", ".join(f"`{c}`" for c in columns or self.schema.names)
        self.spark.sql(f"INSERT INTO {self.name} ({names}) SELECT {names} FROM {{rows}}", rows=rows)

    def read(self) -> DataFrame:
        """The table as it is stored now."""
        return self.spark.table(self.name)
