"""Reading HR export CSV objects below a landing root as raw employee rows.

Rules: objects whose path relative to the landing root fully matches the pattern are loaded; the first
line of each object is a header; fields bind by position to the nine raw columns; ``"`` encloses fields
that may hold commas, line breaks and ``""``; an empty field or ``\\N`` is NULL while ``""`` is the empty
string; padding is kept. Each object loads entirely or not at all: one record with the wrong number of
fields, or one value that does not convert, rejects the whole object.

Tasks cut the objects into records (``sources/objects.py``), which keeps each record's place and text for
reports. Spark's CSV parser then types each record; one that doesn't fit keeps its text in a
corrupt-record column, and an aggregate per object decides which objects load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import EMPLOYEE_BRONZE, names
from strata.sources.objects import list_objects, raw_records, spread

# Path pattern selecting data objects (matched against the whole relative path).
DATA_OBJECT_PATTERN = ".*csv.*"
CORRUPT = "_corrupt_record"
PATH = "_object_path"

CSV_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A record may be one long field.
    "maxCharsPerColumn": "-1",
}

RECORD_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EMPLOYEE_BRONZE.fields) + f", {CORRUPT} string"
BRONZE_COLUMNS = names(EMPLOYEE_BRONZE)


def selected(rel_path: F.Column, pattern: str = DATA_OBJECT_PATTERN) -> F.Column:
    """Whether a relative path fully matches the object pattern (case matters)."""
    return rel_path.rlike(f"^(?:{pattern})$")


def selected_objects(spark: SparkSession, root: str, pattern: str = DATA_OBJECT_PATTERN) -> DataFrame:
    """The objects below ``root`` that a load takes: ``file_path`` and ``size``."""
    return list_objects(spark, root).where(selected(F.col("file_path"), pattern))


def read_records(objects: DataFrame, root: str) -> DataFrame:
    """Typed records of objects (``file_path``, ``size``) with their object's path, number, line and text
    and, for records that do not fit, the text again in ``_corrupt_record``."""
    records = raw_records(spread(objects), root)
    fields = F.from_csv("record", RECORD_SCHEMA, CSV_OPTIONS)
    return records.select(F.col("file_path").alias(PATH), "record_number", "line_number", "record", fields.alias("_fields")) \
        .select("_fields.*", PATH, "record_number", "line_number", "record")


def _misfit() -> F.Column:
    """A value for records that do not fit, else NULL. It refers to every column: the parser converts only
    the columns that a query uses, and a value that fails to convert in any column must count."""
    return F.when(F.col(CORRUPT).isNotNull(), F.hash(*BRONZE_COLUMNS))


def object_verdicts(records: DataFrame) -> DataFrame:
    """Per object: number of records and of records that do not fit (partial aggregate)."""
    return records.groupBy(PATH).agg(F.count(F.lit(1)).alias("records"), F.count(_misfit()).alias("bad_records"))


def first_misfits(records: DataFrame) -> DataFrame:
    """The first record of each object that does not fit: its number, line and text. Objects whose
    records all fit have none."""
    place = F.struct("record_number", "line_number", "record")
    return records.where(_misfit().isNotNull()).groupBy(F.col(PATH).alias("file_path")).agg(F.min(place).alias("first")) \
        .select("file_path", "first.*")


def validate_objects(spark: SparkSession, root: str, listing: DataFrame, pattern: str = DATA_OBJECT_PATTERN) -> DataFrame:
    """One row per object of ``listing`` (relative ``file_path``): whether the load selects it, its
    records, how many do not fit, and the load status (ignored, empty, rejected or loaded)."""
    verdicts = object_verdicts(read_records(selected_objects(spark, root, pattern), root)).withColumnRenamed(PATH, "file_path")
    matched = selected(F.col("file_path"), pattern)
    joined = listing.select("file_path").join(verdicts, "file_path", "left")
    records = F.when(matched, F.coalesce(F.col("records"), F.lit(0))).cast("bigint")
    bad = F.when(matched, F.coalesce(F.col("bad_records"), F.lit(0))).cast("bigint")
    status = (F.when(~matched, F.lit("ignored")).when(records == 0, F.lit("empty"))
              .when(bad > 0, F.lit("rejected")).otherwise(F.lit("loaded")))
    return joined.select("file_path", matched.alias("matched"), records.alias("records"), bad.alias("bad_records"),
                         status.alias("status"))


def rejected_objects(spark: SparkSession, root: str, pattern: str = DATA_OBJECT_PATTERN) -> DataFrame:
    """The objects below ``root`` that a load rejects, each with its first record that does not fit:
    ``record_number`` after the header, ``line_number`` in the object, and the ``record`` as written."""
    return first_misfits(read_records(selected_objects(spark, root, pattern), root))
