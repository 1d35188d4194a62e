"""CSV seeds and exports.

Types are inferred in a first pass; the inferred schema is then patched
(integers widened to bigint, timestamps read without a time zone, forced
column types applied) and the file is parsed again with that schema. Casting
after a read would lose leading zeros of phone numbers and digits of long
counters, and parsing timestamps with a zone would shift wall-clock times
that fall into a daylight-saving gap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    _parse_datatype_string,
)

# What the reader puts in place of an unquoted empty field, to tell it from a quoted one; no text holds it.
_NO_VALUE = "\x00"

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NO_VALUE,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _widen(dt: DataType) -> DataType:
    if isinstance(dt, (IntegerType, ShortType)):
        return LongType()
    if isinstance(dt, TimestampType):
        return TimestampNTZType()
    return dt


def _as_type(t: DataType | str) -> DataType:
    return t if isinstance(t, DataType) else _parse_datatype_string(t)


def csv_load_typed(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, DataType | str] | None = None,
) -> DataFrame:
    """Load a headered CSV, inferring types except for ``column_types``.

    An empty field is NULL, and a quoted one (``""``) is empty text; quoted fields may hold commas, doubled quotes and
    line breaks; surrounding blanks are kept.
    """
    forced = {k: _as_type(v) for k, v in (column_types or {}).items()}
    inferred = (
        spark.read.options(**_CSV_OPTIONS)
        .option("inferSchema", "true")
        .csv(path)
        .schema
    )
    unknown = set(forced) - set(inferred.fieldNames())
    if unknown:
        raise ValueError(f"column_types names columns absent from {path}: {sorted(unknown)}")
    schema = StructType(
        [
            StructField(f.name, forced.get(f.name, _widen(f.dataType)), True)
            for f in inferred.fields
        ]
    )
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Load a headered CSV with inferred types (integers as bigint, NTZ timestamps)."""
    return csv_load_typed(spark, path, None)
