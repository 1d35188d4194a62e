"""Raw Parquet inputs, read with their declared column types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from usagelens.sources.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` (a file or a folder of part files).

    Known inputs are read with their declared schema, so a file that was
    written with narrower types still yields the documented ones.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The raw inputs that live side by side in one folder."""

    spark: SparkSession
    folder: str

    def users(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "users")

    def conversation(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "conversation")

    def billing_accounts(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "billing_accounts")

    def persona(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "persona")

    def persona_version(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "persona_version")
