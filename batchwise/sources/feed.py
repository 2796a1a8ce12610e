"""Declared schemas and readers for the landing feed and warehouse metadata.

Every table is read with its declared schema. The file schema is checked
against the declaration first (a footer read on the driver, no job), so a
producer that changes a column type fails the job loudly instead of
silently producing NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_ROWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
])

LOAD_TARGETS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_column", T.StringType()),
    T.StructField("stats_table", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

LOAD_LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("partition_value", T.StringType()),
    T.StructField("added_records", T.LongType()),
    T.StructField("removed_records", T.LongType()),
])

FILE_LISTING = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_value", T.StringType()),
    T.StructField("file_size_bytes", T.LongType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("load_id", T.LongType()),
])

SCHEMAS = {
    "feed_rows": FEED_ROWS,
    "feed_batches": FEED_BATCHES,
    "load_targets": LOAD_TARGETS,
    "load_log": LOAD_LOG,
    "file_listing": FILE_LISTING,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _same_types(found: T.StructType, declared: T.StructType) -> list[str]:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        got = have.get(f.name)
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType and not (
            isinstance(got, (T.TimestampType, T.TimestampNTZType))
            and isinstance(f.dataType, T.TimestampType)
        ):
            problems.append(f"{f.name}: stored {got.simpleString()}, declared {f.dataType.simpleString()}")
    return problems


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Read a parquet table with a declared schema, failing on a mismatch."""
    if check:
        found = spark.read.parquet(path).schema
        problems = _same_types(found, schema)
        if problems:
            raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables (feed_rows, feed_batches, ...) from a folder."""
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name])


class Feed:
    """The landing feed and registry of one data folder, read with declared schemas.

    Batches listed in ``without`` (a frame of batch_id) count as never delivered.
    """

    def __init__(self, spark: SparkSession, data_dir: str, without: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.without = without

    @property
    def rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feed_rows")

    @property
    def batches(self) -> DataFrame:
        found = read_table(self.spark, self.data_dir, "feed_batches")
        return found if self.without is None else found.join(self.without, "batch_id", "left_anti")

    @property
    def targets(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "load_targets")

    @property
    def load_log(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "load_log")

    @property
    def file_listing(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "file_listing")
