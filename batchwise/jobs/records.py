"""Job that loads JSON records whose fields changed at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchwise.sources.records import kept_fields, load_records
from batchwise.tables.warehouse import Warehouse, next_version


def keep_unknown_fields(records: DataFrame, root: str | None = None) -> DataFrame:
    """Write records (``table_name``, ``record``) to the warehouse's ``loaded_records``; report the kept fields."""
    spark = records.sparkSession
    wh = Warehouse.open(spark, root, "records")
    path = next_version(spark, f"{wh.root}/loaded_records")
    load_records(records).write.parquet(path)
    return kept_fields(spark.read.parquet(path), "table_name")
