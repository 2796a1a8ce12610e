"""Job that files every spelling of a product name under the product it means."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchwise.operators.spellings import product_totals, spelled_products
from batchwise.tables.warehouse import Warehouse, next_version


def join_misspelled_names(facts: DataFrame, root: str | None = None) -> DataFrame:
    """Write each spelling with its product to the warehouse's ``product_spellings``; return totals by product."""
    spark = facts.sparkSession
    wh = Warehouse.open(spark, root, "products")
    path = next_version(spark, f"{wh.root}/product_spellings")
    spelled_products(facts).write.parquet(path)
    return product_totals(spark.read.parquet(path))
