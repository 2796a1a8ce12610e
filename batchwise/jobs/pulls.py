"""Job that pulls what is new from the upstream feed, hour by hour."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.stats import day_stats
from batchwise.sources.external import ExternalFeed
from batchwise.sources.feed import FEED_ROWS, Feed, table_path
from batchwise.tables.warehouse import Warehouse, read_or_empty


def pull_new_rows(spark: SparkSession, path: str, since: str, until: str | None, root: str) -> DataFrame:
    """Append all rows of hours not pulled yet to ``root/pulled``, each exactly once; return all pulled rows.

    The first run begins at ``since``. Later ones, also after a stop, go on where the last one ended.
    """
    spark.dataSource.register(ExternalFeed)
    stream = spark.readStream.format("external_feed").option("path", path).option("since", since)
    stream = (stream.option("until", until) if until else stream).load()
    writer = stream.writeStream.format("parquet").option("path", f"{root}/pulled")
    writer.option("checkpointLocation", f"{root}/_checkpoints/pulled").trigger(availableNow=True).start().awaitTermination()
    return read_or_empty(spark, f"{root}/pulled", FEED_ROWS)


def pulls(rows: DataFrame) -> DataFrame:
    """Statistics of each batch's rows in each hourly pull, named by the end of its hour."""
    end = F.timestamp_seconds((F.floor(F.unix_seconds("received_at") / 3600) + 1) * 3600)
    grouped = rows.groupBy(end.alias("pull_end"), "batch_id").agg(F.count("*").alias("rows"), *day_stats())
    return grouped.select("pull_end", "batch_id", "rows", "record_count", "total_value")


def pull_external_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pull the folder's feed up to its last row, and report each pull."""
    wh = Warehouse.open(spark, root, "pulls")
    seconds = [F.unix_seconds(bound("received_at")) for bound in (F.min, F.max)]
    first, last = Feed(spark, data_dir).rows.agg(*seconds).first()
    if first is None:
        return pulls(spark.createDataFrame([], FEED_ROWS))
    since, end = (datetime.fromtimestamp(t, UTC).replace(tzinfo=None) for t in (first, last))
    until = (end + timedelta(hours=1)).isoformat()
    return pulls(pull_new_rows(spark, table_path(data_dir, "feed_rows"), since.isoformat(), until, wh.root))
