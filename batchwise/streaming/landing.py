"""Streaming versions of the load: landed rows arrive as files and are processed as they land.

The source is a folder of Parquet files with the feed-row schema (files are
picked up in arrival order). Batch metadata and the target registry are
static lookups, joined stream-to-static. Every job runs with a checkpoint
under the warehouse, so a stopped job restarts where it left off:

* file sinks are exactly-once through their commit log;
* ``foreachBatch`` sinks write each micro-batch under its batch id with
  overwrite, so a micro-batch replayed after a failure replaces its own
  output instead of doubling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.functions.stats import day_stats
from batchwise.plans.batches import LOAD_MODES, checked_batches
from batchwise.sources.feed import FEED_ROWS, Feed
from batchwise.tables.warehouse import workspace

FACT_COLUMNS = ["table_name", "batch_id", "id", "name", "value", "date", "created_at"]


def landed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed rows as a stream, read with the declared schema."""
    reader = spark.readStream.schema(FEED_ROWS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _lookup(batches: DataFrame, targets: DataFrame, any_mode: bool = True, need_date: bool = True) -> DataFrame:
    """Static lookup of loadable batches: batch_id, table_name, normalized date, submission order."""
    c = checked_batches(batches, targets)
    ok = F.col("known_target")
    if need_date:
        ok = ok & F.col("date").isNotNull()
    if not any_mode:
        ok = ok & F.col("mode").isin(*LOAD_MODES)
    return c.where(ok).select("batch_id", "table_name", "date", "submitted_at")


def run_to_end(query_writer, checkpoint: str) -> None:
    """Run a stream over all that has landed, going on from its checkpoint."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def landing_facts(spark: SparkSession, landing: str, batches: DataFrame, targets: DataFrame, root: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Stamp landed rows with their batch's run date and append them exactly once to the facts.

    Rows of loadable batches go to ``root/facts`` partitioned by target and
    date; rows of other batches go to ``root/quarantine`` with the reason.
    """
    stream = landed_stream(spark, landing, files_per_trigger)
    facts = stream.join(_lookup(batches, targets), "batch_id").select(*FACT_COLUMNS)
    run_to_end(facts.writeStream.format("parquet").partitionBy("table_name", "date")
         .option("path", f"{root}/facts"), f"{root}/_checkpoints/facts")
    checked = (checked_batches(batches, targets).select(
        "batch_id", "known_target", F.col("date").alias("_d"), F.lit(True).alias("_found")))
    bad = stream.join(checked, "batch_id", "left").where(
        F.col("_found").isNull() | ~F.col("known_target") | F.col("_d").isNull()
    ).select(
        *[c for c in FEED_ROWS.fieldNames()],
        F.when(F.col("_found").isNull(), "unknown_batch")
        .when(F.col("_d").isNull(), "invalid_date").otherwise("unknown_table").alias("reason"),
    )
    run_to_end(bad.writeStream.format("parquet").option("path", f"{root}/quarantine"), f"{root}/_checkpoints/quarantine")
    schema = T.StructType([f for f in FEED_ROWS.fields if f.name in FACT_COLUMNS] + [
        T.StructField("table_name", T.StringType()), T.StructField("date", T.StringType())])
    return spark.read.schema(schema).parquet(f"{root}/facts").select(*FACT_COLUMNS)


def _keyed_updates(root: str):
    """A foreachBatch writer that stores each micro-batch's rows under its batch id (idempotent)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/updates/trigger={batch_id}")
    return write


def _latest_per_key(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest update per key across all triggers (merge on read of the update log)."""
    upd = spark.read.schema(T.StructType(schema.fields + [T.StructField("trigger", T.LongType())])).parquet(
        f"{root}/updates")
    cols = [c for c in schema.fieldNames() if c not in keys]
    latest = upd.groupBy(*keys).agg(F.max_by(F.struct(*cols), "trigger").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def daily_stats_stream(spark: SparkSession, landing: str, batches: DataFrame, targets: DataFrame, root: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Per-target daily statistics kept current as rows land (update mode, merged per key)."""
    stream = landed_stream(spark, landing, files_per_trigger).join(_lookup(batches, targets), "batch_id")
    agg = stream.groupBy("table_name", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("batch_id")).cast("long").alias("batches"),
        *day_stats(),
    )
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(_keyed_updates(root)), f"{root}/_checkpoints/stats")
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("date", T.StringType()),
        T.StructField("rows", T.LongType()), T.StructField("batches", T.LongType()),
        T.StructField("record_count", T.LongType()), T.StructField("total_value", T.DoubleType()),
        T.StructField("avg_value", T.DoubleType()),
    ])
    return _latest_per_key(spark, root, ["table_name", "date"], schema)


def hourly_windows_stream(spark: SparkSession, landing: str, batches: DataFrame, targets: DataFrame, root: str,
                          lateness: str = "2 days", files_per_trigger: int | None = None) -> DataFrame:
    """Hourly row counts by creation time per target; rows later than the watermark are dropped."""
    stream = landed_stream(spark, landing, files_per_trigger).join(
        _lookup(batches, targets, need_date=False), "batch_id").where(F.col("created_at").isNotNull())
    agg = stream.withWatermark("created_at", lateness).groupBy(
        "table_name", F.window("created_at", "1 hour").alias("w")
    ).agg(F.count(F.lit(1)).alias("rows")).select(
        "table_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(_keyed_updates(root)), f"{root}/_checkpoints/windows")
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()), T.StructField("rows", T.LongType()),
    ])
    return _latest_per_key(spark, root, ["table_name", "window_start"], schema)


def dedup_stream(spark: SparkSession, landing: str, root: str, bound: str = "1 hour",
                 files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows with exact repeats dropped; state is kept only ``bound`` past a row's arrival."""
    stream = landed_stream(spark, landing, files_per_trigger)
    distinct = stream.withWatermark("received_at", bound).dropDuplicates(FEED_ROWS.fieldNames())
    run_to_end(distinct.writeStream.format("parquet").option("path", f"{root}/distinct"), f"{root}/_checkpoints/distinct")
    return spark.read.schema(FEED_ROWS).parquet(f"{root}/distinct")


def upsert_latest_stream(spark: SparkSession, landing: str, batches: DataFrame, targets: DataFrame, root: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed rows into a table keyed by (table_name, id) that holds each record's latest version.

    Each trigger contributes its own per-key maximum of the version order
    (submitted_at, batch_id, received_at, value, name, created_at); the keyed
    table is the maximum over all triggers, so an older version can never
    overwrite a newer one, whatever the trigger sizes or restarts.
    """
    stream = landed_stream(spark, landing, files_per_trigger).join(
        _lookup(batches, targets, any_mode=False), "batch_id").where(F.col("id").isNotNull())
    order = F.struct("submitted_at", "batch_id", "received_at", "value", "name", "created_at", "date")

    def merge(df: DataFrame, trigger: int) -> None:
        df.groupBy("table_name", "id").agg(F.max(order).alias("v")).write.mode("overwrite").parquet(
            f"{root}/versions/trigger={trigger}")

    run_to_end(stream.writeStream.foreachBatch(merge), f"{root}/_checkpoints/upsert")
    versions = spark.read.parquet(f"{root}/versions")
    latest = versions.groupBy("table_name", "id").agg(F.max("v").alias("_l"))
    return latest.select(
        "table_name", "id", F.col("_l.name").alias("name"), F.col("_l.value").alias("value"),
        F.col("_l.created_at").alias("created_at"), F.col("_l.batch_id").alias("batch_id"),
        F.col("_l.date").alias("date"),
    )
