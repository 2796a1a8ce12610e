"""Jobs that look after loaded tables: cleaning, undoing batches, retention and fresh statistics.

Like the jobs that load tables, they work on the warehouse in ``root`` and keep what is there, or
in a new scratch workspace. Tables that are missing are loaded from the feed first. No job deletes
files: a table whose rows go gets a new version without them.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.functions.dates import utc_day
from batchwise.jobs.loads import (
    BadArgument, load_missing, open_job, run_time, targets, undone_batches, undone_path, write_stats_range,
)
from batchwise.operators import facts as fx
from batchwise.operators import feed as fd
from batchwise.operators import history as hs
from batchwise.plans.batches import Replay, checked_batches
from batchwise.sources.feed import Feed
from batchwise.tables.warehouse import (
    FACTS, TableSpec, Warehouse, latest_version, log_partition, next_version, stats_spec, write_with_log,
)

CLEAN_FACTS = T.StructType([*FACTS.fields, T.StructField("copies", T.LongType())])


def write_key_stats(wh: Warehouse, feed: Feed, stats: DataFrame) -> None:
    """Put the statistics of some (table_name, date) into the statistics tables; ``deleted`` ones go."""
    dates = stats.groupBy("table_name").agg(F.collect_set("date").alias("dates"))
    dates = {row["table_name"]: row["dates"] for row in dates.collect()}
    kept = stats.where(~F.col("deleted")).withColumn("analysis_time", F.lit(run_time(wh.spark)))
    for t in targets(feed):
        if t["table_name"] in dates:
            wh.create(stats_spec(t["stats_table"]))
            wh.replace_dates(t["stats_table"], kept.where(F.col("table_name") == t["table_name"]), dates[t["table_name"]])


def clean_facts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each target's facts with clean names, equal rows as one, into a table '<target>_clean'.

    ``copies`` says how many facts a row stands for. The facts tables stay as they are.
    """
    feed = Feed(spark, data_dir)
    wh = Warehouse.open(spark, root, "clean")
    specs = {t["table_name"]: TableSpec(f"{t['table_name']}_clean", CLEAN_FACTS, "date") for t in targets(feed)}
    wh.replace_tables(fx.clean_rows(Replay(feed, without=undone_batches(wh)).facts()), specs)
    rows = [wh.read(spec.name).withColumn("table_name", F.lit(target)) for target, spec in specs.items()]
    return reduce(DataFrame.unionByName, rows).select("table_name", "date", "id", "name", "value", "created_at", "copies")


def incremental_stats(spark: SparkSession, data_dir: str, watermark=None, root: str | None = None) -> DataFrame:
    """Refresh the statistics of the dates that batches submitted after the watermark changed.

    The watermark is by default the latest submission that the last run in this warehouse saw. In the
    first run it lies two thirds into the feed's span, and statistics as of then are written first.
    """
    feed = Feed(spark, data_dir)
    wh = Warehouse.open(spark, root, "incremental")
    path = f"{wh.root}/stats_watermark"
    seen = latest_version(spark, path)
    if watermark is None and seen:
        watermark = spark.read.parquet(seen).first()[0]
    latest = feed.batches.agg(F.min("submitted_at"), F.max("submitted_at")).first()
    if watermark is None:
        watermark = latest[0] + 2 * (latest[1] - latest[0]) / 3
    undone = undone_batches(wh)
    if not seen:
        write_stats_range(wh, feed, Replay(feed, as_of=watermark, without=undone).facts(), None, None)
    stats = hs.incremental_stats(Replay(feed, without=undone), watermark).checkpoint()
    write_key_stats(wh, feed, stats)
    spark.createDataFrame([(latest[1],)], "submitted_at timestamp").write.parquet(next_version(spark, path))
    return stats


def undo_batches(spark: SparkSession, data_dir: str, batch_ids: list[int] | None = None, root: str | None = None) -> DataFrame:
    """Restore facts and statistics as if some batches (by default all retries) had never been delivered.

    Rows that those batches replaced come back unless another batch replaces them too. Only dates whose
    rows change are rewritten. The batches are listed at the end, so that no later job loads them again;
    a run that fails before can be repeated. Returns all current facts afterwards.
    """
    feed = Feed(spark, data_dir)
    if batch_ids is None:
        chosen = feed.batches.where(F.col("attempt") >= 2).select("batch_id")
    else:
        chosen = spark.createDataFrame([(i,) for i in batch_ids], "batch_id long")
        unknown = [row[0] for row in chosen.join(feed.batches, "batch_id", "left_anti").collect()]
        if unknown:
            raise BadArgument(f"unknown batches {unknown}")
    wh = Warehouse.open(spark, root, "undo")
    found = load_missing(wh, feed)
    earlier = undone_batches(wh)
    undone = (chosen if earlier is None else chosen.union(earlier)).distinct().checkpoint()
    after = Replay(feed, without=undone)
    keys = hs.changed_batches(Replay(feed, without=earlier), after).select(*hs.DAY).distinct().checkpoint()
    changed = after.facts().join(F.broadcast(keys), hs.DAY, "left_semi")
    dates = {row[0]: row[1] for row in keys.groupBy("table_name").agg(F.collect_set("date")).collect()}
    for t in found:
        name = t["table_name"]
        if name in dates:
            write_with_log(wh, name, "replace_dates", changed.where(F.col("table_name") == name), dates=dates[name])
    write_key_stats(wh, feed, hs.stats_of_days(after, keys).checkpoint())
    undone.write.parquet(next_version(spark, undone_path(wh)))
    return after.facts()


def apply_retention(
    spark: SparkSession, data_dir: str, days: int = 30, day: date | None = None, root: str | None = None
) -> DataFrame:
    """Delete facts dated more than ``days`` days before ``day`` (by default that of the last submission).

    Statistics of all dates are written before any row goes, and stay. Returns the rows of each date
    before and after.
    """
    feed = Feed(spark, data_dir)
    if day is None:
        day = feed.batches.agg(utc_day(F.max("submitted_at"))).first()[0]
    first = (day - timedelta(days=days)).isoformat()
    wh = Warehouse.open(spark, root, "retention")
    found = load_missing(wh, feed)
    facts = None
    for t in found:
        rows = wh.read(t["table_name"]).select(F.lit(t["table_name"]).alias("table_name"), *FACTS.fieldNames())
        facts = rows if facts is None else facts.unionByName(rows)
    write_stats_range(wh, feed, facts, None, None)
    kept = F.when(F.col("date") < first, 0).otherwise(F.col("rows_before")).cast("long")
    counts = facts.groupBy("table_name", "date").agg(F.count("*").alias("rows_before"))
    counts = counts.withColumn("rows_after", kept).checkpoint()
    old = counts.where((F.col("rows_after") == 0) & (F.col("rows_before") > 0))
    outdated = {row[0] for row in old.select("table_name").distinct().collect()}
    for t in found:
        name = t["table_name"]
        if name in outdated:
            wh.replace(name, wh.read(name, extra=True).where(F.col("date").isNull() | (F.col("date") >= first)))
            removed = old.where(F.col("table_name") == name).groupBy(log_partition(wh.spec(name)).alias("partition_value"))
            removed = removed.agg(F.sum("rows_before").alias("removed_records")).withColumn("added_records", F.lit(0))
            wh.record_load(name, "delete", removed)
    return counts


STATES = (
    "table_name string, id long, batch_id long, submitted_at timestamp, name string, value double, created_at timestamp"
)


def record_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each record, and from when to when it was the valid one.

    A batch gives the latest row that it has of a record; a state equal to the one before makes no version.
    The states of new batches are added to the stored ones, and batches that are stored are not read again.
    """
    wh, feed = open_job(spark, data_dir, root, "versions")
    path, listed = f"{wh.root}/record_states", f"{wh.root}/record_states_batches"
    new = checked_batches(feed.batches, feed.targets, feed.rows).where("status = 'accepted' AND rows > 0").select("batch_id")
    if latest_version(spark, listed):
        new = new.join(spark.read.schema("batch_id long").parquet(f"{listed}/v-*"), "batch_id", "left_anti")
    new = new.checkpoint()
    if latest_version(spark, listed) is None or not new.isEmpty():
        rows = fd.loadable_rows(feed.rows.join(new, "batch_id", "left_semi"), feed.batches, feed.targets, any_mode=False)
        last = F.max(F.struct("received_at", "value", "name", "created_at")).alias("last")
        states = rows.where(F.col("id").isNotNull()).groupBy("table_name", "id", "batch_id", "submitted_at").agg(last)
        states = states.select("table_name", "id", "batch_id", "submitted_at", "last.name", "last.value", "last.created_at")
        states.write.parquet(next_version(spark, path))
        new.write.parquet(next_version(spark, listed))
    # A run that stopped before its batches were listed has left states that a later run wrote again.
    states = spark.read.schema(STATES).parquet(f"{path}/v-*").dropDuplicates(["table_name", "id", "batch_id"])
    states = states.join(feed.batches.select("batch_id"), "batch_id", "left_semi")
    record = Window.partitionBy("table_name", "id").orderBy("submitted_at", "batch_id")
    state = F.struct("name", "value", "created_at")
    changed = states.withColumn("before", F.lag(state).over(record)).where(~state.eqNullSafe(F.col("before")))
    return changed.select(
        "table_name", "id", F.row_number().over(record).cast("long").alias("version"), "name", "value",
        "created_at", "batch_id", F.col("submitted_at").alias("valid_from"), F.lead("submitted_at").over(record).alias("valid_to"),
    )
