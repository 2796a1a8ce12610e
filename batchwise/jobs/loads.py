"""Jobs that write tables: loading batches, analysing days, replaying, compacting.

Every job takes (spark, data_dir) plus optional parameters and returns what it
wrote, read back from storage. With ``root``, it works on the warehouse in that
folder and keeps what earlier jobs wrote there. Without, it works in a new
scratch workspace under the session's checkpoint folder. Defaults for parameters
(which batch, which target, which day) are derived from the feed with small
Spark queries.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.functions.dates import normalize_date_arg, utc_day
from batchwise.functions.stats import day_stats
from batchwise.operators import facts as fx
from batchwise.operators import feed as fd
from batchwise.plans.batches import LOAD_MODES, Replay, checked_batches, lineage, registry, replay_log
from batchwise.sources.feed import Feed
from batchwise.tables.warehouse import (
    DAY_COLUMN, FACTS, LOG, STATS, TableSpec, Warehouse, facts_spec, latest_version, next_version, partition_counts,
    stats_spec, write_with_log,
)

log = logging.getLogger(__name__)

FACT_OUT = ["id", "name", "value", "date", "created_at"]
STATS_OUT = ["table_name", "date", "record_count", "total_value", "avg_value", "analysis_time"]
FACTS_WITH_BATCH = T.StructType([T.StructField("batch_id", T.LongType())] + FACTS.fields)


class BadArgument(ValueError):
    """A job argument (batch, target or date) failed validation before any write."""


# Parameters ------------------------------------------------------------------

def targets(feed: Feed) -> list[dict]:
    """The registered targets (a fixed, small registry) as dicts."""
    return [r.asDict() for r in registry(feed.targets).orderBy("table_name").collect()]


def target_info(feed: Feed, name: str) -> dict:
    for t in targets(feed):
        if t["table_name"] == name:
            return t
    raise BadArgument(f"unknown target table {name!r}")


def batch_info(feed: Feed, batch_id: int) -> dict:
    """One batch's checks and row count, validated: a bad run date or unknown target raises."""
    row = checked_batches(feed.batches.where(F.col("batch_id") == batch_id), feed.targets, feed.rows).first()
    if row is None:
        raise BadArgument(f"batch {batch_id} is unknown or was taken back")
    b = row.asDict()
    if b["status"] in ("invalid_date", "unknown_table"):
        raise BadArgument(f"batch {batch_id} cannot be loaded: {b['status']}")
    return b


def default_batch(feed: Feed, partitioned: bool | None = True) -> int:
    """The loadable batch with the most rows (smallest id on ties), optionally of a date-partitioned target."""
    c = checked_batches(feed.batches, feed.targets, feed.rows).where(
        (F.col("status") == "accepted") & (F.col("rows") > 0)
    )
    if partitioned is not None:
        c = c.where((F.col("partition_column") == "date") == F.lit(partitioned))
    return c.orderBy(F.col("rows").desc(), "batch_id").first()["batch_id"]


def default_target(feed: Feed, partition_column: str | None = "date") -> str:
    """The target with the most loadable batches among those with the given partition column."""
    c = checked_batches(feed.batches, feed.targets).where(F.col("status").isin("accepted", "unknown_mode"))
    c = c.where(F.col("partition_column").eqNullSafe(F.lit(partition_column)))
    return c.groupBy("table_name").count().orderBy(F.col("count").desc(), "table_name").first()["table_name"]


def batch_rows(feed: Feed, batch_id: int, day: str) -> DataFrame:
    """A batch's landed rows stamped with its normalized run date."""
    return feed.rows.where(F.col("batch_id") == batch_id).select(
        "id", "name", "value", F.lit(day).alias("date"), "created_at", "batch_id"
    )


def run_time(spark: SparkSession) -> str:
    """The job's analysis time, 'yyyy-MM-dd HH:mm:ss' in the session time zone, fixed once per job."""
    return spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")).first()[0]


def open_job(spark: SparkSession, data_dir: str, root: str | None, label: str) -> tuple[Warehouse, Feed]:
    """The warehouse to work on, and the feed without the batches that were taken back there."""
    wh = Warehouse.open(spark, root, label)
    return wh, Feed(spark, data_dir, without=undone_batches(wh))


# Table creation and inspection -------------------------------------------------

def create_targets(wh: Warehouse, feed: Feed) -> list[dict]:
    """Create (if absent) the facts and statistics table of every registered target."""
    regs = targets(feed)
    for t in regs:
        wh.create(facts_spec(t["table_name"], t["partition_column"]))
        wh.create(stats_spec(t["stats_table"]))
    return regs


def create_target_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the facts and statistics tables of every target; one row per table."""
    feed = Feed(spark, data_dir)
    wh = Warehouse.open(spark, root, "targets")
    create_targets(wh, feed)
    reg = registry(feed.targets)
    spec = (
        F.when(F.col("partition_column") == "date", "date")
        .when(F.col("partition_column") == "created_at_day", "days(created_at)")
    )
    facts_rows = reg.select("table_name", F.lit("facts").alias("kind"), spec.alias("partition_spec"))
    stats_rows = reg.select(F.col("stats_table").alias("table_name"), F.lit("stats").alias("kind"),
                            F.lit("date").alias("partition_spec"))
    return facts_rows.unionByName(stats_rows)


LIST_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("is_temporary", T.BooleanType()),
])


def list_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All tables that the warehouse in ``root`` holds; without a root, those that a new one starts with."""
    wh = Warehouse.open(spark, root, "list")
    if root is None:
        create_targets(wh, Feed(spark, data_dir))
    names = [name.split(".", 1) if "." in name else ("", name) for name in wh.tables()]
    return spark.createDataFrame([(*name, False) for name in names], LIST_SCHEMA)


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("col_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_partition", T.BooleanType()),
])


def describe_table(spark: SparkSession, data_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Columns, SQL types and partitioning of a stored table, by default of the target with the most batches.

    Without a root, the targets' tables are created first.
    """
    feed = Feed(spark, data_dir)
    wh = Warehouse.open(spark, root, "describe")
    if root is None:
        create_targets(wh, feed)
    spec = wh.spec(table or default_target(feed, "date"))
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), f.name == spec.partition_by) for f in spec.stored_schema], DESCRIBE_SCHEMA
    )


# Extract and analyze -------------------------------------------------------------

def extract(wh: Warehouse, feed: Feed, batch_id: int) -> DataFrame:
    """Stamp a batch with its run date and write it into its target by the batch's write mode.

    A batch without rows, or one that was taken back in this warehouse, writes nothing.
    """
    b = batch_info(feed, batch_id)
    if b["mode"] not in LOAD_MODES:
        raise BadArgument(f"batch {batch_id} has unknown write mode {b['mode']!r}")
    undone = undone_batches(wh)
    if b["rows"] == 0 or (undone is not None and not undone.where(F.col("batch_id") == batch_id).isEmpty()):
        return wh.spark.createDataFrame([], FACTS)
    name, rows = b["table_name"], batch_rows(feed, batch_id, b["date"])
    wh.create(facts_spec(name, b["partition_column"]))
    write_with_log(wh, name, b["mode"], rows, batch_id)
    return rows.drop("batch_id")


def extract_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None, root: str | None = None) -> DataFrame:
    feed = Feed(spark, data_dir)
    batch_id = batch_id if batch_id is not None else default_batch(feed)
    return extract(Warehouse.open(spark, root, "extract"), feed, batch_id)


def analyze(wh: Warehouse, facts_table: str, stats_table: str, day: str, at: str | None = None,
            mode: str = "replace", transform=None) -> DataFrame | None:
    """Statistics of one date of a facts table, written to its statistics table.

    The date is validated before reading. An empty day writes nothing and
    returns None, leaving earlier statistics in place. By default the
    statistics table is replaced whole; mode 'replace_dates' replaces only
    that date.
    """
    day = normalize_date_arg(day)
    at = at or run_time(wh.spark)
    rows = wh.read(facts_table).where(F.col("date") == day)
    if transform is not None:
        rows = transform(rows)
    stats = rows.groupBy("date").agg(*day_stats()).select(F.lit(at).alias("analysis_time"), "*").cache()
    if stats.isEmpty():
        log.warning("no rows for %s on %s; statistics left unchanged", facts_table, day)
        return None
    wh.create(stats_spec(stats_table))
    if mode == "replace":
        wh.replace(stats_table, stats)
    else:
        wh.replace_dates(stats_table, stats, [day])
    stats.unpersist()
    return wh.read(stats_table).where(F.col("date") == day).select(F.lit(facts_table).alias("table_name"), *STATS_OUT[1:])


def ensure_facts(wh: Warehouse, feed: Feed, info: dict) -> None:
    """Use a target's facts table as earlier jobs left it; load its current facts if there is none."""
    spec = facts_spec(info["table_name"], info["partition_column"])
    if wh.exists(spec.name):
        wh.declare(spec)
    else:
        load_current_facts(wh, feed, only=[spec.name])


def undone_path(wh: Warehouse) -> str:
    return f"{wh.root}/undone_batches"


def undone_batches(wh: Warehouse) -> DataFrame | None:
    """Ids of the batches that were taken back in this warehouse; None if there are none."""
    listed = latest_version(wh.spark, undone_path(wh))
    return wh.spark.read.schema("batch_id long").parquet(listed) if listed else None


def load_current_facts(wh: Warehouse, feed: Feed, only: list[str] | None = None) -> Replay:
    """Write every target's current facts (the replay of all batches) into the warehouse, with its load log.

    Rows that the tables held before are logged as removed, and load ids go on from the log's last ones.
    """
    replay = Replay(feed, without=undone_batches(wh))
    facts, loads, chosen = replay.facts(), replay.load_log(), targets(feed)
    if only is not None:
        here = F.col("table_name").isin(*only)
        facts, loads, chosen = facts.where(here), loads.where(here), [t for t in chosen if t["table_name"] in only]
    specs = {t["table_name"]: facts_spec(t["table_name"], t["partition_column"]) for t in chosen}
    for name, spec in specs.items():
        wh.declare(spec)
        if wh.exists(name):
            held = partition_counts(spec, wh.read(name), "removed_records").withColumn("added_records", F.lit(0)).checkpoint()
            if not held.isEmpty():
                wh.record_load(name, "replace", held)
    wh.replace_tables(facts, specs)
    log_replay(wh, loads)
    return replay


def log_replay(wh: Warehouse, loads: DataFrame) -> None:
    """Add the log of a replay to the load log; its load ids go on from the last ones."""
    last = wh.load_log().groupBy("table_name").agg(F.max("load_id").alias("last")).checkpoint()
    loads = loads.join(last, "table_name", "left").withColumn("load_id", F.col("load_id") + F.coalesce("last", F.lit(0)))
    loads.select(*LOG.fieldNames()).write.mode("append").parquet(wh.log_path)


def analyze_day(spark: SparkSession, data_dir: str, table: str | None = None, day: str | None = None, root: str | None = None) -> DataFrame:
    """One target's statistics for one date of its current facts, written to its statistics table."""
    feed = Feed(spark, data_dir)
    if day is not None:
        day = normalize_date_arg(day)
    table = table or default_target(feed, "date")
    info = target_info(feed, table)
    wh = Warehouse.open(spark, root, "analyze")
    ensure_facts(wh, feed, info)
    if day is None:
        day = wh.read(table).agg(F.max("date")).first()[0]
    out = analyze(wh, table, info["stats_table"], day)
    return out if out is not None else spark.createDataFrame([], _stats_out_schema())


def _stats_out_schema() -> T.StructType:
    by = {f.name: f for f in STATS.fields}
    return T.StructType([T.StructField("table_name", T.StringType())] + [by[c] for c in STATS_OUT[1:]])


def daily_run(spark: SparkSession, data_dir: str, day: str | None = None, transform=None, root: str | None = None) -> DataFrame:
    """Load every batch of one run date into its target, then analyse that date per target. Other dates stay."""
    day = None if day is None else normalize_date_arg(day)
    feed = Feed(spark, data_dir)
    checked = checked_batches(feed.batches, feed.targets, feed.rows)
    if day is None:
        day = (
            checked.where(F.col("status") == "accepted").groupBy("date").count()
            .orderBy(F.col("count").desc(), F.col("date").desc()).first()["date"]
        )
    at = run_time(spark)
    wh = Warehouse.open(spark, root, "daily")
    todays = checked.where((F.col("status") == "accepted") & (F.col("date") == day) & (F.col("rows") > 0))
    undone = undone_batches(wh)
    lin = lineage(todays if undone is None else todays.join(undone, "batch_id", "left_anti"))
    alive = lin.where(F.col("killed_by").isNull()).select("batch_id", "table_name").checkpoint()
    rows = feed.rows.join(F.broadcast(alive), "batch_id").select("table_name", "batch_id", *FACT_OUT[:3], F.lit(day).alias("date"), "created_at")
    # The feed is read once: the day's rows, a small part of it, serve all targets.
    staged = f"{wh.root}/_staging/day-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    loaded = [r["table_name"] for r in alive.select("table_name").distinct().collect()]
    out = None
    for t in targets(feed):
        if t["table_name"] not in loaded:
            continue
        wh.create(facts_spec(t["table_name"], t["partition_column"]))
        write_with_log(wh, t["table_name"], "replace_dates", rows.where(F.col("table_name") == t["table_name"]))
        res = analyze(wh, t["table_name"], t["stats_table"], day, at=at, mode="replace_dates", transform=transform)
        if res is not None:
            out = res if out is None else out.unionByName(res)
    return out if out is not None else spark.createDataFrame([], _stats_out_schema())


def rerun(wh: Warehouse, feed: Feed, batch_id: int, at: str | None = None) -> DataFrame | None:
    """Reload a batch's date in its target facts and statistics tables; idempotent."""
    b = batch_info(feed, batch_id)
    if b["rows"] == 0:
        return None
    info = target_info(feed, b["table_name"])
    wh.create(facts_spec(info["table_name"], info["partition_column"]))
    write_with_log(wh, info["table_name"], "replace_dates", batch_rows(feed, batch_id, b["date"]), batch_id)
    return analyze(wh, info["table_name"], info["stats_table"], b["date"], at=at, mode="replace_dates")


def rerun_dates(spark: SparkSession, data_dir: str, batch_id: int | None = None, root: str | None = None) -> DataFrame:
    """Reload one batch's date over the current facts and statistics, leaving other dates as they were."""
    wh, feed = open_job(spark, data_dir, root, "rerun")
    batch_id = batch_id if batch_id is not None else default_batch(feed)
    b = batch_info(feed, batch_id)
    info = target_info(feed, b["table_name"])
    ensure_facts(wh, feed, info)
    if not wh.exists(info["stats_table"]):
        facts = wh.read(info["table_name"]).withColumn("table_name", F.lit(info["table_name"]))
        write_stats_range(wh, feed, facts, None, None)
    out = rerun(wh, feed, batch_id)
    return out if out is not None else spark.createDataFrame([], _stats_out_schema())


# Replay and backfill ---------------------------------------------------------

def replay_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply every batch by its write mode; write each target table and the load log; return the facts."""
    feed = Feed(spark, data_dir)
    wh = Warehouse.open(spark, root, "replay")
    load_current_facts(wh, feed)
    return wh.read_all([t["table_name"] for t in targets(feed)]).select("table_name", "batch_id", *FACT_OUT)


def write_stats_range(wh: Warehouse, feed: Feed, facts: DataFrame, start: str | None, end: str | None,
                      at: str | None = None) -> DataFrame:
    """Statistics of every (target, date) in [start, end] in one aggregation, replacing only those dates."""
    at = at or run_time(wh.spark)
    stats = fx.daily_stats(facts, start, end).withColumn("analysis_time", F.lit(at))
    staged = f"{wh.root}/_staging/stats-{uuid.uuid4().hex[:12]}"
    stats.write.mode("overwrite").parquet(staged)
    stats = wh.spark.read.parquet(staged)
    present = {r["table_name"]: r["dates"] for r in stats.groupBy("table_name").agg(F.collect_set("date").alias("dates")).collect()}
    out = None
    for t in targets(feed):
        if t["table_name"] not in present:
            continue
        rows = stats.where(F.col("table_name") == t["table_name"])
        if wh.exists(t["stats_table"]):
            wh.declare(stats_spec(t["stats_table"]))
            wh.replace_dates(t["stats_table"], rows, present[t["table_name"]])
        else:
            wh.declare(stats_spec(t["stats_table"]))
            wh.replace(t["stats_table"], rows)
        res = wh.read(t["stats_table"]).where(F.col("date").isin(*present[t["table_name"]])).select(
            F.lit(t["table_name"]).alias("table_name"), *STATS_OUT[1:])
        out = res if out is None else out.unionByName(res)
    return out if out is not None else wh.spark.createDataFrame([], _stats_out_schema())


def backfill_stats(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, root: str | None = None) -> DataFrame:
    """Statistics for every date of [start, end] (default: the whole span) in one pass."""
    wh, feed = open_job(spark, data_dir, root, "backfill")
    replay = Replay(feed)
    facts = replay.facts()
    if start is None or end is None:
        # The span of dates the surviving batches hold, from batch metadata alone.
        span = replay.lineage.where(F.col("killed_by").isNull()).agg(F.min("date"), F.max("date")).first()
        start, end = start or span[0], end or span[1]
    start, end = normalize_date_arg(start), normalize_date_arg(end)
    return write_stats_range(wh, feed, facts, start, end)


# Table write modes -----------------------------------------------------------

def _valid_batches_of(feed: Feed, table: str) -> DataFrame:
    return checked_batches(feed.batches, feed.targets, feed.rows).where(
        (F.col("table_name") == table) & F.col("date").isNotNull()
    )


def replace_table(spark: SparkSession, data_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Replace a target whole with each of its batches in turn; the table ends as its last non-empty batch.

    Each batch is a version of the table and a load in the log. If a swap fails, the table stays as the
    batch before left it, and the log has the loads up to that one.
    """
    wh, feed = open_job(spark, data_dir, root, "replace")
    table = table or default_target(feed, "date")
    info = target_info(feed, table)
    spec = facts_spec(table, info["partition_column"])
    wh.create(spec)
    batches = _valid_batches_of(feed, table).where(F.col("rows") > 0).withColumn("mode", F.lit("replace"))
    turns = lineage(batches).checkpoint()
    held = partition_counts(spec, wh.read(table), "removed_records").withColumn("added_records", F.lit(0)).checkpoint()
    stamps = turns.select("batch_id", "date", F.col("load_id").alias("turn"))
    rows, done = feed.rows.join(F.broadcast(stamps), "batch_id"), 0
    try:
        for done in wh.replace_in_turn(table, rows, turns.count()):
            pass
    finally:
        if done:
            if not held.isEmpty():
                wh.record_load(table, "replace", held)
            log_replay(wh, replay_log(turns).where(F.col("load_id") <= done))
    return wh.read(table).select(*FACT_OUT)


def append_batch(spark: SparkSession, data_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Append every valid batch of a target to its (created, empty) table, duplicates kept."""
    wh, feed = open_job(spark, data_dir, root, "append")
    table = table or default_target(feed, "date")
    info = target_info(feed, table)
    wh.create(facts_spec(table, info["partition_column"]))
    ids = _valid_batches_of(feed, table).select("batch_id", "date")
    rows = feed.rows.join(ids, "batch_id").select("batch_id", *FACT_OUT)
    write_with_log(wh, table, "append", rows)
    return wh.read(table).select(*FACT_OUT)


WRITE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("write_mode", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


def replace_or_append(spark: SparkSession, data_dir: str, batch_id: int | None = None, root: str | None = None) -> DataFrame:
    """Replace the batch's target whole; append instead only if the replace raises."""
    wh, feed = open_job(spark, data_dir, root, "replace-or-append")
    batch_id = batch_id if batch_id is not None else default_batch(feed)
    b = batch_info(feed, batch_id)
    name = b["table_name"]
    if b["rows"] == 0:
        return spark.createDataFrame([(batch_id, None, 0)], WRITE_SCHEMA)
    wh.create(facts_spec(name, b["partition_column"]))
    used = write_with_log(wh, name, "replace", batch_rows(feed, batch_id, b["date"]), batch_id, fallback="append")
    return spark.createDataFrame([(batch_id, used, b["rows"])], WRITE_SCHEMA)


DEFAULT_INSERT = [(1, "name1", 10.5, "2025-05-01"), (2, "name2", 20.5, "2025-05-01")]


def insert_rows(spark: SparkSession, data_dir: str, table: str | None = None, rows: list[tuple] | None = None,
                root: str | None = None) -> DataFrame:
    """Add literal rows (id, name, value, date) to a facts table, created now; returns the whole table.

    A row with a wrong number of values, or a value that its column can't hold,
    fails the insert before anything is written. Inserting the same rows again
    adds them again. In a scratch workspace the table starts with the target's
    current facts; in a warehouse of its own it must exist.
    """
    feed = Feed(spark, data_dir)
    if table is None:
        table = min(t["table_name"] for t in targets(feed) if t["partition_column"] == DAY_COLUMN)
    info = target_info(feed, table)
    columns = T.StructType(FACTS.fields[:4])
    new = spark.createDataFrame(DEFAULT_INSERT if rows is None else rows, columns)
    wh = Warehouse.open(spark, root, "insert")
    wh.declare(facts_spec(table, info["partition_column"]))
    if root is None:
        load_current_facts(wh, feed, only=[table])
    write_with_log(wh, table, "append", new.withColumn("created_at", F.current_timestamp()))
    return wh.read(table).select(*FACT_OUT)


def select_day_rows(spark: SparkSession, data_dir: str, day: str | None = None, root: str | None = None) -> DataFrame:
    """One date's rows of all facts tables, by default the latest date that any of them holds.

    Tables partitioned by date are read in that partition only. The date is compared as given.
    """
    wh, feed = open_job(spark, data_dir, root, "select-day")
    rows = wh.read_all([t["table_name"] for t in load_missing(wh, feed)])
    if day is None:
        day = rows.agg(F.max("date")).first()[0]
    return fx.select_day_rows(rows, day).select("table_name", "batch_id", *FACT_OUT)


# Day-partitioned tables ------------------------------------------------------

def write_day_partitioned(wh: Warehouse, feed: Feed, table: str) -> str:
    """Write a target's current facts partitioned by the UTC day of created_at."""
    facts = Replay(feed).facts().where(F.col("table_name") == table)
    spec = TableSpec(table, FACTS_WITH_BATCH, DAY_COLUMN)
    wh.create(spec)
    wh.replace(table, facts)
    return table


def day_partitioned_write(spark: SparkSession, data_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Rows and created_at span of each UTC-day partition written for a target."""
    wh, feed = open_job(spark, data_dir, root, "day-write")
    table = table or default_target(feed, "created_at_day")
    write_day_partitioned(wh, feed, table)
    return wh.read(table).groupBy(F.col(DAY_COLUMN).alias("created_at_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("min_created_at"),
        F.max("created_at").alias("max_created_at"),
    )


def scan_day_range(wh: Warehouse, table: str, t1: datetime, t2: datetime) -> DataFrame:
    """Rows with t1 <= created_at < t2, reading only the day partitions from t1's day to t2's day."""
    d1 = t1.astimezone(timezone.utc).date()
    d2 = t2.astimezone(timezone.utc).date()
    rows = wh.read(table).where(
        (F.col(DAY_COLUMN) >= F.lit(d1)) & (F.col(DAY_COLUMN) <= F.lit(d2))
        & (F.col("created_at") >= F.lit(t1)) & (F.col("created_at") < F.lit(t2))
    )
    return rows.select("batch_id", *FACT_OUT)


def day_partitioned_scan(spark: SparkSession, data_dir: str, table: str | None = None,
                         t1: datetime | None = None, t2: datetime | None = None, root: str | None = None) -> DataFrame:
    wh, feed = open_job(spark, data_dir, root, "day-scan")
    table = table or default_target(feed, "created_at_day")
    write_day_partitioned(wh, feed, table)
    if t1 is None or t2 is None:
        mid = wh.read(table).select(utc_day("created_at").alias("d")).agg(F.percentile_approx(F.unix_date("d"), 0.5)).first()[0]
        noon = datetime(1970, 1, 1, 12, tzinfo=timezone.utc) + timedelta(days=int(mid or 0))
        t1, t2 = noon, noon + timedelta(days=1)
    return scan_day_range(wh, table, t1, t2)


# Compaction ------------------------------------------------------------------

COMPACT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_value", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("files_after", T.LongType()),
])


def file_layout(wh: Warehouse, table: str) -> DataFrame:
    """Rows and data files per partition of a table, from Spark's file metadata column."""
    spec = wh.spec(table)
    part = F.col(spec.partition_by).cast("string") if spec.partition_by else F.lit(None).cast("string")
    return wh.read(table).select(part.alias("partition_value"), F.col("_metadata.file_path").alias("f")).groupBy(
        "partition_value").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("f").alias("files"))


def compact(wh: Warehouse, table: str, target_bytes: int = 134_217_728) -> DataFrame:
    """Rewrite the partitions of a table that have more than one file into files of about ``target_bytes``.

    Other partitions keep their files. The new files of a partition are complete before its old ones go;
    a table without partitions gets a new version. A 'compact' load (added = removed) is logged for each
    partition that was rewritten. Returns rows and files of every partition.
    """
    spark, spec = wh.spark, wh.spec(table)
    before = file_layout(wh, table).checkpoint()
    many = before.where(F.col("files") > 1)
    if not many.isEmpty():
        rows = wh.read(table, extra=True)
        prev = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
        try:
            if spec.partition_by:
                chosen = many.select(F.col("partition_value").alias("_part"))
                same = F.col(spec.partition_by).cast("string").eqNullSafe(F.col("_part"))
                wh.replace_partitions(table, rows.join(chosen, same, "left_semi"))
            else:
                wh.replace(table, rows.hint("rebalance"))
        finally:
            if prev is None:
                spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
            else:
                spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", prev)
        counts = many.select("partition_value", F.col("rows").alias("added_records"), F.col("rows").alias("removed_records"))
        wh.record_load(table, "compact", counts)
    after = file_layout(wh, table)
    return before.alias("b").join(after.alias("a"), F.col("b.partition_value").eqNullSafe(F.col("a.partition_value"))).select(
        F.lit(table).alias("table_name"), F.col("b.partition_value").alias("partition_value"),
        F.col("b.rows").alias("rows_before"), F.col("a.rows").alias("rows_after"), F.col("a.files").alias("files_after"),
    )


def load_missing(wh: Warehouse, feed: Feed) -> list[dict]:
    """The registered targets, after loading the current facts of those that have no table yet."""
    found = targets(feed)
    for t in found:
        wh.declare(facts_spec(t["table_name"], t["partition_column"]))
    missing = [t["table_name"] for t in found if not wh.exists(t["table_name"])]
    if missing:
        load_current_facts(wh, feed, only=missing)
    return found


def compact_small_files(spark: SparkSession, data_dir: str, target_bytes: int = 134_217_728, root: str | None = None) -> DataFrame:
    """Compact every target's facts table as earlier jobs left it, keeping exactly the same rows."""
    wh, feed = open_job(spark, data_dir, root, "compact")
    found = [compact(wh, t["table_name"], target_bytes) for t in load_missing(wh, feed)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], COMPACT_SCHEMA)


# Landing routing -------------------------------------------------------------

def ingested_batches(wh: Warehouse) -> DataFrame | None:
    """Batches whose rows earlier runs routed, with the folder of that run; None before the first run."""
    path = f"{wh.root}/ingested_batches"
    return wh.spark.read.schema("batch_id long, run string").parquet(f"{path}/v-*") if latest_version(wh.spark, path) else None


def routed_rows(wh: Warehouse, kind: str) -> DataFrame | None:
    """The rows that all finished runs put into 'staging' or 'quarantine'."""
    done = ingested_batches(wh)
    runs = [] if done is None else [row[0] for row in done.select("run").distinct().collect()]
    parts = [wh.spark.read.parquet(f"{wh.root}/{kind}/landed_rows/{run}") for run in runs]
    return reduce(DataFrame.unionByName, parts) if parts else None


def route_landing(wh: Warehouse, feed: Feed) -> DataFrame:
    """Write accepted rows to staging (partitioned by date) and the rest to quarantine with a reason.

    Only batches that no earlier run routed are written. A run counts once its batches are listed at the
    end, so one that fails before can be repeated. A batch without rows is looked at again next time.
    """
    done, rows = ingested_batches(wh), feed.rows
    if done is not None:
        rows = rows.join(done, "batch_id", "left_anti")
    new = rows.select("batch_id").distinct().checkpoint()
    checked = checked_batches(feed.batches, feed.targets, feed.rows)
    if not new.isEmpty():
        run = f"run-{uuid.uuid4().hex[:12]}"
        accepted = fd.stamped_rows(rows, checked.where(F.col("status") == "accepted"))
        accepted = accepted.select("table_name", "batch_id", *FACT_OUT[:3], "created_at", "received_at", "date")
        accepted.hint("rebalance", "date").write.partitionBy("date").parquet(f"{wh.root}/staging/landed_rows/{run}")
        bad = fd.quarantined_rows(rows, feed.batches, feed.targets)
        bad.write.parquet(f"{wh.root}/quarantine/landed_rows/{run}")
        new.withColumn("run", F.lit(run)).write.parquet(next_version(wh.spark, f"{wh.root}/ingested_batches"))
    return checked.select(
        "batch_id", "table_name", F.col("date").alias("run_date"), "status", F.col("rows").alias("rows_received"))


def ingest_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Check every batch and route new rows to staging or quarantine; one status row per batch."""
    wh, feed = open_job(spark, data_dir, root, "ingest")
    return route_landing(wh, feed)


def quarantine_bad_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Route new rows like `ingest_landing`, and return all rows in quarantine."""
    wh, feed = open_job(spark, data_dir, root, "quarantine")
    route_landing(wh, feed)
    found = routed_rows(wh, "quarantine")
    return found if found is not None else fd.quarantined_rows(feed.rows, feed.batches, feed.targets)


# Ad-hoc SQL ------------------------------------------------------------------

DEFAULT_STATEMENT = """
SELECT s.table_name, count(*) AS days, sum(s.record_count) AS record_count,
       sum(s.total_value) AS total_value, max(l.loads) AS loads
FROM stats s
LEFT JOIN (SELECT table_name, count(DISTINCT load_id) AS loads FROM replay_log GROUP BY table_name) l
  ON l.table_name = s.table_name
WHERE s.date >= :since
GROUP BY s.table_name
"""


def ensure_stats(wh: Warehouse, feed: Feed, found: list[dict]) -> None:
    """Write the statistics of all dates for targets that have facts but no statistics table yet."""
    missing = [t["table_name"] for t in found if not wh.exists(t["stats_table"])]
    if missing:
        write_stats_range(wh, feed, wh.read_all(missing), None, None)


def adhoc_sql(spark: SparkSession, data_dir: str, statement: str | None = None, args: dict | None = None,
              root: str | None = None) -> DataFrame:
    """Run a user's SQL over the tables and the load log of a warehouse.

    Views: facts and stats (the rows of all targets, with their table_name), replay_log (the warehouse's
    log), and the given tables under their names, among them load_log, which describes other tables.
    Tables that the warehouse lacks are loaded from the feed first.
    """
    wh, feed = open_job(spark, data_dir, root, "sql")
    found = load_missing(wh, feed)
    ensure_stats(wh, feed, found)
    wh.read_all([t["table_name"] for t in found]).createOrReplaceTempView("facts")
    stats = [(t["table_name"], t["stats_table"]) for t in found if wh.exists(t["stats_table"])]
    stats = [wh.read(name).withColumn("table_name", F.lit(target)) for target, name in stats]
    empty = spark.createDataFrame([], _stats_out_schema())
    reduce(DataFrame.unionByName, stats, empty).createOrReplaceTempView("stats")
    wh.load_log().createOrReplaceTempView("replay_log")
    given = {"feed_rows": feed.rows, "feed_batches": feed.batches, "load_targets": feed.targets,
             "load_log": feed.load_log, "file_listing": feed.file_listing}
    for name, frame in given.items():
        frame.createOrReplaceTempView(name)
    if statement is None:
        statement, args = DEFAULT_STATEMENT, {"since": "0001-01-01"}
    return spark.sql(statement, args=args or {})


# Command-line analysis calls ------------------------------------------------

ENTRY_SCHEMA = T.StructType([
    T.StructField("table_text", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("exit_code", T.IntegerType()),
    T.StructField("wrote_stats", T.BooleanType()),
])


def default_calls(feed: Feed) -> list[tuple[str, str]]:
    """A spread of argument pairs drawn from the feed: good, empty-day, unpadded, bad date, bad table."""
    table = default_target(feed, "date")
    facts_days = Replay(feed).facts().where(F.col("table_name") == table).agg(F.min("date"), F.max("date")).first()
    first, last = facts_days
    y, m, d = (int(p) for p in first.split("-"))
    return [
        (table, last),
        (table, f"{y}-{m}-{d}"),
        (table, "1999-01-01"),
        (table, f"{y}-02-30"),
        (table, f"{last} "),
        (table.upper(), last),
        ("no_such.table", last),
    ]


def analyze_entry(spark: SparkSession, data_dir: str, calls: list[tuple[str, str]] | None = None, root: str | None = None) -> DataFrame:
    """Exit status of the analysis entry for each (table, date) call."""
    from batchwise.cli import run_analysis

    feed = Feed(spark, data_dir)
    calls = calls if calls is not None else default_calls(feed)
    wh = Warehouse.open(spark, root, "analyze-entry")
    load_current_facts(wh, feed)
    out = [(t, d, *run_analysis(spark, data_dir, t, d, wh=wh)) for t, d in calls]
    return spark.createDataFrame(out, ENTRY_SCHEMA)


# Merged statistics -----------------------------------------------------------

MERGED_STATS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("total_value", T.DoubleType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])


def merge_keyed(wh: Warehouse, path: str, updates: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """Merge rows into a keyed Parquet table: per key, the row with the greatest ``version_col`` wins.

    The merged result is written as a new version folder and read back, so a
    failed merge leaves the previous version in place. Older versions never
    overwrite newer ones, and merging the same rows twice changes nothing.
    """
    spark = wh.spark
    current = latest_version(spark, path)
    existing = spark.read.schema(updates.schema).parquet(current) if current else spark.createDataFrame([], updates.schema)
    cols = [c for c in updates.columns if c not in keys]
    merged = existing.unionByName(updates).groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col(version_col)).alias("_v")
    ).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])
    version = next_version(spark, path)
    merged.write.mode("errorifexists").parquet(version)
    return spark.read.schema(updates.schema).parquet(version)


def upsert_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge, per applied batch, the statistics of the (target, date) it touched into a keyed statistics table."""
    from batchwise.operators.history import merged_stats

    feed = Feed(spark, data_dir)
    wh = Warehouse.open(spark, root, "upsert-stats")
    updates = merged_stats(Replay(feed)).select(*MERGED_STATS.fieldNames())
    return merge_keyed(wh, f"{wh.root}/merged_stats", updates, ["table_name", "date"], "batch_id")


def upsert_latest_facts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge newly delivered batches into a table that holds the latest version of each record.

    The batches merged are listed once the table is written. After a failure in between they are merged
    again, which changes nothing. A batch without rows is looked at again in the next run.
    """
    feed = Feed(spark, data_dir)
    wh = Warehouse.open(spark, root, "latest-facts")
    path, listed = f"{wh.root}/latest_facts", f"{wh.root}/latest_facts_batches"
    checked = checked_batches(feed.batches, feed.targets, feed.rows)
    new = checked.where((F.col("status") == "accepted") & (F.col("rows") > 0)).select("batch_id")
    if latest_version(spark, listed):
        new = new.join(spark.read.schema("batch_id long").parquet(f"{listed}/v-*"), "batch_id", "left_anti")
    new = new.checkpoint()
    current = latest_version(spark, path)
    if current is None or not new.isEmpty():
        order = ("submitted_at", "received_at")
        batches = feed.batches.join(new, "batch_id", "left_semi")
        merged = fx.latest_versions(fd.loadable_rows(feed.rows, batches, feed.targets, any_mode=False), *order)
        if current:
            merged = fx.latest_versions(spark.read.parquet(current).unionByName(merged), *order)
        current = next_version(spark, path)
        merged.write.parquet(current)
        new.write.parquet(next_version(spark, listed))
    return spark.read.parquet(current).drop("submitted_at", "received_at")
