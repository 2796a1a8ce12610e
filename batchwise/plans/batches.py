"""Batch checks and the replay of batches by write mode, as one set-based plan.

Replaying batches one by one on the driver would run a Spark job per batch
and grow with the number of deliveries. Instead the replay is expressed over
batch metadata (one row per delivery, orders of magnitude smaller than the
rows): per target, applied batches are numbered in (submitted_at, batch_id)
order, and each batch learns which later batch removes its rows:

* the next ``replace`` of the same target removes every earlier row;
* the next ``replace_dates`` of the same target and date removes the rows of
  that date.

A batch's rows survive exactly when no such later batch exists. The current
facts are then one join of the landed rows with the surviving batches, and
the load log of the replay is a union of "rows added by" and "rows removed
by" records aggregated per load and partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.functions.dates import normalized_run_date
from batchwise.sources.feed import Feed

# The write modes a batch may ask for.
LOAD_MODES = ("replace", "append", "replace_dates")

FACT_COLUMNS = ["table_name", "batch_id", "id", "name", "value", "date", "created_at"]


def stats_table_name(table_name: Column, stats_table: Column) -> Column:
    """The statistics table of a target: its stats_table, else '<table_name>_analysis'."""
    return F.coalesce(stats_table, F.concat(table_name, F.lit("_analysis")))


def registry(targets: DataFrame) -> DataFrame:
    """Registered targets with their partition column and statistics table."""
    return targets.select(
        "table_name",
        "partition_column",
        stats_table_name(F.col("table_name"), F.col("stats_table")).alias("stats_table"),
    )


def rows_per_batch(rows: DataFrame) -> DataFrame:
    """Landed row count per batch_id (partially aggregated on the map side)."""
    return rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def checked_batches(batches: DataFrame, targets: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """One row per delivered batch with its normalized date and first failing check.

    status is 'invalid_date', 'unknown_table' (no trimming or case folding),
    'unknown_mode', or 'accepted'. With ``rows``, the landed row count is added.
    """
    known = (
        registry(targets).dropDuplicates(["table_name"]).withColumn("_known", F.lit(True))
    )
    date = normalized_run_date("run_date")
    mode_ok = F.coalesce(F.col("mode").isin(*LOAD_MODES), F.lit(False))
    out = (
        batches.join(known, "table_name", "left")
        .withColumn("date", date)
        .withColumn(
            "status",
            F.when(F.col("date").isNull(), "invalid_date")
            .when(F.col("_known").isNull(), "unknown_table")
            .when(~mode_ok, "unknown_mode")
            .otherwise("accepted"),
        )
        .withColumn("known_target", F.col("_known").isNotNull())
        .drop("_known")
    )
    if rows is not None:
        out = out.join(rows_per_batch(rows), "batch_id", "left").withColumn(
            "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long")
        )
    return out


def stamped_rows(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Landed rows with their batch's target, normalized date, mode and status.

    Rows of unknown batches are dropped here; ``quarantine`` reports them.
    """
    slim = (
        batches.select("batch_id", "table_name", "date", "mode", "status", "submitted_at", "run_date")
    )
    return rows.join(slim, "batch_id")


@dataclass
class Replay:
    """Replay of every applied batch, by write mode, in submission order.

    ``lineage`` has one row per applied batch: table_name, batch_id, load_id
    (1, 2, ... per target in application order), mode, date, rows,
    partition_column and killed_by (load_id of the batch that removes its
    rows, NULL when they survive). Batches submitted after ``as_of`` or listed
    in ``without`` (a frame of batch_id) count as never delivered.
    """

    feed: Feed
    as_of: object | None = None
    without: DataFrame | None = None

    def __post_init__(self):
        rows = self.feed.rows
        self.checked = checked_batches(self.feed.batches, self.feed.targets, rows)
        applied = self.checked.where((F.col("status") == "accepted") & (F.col("rows") > 0))
        if self.as_of is not None:
            applied = applied.where(F.col("submitted_at") <= F.lit(self.as_of).cast("timestamp"))
        if self.without is not None:
            applied = applied.join(self.without, "batch_id", "left_anti")
        self.lineage = lineage(applied)

    def alive(self) -> DataFrame:
        """Batches whose rows are among the current facts, with their target and date."""
        return self.lineage.where(F.col("killed_by").isNull()).select("batch_id", "table_name", "date")

    def facts(self) -> DataFrame:
        """The current facts: every surviving row, repeats kept. Batches go to the rows, which stay where they are."""
        return self.feed.rows.join(F.broadcast(self.alive()), "batch_id").select(*FACT_COLUMNS)

    def load_log(self) -> DataFrame:
        """The load log the replay writes: one row per applied batch and partition it touched."""
        return replay_log(self.lineage)


def lineage(applied: DataFrame) -> DataFrame:
    """Number applied batches per target and find the later batch that removes each one's rows."""
    by_target = Window.partitionBy("table_name").orderBy("submitted_at", "batch_id")
    numbered = applied.withColumn("load_id", F.row_number().over(by_target).cast("long"))
    later_in_target = Window.partitionBy("table_name").orderBy("load_id").rowsBetween(1, Window.unboundedFollowing)
    later_same_date = (
        Window.partitionBy("table_name", "date").orderBy("load_id").rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        numbered.withColumn(
            "next_replace",
            F.min(F.when(F.col("mode") == "replace", F.col("load_id"))).over(later_in_target),
        )
        .withColumn(
            "next_replace_dates",
            F.min(F.when(F.col("mode") == "replace_dates", F.col("load_id"))).over(later_same_date),
        )
        .withColumn("killed_by", F.least("next_replace", "next_replace_dates"))
        .drop("next_replace", "next_replace_dates")
    )


def replay_log(lin: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Load-log rows of a replay: rows added by each load and rows each load removed, per partition."""
    part = F.when(F.col("partition_column").isNotNull(), F.col("date"))
    added = lin.select(
        "table_name", "load_id", part.alias("partition_value"),
        F.col("rows").alias("added_records"), F.lit(0).cast("long").alias("removed_records"),
    )
    removed = lin.where(F.col("killed_by").isNotNull()).select(
        "table_name", F.col("killed_by").alias("load_id"), part.alias("partition_value"),
        F.lit(0).cast("long").alias("added_records"), F.col("rows").alias("removed_records"),
    )
    per_partition = added.unionByName(removed).groupBy("table_name", "load_id", "partition_value").agg(
        F.sum("added_records").cast("long").alias("added_records"),
        F.sum("removed_records").cast("long").alias("removed_records"),
    )
    loads = lin.select("table_name", "load_id", "batch_id", F.col("mode").alias("operation"))
    return per_partition.join(loads, ["table_name", "load_id"]).select(
        "table_name", "load_id", "batch_id",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
        "operation", "partition_value", "added_records", "removed_records",
    )
