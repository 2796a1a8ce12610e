"""Point-in-time views of the replay: incremental and merged statistics.

These use the replay lineage (one row per applied batch with its load order
and the load that removed its rows) to decide which (target, date) keys a
set of batches touched, then aggregate only the rows that matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.functions.stats import day_stats
from batchwise.plans.batches import FACT_COLUMNS, Replay

DAY = ["table_name", "date"]


def touched_since(replay: Replay, watermark) -> DataFrame:
    """(table_name, date) keys changed by batches applied after ``watermark``.

    append and replace_dates touch their own date; a replace touches its own
    date and every date the table held just before it, which are exactly the
    dates of the batches whose rows it removed.
    """
    lin = replay.lineage
    newer = lin.where(F.col("submitted_at") > F.lit(watermark).cast("timestamp"))
    own = newer.select(*DAY)
    replaces = newer.where(F.col("mode") == "replace").select("table_name", F.col("load_id").alias("killed_by"))
    emptied = lin.join(replaces, ["table_name", "killed_by"]).select(*DAY)
    return own.unionByName(emptied).distinct()


def incremental_stats(replay: Replay, watermark) -> DataFrame:
    """Fresh statistics for the keys touched since ``watermark``; keys left without rows are deleted."""
    return stats_of_days(replay, touched_since(replay, watermark))


def stats_of_days(replay: Replay, keys: DataFrame) -> DataFrame:
    """Statistics of the current facts for each (table_name, date) in ``keys``; ``deleted`` if there are none."""
    facts = replay.facts().join(F.broadcast(keys), DAY)
    stats = facts.groupBy(*DAY).agg(*day_stats())
    return keys.join(stats, DAY, "left").select(
        *DAY,
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
        "total_value", "avg_value",
        F.col("record_count").isNull().alias("deleted"),
    )


def changed_batches(before: Replay, after: Replay) -> DataFrame:
    """Batches whose rows are in the facts of only one of two replays; ``added`` if of the second."""
    old, new = before.alive().withColumn("_old", F.lit(True)), after.alive().withColumn("_new", F.lit(True))
    both = old.join(new, ["batch_id", *DAY], "full").where(F.col("_old").isNull() | F.col("_new").isNull())
    return both.select("batch_id", *DAY, F.col("_old").isNull().alias("added"))


def facts_diff(before: Replay, after: Replay) -> DataFrame:
    """Distinct rows that only one of two replays has, as 'added' or 'removed', with their copies.

    A batch's rows are in the facts all together or not at all, so only rows of changed batches are grouped.
    """
    rows = before.feed.rows.join(changed_batches(before, after), "batch_id").groupBy("added", *FACT_COLUMNS)
    return rows.agg(F.count(F.lit(1)).alias("copies")).select(
        F.when(F.col("added"), "added").otherwise("removed").alias("change"), *FACT_COLUMNS, "copies"
    )


def merged_stats(replay: Replay) -> DataFrame:
    """The statistics table kept current by merging (table, date) after every applied batch.

    For each key, the last applied batch L touching it fixes the row: the
    statistics of the key's rows right after L, i.e. rows of batches of that
    key up to L that no load up to L removed.
    """
    lin = replay.lineage
    last = lin.groupBy(*DAY).agg(F.max(F.struct("load_id", "batch_id")).alias("_L")).select(
        *DAY, F.col("_L.load_id").alias("_last_load"), F.col("_L.batch_id").alias("last_batch_id")
    )
    contributing = lin.join(last, DAY).where(
        (F.col("load_id") <= F.col("_last_load"))
        & (F.col("killed_by").isNull() | (F.col("killed_by") > F.col("_last_load")))
    ).select("batch_id", "table_name", "date", "last_batch_id")
    rows = replay.feed.rows.join(contributing, "batch_id")
    return rows.groupBy("table_name", "date", "last_batch_id").agg(*day_stats()).select(
        *DAY, "record_count", "total_value", "avg_value", F.col("last_batch_id").alias("batch_id")
    )
