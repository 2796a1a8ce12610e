"""Load history and storage health from a load log and a storage file listing.

The load log has one row per load and partition touched; the file listing
one row per data file. Both are metadata (far smaller than table rows), but
every report is still a grouped aggregation or an equi-join on
(table_name, partition_value) so that it scales with the number of files.
Partition values compare NULL-safe: NULL is the partition of an
unpartitioned table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = ["table_name", "partition_value"]
LOAD_KEY = ["table_name", "load_id", "partition_value"]


def _same(left: DataFrame, right: DataFrame, cols: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def distinct_log(log: DataFrame) -> DataFrame:
    """The load log with exact repeated rows counted once."""
    return log.dropDuplicates()


def loads(log: DataFrame) -> DataFrame:
    """One row per (table_name, load_id): first commit time, operation, rows added and removed."""
    return distinct_log(log).groupBy("table_name", "load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.min("operation").alias("operation"),
        F.sum("added_records").cast("long").alias("added"),
        F.sum("removed_records").cast("long").alias("removed"),
        F.count_distinct(F.struct("partition_value")).alias("partitions_touched"),
    )


def load_history(log: DataFrame) -> DataFrame:
    """Loads in order with their parent load and whether a later whole-table replace discarded them."""
    ld = loads(log)
    w = Window.partitionBy("table_name").orderBy("load_id")
    last_replace = ld.where(F.col("operation") == "replace").groupBy("table_name").agg(
        F.max("load_id").alias("_last_replace")
    )
    parent = F.when(F.col("operation") != "replace", F.lag("load_id").over(w))
    return ld.join(last_replace, "table_name", "left").select(
        "table_name", "load_id", "loaded_at", "operation", parent.alias("parent_id"),
        (F.col("_last_replace").isNull() | (F.col("load_id") >= F.col("_last_replace"))).alias("is_current"),
    )


def load_summary(log: DataFrame) -> DataFrame:
    """Rows added and removed, partitions touched and running table total per load."""
    w = Window.partitionBy("table_name").orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    return loads(log).select(
        "table_name", "load_id", "operation", "added", "removed", "partitions_touched",
        F.sum(F.col("added") - F.col("removed")).over(w).cast("long").alias("table_total"),
    )


def load_ancestry(log: DataFrame) -> DataFrame:
    """Root replace, depth and lineage size of every load.

    Parent links point to the previous load unless a load is a replace, so a
    load's root is the latest replace at or before it (or the table's first
    load) and its depth is its distance from that root in load order.
    """
    ld = loads(log).select("table_name", "load_id", "operation")
    upto = Window.partitionBy("table_name").orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy("table_name").orderBy("load_id")
    rooted = ld.select(
        "table_name", "load_id",
        F.coalesce(
            F.max(F.when(F.col("operation") == "replace", F.col("load_id"))).over(upto),
            F.min("load_id").over(Window.partitionBy("table_name")),
        ).alias("root_id"),
        F.row_number().over(ordered).alias("_pos"),
    )
    lineage = Window.partitionBy("table_name", "root_id")
    return rooted.select(
        "table_name", "load_id", "root_id",
        (F.col("_pos") - F.min("_pos").over(lineage)).cast("int").alias("depth"),
        F.count(F.lit(1)).over(lineage).cast("long").alias("lineage_loads"),
    )


def classify_files(log: DataFrame, files: DataFrame) -> DataFrame:
    """Every listed file with its state: 'live', 'expired' (with removed_by) or an orphan reason.

    A file is live when a log row with its (table, load, partition) exists
    and no later load of that partition removed rows; expired when logged
    but removed later; otherwise an orphan ('no_load' or 'unlogged_load').
    """
    dl = distinct_log(log)
    logged = dl.select(
        F.col("table_name").alias("_gt"), F.col("load_id").alias("_gl"), F.col("partition_value").alias("_gp")
    ).distinct()
    with_log = files.join(
        logged,
        F.col("table_name").eqNullSafe(F.col("_gt"))
        & (F.col("load_id") == F.col("_gl"))
        & F.col("partition_value").eqNullSafe(F.col("_gp")),
        "left",
    ).withColumn("_logged", F.col("_gt").isNotNull()).drop("_gt", "_gl", "_gp")
    removals = dl.where(F.col("removed_records") > 0).groupBy("table_name", "load_id", "partition_value").agg(
        F.min("loaded_at").alias("_ra")
    ).select(
        F.col("table_name").alias("_rt"), F.col("load_id").alias("_rl"),
        F.col("partition_value").alias("_rp"), "_ra",
    )
    # Files and removing loads of a partition in one order, latest load first: the last removal before
    # a file is the first load after the file's own that removed rows.
    removing = removals.select(
        F.col("_rt").alias("table_name"), F.col("_rp").alias("partition_value"), F.col("_rl").alias("load_id"),
        F.struct(F.col("_rl").alias("id"), F.col("_ra").alias("at")).alias("_removal"),
    )
    newer = Window.partitionBy("table_name", "partition_value").orderBy(F.desc("load_id")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    both = with_log.unionByName(removing, allowMissingColumns=True)
    later = both.withColumn("_rm", F.last("_removal", ignorenulls=True).over(newer)).where(F.col("_removal").isNull())
    state = (
        F.when(F.col("load_id").isNull(), "no_load")
        .when(~F.col("_logged"), "unlogged_load")
        .when(F.col("_rm.id").isNull(), "live")
        .otherwise("expired")
    )
    return later.select(
        *files.columns, state.alias("state"),
        F.when(state == "expired", F.col("_rm.id")).alias("removed_by"),
        F.when(state == "expired", F.col("_rm.at")).alias("removed_at"),
    )


def file_inventory(log: DataFrame, files: DataFrame) -> DataFrame:
    """Number, bytes and rows of live files per table and partition."""
    live = classify_files(log, files).where(F.col("state") == "live")
    return live.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum("file_size_bytes").cast("long").alias("live_bytes"),
        F.sum(F.coalesce("record_count", F.lit(0))).cast("long").alias("live_records"),
    )


def orphan_files(log: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files that no logged load explains, with the reason."""
    c = classify_files(log, files).where(F.col("state").isin("no_load", "unlogged_load"))
    return c.select(
        "file_path", "table_name", "partition_value", "file_size_bytes", "record_count", "modified_at",
        F.col("state").alias("reason"),
    )


def expired_files(log: DataFrame, files: DataFrame, cutoff=None) -> DataFrame:
    """Logged files whose rows a later load removed, optionally only removals before ``cutoff``."""
    c = classify_files(log, files).where(F.col("state") == "expired")
    if cutoff is not None:
        c = c.where(F.col("removed_at") < F.lit(cutoff).cast("timestamp"))
    return c.select("file_path", "table_name", "partition_value", "load_id", "removed_by", "file_size_bytes")


def table_storage_report(log: DataFrame, files: DataFrame) -> DataFrame:
    """All, live, orphan and expired files per table; every file is in exactly one state."""
    c = classify_files(log, files)
    live = F.col("state") == "live"
    return c.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size_bytes").cast("long").alias("bytes"),
        F.count(F.when(live, 1)).alias("live_files"),
        F.coalesce(F.sum(F.when(live, F.col("file_size_bytes"))), F.lit(0)).cast("long").alias("live_bytes"),
        F.count(F.when(F.col("state").isin("no_load", "unlogged_load"), 1)).alias("orphan_files"),
        F.count(F.when(F.col("state") == "expired", 1)).alias("expired_files"),
    )


def log_file_reconciliation(log: DataFrame, files: DataFrame) -> DataFrame:
    """Logged load partitions whose listed files do not hold the rows the log says were added."""
    adds = distinct_log(log).groupBy(*LOAD_KEY).agg(F.max("added_records").alias("added_records")).where(
        F.col("added_records") > 0
    )
    listed = files.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).alias("listed_files"),
        F.sum(F.coalesce("record_count", F.lit(0))).cast("long").alias("listed_records"),
    )
    a, l = adds.alias("a"), listed.alias("l")
    j = a.join(l, _same(a, l, LOAD_KEY), "left").select(
        "a.table_name", "a.load_id", "a.partition_value", "a.added_records",
        F.coalesce("l.listed_files", F.lit(0)).cast("long").alias("listed_files"),
        F.coalesce("l.listed_records", F.lit(0)).cast("long").alias("listed_records"),
    )
    return j.withColumn("missing_records", F.col("added_records") - F.col("listed_records")).where(
        F.col("missing_records") != 0
    )


def table_total_check(log: DataFrame, files: DataFrame) -> DataFrame:
    """Row total from the load log against rows in live files, per logged table."""
    totals = load_summary(log).groupBy("table_name").agg(
        F.max(F.struct("load_id", "table_total")).alias("_last")
    ).select("table_name", F.col("_last.table_total").alias("log_total"))
    live = classify_files(log, files).where(F.col("state") == "live").groupBy("table_name").agg(
        F.sum(F.coalesce("record_count", F.lit(0))).cast("long").alias("live_records")
    )
    j = totals.join(live, "table_name", "left").withColumn("live_records", F.coalesce("live_records", F.lit(0)).cast("long"))
    return j.withColumn("difference", F.col("log_total") - F.col("live_records"))


DEFAULT_TARGET_BYTES = 134_217_728


def small_live_files(log: DataFrame, files: DataFrame, threshold: int = DEFAULT_TARGET_BYTES, min_files: int = 2) -> DataFrame:
    """Small live files of the partitions that have at least ``min_files`` of them."""
    small = classify_files(log, files).where((F.col("state") == "live") & (F.col("file_size_bytes") < threshold))
    w = Window.partitionBy(*PART)
    return small.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= min_files).drop("_n")


def compaction_plan(log: DataFrame, files: DataFrame, threshold: int = DEFAULT_TARGET_BYTES, min_files: int = 2) -> DataFrame:
    """Partitions with at least ``min_files`` small live files, and their size."""
    small = classify_files(log, files).where((F.col("state") == "live") & (F.col("file_size_bytes") < threshold))
    return small.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("small_files"),
        F.sum("file_size_bytes").cast("long").alias("small_bytes"),
        F.sum(F.coalesce("record_count", F.lit(0))).cast("long").alias("small_records"),
    ).where(F.col("small_files") >= min_files)


BIN_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_value", T.StringType()),
    T.StructField("file_size_bytes", T.LongType()),
    T.StructField("group_no", T.IntegerType()),
])


def _first_fit(target: int):
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["file_size_bytes", "file_path"], ascending=[False, True], kind="mergesort")
        totals: list[int] = []
        groups = []
        for size in pdf["file_size_bytes"].tolist():
            for i, used in enumerate(totals):
                if used + size <= target:
                    totals[i] = used + size
                    groups.append(i + 1)
                    break
            else:
                totals.append(size)
                groups.append(len(totals))
        out = pdf[["file_path", "table_name", "partition_value", "file_size_bytes"]].copy()
        out["group_no"] = pd.Series(groups, index=out.index, dtype="int32")
        return out
    return pack


def compaction_bin_packing(log: DataFrame, files: DataFrame, target: int = DEFAULT_TARGET_BYTES, min_files: int = 2) -> DataFrame:
    """First-fit-decreasing rewrite groups of each candidate partition's small live files.

    First fit is sequential within a partition, so each partition's small
    files (file metadata, not rows) are packed by applyInPandas; partitions
    are packed in parallel.
    """
    small = small_live_files(log, files, target, min_files).select(
        "file_path", "table_name", "partition_value", "file_size_bytes"
    )
    return small.groupBy(*PART).applyInPandas(_first_fit(target), BIN_SCHEMA)


def compaction_history(log: DataFrame, files: DataFrame) -> DataFrame:
    """Files and bytes that each logged compact load rewrote and wrote, and the change in the number of files."""
    rewriting = loads(log).where(F.col("operation") == "compact").select("table_name", "load_id")
    dl = distinct_log(log).join(rewriting, ["table_name", "load_id"], "left_semi")
    compacts = dl.groupBy("table_name", "load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        (F.count_distinct("partition_value") + F.max(F.col("partition_value").isNull().cast("long"))).alias("partitions"),
    )
    known = classify_files(log, files).where(~F.col("state").isin("no_load", "unlogged_load"))

    def totals(rows: DataFrame, load: str, suffix: str) -> DataFrame:
        return rows.where(F.col(load).isNotNull()).groupBy("table_name", F.col(load).alias("load_id")).agg(
            F.count(F.lit(1)).alias(f"files_{suffix}"), F.sum("file_size_bytes").alias(f"bytes_{suffix}")
        )

    key = ["table_name", "load_id"]
    before = totals(known.where(F.col("state") == "expired").select("table_name", "removed_by", "file_size_bytes"), "removed_by", "before")
    joined = compacts.join(before, key, "left").join(totals(known, "load_id", "after"), key, "left")
    sizes = ["files_before", "bytes_before", "files_after", "bytes_after"]
    return joined.fillna(0, sizes).select(
        *key, "loaded_at", "partitions", *sizes, (F.col("files_after") - F.col("files_before")).alias("file_change")
    )


def warehouse_overview(given_log: DataFrame, feed_log: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per log (origin 'given' or 'feed') and table: its loads, the last one, partitions and rows.

    Registered targets without loads get a 'feed' row with zeros. Repeated log rows count once.
    """
    columns = ["table_name", "load_id", "operation", "loaded_at", "partition_value", "added_records", "removed_records"]
    log = given_log.select(F.lit("given").alias("origin"), *columns).distinct()
    log = log.unionByName(feed_log.select(F.lit("feed").alias("origin"), *columns))
    table = ["origin", "table_name"]
    per_load = log.groupBy(*table, "load_id").agg(F.min("operation").alias("operation"), F.min("loaded_at").alias("loaded_at"))
    loads = per_load.groupBy(*table).agg(
        F.count(F.lit(1)).alias("loads"), F.max(F.struct("load_id", "operation", "loaded_at")).alias("last")
    )
    held = log.groupBy(*table, "partition_value").agg(F.sum(F.col("added_records") - F.col("removed_records")).alias("rows"))
    held = held.groupBy(*table).agg(F.count_if(F.col("rows") > 0).alias("partitions"), F.sum("rows").alias("rows"))
    named = targets.select(F.lit("feed").alias("origin"), "table_name").distinct()
    return loads.join(held, table).join(named, table, "full").select(
        *table, F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
        F.col("last.operation").alias("last_operation"), F.col("last.loaded_at").alias("last_loaded_at"),
        F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )
