"""Small stored summaries that answer questions without reading the facts again.

One kind holds sums for each batch, so that batches can be taken back; the other holds sketches for each
table and date, so that any range of dates can be estimated. Both are renewed only where the feed changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.jobs.loads import open_job, targets
from batchwise.jobs.upkeep import write_key_stats
from batchwise.operators.facts import DAY
from batchwise.plans.batches import Replay, checked_batches, lineage
from batchwise.sources.feed import Feed
from batchwise.tables.warehouse import Warehouse, latest_version, next_version

SUMS = (
    "batch_id long, table_name string, date string, mode string, submitted_at timestamp, record_count long,"
    " n_values long, total_value double"
)
#: Sizes of the sketches. They keep distinct counts within about 1 % and ranks within about 0.7 % of the rows.
DISTINCT_BITS, QUANTILE_SIZE = 14, 400
SKETCHES = (
    "table_name string, date string, batches long, mark long, record_count long, ids binary, n long, quantiles binary"
)


def batch_sums(wh: Warehouse, feed: Feed) -> DataFrame:
    """Stored sums of every loadable batch. Only batches that are not stored yet are read from the feed."""
    path = f"{wh.root}/batch_sums"

    def stored() -> DataFrame:
        return wh.spark.read.schema(SUMS).parquet(f"{path}/v-*")

    checked = checked_batches(feed.batches, feed.targets).where("status = 'accepted'")
    new = checked.select("batch_id", *DAY, "mode", "submitted_at")
    if latest_version(wh.spark, path):
        new = new.join(stored(), "batch_id", "left_anti")
    sums = F.count("id").alias("record_count"), F.count("value").alias("n_values"), F.sum("value").alias("total_value")
    # A batch without rows has no sums, and is looked at again next time.
    found = feed.rows.join(new, "batch_id").groupBy("batch_id", *DAY, "mode", "submitted_at").agg(*sums).checkpoint()
    if latest_version(wh.spark, path) is None or not found.isEmpty():
        found.write.parquet(next_version(wh.spark, path))
    return stored().join(feed.batches.select("batch_id"), "batch_id", "left_semi")


def stats_from_sums(sums: DataFrame) -> DataFrame:
    """Daily statistics of the facts that remain after all batches of ``sums``, from their sums alone."""
    alive = lineage(sums).where(F.col("killed_by").isNull())
    total, values = F.sum("total_value"), F.sum("n_values")
    return alive.groupBy(*DAY).agg(
        F.count("*").alias("batches"), F.sum("record_count").alias("record_count"), total.alias("total_value"),
        (total / F.when(values > 0, values)).alias("avg_value"), F.sort_array(F.collect_list("batch_id")).alias("of"),
    )


def retractable_stats(
    spark: SparkSession, data_dir: str, batch_ids: list[int] | None = None, root: str | None = None
) -> DataFrame:
    """Statistics as if some batches (by default all retries) had never come, from stored sums for each batch.

    Rows that those batches had replaced count again. Statistics tables are rewritten for changed dates only;
    the facts tables stay, see `undo_batches` for those.
    """
    wh, feed = open_job(spark, data_dir, root, "sums")
    sums = batch_sums(wh, feed)
    gone = feed.batches.where(F.col("attempt") >= 2) if batch_ids is None else feed.batches.where(F.col("batch_id").isin(batch_ids))
    before = stats_from_sums(sums)
    after = stats_from_sums(sums.join(gone.select("batch_id"), "batch_id", "left_anti")).checkpoint()
    if all(wh.exists(t["stats_table"]) for t in targets(feed)):
        old = before.select(*DAY, F.col("of").alias("before"))
        changed = after.join(old, DAY, "full").where(~F.col("of").eqNullSafe(F.col("before")))
    else:
        changed = after
    write_key_stats(wh, feed, changed.select(*DAY, "record_count", "total_value", "avg_value", F.col("of").isNull().alias("deleted")))
    return after.drop("of")


def daily_sketches(wh: Warehouse, feed: Feed) -> DataFrame:
    """Stored sketches of the current facts of each table and date; dates whose batches changed are renewed."""
    path = f"{wh.root}/daily_sketches"
    current = latest_version(wh.spark, path)
    replay = Replay(feed)
    marks = replay.alive().groupBy(*DAY).agg(
        F.count("*").alias("batches"), F.bit_xor(F.xxhash64("batch_id")).alias("mark")).checkpoint()
    keys = [*DAY, "batches", "mark"]
    kept = wh.spark.read.schema(SKETCHES).parquet(current) if current else wh.spark.createDataFrame([], SKETCHES)
    kept = kept.join(marks, keys, "left_semi")
    new = marks.join(kept, keys, "left_anti")
    if current is None or not new.isEmpty() or kept.count() < marks.count():
        value = F.when(~F.isnan("value"), F.col("value"))
        facts = replay.facts().join(new, DAY).groupBy(*keys).agg(
            F.count("id").alias("record_count"), F.hll_sketch_agg("id", DISTINCT_BITS).alias("ids"),
            F.count(value).alias("n"), F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("quantiles"),
        )
        current = next_version(wh.spark, path)
        kept.unionByName(facts).write.parquet(current)
    return wh.spark.read.schema(SKETCHES).parquet(current)


def range_estimates(spark: SparkSession, data_dir: str, days: int = 28, root: str | None = None) -> DataFrame:
    """Distinct ids and value quantiles of the ``days`` days up to each date that has facts, from stored sketches.

    Counts are exact; distinct ids are within 5 % and the ranks of quantiles within 2 % of the rows.
    """
    wh, feed = open_job(spark, data_dir, root, "sketches")
    sketches = daily_sketches(wh, feed)
    # Each day's sketch goes to the ranges that hold it, of which there are as many as days in a range.
    until = F.explode(F.sequence(F.to_date("date"), F.date_add(F.to_date("date"), days - 1)))
    spread = sketches.withColumn("until", until).withColumn("to_date", F.date_format("until", "yyyy-MM-dd"))
    ends = sketches.select("table_name", F.col("date").alias("to_date"))
    merged = spread.join(ends, ["table_name", "to_date"], "left_semi").groupBy("table_name", "to_date").agg(
        F.sum("record_count").alias("record_count"), F.hll_union_agg("ids").alias("ids"),
        F.sum("n").alias("n"), F.kll_merge_agg_double("quantiles").alias("quantiles"),
    )
    at = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(q))) for q in (0.5, 0.9, 0.99)]
    return merged.select(
        "table_name", F.date_format(F.date_sub(F.to_date("to_date"), days - 1), "yyyy-MM-dd").alias("from_date"), "to_date",
        "record_count", F.hll_sketch_estimate("ids").alias("distinct_ids"), "n",
        *(q.alias(name) for q, name in zip(at, ("p50", "p90", "p99"))),
    )
