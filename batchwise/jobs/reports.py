"""Read-only reports over the landing feed, the current facts and the storage metadata.

Each function takes (spark, data_dir), reads the feed tables there with
declared schemas, and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.jobs import loads
from batchwise.operators import facts as fx
from batchwise.operators import feed as fd
from batchwise.operators import history as hs
from batchwise.operators import levels
from batchwise.operators import storage as st
from batchwise.plans.batches import Replay
from batchwise.sources.feed import Feed


def _default_moments(feed: Feed):
    """Two submission times inside the feed's span: one third and two thirds of the way."""
    span = feed.batches.agg(
        F.min("submitted_at").alias("a"), F.max("submitted_at").alias("b")
    ).first()
    a, b = span["a"], span["b"]
    return a + (b - a) / 3, a + 2 * (b - a) / 3


# Feed checks -----------------------------------------------------------------

def validate_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.validate_run_dates(Feed(spark, data_dir).batches)


def quarantine_bad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.quarantined_rows(f.rows, f.batches, f.targets)


def landed_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.landed_daily_stats(f.rows, f.batches, f.targets)


def batch_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.batch_count_reconciliation(f.rows, f.batches)


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.batch_stats(f.rows, f.batches)


def retried_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.retried_batch_duplicates(f.rows, f.batches)


def repeated_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.repeated_landed_rows(Feed(spark, data_dir).rows)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.late_rows_report(f.rows, f.batches, f.targets)


def batch_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.batch_delay_report(f.batches, f.targets)


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.quality_profile(f.rows, f.batches, f.targets)


def id_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.id_corrections(f.rows, f.batches, f.targets)


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.missing_dates(f.batches, f.targets, f.rows)


# Current facts ---------------------------------------------------------------

def current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target facts after replaying every batch by its write mode."""
    return Replay(Feed(spark, data_dir)).facts()


def daily_stats_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.daily_stats(current_facts(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.level_shifts(fx.daily_stats(current_facts(spark, data_dir)))


def stats_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.stats_by_name(current_facts(spark, data_dir))


def stats_by_clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.stats_by_clean_name(current_facts(spark, data_dir))


def stats_by_clean_name_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.stats_by_clean_name_daily(current_facts(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str, moment=None) -> DataFrame:
    f = Feed(spark, data_dir)
    return fd.feed_freshness(f.batches, f.targets, f.rows, moment)


def top_names_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.top_names_per_day(current_facts(spark, data_dir))


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.stats_rollup(current_facts(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.running_totals(current_facts(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.day_over_day_change(current_facts(spark, data_dir))


def moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.moving_average_7d(current_facts(spark, data_dir))


def distinct_ids_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.distinct_ids_per_day(current_facts(spark, data_dir))


def median_value_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.median_value_per_day(current_facts(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.value_histogram(current_facts(spark, data_dir))


def daily_stats_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.daily_stats_decimal(current_facts(spark, data_dir))


def stats_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feed(spark, data_dir)
    return fx.stats_drift_check(fd.landed_daily_stats(f.rows, f.batches, f.targets), Replay(f).facts())


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.approx_distinct_ids(current_facts(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.approx_value_quantiles(current_facts(spark, data_dir))


def approx_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.approx_top_names(current_facts(spark, data_dir))


def sample_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.sample_rows(current_facts(spark, data_dir))


def forecast_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.forecast_daily_totals(current_facts(spark, data_dir))


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.anomalous_days(current_facts(spark, data_dir))


def facts_as_of(spark: SparkSession, data_dir: str, moment=None) -> DataFrame:
    """Current facts as they stood at ``moment`` (default: two thirds into the feed's span)."""
    feed = Feed(spark, data_dir)
    if moment is None:
        moment = _default_moments(feed)[1]
    return Replay(feed, as_of=moment).facts()


def facts_diff(spark: SparkSession, data_dir: str, t1=None, t2=None) -> DataFrame:
    feed = Feed(spark, data_dir)
    if t1 is None or t2 is None:
        t1, t2 = _default_moments(feed)
    return hs.facts_diff(Replay(feed, as_of=t1), Replay(feed, as_of=t2))


def replay_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Replay(Feed(spark, data_dir)).load_log()


# Storage health --------------------------------------------------------------

def _log_files(spark: SparkSession, data_dir: str):
    f = Feed(spark, data_dir)
    return f.load_log, f.file_listing


def warehouse_overview(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Loads, partitions and rows of every table in the given load log and in the warehouse's own.

    Raises an error if a target's logged rows aren't those that its table holds. Targets without a
    table are loaded from the feed first.
    """
    wh, feed = loads.open_job(spark, data_dir, root, "overview")
    names = [t["table_name"] for t in loads.load_missing(wh, feed)]
    logged = wh.load_log().where(F.col("table_name").isin(*names))
    found = st.warehouse_overview(feed.load_log, logged, feed.targets)
    stored = wh.read_all(names).groupBy("table_name").agg(F.count(F.lit(1)).alias("stored"))
    both = found.where("origin = 'feed'").join(stored, "table_name", "left")
    wrong = [row[0] for row in both.where("rows != coalesce(stored, 0)").select("table_name").collect()]
    if wrong:
        raise RuntimeError(f"the load log doesn't match the rows of {wrong}")
    return found


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.file_inventory(*_log_files(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.load_history(Feed(spark, data_dir).load_log)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.load_summary(Feed(spark, data_dir).load_log)


def load_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.load_ancestry(Feed(spark, data_dir).load_log)


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.compaction_plan(*_log_files(spark, data_dir))


def compaction_bin_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.compaction_bin_packing(*_log_files(spark, data_dir))


def compaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.compaction_history(*_log_files(spark, data_dir))


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.orphan_files(*_log_files(spark, data_dir))


def expired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.expired_files(*_log_files(spark, data_dir))


def table_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.table_storage_report(*_log_files(spark, data_dir))


def log_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.log_file_reconciliation(*_log_files(spark, data_dir))


def table_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.table_total_check(*_log_files(spark, data_dir))


def value_anomaly_model(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Fit value ranges on rows submitted up to ``cutoff`` and score the rows submitted after it."""
    from batchwise.models import value_ranges as vr

    f = Feed(spark, data_dir)
    if cutoff is None:
        cutoff = _default_moments(f)[1]
    stamped = vr.with_clean_names(fd.loadable_rows(f.rows, f.batches, f.targets, any_mode=False))
    at = F.lit(cutoff).cast("timestamp")
    per_product, per_target = vr.fit(stamped.where(F.col("submitted_at") <= at))
    return vr.score(stamped.where(F.col("submitted_at") > at), per_product, per_target)
