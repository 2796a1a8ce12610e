"""Checks and reports over what the feed delivered, before write modes apply.

All inputs are the landed rows (large) and batch metadata (one row per
delivery). Per-batch facts come from partial aggregation of the rows keyed by
batch_id; per-target reports join the size-checked batch metadata to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.functions.dates import normalized_run_date, utc_day, utc_day_start
from batchwise.functions.names import padded
from batchwise.functions.stats import day_stats
from batchwise.plans.batches import LOAD_MODES, checked_batches, rows_per_batch, stamped_rows

ROW_COLUMNS = ["id", "name", "value", "batch_id", "created_at", "received_at"]


def validate_run_dates(batches: DataFrame) -> DataFrame:
    """Each batch's run date as given, normalized when valid, and a validity flag."""
    norm = normalized_run_date("run_date")
    return batches.select(
        "batch_id",
        F.col("run_date").alias("raw_run_date"),
        norm.alias("normalized_date"),
        norm.isNotNull().alias("is_valid"),
    )


def batch_status(batches: DataFrame, targets: DataFrame, rows: DataFrame) -> DataFrame:
    """Per batch: target, normalized run date, first failing check and rows received."""
    checked = checked_batches(batches, targets, rows)
    return checked.select(
        "batch_id", "table_name", F.col("date").alias("run_date"), "status",
        F.col("rows").alias("rows_received"),
    )


def quarantined_rows(rows: DataFrame, batches: DataFrame, targets: DataFrame) -> DataFrame:
    """Every landed row that cannot be loaded, with the reason.

    Rows of unknown batches get 'unknown_batch'; rows of batches failing a
    check get that check. Each landed row is here or loadable, never both.
    """
    checked = (
        checked_batches(batches, targets).select(
            "batch_id", "table_name", "run_date", "status", F.lit(True).alias("_batch_found")
        )
    )
    joined = rows.join(checked, "batch_id", "left")
    reason = F.when(F.col("_batch_found").isNull(), "unknown_batch").otherwise(F.col("status"))
    return joined.where(reason != "accepted").select(
        "batch_id", "id", "name", "value", "created_at", "received_at", "table_name", "run_date",
        reason.alias("reason"),
    )


def loadable_rows(rows: DataFrame, batches: DataFrame, targets: DataFrame, any_mode: bool = True) -> DataFrame:
    """Landed rows of batches with a valid run date and a registered target, stamped with that date."""
    checked = checked_batches(batches, targets)
    ok = F.col("status") == "accepted"
    if any_mode:
        ok = ok | (F.col("status") == "unknown_mode")
    return stamped_rows(rows, checked.where(ok))


def landed_daily_stats(rows: DataFrame, batches: DataFrame, targets: DataFrame) -> DataFrame:
    """Statistics per target and date over every delivered row of loadable batches, modes ignored."""
    stamped = loadable_rows(rows, batches, targets)
    return stamped.groupBy("table_name", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("batch_id").alias("batches"),
        *day_stats(),
    )


def batch_count_reconciliation(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Declared against received row count per batch."""
    received = rows_per_batch(rows)
    got = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return batches.join(received, "batch_id", "left").select(
        "batch_id",
        "declared_rows",
        got.alias("received_rows"),
        (got - F.col("declared_rows")).alias("difference"),
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == got, "match")
        .otherwise("mismatch")
        .alias("status"),
    )


def batch_stats(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """What each delivered batch carried: counts, totals, arrival span and late rows."""
    day_start = (
        batches.select("batch_id", utc_day_start(normalized_run_date("run_date")).alias("_start"))
    )
    per_batch = (
        rows.join(day_start, "batch_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *day_stats(),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count(F.when(F.col("created_at") < F.col("_start"), 1)).alias("_late"),
            F.max(F.col("_start").isNotNull().cast("int")).alias("_dated"),
        )
    )
    dated = normalized_run_date("run_date").isNotNull()
    return batches.select("batch_id", dated.alias("_valid")).join(per_batch, "batch_id", "left").select(
        "batch_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
        "total_value",
        "avg_value",
        "first_received_at",
        "last_received_at",
        F.when(F.col("_valid"), F.coalesce("_late", F.lit(0))).cast("long").alias("late_rows"),
    )


def retried_batch_duplicates(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Pair each retry with the first attempt it repeats and compare their rows as multisets.

    The multiset comparison is one aggregation: every row is counted with +1
    for the retry and -1 for the prior attempt, grouped by (pair, row values);
    the pair is identical when every group sums to zero.
    """
    b = batches.select("batch_id", "table_name", "run_date", "mode", "attempt", "submitted_at")
    retries = b.where(F.col("attempt") >= 2).alias("r")
    firsts = b.where(F.col("attempt") == 1).alias("f")
    cond = (
        F.col("r.table_name").eqNullSafe(F.col("f.table_name"))
        & F.col("r.run_date").eqNullSafe(F.col("f.run_date"))
        & F.col("r.mode").eqNullSafe(F.col("f.mode"))
        & (F.struct(F.col("f.submitted_at"), F.col("f.batch_id")) < F.struct(F.col("r.submitted_at"), F.col("r.batch_id")))
    )
    prior = (
        retries.join(firsts, cond, "left")
        .groupBy(F.col("r.batch_id").alias("batch_id"), F.col("r.mode").alias("mode"))
        .agg(F.max(F.struct(F.col("f.submitted_at"), F.col("f.batch_id"))).alias("_p"))
        .select("batch_id", "mode", F.col("_p.batch_id").alias("prior_batch_id"))
    )
    counts = rows_per_batch(rows)
    pairs = prior.where(F.col("prior_batch_id").isNotNull()).select("batch_id", "prior_batch_id")
    side_retry = rows.join(pairs, "batch_id").select(
        F.col("batch_id").alias("pair"), "id", "name", "value", "created_at", F.lit(1).alias("w")
    )
    side_prior = rows.join(
        pairs.select(F.col("batch_id").alias("pair"), F.col("prior_batch_id").alias("batch_id")), "batch_id"
    ).select("pair", "id", "name", "value", "created_at", F.lit(-1).alias("w"))
    diff = (
        side_retry.unionByName(side_prior)
        .groupBy("pair", "id", "name", "value", "created_at")
        .agg(F.sum("w").alias("net"))
        .groupBy("pair")
        .agg(F.max(F.abs("net")).alias("_worst"))
    )
    out = (
        prior.join(counts, "batch_id", "left")
        .join(diff.withColumnRenamed("pair", "batch_id"), "batch_id", "left")
    )
    return out.select(
        "batch_id",
        "prior_batch_id",
        "mode",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("prior_batch_id").isNotNull(), F.coalesce(F.col("_worst"), F.lit(0)) == 0).alias("identical"),
    )


def repeated_landed_rows(rows: DataFrame) -> DataFrame:
    """Groups of landed rows equal in every column, with their number of copies."""
    return (
        rows.groupBy(*ROW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_rows_report(rows: DataFrame, batches: DataFrame, targets: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Per target and run date: rows, late rows, rows without a creation time, worst lateness."""
    stamped = loadable_rows(rows, batches, targets)
    days_late = F.datediff(F.to_date("date"), utc_day("created_at"))
    late = F.col("created_at").isNotNull() & (days_late >= lateness_days)
    return stamped.groupBy("table_name", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("null_created"),
        F.max(F.when(late, days_late)).cast("int").alias("max_days_late"),
    )


def batch_delay_report(batches: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target and run date: batches, retries, and submission delay after the run date."""
    checked = checked_batches(batches, targets).where(F.col("status").isin("accepted", "unknown_mode"))
    start = utc_day_start("date")
    micros_per_hour = F.lit(3_600_000_000.0)
    agg = checked.groupBy("table_name", "date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("attempt") >= 2, 1)).alias("retries"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )
    return agg.select(
        "table_name", "date", "batches", "retries", "first_submitted_at", "last_submitted_at",
        ((F.unix_micros("first_submitted_at") - F.unix_micros(start)) / micros_per_hour).alias("first_delay_hours"),
        ((F.unix_micros("last_submitted_at") - F.unix_micros(start)) / micros_per_hour).alias("last_delay_hours"),
    )


def quality_profile(rows: DataFrame, batches: DataFrame, targets: DataFrame) -> DataFrame:
    """Missing, odd and malformed values per target and run date.

    repeated_rows needs distinct rows per day; it is computed as a sum over
    (day, row) groups of (copies - 1), so the hot day is split by row value
    across tasks instead of being counted distinct in one task.
    """
    stamped = loadable_rows(rows, batches, targets)
    v = F.col("value")
    counts = stamped.groupBy("table_name", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id"),
        F.count(F.when(F.col("name").isNull(), 1)).alias("null_name"),
        F.count(F.when(v.isNull(), 1)).alias("null_value"),
        F.count(F.when(F.isnan(v), 1)).alias("nan_value"),
        F.count(F.when(~F.isnan(v) & (v < 0), 1)).alias("negative_value"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("null_created"),
        F.count(F.when(padded("name"), 1)).alias("padded_name"),
        F.count(F.when(F.length("name") > 200, 1)).alias("long_name"),
    )
    repeats = (
        stamped.groupBy("table_name", "date", *ROW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .groupBy("table_name", "date")
        .agg(F.sum(F.col("_copies") - 1).alias("repeated_rows"))
    )
    return counts.join(repeats, ["table_name", "date"], "left").withColumn(
        "repeated_rows", F.coalesce("repeated_rows", F.lit(0)).cast("long")
    )


def id_corrections(rows: DataFrame, batches: DataFrame, targets: DataFrame) -> DataFrame:
    """Record ids delivered to a target more than once with different values.

    Grouped by (table_name, id), which spreads even a hot target across tasks.
    The latest delivery is the max of an ordering struct, an algebraic
    aggregate, so no group is ever sorted whole.
    """
    stamped = loadable_rows(rows, batches, targets).where(F.col("id").isNotNull())
    order_key = F.struct("submitted_at", "batch_id", "received_at")
    latest = F.struct(order_key.alias("k"), F.col("value").alias("v"), F.col("batch_id").alias("b"))
    earliest = F.struct(order_key.alias("k"), F.col("batch_id").alias("b"))
    # NaN and NULL each count as one distinct value: tag NULL apart from numbers.
    distinct_key = F.struct(F.col("value").isNull().alias("n"), F.col("value").alias("v"))
    return (
        stamped.groupBy("table_name", "id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(distinct_key).alias("distinct_values"),
            F.min(earliest).alias("_first"),
            F.max(latest).alias("_last"),
        )
        .where(F.col("distinct_values") >= 2)
        .select(
            "table_name", "id", "deliveries", "distinct_values",
            F.col("_first.b").alias("first_batch_id"),
            F.col("_last.b").alias("last_batch_id"),
            F.col("_last.v").alias("last_value"),
        )
    )


def missing_dates(batches: DataFrame, targets: DataFrame, rows: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Registered targets and calendar dates in [start, end] without a loadable batch.

    The default range is the span of loadable run dates, fetched as two
    scalars. Each registered target (a fixed, small registry) explodes the
    calendar with sequence(); the loadable (target, date) pairs are then
    removed with an anti join.
    """
    checked = checked_batches(batches, targets, rows)
    loadable = checked.where((F.col("status") == "accepted") & (F.col("rows") > 0)).select("table_name", "date").distinct()
    if start is None or end is None:
        span = loadable.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
        start, end = start or span["a"], end or span["b"]
    if start is None or end is None:
        return loadable.limit(0)
    calendar = F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    grid = targets.select("table_name", calendar.alias("d")).select(
        "table_name", F.date_format("d", "yyyy-MM-dd").alias("date")
    )
    return grid.join(loadable, ["table_name", "date"], "left_anti")


def feed_freshness(batches: DataFrame, targets: DataFrame, rows: DataFrame, moment=None) -> DataFrame:
    """Latest loadable run date of each target, and the hours from its last loadable batch to ``moment``.

    By default the moment is when the last batch of any kind was submitted.
    """
    now = F.lit(moment).cast("timestamp") if moment is not None else F.col("_last")
    last = batches.agg(F.max("submitted_at").alias("_last"))
    checked = checked_batches(batches, targets, rows)
    loadable = checked.where((F.col("status") == "accepted") & (F.col("rows") > 0))
    if moment is not None:
        loadable = loadable.where(F.col("submitted_at") <= now)
    newest = loadable.groupBy("table_name").agg(
        F.max("date").alias("latest_date"), F.max("submitted_at").alias("last_submitted_at")
    )
    micros = F.unix_micros(now) - F.unix_micros("last_submitted_at")
    return targets.select("table_name").join(newest, "table_name", "left").join(last, F.lit(True), "left").select(
        "table_name", "latest_date", "last_submitted_at", (micros / 3_600_000_000).alias("hours_since_last")
    )
