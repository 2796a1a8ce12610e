"""Statistics, rankings and trends over the current facts.

Input everywhere is the current facts frame (table_name, batch_id, id, name,
value, date, created_at). Aggregates are algebraic (partial aggregation on
the map side) so a hot day or a hot product never lands whole in one task;
windows run only over per-(target, date) aggregates, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.functions.names import clean_name
from batchwise.functions.stats import day_stats, exact_value

DAY = ["table_name", "date"]


def daily_stats(facts: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """record_count, total_value, avg_value per (table_name, date), optionally for [start, end]."""
    if start is not None:
        facts = facts.where(F.col("date") >= start)
    if end is not None:
        facts = facts.where(F.col("date") <= end)
    return facts.groupBy(*DAY).agg(*day_stats())


def daily_totals(facts: DataFrame) -> DataFrame:
    """record_count and total_value per (table_name, date)."""
    return facts.groupBy(*DAY).agg(
        F.count("id").alias("record_count"), F.sum("value").cast("double").alias("total_value")
    )


def select_day_rows(facts: DataFrame, day: str | None) -> DataFrame:
    """Rows whose date text equals ``day`` exactly (no normalisation; NULL matches nothing)."""
    return facts.where(F.col("date") == F.lit(day).cast("string"))


def stats_by_name(facts: DataFrame) -> DataFrame:
    """Daily statistics per raw product name (NULL names form one group)."""
    return facts.groupBy("table_name", "date", "name").agg(F.count(F.lit(1)).alias("rows"), *day_stats())


def _per_raw_name(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Partial statistics per raw name, the input for cleaning names once per distinct name."""
    return facts.groupBy(*keys, "name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("id").alias("record_count"),
        F.sum("value").alias("total_value"),
        F.count("value").alias("values"),
    )


def stats_by_clean_name(facts: DataFrame) -> DataFrame:
    """Totals per target and cleaned product name, so name variants no longer split a product.

    Names are cleaned after aggregating per raw name, so the Unicode
    normaliser runs once per distinct (target, name), not once per row.
    """
    per_name = _per_raw_name(facts, ["table_name"]).withColumn("clean_name", clean_name("name"))
    agg = per_name.groupBy("table_name", "clean_name").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("name").alias("variants"),
        F.sum("record_count").cast("long").alias("record_count"),
        F.sum("total_value").cast("double").alias("total_value"),
        F.sum("values").alias("_values"),
    )
    return agg.select(
        "table_name", "clean_name", "rows", "variants", "record_count", "total_value",
        F.when(F.col("_values") > 0, F.col("total_value") / F.col("_values")).alias("avg_value"),
    )


def stats_by_clean_name_daily(facts: DataFrame) -> DataFrame:
    """Daily totals per target and cleaned product name, to follow a product over time."""
    per_name = _per_raw_name(facts, DAY).withColumn("clean_name", clean_name("name"))
    agg = per_name.groupBy(*DAY, "clean_name").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("record_count").cast("long").alias("record_count"),
        F.sum("total_value").cast("double").alias("total_value"),
        F.sum("values").alias("_values"),
    )
    average = F.when(F.col("_values") > 0, F.col("total_value") / F.col("_values"))
    return agg.select(*DAY, "clean_name", "rows", "record_count", "total_value", average.alias("avg_value"))


def top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank", spread: int = 64, salt_col: str | None = None) -> DataFrame:
    """The first k rows per group in the given order, with rank 1..k.

    Two stages keep every window bounded: rows are first ranked within
    (group, hash bucket of ``salt_col``) and cut to k, then at most
    spread * k survivors per group are ranked together.
    """
    salt = F.pmod(F.hash(F.col(salt_col)), F.lit(spread)) if salt_col else F.lit(0)
    within_bucket = Window.partitionBy(*group, "_salt").orderBy(*order)
    trimmed = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(within_bucket))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return trimmed.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def top_names_per_day(facts: DataFrame, k: int = 10) -> DataFrame:
    """Products with the largest total value per target and date (NULL and NaN values ignored)."""
    v = F.col("value")
    per_name = (
        facts.where(F.col("name").isNotNull())
        .groupBy("table_name", "date", "name")
        .agg(F.sum(F.when(~F.isnan(v), v)).alias("t"))
        .withColumn("clean_name", clean_name("name"))
    )
    per_clean = per_name.groupBy("table_name", "date", "clean_name").agg(
        F.coalesce(F.sum("t"), F.lit(0.0)).cast("double").alias("total_value")
    )
    ranked = top_k(per_clean, DAY, [F.col("total_value").desc(), F.col("clean_name").asc()], k, salt_col="clean_name")
    return ranked.select("table_name", "date", F.col("rank").cast("int"), "clean_name", "total_value")


def stats_rollup(facts: DataFrame) -> DataFrame:
    """Statistics per (target, month), per target and overall in one ROLLUP aggregation."""
    month = F.substring("date", 1, 7).alias("month")
    agg = facts.rollup("table_name", month).agg(*day_stats(), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "table").otherwise("all")
    return agg.select(level.alias("level"), "table_name", "month", "record_count", "total_value", "avg_value")


def running_totals(facts: DataFrame) -> DataFrame:
    """Daily totals with running count and total per target, in date order."""
    w = Window.partitionBy("table_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_totals(facts).select(
        "table_name", "date", "record_count", "total_value",
        F.sum("record_count").over(w).cast("long").alias("running_count"),
        F.sum("total_value").over(w).alias("running_total"),
    )


def day_over_day_change(facts: DataFrame) -> DataFrame:
    """Each daily total against the target's previous date with data."""
    w = Window.partitionBy("table_name").orderBy("date")
    d = daily_totals(facts).select(
        "table_name", "date", "total_value",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("total_value").over(w).alias("prev_total"),
    )
    change = F.col("total_value") - F.col("prev_total")
    return d.select(
        "table_name", "date", "total_value", "prev_date", "prev_total",
        change.alias("change"),
        F.when(F.col("prev_total") != 0, change / F.col("prev_total")).alias("change_ratio"),
    )


def moving_average_7d(facts: DataFrame) -> DataFrame:
    """Mean of the non-NULL daily totals in the calendar window [date - 6, date]; missing days skipped."""
    day_no = F.unix_date(F.to_date("date"))
    w = Window.partitionBy("table_name").orderBy(day_no).rangeBetween(-6, 0)
    d = daily_totals(facts)
    n = F.count("total_value").over(w)
    return d.select(
        "table_name", "date", "total_value",
        n.cast("int").alias("days_in_window"),
        F.when(n > 0, F.sum("total_value").over(w) / n).alias("avg_7d"),
    )


def distinct_ids_per_day(facts: DataFrame) -> DataFrame:
    """Exact distinct ids per target and date; Spark splits the distinct stage by id across tasks."""
    return facts.groupBy(*DAY).agg(
        F.count("id").alias("record_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
    ).select(
        "table_name", "date", "record_count", "distinct_ids",
        (F.col("record_count") - F.col("distinct_ids")).alias("repeated_ids"), "null_ids",
    )


def exact_median(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Exact median, min and max of ``value`` per key, without putting a group in one task.

    1. Compress to (key, value, copies), partially aggregated.
    2. Range-partition the compressed rows by (key, value): a large group is
       split over several partitions, each holding a contiguous value range.
    3. Count each key's copies per partition (a table of partitions x keys),
       turn those into offsets, and add a cumulative count within each
       (partition, key) slice, which is bounded by the partition size.
    4. Keep the one or two values whose cumulative rank range holds the
       middle rank(s).
    """
    comp = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    sizes = comp.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.min(value).alias("min_value"), F.max(value).alias("max_value")
    )
    # Both uses below must see the same partition bounds, so the partitioning is fixed once.
    ranged = comp.repartitionByRange(*keys, value).withColumn("_p", F.spark_partition_id()).checkpoint()
    per_part = ranged.groupBy("_p", *keys).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_pc").over(before), F.lit(0))).drop("_pc")
    inside = Window.partitionBy("_p", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = ranged.withColumn("_end", F.sum("_c").over(inside)).join(offsets, ["_p", *keys])
    cum = cum.withColumn("_end", F.col("_end") + F.col("_off")).withColumn("_start", F.col("_end") - F.col("_c") + 1)
    lo = ((F.col("n") + 1) / 2).cast("long")
    hi = (F.col("n") / 2).cast("long") + 1
    picks = cum.join(sizes.select(*keys, lo.alias("_lo"), hi.alias("_hi")), keys)
    mid = picks.where(
        ((F.col("_lo") >= F.col("_start")) & (F.col("_lo") <= F.col("_end")))
        | ((F.col("_hi") >= F.col("_start")) & (F.col("_hi") <= F.col("_end")))
    ).groupBy(*keys).agg(
        F.min(F.when((F.col("_lo") >= F.col("_start")) & (F.col("_lo") <= F.col("_end")), F.col(value))).alias("_vlo"),
        F.max(F.when((F.col("_hi") >= F.col("_start")) & (F.col("_hi") <= F.col("_end")), F.col(value))).alias("_vhi"),
    )
    return sizes.join(mid, keys, "left").select(
        *keys, "n", ((F.col("_vlo") + F.col("_vhi")) / 2).alias("median"), "min_value", "max_value"
    )


def median_value_per_day(facts: DataFrame) -> DataFrame:
    """Exact median, min and max value per target and date; NULL and NaN values left out."""
    days = facts.select(*DAY).distinct()
    kept = facts.where(F.col("value").isNotNull() & ~F.isnan("value")).select(*DAY, "value")
    med = exact_median(kept, DAY)
    return days.join(med, DAY, "left").select(
        *DAY, F.coalesce("n", F.lit(0)).cast("long").alias("values"), "median", "min_value", "max_value"
    )


DEFAULT_EDGES = (0.0, 10.0, 100.0, 1000.0, 10000.0)


def value_histogram(facts: DataFrame, edges=DEFAULT_EDGES) -> DataFrame:
    """Rows per target and value bucket: 0 below the first edge, i in [e_i, e_i+1), n above; -1 NULL, -2 NaN."""
    v = F.col("value")
    bucket = F.when(v.isNull(), -1).when(F.isnan(v), -2)
    for i in range(len(edges), 0, -1):
        bucket = bucket.when(v >= F.lit(float(edges[i - 1])), i)
    bucket = bucket.otherwise(0)
    return facts.groupBy("table_name", bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def daily_stats_decimal(facts: DataFrame) -> DataFrame:
    """Daily statistics with totals summed exactly as DECIMAL(18,2), independent of row order."""
    ev = exact_value("value")
    agg = facts.groupBy(*DAY).agg(
        F.count("id").alias("record_count"),
        F.sum(ev).alias("_total"),
        F.count(ev).alias("_n"),
    )
    total = F.col("_total").cast("double")
    return agg.select(
        *DAY, "record_count", total.alias("total_value"),
        F.when(F.col("_n") > 0, total / F.col("_n")).alias("avg_value"),
    )


def stats_drift_check(landed: DataFrame, facts: DataFrame) -> DataFrame:
    """(target, date) pairs where the facts hold fewer or more rows than the feed delivered."""
    cur = facts.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("current_rows"), F.sum("value").cast("double").alias("current_total")
    )
    lnd = landed.select(*DAY, F.col("rows").alias("landed_rows"), F.col("total_value").alias("landed_total"))
    both = lnd.join(cur, DAY, "full")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    current_rows = F.coalesce("current_rows", F.lit(0)).cast("long")
    return both.select(
        *DAY, landed_rows.alias("landed_rows"), current_rows.alias("current_rows"),
        (landed_rows - current_rows).alias("dropped_rows"), "landed_total", "current_total",
    ).where(F.col("dropped_rows") != 0)


def approx_distinct_ids(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per target and date (fixed-size, mergeable sketches)."""
    return facts.groupBy(*DAY).agg(
        F.count("id").alias("record_count"),
        F.approx_count_distinct("id", rsd).alias("approx_distinct_ids"),
    )


def approx_value_quantiles(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90, p99 per target and date from mergeable quantile summaries."""
    kept = facts.where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return kept.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *DAY, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_names(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter products per target: cleaned names holding at least ``share`` of its rows.

    Counts are aggregated per raw name first (partial aggregation, spilling
    hash tables, so memory per task is bounded), then names are cleaned once
    per distinct name. The counts are exact, which is within any error bound.
    """
    named = facts.where(F.col("name").isNotNull())
    per_name = named.groupBy("table_name", "name").agg(F.count(F.lit(1)).alias("c"))
    per_clean = per_name.withColumn("clean_name", clean_name("name")).groupBy("table_name", "clean_name").agg(
        F.sum("c").cast("long").alias("est_rows")
    )
    totals = per_name.groupBy("table_name").agg(F.sum("c").alias("_n"))
    return per_clean.join(totals, "table_name").where(F.col("est_rows") >= F.lit(share) * F.col("_n")).select(
        "table_name", "clean_name", "est_rows"
    )


def sample_rows(facts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of the facts: each row kept independently with probability ``fraction``.

    A row's draw is a hash of its values, the seed and its number among equal rows, so it doesn't
    depend on how the rows are stored or split.
    """
    values = [F.col(c) for c in facts.columns]
    counted = facts.groupBy(*values).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *values), F.lit(1_000_000)) / 1_000_000
    return copies.where(draw < fraction).select(*values)


def _usable_totals(facts: DataFrame) -> DataFrame:
    t = daily_totals(facts)
    return t.where(F.col("total_value").isNotNull() & ~F.isnan("total_value")).select(
        "table_name", "date", "total_value", F.unix_date(F.to_date("date")).alias("_day")
    )


def forecast_daily_totals(facts: DataFrame, horizon: int = 7) -> DataFrame:
    """Least-squares linear trend of each target's daily total, projected ``horizon`` days ahead.

    The fit needs only the sums n, Σx, Σy, Σxy, Σx², one algebraic aggregation.
    """
    t = _usable_totals(facts)
    first = t.groupBy("table_name").agg(F.min("_day").alias("_d0"), F.max("_day").alias("_d1"))
    xy = t.join(first, "table_name").withColumn("x", (F.col("_day") - F.col("_d0")).cast("double"))
    fit = xy.groupBy("table_name", "_d0", "_d1").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("total_value").alias("sy"),
        F.sum(F.col("x") * F.col("total_value")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
    ).where(F.col("n") >= 2)
    b = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    fit = fit.withColumn("b", b).withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
    ahead = fit.select("table_name", "a", "b", "_d0", F.explode(F.sequence(F.col("_d1") + 1, F.col("_d1") + horizon)).alias("_day"))
    return ahead.select(
        "table_name",
        F.date_format(F.date_from_unix_date("_day"), "yyyy-MM-dd").alias("date"),
        (F.col("a") + F.col("b") * (F.col("_day") - F.col("_d0"))).alias("predicted_total"),
    )


def anomalous_days(facts: DataFrame, window_days: int = 28, min_history: int = 7, threshold: float = 3.0) -> DataFrame:
    """Dates whose total lies at least ``threshold`` sample deviations from the previous weeks' mean."""
    t = _usable_totals(facts)
    w = Window.partitionBy("table_name").orderBy("_day").rangeBetween(-window_days, -1)
    h = t.select(
        "table_name", "date", "total_value",
        F.count("total_value").over(w).alias("_n"),
        F.avg("total_value").over(w).alias("history_mean"),
        F.stddev_samp("total_value").over(w).alias("history_stddev"),
    )
    score = (F.col("total_value") - F.col("history_mean")) / F.col("history_stddev")
    return h.where((F.col("_n") >= min_history) & (F.col("history_stddev") > 0) & (F.abs(score) >= threshold)).select(
        "table_name", "date", "total_value", "history_mean", "history_stddev", score.alias("score")
    )


def clean_rows(facts: DataFrame) -> DataFrame:
    """Facts with clean names, where rows that are equal but for their batch count as one, with ``copies``."""
    columns = ["table_name", "date", "id", "name", "value", "created_at"]
    return facts.withColumn("name", clean_name("name")).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def latest_versions(stamped: DataFrame, *also: str) -> DataFrame:
    """One row per (table_name, id): the latest delivered version of the record, with columns of the order in ``also``.

    Latest is the max of (submitted_at, batch_id, received_at, value, name,
    created_at) with NULLs least and NaN greatest, Spark's own struct order;
    a max aggregate is partial, so a hot target is spread over tasks.
    """
    key = F.struct("submitted_at", "batch_id", "received_at", "value", "name", "created_at", "date")
    return (
        stamped.where(F.col("id").isNotNull())
        .groupBy("table_name", "id")
        .agg(F.max(key).alias("_l"))
        .select(
            "table_name", "id", F.col("_l.name").alias("name"), F.col("_l.value").alias("value"),
            F.col("_l.created_at").alias("created_at"), F.col("_l.batch_id").alias("batch_id"),
            F.col("_l.date").alias("date"), *[F.col(f"_l.{c}").alias(c) for c in also],
        )
    )
