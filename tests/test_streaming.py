"""Streaming jobs give the batch answer, across restarts and trigger sizes (rows made up for the test)."""

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from batchwise.operators import facts as fx
from batchwise.operators import feed as fd
from batchwise.sources.feed import FEED_BATCHES, FEED_ROWS, LOAD_TARGETS
from batchwise.streaming import landing as L
from batchwise.tables.warehouse import workspace
from tests.conftest import assert_same_rows

UTC = timezone.utc
T0 = datetime(2024, 3, 1, tzinfo=UTC)


def _inputs(spark):
    targets = spark.createDataFrame([("t.a", "date", None, "o", T0), ("t.b", None, None, "o", T0)], LOAD_TARGETS)
    batches = spark.createDataFrame([
        (1, "t.a", "2024-03-01", "append", 1, T0 + timedelta(days=1), 3),
        (2, "t.a", "2024-3-2", "replace_dates", 1, T0 + timedelta(days=2), 2),
        (3, "t.b", "2024-03-02", "replace", 1, T0 + timedelta(days=2, hours=1), 2),
        (4, "T.A", "2024-03-02", "append", 1, T0 + timedelta(days=2, hours=2), 1),
        (5, "t.a", "2024-02-30", "append", 1, T0 + timedelta(days=3), 1),
    ], FEED_BATCHES)
    rows = []
    for i in range(40):
        b = 1 + i % 5
        rows.append((i % 7 if i % 9 else None, f"p{i % 3}", float(i) if i % 11 else float("nan"), b,
                     T0 + timedelta(hours=i), T0 + timedelta(days=1, minutes=i)))
    rows += [rows[3], rows[3], (99, "x", 1.0, 77, T0, T0 + timedelta(days=2))]
    return batches, targets, rows


def _land(spark, landing, rows):
    spark.createDataFrame(rows, FEED_ROWS).coalesce(1).write.mode("append").parquet(landing)


def test_streams_survive_restart(spark):
    batches, targets, rows = _inputs(spark)
    root = workspace(spark, f"unit-stream-{uuid.uuid4().hex[:6]}")
    landing = f"{root}/landing"
    _land(spark, landing, rows[:20])
    L.landing_facts(spark, landing, batches, targets, root, files_per_trigger=1)
    L.daily_stats_stream(spark, landing, batches, targets, root, files_per_trigger=1)
    L.dedup_stream(spark, landing, root, files_per_trigger=1)
    L.upsert_latest_stream(spark, landing, batches, targets, root, files_per_trigger=1)
    _land(spark, landing, rows[20:30])
    _land(spark, landing, rows[30:])
    facts = L.landing_facts(spark, landing, batches, targets, root, files_per_trigger=1)
    stats = L.daily_stats_stream(spark, landing, batches, targets, root, files_per_trigger=1)
    distinct = L.dedup_stream(spark, landing, root, files_per_trigger=1)
    latest = L.upsert_latest_stream(spark, landing, batches, targets, root, files_per_trigger=1)

    all_rows = spark.createDataFrame(rows, FEED_ROWS)
    stamped = fd.loadable_rows(all_rows, batches, targets)
    assert_same_rows(facts, stamped.select(*facts.columns).toPandas())
    assert_same_rows(stats, fd.landed_daily_stats(all_rows, batches, targets).toPandas(), stats.columns)
    assert_same_rows(distinct, all_rows.distinct().toPandas())
    exp = fx.latest_versions(fd.loadable_rows(all_rows, batches, targets, any_mode=False))
    assert_same_rows(latest, exp.toPandas(), latest.columns)
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() + facts.count() == len(rows)
    assert {r["reason"] for r in quarantine.collect()} == {"unknown_table", "invalid_date", "unknown_batch"}


def test_event_time_windows_drop_only_late_rows(spark):
    batches, targets, rows = _inputs(spark)
    root = workspace(spark, f"unit-windows-{uuid.uuid4().hex[:6]}")
    landing = f"{root}/landing"
    _land(spark, landing, rows[:30])
    L.hourly_windows_stream(spark, landing, batches, targets, root, files_per_trigger=1)
    late = [(1, "late", 1.0, 1, T0 - timedelta(days=10), T0 + timedelta(days=3))]
    _land(spark, landing, late)
    _land(spark, landing, [(1, "late", 1.0, 1, T0 - timedelta(days=10), T0 + timedelta(days=3))])
    got = L.hourly_windows_stream(spark, landing, batches, targets, root, files_per_trigger=1)
    total = got.agg(F.sum("rows")).first()[0]
    known = [r for r in rows[:30] if r[3] in (1, 2, 3, 5)]
    assert total == len(known)
