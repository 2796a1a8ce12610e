"""Stored summaries, record versions and level shifts against full computations."""

import bisect
import math
import os
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from batchwise.jobs import loads, schedule, summaries, upkeep
from batchwise.operators import facts as fx
from batchwise.operators.levels import level_shifts, split_levels
from batchwise.plans.batches import Replay
from batchwise.sources.feed import Feed


def keyed(frame, *keys):
    return {tuple(row[k] for k in keys): row for row in frame.collect()}


def assert_stats(found, want):
    assert found.keys() == want.keys() and found
    for key, row in want.items():
        assert found[key].record_count == row.record_count
        assert found[key].total_value == pytest.approx(row.total_value, nan_ok=True)
        assert found[key].avg_value == pytest.approx(row.avg_value, nan_ok=True)


def test_sums_of_batches_can_be_taken_back(spark, sf001, tmp_path):
    root, feed = os.fspath(tmp_path / "lake"), Feed(spark, sf001)
    full = keyed(summaries.retractable_stats(spark, sf001, [], root=root), "table_name", "date")
    assert_stats(full, keyed(fx.daily_stats(Replay(feed).facts()), "table_name", "date"))
    retries = feed.batches.where("attempt >= 2").select("batch_id")
    after = Replay(feed, without=retries).facts()
    found = keyed(summaries.retractable_stats(spark, sf001, root=root), "table_name", "date")
    assert_stats(found, keyed(fx.daily_stats(after), "table_name", "date"))
    batches = after.groupBy("table_name", "date").agg(F.count_distinct("batch_id").alias("n"))
    assert {k: r.n for k, r in keyed(batches, "table_name", "date").items()} == {k: r.batches for k, r in found.items()}
    assert len(os.listdir(f"{root}/batch_sums")) == 1


def test_estimates_of_date_ranges_are_close(spark, sf001, tmp_path):
    root = os.fspath(tmp_path / "lake")
    found = summaries.range_estimates(spark, sf001, root=root).collect()
    ids, values, counts = defaultdict(set), defaultdict(list), defaultdict(int)
    facts = Replay(Feed(spark, sf001)).facts().select("table_name", "date", "id", "value").collect()
    for row in found:
        for fact in facts:
            if fact.table_name == row.table_name and row.from_date <= fact.date <= row.to_date:
                key = row.table_name, row.to_date
                if fact.id is not None:
                    ids[key].add(fact.id)
                    counts[key] += 1
                if fact.value is not None and not math.isnan(fact.value):
                    values[key].append(fact.value)
    assert len(found) == len({(f.table_name, f.date) for f in facts})
    for row in found:
        key = row.table_name, row.to_date
        kept = sorted(values[key])
        assert (row.record_count, row.n) == (counts[key], len(kept))
        assert abs(row.distinct_ids - len(ids[key])) <= max(1, 0.05 * len(ids[key]))
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)) if kept else ():
            low, high = bisect.bisect_left(kept, value) + 1, bisect.bisect_right(kept, value)
            assert low <= high
            assert low <= math.ceil((q + 0.02) * len(kept)) and high >= math.floor((q - 0.02) * len(kept))
    summaries.range_estimates(spark, sf001, root=root)
    assert len(os.listdir(f"{root}/daily_sketches")) == 1


def test_versions_follow_each_other(spark, sf001, tmp_path):
    root = os.fspath(tmp_path / "lake")
    found = upkeep.record_versions(spark, sf001, root=root).collect()
    again = upkeep.record_versions(spark, sf001, root=root).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found)) and len(os.listdir(f"{root}/record_states")) == 1
    current = {(r.table_name, r.id): (r.name, r.value, r.created_at) for r in found if r.valid_to is None}
    latest = loads.upsert_latest_facts(spark, sf001).collect()
    assert {k: repr(v) for k, v in current.items()} == {
        (r.table_name, r.id): repr((r.name, r.value, r.created_at)) for r in latest}
    records = defaultdict(list)
    for row in sorted(found, key=lambda r: r.version):
        records[row.table_name, row.id].append(row)
    assert any(len(rows) > 1 for rows in records.values())
    for rows in records.values():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from and repr((a.name, a.value, a.created_at)) != repr((b.name, b.value, b.created_at))


def plain_split(totals, shortest):
    """The same by trying every earlier end of every run."""
    n = len(totals)
    if n < shortest:
        return [0] if n else []
    penalty = math.log(n) * median(abs(b - a) for a, b in zip(totals, totals[1:]))
    best = {0: (0.0, 0, ())}
    for end in range(shortest, n + 1):
        ways = []
        for start in [s for s in best if end - s >= shortest]:
            run = totals[start:end]
            cost = sum(abs(total - median(run)) for total in run)
            ways.append((best[start][0] + cost + penalty, best[start][1] + 1, (*best[start][2], start)))
        best[end] = min(ways)
    return list(best[n][2])


def test_levels_equal_the_search_without_pruning(spark):
    draw = random.Random(4)
    for size in [0, 1, 6, 7, 13, 14, *range(15, 60)]:
        level, totals = 20, []
        for _ in range(size):
            level = draw.randint(0, 50) if draw.random() < 0.1 else level
            totals.append(float(level + draw.randint(-3, 3)))
        for shortest in (2, 7):
            assert split_levels(totals, shortest) == plain_split(totals, shortest)
    days = [("t", f"2024-01-{i:02}", 5.0 if i < 15 else 90.0) for i in range(1, 31)] + [("t", "2024-02-01", math.nan), ("u", "2024-02-01", None)]
    found = level_shifts(spark.createDataFrame(days, "table_name string, date string, total_value double")).collect()
    assert sorted(map(tuple, found)) == [
        ("t", "2024-01-01", "2024-01-14", 14, 5.0, None), ("t", "2024-01-15", "2024-01-30", 16, 90.0, 85.0)]


def test_a_second_job_keeps_what_the_first_wrote(spark, sf001):
    replay = Replay(Feed(spark, sf001))
    found = keyed(schedule.warehouse_round_trip(spark, sf001), "table_name", "date")
    first = keyed(Replay(Feed(spark, sf001), as_of="2024-04-15 00:00:00").facts().groupBy("table_name", "date").count(), "table_name", "date")
    assert {k: r.first_rows for k, r in found.items() if r.first_rows} == {k: r["count"] for k, r in first.items()}
    assert_stats({k: r for k, r in found.items() if r.rows}, keyed(fx.daily_stats(replay.facts()), "table_name", "date"))
    early = replay.facts().join(replay.lineage.where("submitted_at <= '2024-04-15'").select("batch_id"), "batch_id")
    kept = keyed(early.groupBy("table_name", "date").count(), "table_name", "date")
    assert {k: r.kept_rows for k, r in found.items() if r.kept_rows} == {k: r["count"] for k, r in kept.items()}
