"""Alerts of stalled batches equal those found in the whole history at once (rows made up for the test)."""

import random
import uuid
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from batchwise.sources.feed import FEED_BATCHES, FEED_ROWS
from batchwise.streaming.arrivals import stalled_batches, tell_time
from batchwise.tables.warehouse import workspace

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)


def history():
    """Requests and rows, each in order of time, with pauses, ties, early rows and rows of unknown batches."""
    draw = random.Random(5)
    batches, rows = [], []
    for number in range(1, 26):
        start = T0 + timedelta(seconds=draw.randrange(0, 1500))
        n = draw.choice([0, 1, 4, 9])
        declared = draw.choice([n, n, n + 2, max(n - 2, 0), None])
        batches.append((number, f"t.{number % 3}", "2024-03-01", "append", 1, start, declared))
        at = start - timedelta(seconds=draw.choice([0, 0, 90]))
        for _ in range(n):
            at += timedelta(seconds=draw.choice([0, 0, 5, 59, 60, 61, 200]))
            rows.append((1, "p", 1.0, number, at, at))
    rows += [(1, "p", 1.0, 99, T0 + i * MINUTE, T0 + i * MINUTE) for i in range(0, 30, 7)]
    return sorted(batches, key=lambda b: b[5]), sorted(rows, key=lambda r: r[5])


def all_stalls(batches, rows, patience=MINUTE):
    found = set()
    for number, table, _, _, _, start, declared in batches:
        counts = defaultdict(int, {start: 0})
        for row in rows:
            if row[3] == number:
                counts[max(row[5], start)] += 1
        so_far, moments = 0, sorted(counts)
        for at, following in zip(moments, [*moments[1:], None]):
            so_far += counts[at]
            if declared is not None and so_far < declared and (following is None or following - at > patience):
                found.add((number, table, at, at + patience, so_far, declared, following))
    return found


def land(spark, folder, schema, rows, files):
    for i in range(files):
        part = rows[i * len(rows) // files : (i + 1) * len(rows) // files]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("row_files, batch_files", [(2, 1), (1, 3)])
def test_alerts_equal_those_of_the_whole_history(spark, row_files, batch_files):
    batches, rows = history()
    root = workspace(spark, f"stalls-{uuid.uuid4().hex[:6]}")
    folders = f"{root}/rows", f"{root}/batches"
    half, asked = len(rows) // 2, len(batches) // 2
    land(spark, folders[0], FEED_ROWS, rows[:half], row_files)
    land(spark, folders[1], FEED_BATCHES, batches[:asked], batch_files)
    stalled_batches(spark, *folders, root, files_per_trigger=1)
    land(spark, folders[0], FEED_ROWS, rows[half:], row_files)
    land(spark, folders[1], FEED_BATCHES, batches[asked:], batch_files)
    tell_time(spark, *folders, T0 + timedelta(days=1))
    got = stalled_batches(spark, *folders, root, files_per_trigger=1).collect()
    zone = [tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row) for row in got]
    expected = all_stalls(batches, rows)
    assert len(zone) == len(expected) > 10
    assert set(zone) == expected
    assert any(row[-1] is None for row in expected) and any(row[-1] for row in expected)
    raised = spark.read.parquet(f"{root}/alerts").where("resumed_at IS NULL")
    assert raised.count() == raised.distinct().count()
