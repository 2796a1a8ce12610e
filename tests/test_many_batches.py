"""Jobs over feeds with many batches: the work follows the rows, not the number of batches or tables."""

from datetime import datetime, timedelta

import pytest

from batchwise.jobs import loads, schedule
from batchwise.plans.batches import Replay
from batchwise.sources.feed import FEED_BATCHES, FEED_ROWS, LOAD_TARGETS, Feed
from batchwise.tables import warehouse
from batchwise.tables.warehouse import Warehouse

START = datetime(2024, 3, 1, 12)


def made_feed(spark, folder, batches: list[tuple[str, int, str]], rows: int = 2) -> str:
    """A feed of (table, day of March, mode) batches, one submitted each hour; the second row of each has no id."""
    at = [START + timedelta(hours=n) for n in range(len(batches))]
    tables = sorted({table for table, _, _ in batches})
    parts = {
        "feed_batches": ([(n, table, f"2024-03-{day:02d}", mode, 1, at[n], rows)
                          for n, (table, day, mode) in enumerate(batches)], FEED_BATCHES),
        "feed_rows": ([(None if k == 1 else k, f"made up {k}", n + k / 4, n, at[n], at[n])
                       for n in range(len(batches)) for k in range(rows)], FEED_ROWS),
        "load_targets": ([(table, "date" if "dated" in table else None, None, "test", START) for table in tables], LOAD_TARGETS),
    }
    for name, (values, schema) in parts.items():
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return f"{folder}"


def jobs_of(spark, group: str, work) -> int:
    """Spark jobs that a call starts."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_replacing_a_table_in_turn_takes_no_jobs_for_each_batch(spark, tmp_path):
    jobs = []
    for table in ("turns.dated", "turns.plain"):
        for many in (2, 12):
            kind = f"{table}-{many}"
            data, root = made_feed(spark, tmp_path / kind, [(table, n + 1, "append") for n in range(many)]), f"{tmp_path}/lake-{kind}"
            jobs.append(jobs_of(spark, kind, lambda: loads.replace_table(spark, data, table=table, root=root).collect()))
            wh = Warehouse(spark, root)
            assert {(r.id, r.value, r.date) for r in wh.read(table).collect()} == {
                (0, many - 1.0, f"2024-03-{many:02d}"), (None, many - 0.75, f"2024-03-{many:02d}")}
            log = wh.load_log().groupBy("load_id", "batch_id").sum("added_records", "removed_records").orderBy("load_id")
            assert [tuple(r) for r in log.collect()] == [(n + 1, n, 2, 2 if n else 0) for n in range(many)]
    assert jobs[1] < jobs[0] + 10 and jobs[3] < jobs[2] + 10
    # The table that was swapped in takes more rows, and the next call replaces them.
    loads.append_batch(spark, data, table=table, root=root)
    assert wh.read(table).count() == 2 + 2 * many
    assert loads.replace_table(spark, data, table=table, root=root).count() == 2
    left = wh.load_log().selectExpr("sum(added_records - removed_records)").first()[0]
    assert left == 2


def test_a_failed_swap_leaves_the_batch_before(spark, tmp_path, monkeypatch):
    data, moved, publish = made_feed(spark, tmp_path / "feed", [("turns.dated", n + 1, "replace") for n in range(4)]), [], warehouse.publish

    def third_fails(*given):
        moved.append(given)
        if len(moved) == 3:
            raise OSError("stopped for this test")
        return publish(*given)

    monkeypatch.setattr(warehouse, "publish", third_fails)
    root = f"{tmp_path}/lake"
    with pytest.raises(OSError):
        loads.replace_table(spark, data, table="turns.dated", root=root)
    wh = Warehouse(spark, root)
    assert {r.date for r in wh.read("turns.dated").collect()} == {"2024-03-02"}
    assert {r.batch_id for r in wh.load_log().collect()} == {0, 1}


def test_a_day_is_taken_from_the_feed_once_for_all_tables(spark, tmp_path, monkeypatch):
    data, plans, write = made_feed(spark, tmp_path / "feed", [("day.dated", 5, "append"), ("day.plain", 5, "append")]), [], loads.write_with_log

    def seen(wh, name, mode, rows, *more):
        plans.append(rows._jdf.queryExecution().toString())
        return write(wh, name, mode, rows, *more)

    monkeypatch.setattr(loads, "write_with_log", seen)
    found = loads.daily_run(spark, data, day="2024-03-05", root=f"{tmp_path}/lake").collect()
    assert {(r.table_name, r.record_count, r.total_value) for r in found} == {("day.dated", 1, 0.25), ("day.plain", 1, 2.25)}
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


def test_current_facts_do_not_shuffle_the_feed(spark, tmp_path):
    data, limit = made_feed(spark, tmp_path / "feed", [("day.dated", 5, "append"), ("day.dated", 5, "replace_dates")]), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        facts = Replay(Feed(spark, data)).facts()
        plan = facts._jdf.queryExecution().optimizedPlan().toString()
        assert {r.batch_id for r in facts.collect()} == {1}
    finally:
        spark.conf.set(limit, before)
    assert "strategy=broadcast" in next(line for line in plan.splitlines() if "Join" in line)


def test_scheduled_runs_read_the_feed_once(spark, tmp_path, monkeypatch):
    reads, rows = [], Feed.rows.fget
    monkeypatch.setattr(Feed, "rows", property(lambda feed: reads.append(1) or rows(feed)))
    counts = []
    for many in (2, 40):
        modes = ["append", "replace_dates", "append"]
        data = made_feed(spark, tmp_path / f"feed-{many}", [("runs.dated", n // 20 + 1, modes[n % 3]) for n in range(many)])
        before = len(reads)
        found = schedule.scheduled_runs(spark, data, root=f"{tmp_path}/lake-{many}").collect()
        counts.append(len(reads) - before)
    assert counts[0] == counts[1] and len({r.run_day for r in found}) == 3
