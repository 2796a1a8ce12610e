"""Daily runs on lasting tables: stopped, repeated and continued ones end like a single replay."""

import os

import pytest

from batchwise.jobs import schedule
from batchwise.operators import facts as fx
from batchwise.plans.batches import Replay
from batchwise.sources.feed import Feed
from tests.test_repeated_jobs import logged_rows, opened, same_rows


def test_runs_go_on_after_a_stop_and_end_like_a_replay(spark, sf001, tmp_path, monkeypatch):
    root, days = os.fspath(tmp_path / "lake"), []
    log = schedule.Schedule._log

    def stop_once(self, loads, held):
        days.append(len(loads))
        if len(days) == 3:
            raise OSError("stopped for this test")
        log(self, loads, held)

    monkeypatch.setattr(schedule.Schedule, "_log", stop_once)
    with pytest.raises(OSError):
        schedule.scheduled_runs(spark, sf001, root=root)
    found = schedule.scheduled_runs(spark, sf001, root=root).checkpoint()
    calls = len(days)
    assert same_rows(schedule.scheduled_runs(spark, sf001, root=root), found) and len(days) == calls
    assert found.groupBy("run_day", "table_name", "date").count().where("count > 1").isEmpty()

    replay = Replay(Feed(spark, sf001))
    wh, names = opened(spark, sf001, root)
    assert same_rows(wh.read_all(names).drop("table_name"), replay.facts().drop("table_name"))
    assert logged_rows(wh) == {name: n for name in names if (n := wh.read(name).count())}

    want = {(r.table_name, r.date): r for r in fx.daily_stats(replay.facts()).collect()}
    last = {(r.table_name, r.date): r for r in schedule.latest(found).where("NOT deleted").collect()}
    stored = {(n, r.date): r for n in names for r in wh.read(stats_table(spark, sf001, n)).collect()}
    assert want.keys() == last.keys() == stored.keys()
    for key, row in want.items():
        for other in (last[key], stored[key]):
            assert other.record_count == row.record_count
            assert other.total_value == pytest.approx(row.total_value, nan_ok=True)
            assert other.avg_value == pytest.approx(row.avg_value, nan_ok=True)
    gone = found.where("deleted")
    assert gone.where("record_count != 0 OR total_value IS NOT NULL").isEmpty()


def stats_table(spark, data_dir, name):
    from batchwise.jobs.loads import target_info

    return target_info(Feed(spark, data_dir), name)["stats_table"]
