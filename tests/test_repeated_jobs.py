"""Jobs that run on a warehouse in use: rows, statistics and load log stay right when they run again."""

import os

import pytest
from pyspark.sql import functions as F

from batchwise.jobs import loads, reports, upkeep
from batchwise.plans.batches import Replay, checked_batches
from batchwise.sources.feed import Feed
from batchwise.tables.warehouse import Warehouse, facts_spec


@pytest.fixture()
def root(tmp_path) -> str:
    return os.fspath(tmp_path / "lake")


def opened(spark, data_dir, root):
    wh, feed = loads.open_job(spark, data_dir, root, "test")
    names = []
    for t in loads.targets(feed):
        wh.declare(facts_spec(t["table_name"], t["partition_column"]))
        names.append(t["table_name"])
    return wh, names


def same_rows(a, b):
    columns = sorted(set(a.columns) & set(b.columns))
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def logged_rows(wh):
    rows = wh.load_log().groupBy("table_name").agg(F.sum(F.col("added_records") - F.col("removed_records")))
    return {name: n for name, n in rows.collect() if n}


def files_of(wh, name):
    return {row[0] for row in wh.read(name).select("_metadata.file_path").distinct().collect()}


def test_replay_and_compaction_on_a_used_warehouse(spark, sf001, root):
    first = loads.replay_batches(spark, sf001, root=root).checkpoint()
    assert same_rows(first, Replay(Feed(spark, sf001)).facts())
    assert same_rows(loads.replay_batches(spark, sf001, root=root), first)
    wh, names = opened(spark, sf001, root)
    stored = {name: wh.read(name).count() for name in names}
    assert logged_rows(wh) == {name: n for name, n in stored.items() if n}
    ids = wh.load_log().groupBy("table_name", "load_id").agg(F.count_distinct("operation", "loaded_at").alias("n"))
    assert ids.where("n > 1").isEmpty()

    # One more row for one date gives its partition a second file.
    name = loads.default_target(Feed(spark, sf001), "date")
    extra = wh.read(name, extra=True).limit(1).checkpoint()
    wh.append(name, extra)
    before, many = wh.read(name, extra=True).checkpoint(), files_of(wh, name)
    report = loads.compact_small_files(spark, sf001, root=root).checkpoint()
    assert same_rows(wh.read(name, extra=True), before)
    assert len(many - files_of(wh, name)) == 2 and len(files_of(wh, name) - many) == 1
    assert report.where("rows_before != rows_after OR files_after != 1").isEmpty()
    assert {row[0]: row[1] for row in report.groupBy("table_name").agg(F.sum("rows_after")).collect()} == {
        **{n: c for n, c in stored.items() if c}, name: stored[name] + 1}
    assert wh.load_log().where("operation = 'compact'").count() == 1


def test_ingest_routes_each_batch_once(spark, sf001, root, tmp_path):
    part = tmp_path / "part"
    part.mkdir()
    for table in ("feed_batches", "load_targets", "feed_rows"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        (rows.where("batch_id % 2 = 0") if table == "feed_rows" else rows).write.parquet(f"{part}/{table}.parquet")
    loads.ingest_landing(spark, f"{part}", root=root)
    for _ in range(2):
        status = loads.ingest_landing(spark, sf001, root=root)
    wh, rows = Warehouse(spark, root), spark.read.parquet(f"{sf001}/feed_rows.parquet")
    staged, bad = loads.routed_rows(wh, "staging"), loads.quarantine_bad_batches(spark, sf001, root=root)
    assert staged.count() == status.where("status = 'accepted'").agg(F.sum("rows_received")).first()[0]
    assert staged.count() + bad.count() == rows.count()


def test_daily_runs_keep_other_dates_and_reruns_change_nothing(spark, sf001, root):
    feed = Feed(spark, sf001)
    good = checked_batches(feed.batches, feed.targets, feed.rows).where("status = 'accepted' AND rows > 0 AND partition_column = 'date'")
    name = good.groupBy("table_name").agg(F.count_distinct("date").alias("n")).orderBy(F.desc("n")).first()[0]
    days = [r[0] for r in good.where(F.col("table_name") == name).select("date").distinct().orderBy("date").limit(2).collect()]
    for day in days:
        loads.daily_run(spark, sf001, day=day, root=root)
    wh, _ = opened(spark, sf001, root)
    info = loads.target_info(feed, name)
    wh.declare(loads.stats_spec(info["stats_table"]))
    assert {r[0] for r in wh.read(info["stats_table"]).select("date").collect()} == set(days)

    batch = good.where((F.col("table_name") == name) & (F.col("date") == days[0])).first()["batch_id"]
    loads.rerun_dates(spark, sf001, batch_id=batch, root=root)
    facts = wh.read(name).checkpoint()
    stats = wh.read(info["stats_table"]).drop("analysis_time").checkpoint()
    loads.rerun_dates(spark, sf001, batch_id=batch, root=root)
    assert same_rows(wh.read(name), facts)
    assert same_rows(wh.read(info["stats_table"]).drop("analysis_time"), stats)

    upkeep.undo_batches(spark, sf001, [batch], root=root)
    with pytest.raises(loads.BadArgument):
        loads.rerun_dates(spark, sf001, batch_id=batch, root=root)
    assert loads.append_batch(spark, sf001, table=name, root=root).count() > 0
    assert wh.read(name, extra=True).where(F.col("batch_id") == batch).isEmpty()


def test_a_day_without_rows_changes_nothing(spark, sf001, root):
    name = loads.default_target(Feed(spark, sf001), "date")
    loads.analyze_day(spark, sf001, table=name, root=root)
    wh, _ = opened(spark, sf001, root)
    info = loads.target_info(Feed(spark, sf001), name)
    wh.declare(loads.stats_spec(info["stats_table"]))
    before = wh.read(info["stats_table"]).checkpoint()
    assert loads.analyze_day(spark, sf001, table=name, day="1999-1-1", root=root).isEmpty()
    assert same_rows(wh.read(info["stats_table"]), before)
    assert before.first()["analysis_time"][:2] == "20" and len(before.first()["analysis_time"]) == 19


def test_questions_are_answered_from_what_is_stored(spark, sf001, root):
    upkeep.clean_facts(spark, sf001, root=root)
    loads.replay_batches(spark, sf001, root=root)
    names = {f"{r.namespace}.{r.table}" for r in loads.list_tables(spark, sf001, root=root).collect()}
    targets = {t["table_name"] for t in loads.targets(Feed(spark, sf001))}
    assert names == targets | {f"{name}_clean" for name in targets}
    clean = loads.describe_table(spark, sf001, f"{min(targets)}_clean", root=root).collect()
    assert {r.col_name for r in clean} == {"id", "name", "value", "date", "created_at", "copies"}
    assert [r.col_name for r in clean if r.is_partition] == ["date"]

    name = loads.default_target(Feed(spark, sf001), "date")
    wh, _ = opened(spark, sf001, root)
    wh.append(name, spark.createDataFrame([(1, "made up", 1.0, "2031-01-01", None)], loads.FACTS))
    day = loads.select_day_rows(spark, sf001, root=root)
    assert [tuple(r)[:4] for r in day.collect()] == [(name, None, 1, "made up")]
    plan = day._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    total = loads.adhoc_sql(spark, sf001, "SELECT count(*) FROM facts", root=root).first()[0]
    assert total == sum(wh.read(n).count() for n in targets)
    with pytest.raises(RuntimeError, match=name):
        reports.warehouse_overview(spark, sf001, root=root)
