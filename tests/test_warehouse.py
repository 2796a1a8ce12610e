"""Jobs that share a warehouse: what one wrote, the next one keeps."""

import os
import shutil
import subprocess
import sys

import duckdb
import pytest
from pyspark.sql import functions as F

from batchwise.jobs import loads, reports
from batchwise.plans.batches import checked_batches
from batchwise.sources.feed import Feed
from batchwise.tables import warehouse
from batchwise.tables.warehouse import FACTS, Warehouse, facts_spec, stats_spec, write_with_log


@pytest.fixture
def root(tmp_path):
    return os.fspath(tmp_path / "warehouse")


@pytest.fixture(scope="module")
def two_batches(spark, sf001):
    """Two batches of one target that each replace their own date."""
    feed = Feed(spark, sf001)
    checked = checked_batches(feed.batches, feed.targets, feed.rows)
    usable = checked.where("status = 'accepted' and rows > 0 and mode = 'replace_dates' and partition_column = 'date'")
    rows = usable.orderBy("table_name", "batch_id").collect()
    return next((a, b) for a in rows for b in rows if a.table_name == b.table_name and a.date < b.date)


def facts(spark, days):
    return spark.createDataFrame([(i, "n", 1.0, day, None) for i, day in enumerate(days)], FACTS)


def test_extracts_keep_other_dates_and_existing_tables_stay(spark, sf001, root, two_batches):
    first, second = two_batches
    assert loads.extract_batch(spark, sf001, first.batch_id, root=root).count() == first.rows
    assert loads.extract_batch(spark, sf001, second.batch_id, root=root).count() == second.rows
    table = Warehouse(spark, root)
    table.declare(facts_spec(first.table_name, "date"))
    assert table.read(first.table_name).count() == first.rows + second.rows
    loads.create_target_tables(spark, sf001, root=root)
    loads.extract_batch(spark, sf001, first.batch_id)  # works in a scratch workspace
    assert table.read(first.table_name).count() == first.rows + second.rows


def test_backfills_keep_other_ranges(spark, sf001, root):
    march = loads.backfill_stats(spark, sf001, "2024-03-01", "2024-03-31", root=root).collect()
    april = loads.backfill_stats(spark, sf001, "2024-04-01", "2024-04-30", root=root).collect()
    table = Warehouse(spark, root)
    kept = 0
    for name in {t["stats_table"] for t in loads.targets(Feed(spark, sf001))}:
        table.declare(stats_spec(name))
        kept += table.read(name).count() if table.exists(name) else 0
    assert march and april and kept == len(march) + len(april)


def test_another_process_analyzes_the_written_table(spark, sf001, root, two_batches):
    batch = two_batches[0]
    loads.extract_batch(spark, sf001, batch.batch_id, root=root)
    call = [sys.executable, "-m", "batchwise.cli", "analyze", "--data-dir", sf001, "--warehouse", root]
    call += ["--table", batch.table_name, "--date", batch.date]
    done = subprocess.run(call, cwd=os.path.dirname(os.path.dirname(__file__)), capture_output=True, timeout=200)
    assert done.returncode == 0, done.stderr[-800:]
    table = Warehouse(spark, root)
    name = loads.target_info(Feed(spark, sf001), batch.table_name)["stats_table"]
    table.declare(stats_spec(name))
    want = Feed(spark, sf001).rows.where(F.col("batch_id") == batch.batch_id).agg(F.count("id")).first()[0]
    assert [row.record_count for row in table.read(name).collect()] == [want]


def test_a_failed_log_write_does_not_double_rows(spark, root, monkeypatch):
    table = Warehouse(spark, root)
    table.create(facts_spec("shop.sales", "date"))

    def fail(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(table, "record_load", fail)
    with pytest.raises(OSError):
        write_with_log(table, "shop.sales", "replace", facts(spark, ["2024-01-01"]), fallback="append")
    assert table.read("shop.sales").count() == 1


def test_append_follows_only_a_failed_replace(spark, root, monkeypatch):
    table = Warehouse(spark, root)
    table.create(facts_spec("shop.sales", "date"))
    write_with_log(table, "shop.sales", "replace", facts(spark, ["2024-01-01"]))

    def fail(*args, **kwargs):
        raise OSError("no space")

    monkeypatch.setattr(table, "replace", fail)
    assert write_with_log(table, "shop.sales", "replace", facts(spark, ["2024-01-02"]), fallback="append") == "append"
    assert table.read("shop.sales").count() == 2


def test_unfinished_versions_and_read_errors_are_not_taken_for_tables(spark, root, monkeypatch):
    table = Warehouse(spark, root)
    table.create(facts_spec("shop.sales", None))
    table.replace("shop.sales", facts(spark, ["2024-01-01"]))
    unfinished = warehouse.next_version(spark, f"{root}/tables/shop/sales")
    os.makedirs(unfinished)
    assert table.read("shop.sales").count() == 1

    def fail(*args):
        raise OSError("timeout")

    monkeypatch.setattr(warehouse, "path_exists", fail)
    with pytest.raises(OSError):
        warehouse.read_or_empty(spark, table.log_path, warehouse.LOG)


@pytest.mark.parametrize("column", ["date", "created_at_day", None])
def test_compaction_keeps_rows_and_leaves_one_file(spark, root, column):
    table = Warehouse(spark, root)
    table.create(facts_spec("shop.sales", column))
    for _ in range(3):
        table.append("shop.sales", facts(spark, ["2024-01-01", "2024-01-02", None]))
    found = loads.compact(table, "shop.sales").collect()
    assert found and all(row.files_after == 1 and row.rows_before == row.rows_after for row in found)
    assert table.read("shop.sales").count() == 9


def test_inserted_rows_are_added_each_time(spark, sf001, root):
    name = min(t["table_name"] for t in loads.targets(Feed(spark, sf001)) if t["partition_column"] == "created_at_day")
    with pytest.raises(RuntimeError):
        loads.insert_rows(spark, sf001, root=root)
    Warehouse(spark, root).create(facts_spec(name, "created_at_day"))
    loads.insert_rows(spark, sf001, root=root)
    rows = loads.insert_rows(spark, sf001, root=root).collect()
    assert sorted(row.id for row in rows) == [1, 1, 2, 2] and all(row.created_at for row in rows)
    with pytest.raises(Exception):
        loads.insert_rows(spark, sf001, rows=[(1, "short")], root=root)
    assert Warehouse(spark, root).load_log().where("operation = 'append'").count() == 2


def test_both_load_logs_can_be_queried(spark, sf001):
    one = loads.adhoc_sql(spark, sf001, "SELECT (SELECT count(*) FROM load_log) AS given, (SELECT count(*) FROM replay_log) AS own").first()
    assert one.given == Feed(spark, sf001).load_log.count() and one.own > 0


def test_a_changed_feed_is_seen_at_once(spark, sf001, tmp_path):
    for name in ("feed_rows", "feed_batches", "load_targets"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    folder = os.fspath(tmp_path)
    before = reports.daily_stats_range(spark, folder).count()
    few = f"SELECT * FROM '{sf001}/feed_batches.parquet' ORDER BY batch_id LIMIT 5"
    duckdb.sql(f"COPY ({few}) TO '{folder}/feed_batches.parquet' (FORMAT parquet)")
    spark.catalog.refreshByPath(folder)
    assert reports.daily_stats_range(spark, folder).count() < before


def test_latest_facts_merge_only_new_batches(spark, sf001, root, tmp_path):
    early = tmp_path / "early"
    shutil.copytree(sf001, early, copy_function=shutil.copyfile)
    half = Feed(spark, sf001).batches.where("batch_id % 2 = 0").toPandas()
    half.astype({"attempt": "Int32", "declared_rows": "Int64"}).to_parquet(
        early / "feed_batches.parquet", coerce_timestamps="us", index=False
    )
    want = {tuple(map(str, r)) for r in loads.upsert_latest_facts(spark, sf001).collect()}
    first = {tuple(map(str, r)) for r in loads.upsert_latest_facts(spark, os.fspath(early), root=root).collect()}
    assert first and first != want
    for _ in range(2):
        assert {tuple(map(str, r)) for r in loads.upsert_latest_facts(spark, sf001, root=root).collect()} == want
        assert len(os.listdir(f"{root}/latest_facts")) == 2
