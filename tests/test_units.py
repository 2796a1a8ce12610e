"""Golden, property and failure tests on small rows built here (all values made up for the tests)."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.functions.dates import normalize_date_arg, normalized_run_date
from batchwise.functions.names import clean_name
from batchwise.functions.stats import day_stats
from batchwise.operators import facts as fx
from batchwise.plans.batches import FACT_COLUMNS, lineage, checked_batches
from batchwise.sources.feed import FEED_BATCHES, FEED_ROWS, LOAD_TARGETS
from batchwise.tables.warehouse import FACTS, Warehouse, facts_spec, write_with_log

UTC = timezone.utc


def test_run_dates(spark):
    cases = {
        "2025-05-01": "2025-05-01", "2024-02-29": "2024-02-29", "2025-5-1": "2025-05-01",
        "2025-05- 1": None, "2025-02-29": None, "2025-13-01": None, "0000-01-01": None,
        "20250501": None, "2025/05/01": None, "25-05-01": None, "2025-05": None,
        "2025-05-01T00:00:00": None, "2025-05-01 ": None, "": None, " 2025-05-01": None,
        "2024-04-31": None, "２０２４-01-01": None, "2024-01-01\n": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["n"] for r in df.select("d", normalized_run_date("d").alias("n")).collect()}
    assert got == cases
    for k, v in cases.items():
        if v is None:
            with pytest.raises(ValueError):
                normalize_date_arg(k)
        else:
            assert normalize_date_arg(k) == v


def _stats(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, value double, date string")
    return df.groupBy("date").agg(*day_stats()).collect()


def test_sample_statistics(spark):
    rows = [(i, float(v), "2025-05-01") for i, v in enumerate([100, 200, 300, 400, 500], 1)]
    (r,) = _stats(spark, rows)
    assert (r["record_count"], r["total_value"], r["avg_value"]) == (5, 1500.0, 300.0)


def test_statistics_edge_cases(spark):
    (r,) = _stats(spark, [(1, 10.0, "d"), (None, 20.0, "d"), (3, None, "d"), (None, 60.0, "d")])
    assert (r["record_count"], r["total_value"], r["avg_value"]) == (2, 90.0, 30.0)
    (r,) = _stats(spark, [(7, 5.0, "d"), (7, -2.0, "d")])
    assert (r["record_count"], r["total_value"], r["avg_value"]) == (2, 3.0, 1.5)
    (r,) = _stats(spark, [(1, None, "d"), (2, None, "d")])
    assert (r["record_count"], r["total_value"], r["avg_value"]) == (2, None, None)
    (r,) = _stats(spark, [(1, 1.0, "d"), (2, float("nan"), "d")])
    assert math.isnan(r["total_value"]) and math.isnan(r["avg_value"])
    assert _stats(spark, []) == []


def test_clean_names(spark):
    # Made-up product name variants: case, spaces, a tab, decomposed accents.
    names = ["Café Mix", " café mix", "CAFÉ  MIX\t", "Café Mix", None, "   "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(clean_name("name")).collect()]
    assert got == ["café mix"] * 4 + [None, ""]


def _feed(spark, batches, rows):
    targets = spark.createDataFrame(
        [("t.a", "date", None, "o", datetime(2024, 1, 1, tzinfo=UTC)),
         ("t.u", None, None, "o", datetime(2024, 1, 1, tzinfo=UTC))], LOAD_TARGETS)
    return (spark.createDataFrame(batches, FEED_BATCHES), spark.createDataFrame(rows, FEED_ROWS), targets)


def _brute_force(batches, rows, targets):
    """Replay batch by batch in Python, the literal reading of the write modes."""
    from datetime import date
    known = {"t.a", "t.u"}
    tables = {}
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[3], []).append(r)
    for b in sorted(batches, key=lambda b: (b[5], b[0])):
        bid, table, run_date, mode = b[0], b[1], b[2], b[3]
        try:
            d = normalize_date_arg(run_date)
            date.fromisoformat(d)
        except (ValueError, TypeError):
            continue
        if table not in known or mode not in ("replace", "append", "replace_dates") or not by_batch.get(bid):
            continue
        new = [(table, bid, r[0], r[1], r[2], d, r[4].astimezone(UTC).replace(tzinfo=None)) for r in by_batch[bid]]
        cur = tables.get(table, [])
        if mode == "replace":
            cur = []
        elif mode == "replace_dates":
            cur = [x for x in cur if x[5] != d]
        tables[table] = cur + new
    return sorted((x for t in tables.values() for x in t), key=repr)


def test_replay_matches_brute_force(spark):
    rnd = random.Random(5)
    t0 = datetime(2024, 3, 1, tzinfo=UTC)
    batches, rows = [], []
    dates = ["2024-03-01", "2024-3-2", "2024-03-03", "2024-02-30", None]
    modes = ["replace", "append", "replace_dates", "replace_dates", "upsert"]
    for i in range(60):
        bid = 100 + i
        table = rnd.choice(["t.a", "t.a", "t.u", "t.x"])
        batches.append((bid, table, rnd.choice(dates), rnd.choice(modes), 1,
                        t0 + timedelta(minutes=rnd.randint(0, 50)), None))
        for j in range(rnd.choice([0, 1, 2, 3])):
            rows.append((rnd.choice([1, 2, None]), rnd.choice(["n", None]), rnd.choice([1.5, None]), bid,
                         t0, t0 + timedelta(hours=1)))
    rows.append((9, "orphan", 1.0, 999, t0, t0))
    b, r, t = _feed(spark, batches, rows)
    checked = checked_batches(b, t, r)
    applied = checked.where((F.col("status") == "accepted") & (F.col("rows") > 0))
    alive = lineage(applied).where(F.col("killed_by").isNull()).select("batch_id", "table_name", "date")
    got = r.join(alive, "batch_id").select(*FACT_COLUMNS).collect()
    assert sorted((tuple(x) for x in got), key=repr) == _brute_force(batches, rows, None)


def test_exact_median_with_hot_key(spark):
    rnd = random.Random(3)
    data = [("hot", float(rnd.randint(0, 5000))) for _ in range(20001)]
    data += [("cold", float(v)) for v in (5, 1, 3, 2)]
    df = spark.createDataFrame(data, "k string, value double").repartition(8)
    got = {r["k"]: r for r in fx.exact_median(df, ["k"]).collect()}
    hot = sorted(v for k, v in data if k == "hot")
    assert got["hot"]["median"] == hot[len(hot) // 2]
    assert got["cold"]["median"] == 2.5 and got["cold"]["n"] == 4
    assert (got["cold"]["min_value"], got["cold"]["max_value"]) == (1.0, 5.0)


def test_top_k_two_stage_equals_full_sort(spark):
    rows = [("d", f"n{i:03d}", float(i % 17)) for i in range(300)]
    df = spark.createDataFrame(rows, "date string, clean_name string, total_value double")
    got = fx.top_k(df, ["date"], [F.col("total_value").desc(), F.col("clean_name")], 10, salt_col="clean_name")
    exp = sorted(rows, key=lambda r: (-r[2], r[1]))[:10]
    assert [(r["clean_name"], r["rank"]) for r in got.orderBy("rank").collect()] == [(r[1], i + 1) for i, r in enumerate(exp)]


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def test_write_modes_and_log(spark):
    wh = Warehouse.open(spark, None, "unit-modes")
    name = "unit_ns.facts"
    wh.create(facts_spec(name, "date"))
    ts = datetime(2024, 1, 14, 12, tzinfo=UTC)
    day1 = [(i, "a", 1.0, "2024-01-14", ts) for i in range(5)]
    day2 = [(i, "b", 2.0, "2024-01-15", ts) for i in range(3)]
    write_with_log(wh, name, "replace", _facts(spark, day1))
    write_with_log(wh, name, "replace", _facts(spark, day2))
    assert wh.read(name).count() == 3
    write_with_log(wh, name, "append", _facts(spark, day1))
    write_with_log(wh, name, "replace_dates", _facts(spark, day1[:2]))
    write_with_log(wh, name, "replace_dates", _facts(spark, day1[:2]))
    assert sorted(r["date"] for r in wh.read(name).collect()).count("2024-01-14") == 2
    log = {(r["load_id"], r["partition_value"]): (r["added_records"], r["removed_records"])
           for r in wh.load_log().collect()}
    assert log[(2, "2024-01-15")] == (3, 0) and log[(2, "2024-01-14")] == (0, 5)
    assert log[(4, "2024-01-14")] == (2, 5) and log[(5, "2024-01-14")] == (2, 2)
    total = sum(a - r for a, r in log.values())
    assert total == wh.read(name).count()


def test_append_requires_table_and_failed_replace_keeps_table(spark):
    wh = Warehouse.open(spark, None, "unit-fail")
    with pytest.raises(RuntimeError):
        wh.create(facts_spec("unit_ns.other", "date")) and None
        wh.specs["unit_ns.missing"] = facts_spec("unit_ns.missing", "date")
        wh.append("unit_ns.missing", _facts(spark, []))
    name = "unit_ns.safe"
    wh.create(facts_spec(name, None))
    ts = datetime(2024, 1, 1, tzinfo=UTC)
    wh.replace(name, _facts(spark, [(1, "a", 1.0, "2024-01-01", ts)]))
    boom = spark.createDataFrame([(1, "x")], "id bigint, v string").select(
        "id", F.lit("b").alias("name"), F.raise_error("write failed").cast("double").alias("value"),
        F.lit("2024-01-02").alias("date"), F.lit(ts).alias("created_at"))
    with pytest.raises(Exception):
        wh.replace(name, boom)
    assert [r["name"] for r in wh.read(name).collect()] == ["a"]


def test_day_partition_pruning(spark):
    wh = Warehouse.open(spark, None, "unit-days")
    from batchwise.jobs.loads import FACTS_WITH_BATCH, scan_day_range
    from batchwise.tables.warehouse import TableSpec, DAY_COLUMN
    name = "unit_ns.days"
    wh.create(TableSpec(name, FACTS_WITH_BATCH, DAY_COLUMN))
    base = datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(1, i, "n", 1.0, "2024-03-01", base + timedelta(hours=6 * i)) for i in range(20)] + [(1, 99, "n", 1.0, "2024-03-01", None)]
    wh.replace(name, spark.createDataFrame(rows, FACTS_WITH_BATCH))
    t1, t2 = base + timedelta(hours=18), base + timedelta(days=1, hours=6)
    got = scan_day_range(wh, name, t1, t2)
    assert sorted(r["id"] for r in got.collect()) == [3, 4]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and DAY_COLUMN in plan


def test_select_day_prunes_partitions(spark):
    wh = Warehouse.open(spark, None, "unit-prune")
    name = "unit_ns.pruned"
    wh.create(facts_spec(name, "date"))
    ts = datetime(2024, 1, 1, tzinfo=UTC)
    wh.replace(name, _facts(spark, [(i, "a", 1.0, f"2024-01-0{1 + i % 3}", ts) for i in range(9)]))
    q = wh.read(name).where(F.col("date") == "2024-01-02").groupBy("date").agg(*day_stats())
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert q.first()["record_count"] == 3


def test_keyed_merge_keeps_newest_and_is_idempotent(spark):
    from batchwise.jobs.loads import MERGED_STATS, merge_keyed

    wh = Warehouse.open(spark, None, "unit-merge")
    path = f"{wh.root}/merged"
    newer = spark.createDataFrame([("t", "d1", 2, 2.0, 1.0, 20), ("t", "d2", 1, 1.0, 1.0, 5)], MERGED_STATS)
    older = spark.createDataFrame([("t", "d1", 9, 9.0, 9.0, 10)], MERGED_STATS)
    merge_keyed(wh, path, newer, ["table_name", "date"], "batch_id")
    merge_keyed(wh, path, older, ["table_name", "date"], "batch_id")
    out = merge_keyed(wh, path, newer, ["table_name", "date"], "batch_id")
    got = sorted((r["date"], r["record_count"], r["batch_id"]) for r in out.collect())
    assert got == [("d1", 2, 20), ("d2", 1, 5)]
