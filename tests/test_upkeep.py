"""Jobs that look after loaded tables, checked against the facts worked out in plain Python."""

import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from batchwise.jobs import loads, reports, upkeep
from batchwise.plans.batches import FACT_COLUMNS, Replay, checked_batches
from batchwise.sources.feed import Feed
from batchwise.tables.warehouse import Warehouse, facts_spec, stats_spec

STATS = ("table_name", "date", "record_count", "total_value", "avg_value")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")


def counted(frame, *names) -> Counter:
    """Rows as text, so that NaN equals NaN and NULL differs from it."""
    return Counter(str(tuple(row)) for row in frame.select(*names).collect())


def rounded(frame) -> Counter:
    amounts = [F.format_number(F.col(c), 4).alias(c) for c in STATS[3:]]
    return counted(frame.select(*STATS[:3], *amounts), *STATS)


def replayed(feed: Feed, skipped: set) -> Counter:
    """(table, batch, date) of the surviving batches, applied one by one."""
    checked = checked_batches(feed.batches, feed.targets, feed.rows).where("status = 'accepted' and rows > 0")
    tables = defaultdict(list)
    for b in checked.orderBy("submitted_at", "batch_id").collect():
        if b.batch_id not in skipped:
            old = tables[b.table_name]
            kept = {"replace": [], "append": old, "replace_dates": [x for x in old if x[1] != b.date]}[b["mode"]]
            tables[b.table_name] = [*kept, (b.batch_id, b.date, b.rows)]
    return Counter({(name, batch, day): n for name, held in tables.items() for batch, day, n in held})


def stored(spark, root, feed, kind):
    """All facts or statistics tables of a warehouse as one frame."""
    wh, out = Warehouse(spark, root), None
    for t in loads.targets(feed):
        spec = facts_spec(t["table_name"], t["partition_column"]) if kind == "facts" else stats_spec(t["stats_table"])
        wh.declare(spec)
        if wh.exists(spec.name):
            rows = wh.read(spec.name).select(F.lit(t["table_name"]).alias("table_name"), *spec.schema.fieldNames())
            out = rows if out is None else out.unionByName(rows)
    return out


def test_undone_batches_leave_no_trace(spark, sf001, root):
    feed = Feed(spark, sf001)
    retries = {row[0] for row in feed.batches.where("attempt >= 2").select("batch_id").collect()}
    found = upkeep.undo_batches(spark, sf001, root=root)
    want = replayed(feed, retries)
    assert Counter({tuple(r)[:3]: r[3] for r in found.groupBy("table_name", "batch_id", "date").count().collect()}) == want
    facts = [c for c in FACT_COLUMNS if c != "batch_id"]
    assert counted(stored(spark, root, feed, "facts"), *facts) == counted(found, *facts)
    # A batch that removed others brings their rows back; undoing twice changes nothing.
    last = max(b for _, b, _ in want)
    for _ in range(2):
        found = upkeep.undo_batches(spark, sf001, [last], root=root)
        days = found.groupBy("table_name", "batch_id", "date").count().collect()
        assert Counter({tuple(r)[:3]: r[3] for r in days}) == replayed(feed, retries | {last})
        assert counted(stored(spark, root, feed, "facts"), *facts) == counted(found, *facts)
    assert loads.extract_batch(spark, sf001, last, root=root).count() == 0
    with pytest.raises(loads.BadArgument):
        upkeep.undo_batches(spark, sf001, [-1], root=root)


def test_retention_keeps_statistics(spark, sf001, root):
    feed = Feed(spark, sf001)
    want_stats = rounded(reports.daily_stats_range(spark, sf001))
    last = feed.batches.agg(F.max("submitted_at")).first()[0].date()
    first = str(last - timedelta(days=30))
    before = reports.current_facts(spark, sf001).groupBy("table_name", "date").count().collect()
    found = upkeep.apply_retention(spark, sf001, root=root).collect()
    assert {tuple(r) for r in found} == {(t, d, n, 0 if d < first else n) for t, d, n in before}
    assert any(r.rows_after == 0 for r in found) and any(r.rows_after for r in found)
    again = upkeep.apply_retention(spark, sf001, root=root).collect()
    assert {tuple(r) for r in again} == {(t, d, n, n) for t, d, n in before if d >= first}
    assert rounded(stored(spark, root, feed, "stats")) == want_stats
    log = Warehouse(spark, root).load_log().where("operation = 'delete'").agg(F.sum("removed_records")).first()[0]
    assert log == sum(n for _, d, n in before if d < first)


def test_clean_facts_merge_rows_that_differ_by_batch_only(spark, sf001, root):
    want = Counter()
    for row in reports.current_facts(spark, sf001).collect():
        name = row.name and " ".join(unicodedata.normalize("NFC", row.name).split()).lower()
        want[str((row.table_name, row.date, row.id, name, row.value, row.created_at))] += 1
    found = upkeep.clean_facts(spark, sf001, root=root).collect()
    assert {str(tuple(row)[:6]): row.copies for row in found} == want and len(found) == len(want)


def test_incremental_statistics_continue_at_the_watermark(spark, sf001, root):
    feed = Feed(spark, sf001)
    first = upkeep.incremental_stats(spark, sf001, root=root)
    assert first.count() > 0
    assert rounded(stored(spark, root, feed, "stats")) == rounded(reports.daily_stats_range(spark, sf001))
    assert upkeep.incremental_stats(spark, sf001, root=root).count() == 0


def test_changed_facts_equal_the_difference_of_both_snapshots(spark, sf001):
    feed = Feed(spark, sf001)
    span = feed.batches.agg(F.min("submitted_at"), F.max("submitted_at")).first()
    moments = [span[0] + (span[1] - span[0]) * part for part in (0.4, 0.8)]
    old, new = (counted(Replay(feed, as_of=m).facts(), *FACT_COLUMNS) for m in moments)
    found = reports.facts_diff(spark, sf001, *moments).collect()
    got = {(r.change, str(tuple(r)[1:-1])): r.copies for r in found}
    want = {("added", row): n for row, n in (new - old).items()} | {("removed", row): n for row, n in (old - new).items()}
    assert got == want and len(found) == len(want) > 0


def test_overview_counts_both_logs(spark, sf001):
    feed = Feed(spark, sf001)
    found = {(r.origin, r.table_name): r for r in reports.warehouse_overview(spark, sf001).collect()}
    facts = Counter({r[0]: r[1] for r in reports.current_facts(spark, sf001).groupBy("table_name").count().collect()})
    assert {name: r.rows for (origin, name), r in found.items() if origin == "feed"} == {
        t["table_name"]: facts[t["table_name"]] for t in loads.targets(feed)
    }
    given = defaultdict(set)
    for row in feed.load_log.distinct().collect():
        given[row.table_name].add(row)
    for name, log in given.items():
        row, last = found["given", name], max(r.load_id for r in log)
        held = Counter()
        for r in log:
            held[r.partition_value] += r.added_records - r.removed_records
        assert (row.loads, row.rows) == (len({r.load_id for r in log}), sum(held.values()))
        assert row.partitions == sum(n > 0 for n in held.values())
        assert row.last_operation == min(r.operation for r in log if r.load_id == last)
