"""The daily schedule: one run for each day, on the tables that earlier runs left.

A run loads the batches that were submitted on its day and computes the statistics of the dates that it
touched from the stored facts. A ledger in the warehouse lists the batches of finished runs. The next call,
also in another session, goes on after them. A run that stopped halfway is repeated as a whole; as facts
keep their batch, its rows are replaced and not doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.functions.dates import utc_day
from batchwise.functions.stats import day_stats
from batchwise.jobs.loads import create_targets, open_job, run_time
from batchwise.plans.batches import checked_batches
from batchwise.sources.feed import Feed
from batchwise.tables.warehouse import LOG, Warehouse, latest_version, next_version

RUN_COLUMNS = ["run_day", "table_name", "date", "record_count", "total_value", "avg_value", "deleted"]
RUN_ROWS = (
    "run_day date, table_name string, date string, rows long, record_count long, total_value double, avg_value double,"
    " deleted boolean"
)
RUN_FIELDS = [field.split()[0] for field in RUN_ROWS.split(", ")]
FACT_ROWS = ["id", "name", "value", "date", "created_at", "batch_id"]
LEDGER = "batch_id long, run_day date, run string"


class Schedule:
    """Runs over one warehouse. ``history`` holds the statistics that each run wrote."""

    def __init__(self, wh: Warehouse, feed: Feed):
        self.wh, self.feed, self.spark = wh, feed, wh.spark
        self.targets = {t["table_name"]: t for t in create_targets(wh, feed)}
        self.ledger_path = f"{wh.root}/schedule/ledger"
        self.landed_path = f"{wh.root}/_staging/landed-{uuid.uuid4().hex[:12]}"
        self._last_ids: dict[str, int] | None = None
        self.refreshed_path = f"{wh.root}/schedule/refreshed"

    def ledger(self) -> DataFrame:
        """The batches that finished runs applied, with the run's day and folder."""
        if latest_version(self.spark, self.ledger_path) is None:
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(f"{self.ledger_path}/v-*")

    def history(self) -> DataFrame:
        """What each finished run wrote: one row for each table and date that it touched."""
        runs = [row[0] for row in self.ledger().select("run").distinct().collect()]
        paths = [f"{self.wh.root}/schedule/runs/{run}" for run in runs]
        return self.spark.read.schema(RUN_ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], RUN_ROWS)

    def pending(self) -> DataFrame:
        """Loadable batches that no finished run applied, with the UTC day of their submission."""
        checked = checked_batches(self.feed.batches, self.feed.targets, self.feed.rows)
        new = checked.where("status = 'accepted' AND rows > 0").join(self.ledger(), "batch_id", "left_anti")
        return new.withColumn("run_day", utc_day("submitted_at"))

    def run_all(self) -> None:
        """Run every day that has pending batches, in order, then renew the statistics tables."""
        held = self._held()
        for day, batches in groupby(self.in_order(self.pending()), key=lambda load: load["run_day"]):
            self.run_day(day, list(batches), held)
        self.refresh_statistics()

    def in_order(self, batches: DataFrame) -> Iterator[Row]:
        """Batches as they are to be applied, fetched part by part.

        Their rows are dealt to a folder for each day and table first, so that the feed is read once and
        not by every run.
        """
        columns = ["run_day", "table_name", "batch_id", "mode", "date", "rows"]
        batches = batches.orderBy("submitted_at", "batch_id").select(*columns).checkpoint()
        target = F.array_position(F.array(*map(F.lit, self.targets)), F.col("table_name")).alias("target")
        rows = self.feed.rows.join(F.broadcast(batches.select("batch_id", "run_day", target, "date")), "batch_id")
        rows = rows.select(*FACT_ROWS, "run_day", "target").hint("rebalance", "run_day", "target")
        rows.write.partitionBy("run_day", "target").parquet(self.landed_path)
        return batches.toLocalIterator()

    def _landed(self, name: str, loads: list[Row]) -> DataFrame:
        """The rows of one table's batches."""
        spec = self.wh.spec(name)
        target = list(self.targets).index(name) + 1
        days = sorted({load["run_day"] for load in loads})
        paths = [f"{self.landed_path}/run_day={day}/target={target}" for day in days]
        return self.spark.read.schema(T.StructType([*spec.schema, *spec.extra])).parquet(*paths)

    def _held(self) -> dict[str, dict[str, int]]:
        """Rows of each table by date, as the last run left them."""
        held: dict[str, dict[str, int]] = {name: {} for name in self.targets}
        for row in latest(self.history()).where("NOT deleted").select("table_name", "date", "rows").collect():
            held[row.table_name][row.date] = row.rows
        return held

    def run_day(self, day: date, batches: list[Row], held: dict[str, dict[str, int]]) -> None:
        """Apply one day's batches, and record what the tables hold of each date touched."""
        loads: dict[str, list[Row]] = {}
        for load in batches:
            loads.setdefault(load["table_name"], []).append(load)
        self.wh.in_catalog = False
        with ThreadPoolExecutor(len(loads)) as pool:
            parts = list(pool.map(lambda name: self._load(name, loads[name], held[name]), loads))
        self.wh.in_catalog = True
        run = f"{day}-{uuid.uuid4().hex[:12]}"
        stats = [Row(*RUN_FIELDS)(day, *row) for part in parts for row in part]
        self._write(stats, RUN_ROWS).write.parquet(f"{self.wh.root}/schedule/runs/{run}")
        self._log(loads, held)
        done = [(load["batch_id"], day, run) for load in batches]
        self._write(done, LEDGER).write.parquet(next_version(self.spark, self.ledger_path))
        for row in stats:
            held[row.table_name].pop(row.date, None)
            if not row.deleted:
                held[row.table_name][row.date] = row.rows

    def _write(self, rows: list, schema: str | T.StructType) -> DataFrame:
        return self.spark.createDataFrame(rows, schema).coalesce(1)

    def _load(self, name: str, loads: list[Row], held: dict[str, int]) -> list[tuple]:
        """Bring one table up to date; return the statistics of the dates touched, from the stored rows."""
        spec = self.wh.spec(name)
        ids = [load["batch_id"] for load in loads]
        rows = self._landed(name, loads).where(F.col("batch_id").isin(surviving(loads)))
        touched = {load["date"] for load in loads}
        if any(load["mode"] == "replace" for load in loads):
            self.wh.replace(name, rows)
            touched |= held.keys()
        else:
            wiped = {load["date"] for load in loads if load["mode"] == "replace_dates"}
            stored = self.wh.read_dates(name, touched - wiped) if spec.partition_by == "date" else self.wh.read(name, extra=True)
            # Rows of these very batches are there only if an earlier attempt stopped after writing them.
            kept = stored.where(~F.coalesce(F.col("date").isin(*wiped) | F.col("batch_id").isin(ids), F.lit(False)))
            rows = rows.unionByName(kept.select(*FACT_ROWS))
            if spec.partition_by == "date":
                self.wh.replace_partitions(name, rows)
            else:
                self.wh.replace(name, rows)
        facts = self.wh.read_dates(name, touched).groupBy("date")
        found = {row["date"]: row for row in facts.agg(F.count("*").alias("rows"), *day_stats()).collect()}
        none = (0, 0, None, None, True)
        return [(name, date, *(found[date][1:] + (False,) if date in found else none)) for date in sorted(touched)]

    def _log(self, loads: dict[str, list[Row]], held: dict[str, dict[str, int]]) -> None:
        """Log each batch as a load of its own, with the rows that it added and removed."""
        if self._last_ids is None:
            self._last_ids = dict(self.wh.load_log().groupBy("table_name").agg(F.max("load_id")).collect())
        last = self._last_ids
        rows = []
        for name, batches in loads.items():
            now = dict(held[name])
            for number, load in enumerate(batches, (last.get(name) or 0) + 1):
                gone = dict(now) if load["mode"] == "replace" else {load["date"]: now.get(load["date"], 0)}
                gone = {} if load["mode"] == "append" else gone
                for day in gone:
                    now.pop(day, None)
                now[load["date"]] = now.get(load["date"], 0) + load["rows"]
                last[name] = number
                parts: dict[str | None, list[int]] = {}
                for day, added, removed in [(load["date"], load["rows"], 0), *((day, 0, n) for day, n in gone.items())]:
                    part = parts.setdefault(day if self.wh.spec(name).partition_by else None, [0, 0])
                    part[0], part[1] = part[0] + added, part[1] + removed
                rows += [(name, number, load["batch_id"], None, load["mode"], day, *counts) for day, counts in parts.items()]
        log = self._write(rows, LOG).withColumn("loaded_at", F.current_timestamp())
        log.write.mode("append").parquet(self.wh.log_path)

    def refresh_statistics(self) -> None:
        """Bring the statistics tables in line with all runs since they were last brought in line."""
        seen = latest_version(self.spark, self.refreshed_path)
        new = self.ledger().select("run").distinct()
        if seen:
            new = new.join(self.spark.read.schema("run string").parquet(f"{self.refreshed_path}/v-*"), "run", "left_anti")
        new = new.checkpoint()
        if new.isEmpty():
            return
        days = self.ledger().join(new, "run", "left_semi").select("run_day").distinct()
        stats = latest(self.history().join(days, "run_day", "left_semi"))
        stats = stats.withColumn("analysis_time", F.lit(run_time(self.spark))).checkpoint()
        dates = dict(stats.groupBy("table_name").agg(F.collect_set("date")).collect())

        def write(name: str) -> None:
            table = self.targets[name]["stats_table"]
            self.wh.replace_dates(table, stats.where((F.col("table_name") == name) & ~F.col("deleted")), dates[name])
            self.wh.enter(name)

        with ThreadPoolExecutor(4) as pool:
            list(pool.map(write, dates))
        new.write.parquet(next_version(self.spark, self.refreshed_path))


def surviving(loads: list[Row]) -> list[int]:
    """Batches of one table whose rows none of the batches after them replaces."""
    alive: list[tuple[int, str]] = []
    for load in loads:
        if load["mode"] == "replace":
            alive = []
        elif load["mode"] == "replace_dates":
            alive = [(batch, day) for batch, day in alive if day != load["date"]]
        alive.append((load["batch_id"], load["date"]))
    return [batch for batch, _ in alive]


def latest(history: DataFrame) -> DataFrame:
    """The last run's row for each table and date."""
    newest = Window.partitionBy("table_name", "date").orderBy(F.desc("run_day"))
    return history.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")


def scheduled_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run every day of the feed that was not run yet; return the statistics that each run wrote, earlier ones too.

    ``deleted`` marks dates that a run left without rows. Running again without new batches changes nothing.
    """
    wh, feed = open_job(spark, data_dir, root, "schedule")
    schedule = Schedule(wh, feed)
    schedule.run_all()
    return schedule.history().select(*RUN_COLUMNS)


def warehouse_round_trip(
    spark: SparkSession, data_dir: str, moment: str = "2024-04-15 00:00:00+00:00", root: str | None = None
) -> DataFrame:
    """Load in two jobs, first the batches submitted up to ``moment``, then the rest; what the second one keeps.

    One row for each table and date that had facts after either job: the facts after the first, those of
    them that are still there after the second, and all facts and statistics after the second.
    """
    wh, feed = open_job(spark, data_dir, root, "round-trip")
    early = F.col("submitted_at") <= F.lit(moment).cast("timestamp")
    names, held = [], []
    for number, chosen in enumerate((early, ~early)):
        schedule = Schedule(Warehouse(spark, wh.root), feed)
        batches = list(schedule.in_order(schedule.pending().where(chosen)))
        if batches:
            schedule.run_day(batches[-1]["run_day"], batches, schedule._held())
            schedule.refresh_statistics()
        if number == 0:
            held = [(name, day, rows) for name, days in schedule._held().items() for day, rows in days.items()]
        names = list(schedule.targets)
    first = spark.createDataFrame(held, "table_name string, date string, first_rows long")
    facts = schedule.wh.read_all(names).join(feed.batches.select("batch_id", early.alias("early")), "batch_id", "left")
    after = facts.groupBy("table_name", "date").agg(
        F.count_if("early").alias("kept_rows"), F.count("*").alias("rows"), *day_stats())
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("first_rows", "kept_rows", "rows", "record_count")]
    return first.join(after, ["table_name", "date"], "full").select("table_name", "date", *counts, "total_value", "avg_value")
