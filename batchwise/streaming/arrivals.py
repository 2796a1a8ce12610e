"""Alerts for batches that stop arriving before all their declared rows are there.

Landed rows and delivery requests are two streams, each in the order of its own time. What has been read
of both, the watermark, is the clock. A batch's state is small: how many rows came, when the last one did,
and counts of the rows that are newer than the clock. A timer raises an alert as soon as the clock has
passed a batch's patience, without waiting for another row of that batch.

Rows are counted in each task, by batch and slot of time, before they are shuffled. A slot is as long as
the patience, so no stall fits inside one, and a batch of any size sends a few counts instead of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from batchwise.sources.feed import FEED_BATCHES, FEED_ROWS
from batchwise.streaming.landing import landed_stream, run_to_end

#: What both streams are turned into: a request has no rows, and counted rows have no request.
EVENTS = (
    "batch_id long, at timestamp, table_name string, submitted long, declared_rows long,"
    " slot long, first long, last long, rows long"
)
#: `slots` holds four numbers for each slot that is not over: its number, first and last arrival, and rows.
STATE = (
    "table_name string, submitted long, declared_rows long, last long, rows long, raised boolean, slots array<long>"
)
ALERTS = (
    "batch_id long, table_name string, stalled_since timestamp, alert_at timestamp, rows_so_far long,"
    " declared_rows long, resumed_at timestamp"
)
#: Rows that repeat the newest moment may come in the next trigger, so the clock stays behind by this much.
TIE = timedelta(milliseconds=1)
#: How long rows are remembered whose batch was not requested yet.
EARLY = timedelta(days=7)


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def _counted(rows: DataFrame, patience: int) -> DataFrame:
    """Arrivals of each batch and slot, counted within each task."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["slot"] = frame["time"] // patience
            slots = frame.groupby(["batch_id", "slot"], dropna=False)["time"].agg(first="min", last="max", rows="size")
            slots = slots.reset_index().assign(table_name=None, submitted=None, declared_rows=None)
            slots["at"] = pd.to_datetime(slots["last"], unit="us", utc=True)
            yield slots[["batch_id", "at", "table_name", "submitted", "declared_rows", "slot", "first", "last", "rows"]]

    return rows.select("batch_id", F.unix_micros("received_at").alias("time")).mapInPandas(count, EVENTS)


class Arrivals:
    """What is known of one batch, and the stalls that follow from it as the clock goes on. Times are microseconds."""

    def __init__(self, patience: int, values: tuple | None = None):
        self.patience = patience
        values = values or (None, None, None, None, 0, False, [])
        self.table_name, self.submitted, self.declared, self.last, self.rows, self.raised, flat = values
        self.slots = {flat[i]: tuple(flat[i + 1 : i + 4]) for i in range(0, len(flat), 4)}

    def values(self) -> tuple:
        flat = [int(number) for slot in sorted(self.slots) for number in (slot, *self.slots[slot])]
        return self.table_name, self.submitted, self.declared, self.last, self.rows, self.raised, flat

    def add(self, slot: int, first: int, last: int, rows: int) -> None:
        known = self.slots.get(slot, (first, last, 0))
        self.slots[slot] = (min(first, known[0]), max(last, known[1]), known[2] + rows)

    def request(self, table_name: str, submitted: int, declared: int | None) -> None:
        self.table_name, self.submitted, self.declared, self.last = table_name, submitted, declared, submitted

    @property
    def complete(self) -> bool:
        return self.submitted is not None and (self.declared is None or self.rows >= self.declared)

    def advance(self, clock: int) -> Iterator[tuple[int, int, int | None]]:
        """Stalls (since, rows so far, resumed at) that are certain now. One without end comes again when it ends."""
        if self.submitted is None:
            return
        for slot in sorted(self.slots):
            if (slot + 1) * self.patience > clock or self.complete:
                break
            first, last, rows = self.slots.pop(slot)
            if first - self.last > self.patience:
                yield self.last, self.rows, first
            self.last, self.rows, self.raised = max(self.last, last), self.rows + rows, False
        due = self.last + self.patience
        if due < clock and not (self.complete or self.raised or any(first <= due for first, _, _ in self.slots.values())):
            self.raised = True
            yield self.last, self.rows, None

    def wake(self) -> int | None:
        """When the clock has to look at this batch again, if no row comes before."""
        if self.submitted is None:
            return (max(self.slots) + 1) * self.patience + _micros(EARLY)
        times = [(slot + 1) * self.patience for slot in self.slots]
        return min(times + ([] if self.raised else [self.last + self.patience]), default=None)


def _watch(patience: int):
    def moment(micros: int | None):
        return None if micros is None else pd.Timestamp(micros, unit="us", tz="UTC")

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(key[0]):  # only tells the time
            return
        batch = Arrivals(patience, state.get if state.exists else None)
        for frame in frames:
            for event in frame.itertuples(index=False):
                if pd.isna(event.submitted):
                    batch.add(int(event.slot), int(event.first), int(event.last), int(event.rows))
                else:
                    declared = None if pd.isna(event.declared_rows) else int(event.declared_rows)
                    batch.request(event.table_name, int(event.submitted), declared)
        clock = state.getCurrentWatermarkMs()
        stalls = list(batch.advance(1000 * clock))
        if batch.complete or (state.hasTimedOut and batch.submitted is None):
            state.remove()
        else:
            state.update(batch.values())
            wake = batch.wake()
            if wake is not None:
                state.setTimeoutTimestamp(max(-(-wake // 1000), clock + 1))
        if stalls:
            yield pd.DataFrame({
                "batch_id": [key[0]] * len(stalls),
                "table_name": batch.table_name,
                "stalled_since": [moment(since) for since, _, _ in stalls],
                "alert_at": [moment(since + patience) for since, _, _ in stalls],
                "rows_so_far": [rows for _, rows, _ in stalls],
                "declared_rows": batch.declared,
                "resumed_at": pd.Series([moment(end) for _, _, end in stalls], dtype="datetime64[us, UTC]"),
            })

    return watch


def tell_time(spark: SparkSession, rows_landing: str, batches_landing: str, now: datetime) -> None:
    """Land one row without a batch in each folder, which says that nothing older than ``now`` will come.

    A feed that is silent for a while needs this, as time is otherwise read from what lands.
    """
    for schema, column, landing in ((FEED_ROWS, "received_at", rows_landing), (FEED_BATCHES, "submitted_at", batches_landing)):
        row = tuple(now if name == column else None for name in schema.fieldNames())
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)


def stalled_batches(
    spark: SparkSession, rows_landing: str, batches_landing: str, root: str,
    patience: timedelta = timedelta(minutes=1), files_per_trigger: int | None = None, late: timedelta = TIE,
) -> DataFrame:
    """Alerts for every time that a batch with rows still to come got none for longer than ``patience``.

    An alert is appended to ``root/alerts`` once, when it is due, and a second row adds ``resumed_at`` if the
    batch goes on; the result has one row for both. A batch is forgotten when its declared rows are there.
    A batch that declares no number is never waited for. Rows count from the moment their batch was requested
    if they come before; they are kept for a week until then. Files may hold rows up to ``late`` older than those
    of files before them; alerts then come later by as much. A repeated call goes on where the last one ended.
    """
    span = _micros(patience)
    delay = f"{_micros(max(late, TIE)) // 1000} milliseconds"
    requests = spark.readStream.schema(FEED_BATCHES)
    if files_per_trigger:
        requests = requests.option("maxFilesPerTrigger", files_per_trigger)
    none = F.lit(None).cast("long")
    requests = requests.parquet(batches_landing).select(
        "batch_id", F.col("submitted_at").alias("at"), "table_name", F.unix_micros("submitted_at").alias("submitted"),
        "declared_rows", *(none.alias(name) for name in ("slot", "first", "last", "rows")))
    arrivals = _counted(landed_stream(spark, rows_landing, files_per_trigger), span)
    events = requests.withWatermark("at", delay).union(arrivals.withWatermark("at", delay))
    alerts = events.groupBy("batch_id").applyInPandasWithState(
        _watch(span), ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    run_to_end(alerts.writeStream.format("parquet").option("path", f"{root}/alerts"), f"{root}/_checkpoints/alerts")
    found = spark.read.schema(ALERTS).parquet(f"{root}/alerts")
    keys = [name for name in found.columns if name != "resumed_at"]
    return found.groupBy(*keys).agg(F.max("resumed_at").alias("resumed_at"))
