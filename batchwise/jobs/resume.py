"""Replay with recorded progress, so a stopped run resumes without doubling or skipping batches.

State lives under one root folder:

* ``versions/<step>-<id>``: the complete current facts (with table_name and
  batch_id) after a step;
* ``_meta/progress``: one row per applied batch with the step and version it
  was applied in. Appending these rows is the commit of a step.

A step takes the next chunk of pending batches (applied-eligible batches not
yet in the progress log, in (submitted_at, batch_id) order) and applies them
set-wise to the last committed version: older rows survive unless the chunk
replaces their table or replace_dates their date; chunk rows survive unless
a later chunk batch removes them. A run stopped before a step's progress
rows are written leaves only an unreferenced version folder, so the restart
re-applies that chunk from the previous version: never half, never twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.plans.batches import FACT_COLUMNS, checked_batches, lineage
from batchwise.sources.feed import FEED_ROWS, Feed
from batchwise.tables.warehouse import read_or_empty, workspace

FACTS_STATE = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
] + [f for f in FEED_ROWS.fields if f.name in ("id", "name", "value")] + [
    T.StructField("date", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PROGRESS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class Interrupted(RuntimeError):
    """Raised to stop a run at a chosen point (used to exercise restarts)."""


class ResumableReplay:
    def __init__(self, spark: SparkSession, feed: Feed, root: str, chunk_batches: int = 64):
        self.spark = spark
        self.feed = feed
        self.root = root.rstrip("/")
        self.chunk_batches = chunk_batches

    @property
    def progress_path(self) -> str:
        return f"{self.root}/_meta/progress"

    def progress(self) -> DataFrame:
        return read_or_empty(self.spark, self.progress_path, PROGRESS)

    def _last(self):
        return self.progress().agg(F.max(F.struct("step", "version")).alias("l")).first()["l"]

    def current(self) -> DataFrame:
        """The facts as of the last committed step."""
        last = self._last()
        if last is None:
            return self.spark.createDataFrame([], FACTS_STATE)
        return self.spark.read.schema(FACTS_STATE).parquet(last["version"])

    def _pending(self) -> DataFrame:
        checked = checked_batches(self.feed.batches, self.feed.targets, self.feed.rows)
        eligible = checked.where((F.col("status") == "accepted") & (F.col("rows") > 0))
        done = self.progress().select("batch_id")
        return eligible.join(done, "batch_id", "left_anti")

    def step(self, fail_after_write: bool = False) -> bool:
        """Apply the next chunk of pending batches; False when nothing is pending."""
        pending = self._pending().cache()
        order = F.struct("submitted_at", "batch_id")
        bound = pending.select(order.alias("k")).orderBy("k").limit(self.chunk_batches).agg(F.max("k")).first()[0]
        if bound is None:
            pending.unpersist()
            return False
        chunk = pending.where(order <= F.struct(F.lit(bound["submitted_at"]), F.lit(bound["batch_id"])))
        lin = lineage(chunk).cache()
        wiped_tables = lin.where(F.col("mode") == "replace").select("table_name").distinct()
        wiped_dates = lin.where(F.col("mode") == "replace_dates").select("table_name", "date").distinct()
        kept = (
            self.current()
            .join(wiped_tables, "table_name", "left_anti")
            .join(wiped_dates, ["table_name", "date"], "left_anti")
        )
        alive = lin.where(F.col("killed_by").isNull()).select("batch_id", "table_name", "date")
        added = self.feed.rows.join(alive, "batch_id").select(*FACT_COLUMNS)
        last = self._last()
        step_no = (last["step"] + 1) if last is not None else 1
        version = f"{self.root}/versions/{step_no}-{uuid.uuid4().hex[:12]}"
        kept.select(*FACT_COLUMNS).unionByName(added).write.mode("errorifexists").parquet(version)
        if fail_after_write:
            raise Interrupted(f"stopped after writing step {step_no}, before recording it")
        lin.select(
            "batch_id", F.lit(step_no).cast("long").alias("step"), F.lit(version).alias("version"),
            F.current_timestamp().alias("committed_at"),
        ).coalesce(1).write.mode("append").parquet(self.progress_path)
        lin.unpersist()
        pending.unpersist()
        return True

    def run(self, max_steps: int | None = None) -> DataFrame:
        """Apply pending batches step by step; stop early (Interrupted) after ``max_steps``."""
        steps = 0
        while True:
            if max_steps is not None and steps >= max_steps:
                raise Interrupted(f"stopped after {steps} steps")
            if not self.step():
                return self.current()
            steps += 1


def replay_resume(spark: SparkSession, data_dir: str, chunk_batches: int | None = None) -> DataFrame:
    """Replay in recorded steps, stopping twice on the way (between steps and inside one), then resuming."""
    feed = Feed(spark, data_dir)
    if chunk_batches is None:
        n = feed.batches.count()
        chunk_batches = max(1, n // 4)
    job = ResumableReplay(spark, feed, workspace(spark, "resume"), chunk_batches)
    try:
        job.run(max_steps=1)
    except Interrupted:
        pass
    try:
        job.step(fail_after_write=True)
    except Interrupted:
        pass
    return job.run().select(*FACT_COLUMNS)
