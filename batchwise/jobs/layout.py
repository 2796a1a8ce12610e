"""Copies of the facts laid out so that a record id and a creation time are both found in few files.

Each target's facts are cut by id into slabs of equal size, and each slab by creation time into files. With
16 files that makes four slabs of four: an id can only be in the files of its slab, and a time only in
one file of each slab. Cuts come from mergeable quantile summaries, so no table is sorted as a whole.
"""

from __future__ import annotations

from datetime import datetime
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.jobs.loads import load_missing
from batchwise.sources.feed import Feed
from batchwise.tables.warehouse import Warehouse, latest_version, next_version

ACCURACY = 10_000


def _cuts(value: str, parts: int) -> Column:
    return F.percentile_approx(value, [i / parts for i in range(1, parts)] or [1.0], ACCURACY)


def _part(value: str, cuts: str, parts: int) -> Column:
    """Number of the part that a value falls into. NULL falls into the first."""
    passed = F.size(F.filter(F.coalesce(cuts, F.array().cast("array<long>")), lambda cut: cut <= F.col(value)))
    return F.least(passed, F.lit(parts - 1))


def write_clustered(facts: DataFrame, path: str, files: int = 16) -> None:
    """Write facts as ``files`` files for each table_name, clustered by id and created_at together.

    One task writes each file, so choose more files for larger tables. Tables with few or very frequent
    values can get fewer files.
    """
    slabs = max(d for d in range(1, isqrt(files) + 1) if files % d == 0)
    each = files // slabs
    timed = facts.withColumn("_time", F.unix_micros("created_at"))
    ids = facts.groupBy("table_name").agg(_cuts("id", slabs).alias("_ids"))
    in_slabs = timed.join(ids, "table_name").withColumn("_slab", _part("id", "_ids", slabs)).drop("_ids")
    times = in_slabs.groupBy("table_name", "_slab").agg(_cuts("_time", each).alias("_times"))
    cell = F.col("_slab") * each + _part("_time", "_times", each)
    placed = in_slabs.join(times, ["table_name", "_slab"]).withColumn("cell", cell).drop("_slab", "_time", "_times")
    placed.repartition("table_name", "cell").write.partitionBy("table_name", "cell").parquet(path)


def file_ranges(copy: DataFrame) -> DataFrame:
    """Rows, and the range of ids and of creation times, of each file of a clustered copy."""
    return copy.groupBy("table_name", "cell", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.min("created_at").alias("first_time"), F.max("created_at").alias("last_time"))


def _files_holding(copy: DataFrame, ranges: DataFrame, value: str, first: str, last: str, name: str) -> DataFrame:
    """Mean number of files whose range holds a value, over each table's distinct values."""
    spans = ranges.groupBy("table_name").agg(F.collect_list(F.struct(F.col(first).alias("a"), F.col(last).alias("b"))).alias("spans"))
    values = copy.where(F.col(value).isNotNull()).select("table_name", value).distinct()
    holding = F.size(F.filter("spans", lambda s: (s.a <= F.col(value)) & (F.col(value) <= s.b)))
    return values.join(spans, "table_name").groupBy("table_name").agg(F.avg(holding).alias(name))


def cluster_facts(spark: SparkSession, data_dir: str, files: int = 16, root: str | None = None) -> DataFrame:
    """Write a clustered copy of every target's facts; report how many files a lookup has to open.

    The facts tables stay as they are. The ranges of the copy's files are stored beside it for `find_facts`.
    """
    feed = Feed(spark, data_dir)
    wh = Warehouse.open(spark, root, "clustered")
    names = [t["table_name"] for t in load_missing(wh, feed)]
    path = next_version(spark, f"{wh.root}/clustered_facts")
    write_clustered(wh.read_all(names), path, files)
    copy = spark.read.parquet(path)
    kept = next_version(spark, f"{wh.root}/clustered_ranges")
    file_ranges(copy).withColumn("copy", F.lit(path)).write.parquet(kept)
    ranges = spark.read.parquet(kept)
    counts = ranges.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))
    by_id = _files_holding(copy, ranges, "id", "first_id", "last_id", "id_files")
    by_time = _files_holding(copy, ranges, "created_at", "first_time", "last_time", "time_files")
    return counts.join(by_id, "table_name", "left").join(by_time, "table_name", "left")


def find_facts(spark: SparkSession, root: str, table: str, record: int | None = None, created_at: datetime | None = None) -> DataFrame:
    """A table's facts with an id, a creation time or both, read only from files that can hold them."""
    ranges = spark.read.parquet(latest_version(spark, f"{root}/clustered_ranges"))
    held, wanted = F.col("table_name") == table, F.col("table_name") == table
    if record is not None:
        held &= F.lit(record).between(F.col("first_id"), F.col("last_id"))
        wanted &= F.col("id") == record
    if created_at is not None:
        held &= F.lit(created_at).between(F.col("first_time"), F.col("last_time"))
        wanted &= F.col("created_at") == F.lit(created_at)
    cells = [row[0] for row in ranges.where(held).select("cell").distinct().collect()]
    copy = spark.read.parquet(ranges.select("copy").first()[0])
    return copy.where(F.col("cell").isin(cells) & wanted).drop("cell")
