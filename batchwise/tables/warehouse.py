"""A warehouse of Parquet tables with safe write modes and a load log.

A warehouse is a root folder. Each table has a folder of numbered versions
under it, and the newest version that was written completely is the table.
Opening the same root again, also from another process, finds the tables as
they were left. Write modes:

* ``replace``: write a new version. Until its files are complete, readers get
  the previous one, and a failed write changes nothing.
* ``append``: add files to the current version; fails if the table is absent.
* ``replace_dates``: dynamic partition overwrite of the batch's dates when
  the table is partitioned by ``date`` and all of them have rows; otherwise a replace of the table
  minus those dates plus the batch.

Tables are also entered in the session's catalog, for SQL. An entry that
belongs to another root stays as it is, unless that root was a scratch
workspace; the table is then reached through its warehouse only.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.functions.dates import utc_day

log = logging.getLogger(__name__)

FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

STATS = T.StructType([
    T.StructField("analysis_time", T.StringType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("total_value", T.DoubleType()),
])

LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("partition_value", T.StringType()),
    T.StructField("added_records", T.LongType()),
    T.StructField("removed_records", T.LongType()),
])

# The day column added to tables partitioned by the UTC day of created_at.
DAY_COLUMN = "created_at_day"

# An empty folder in a version that was moved there whole. Making a file takes many times as long.
MOVED = "_moved"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in spark.checkpoint.dir."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/batchwise/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, declared columns and the column its files are partitioned by.

    ``extra`` columns are kept in the files besides the declared ones, and are null where a writer has none.
    """

    name: str
    schema: T.StructType
    partition_by: str | None = None
    extra: tuple[T.StructField, ...] = ()

    @property
    def stored_schema(self) -> T.StructType:
        if self.partition_by == DAY_COLUMN and DAY_COLUMN not in self.schema.fieldNames():
            return T.StructType(self.schema.fields + [T.StructField(DAY_COLUMN, T.DateType())])
        return self.schema


def facts_spec(name: str, partition_column: str | None, schema: T.StructType = FACTS) -> TableSpec:
    """Facts table of a target, partitioned per its registered partition column. Its files keep each row's batch."""
    partition_by = partition_column if partition_column in ("date", DAY_COLUMN) else None
    return TableSpec(name, schema, partition_by, (T.StructField("batch_id", T.LongType()),))


def stats_spec(name: str) -> TableSpec:
    return TableSpec(name, STATS, "date")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split(".", 1))


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the path is there. Any failure other than its absence is raised."""
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder, or no rows if it was never written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder under ``base``: Spark marks a finished write, and `publish` a moved folder."""
    found, files = _hadoop_path(spark, base)
    if not files.exists(found):
        return None
    names = sorted((entry.getPath().getName() for entry in files.listStatus(found)), reverse=True)
    done = (n for n in names if n.startswith("v-") and any(path_exists(spark, f"{base}/{n}/{m}") for m in ("_SUCCESS", MOVED)))
    return next((f"{base}/{n}" for n in done), None)


def next_versions(spark: SparkSession, base: str) -> Iterator[str]:
    """New folders; each becomes the latest version once it is written."""
    last = latest_version(spark, base)
    for number in count(int(last.rsplit("/", 1)[1].split("-")[1]) + 1 if last else 1):
        yield f"{base}/v-{number:08d}-{uuid.uuid4().hex[:12]}"


def next_version(spark: SparkSession, base: str) -> str:
    """A new folder that becomes the latest version once it is written."""
    return next(next_versions(spark, base))


def publish(spark: SparkSession, written: str, version: str) -> bool:
    """Make a folder that was written completely a table version; False if there is none."""
    source, files = _hadoop_path(spark, written)
    if not files.exists(source):
        return False
    target, _ = _hadoop_path(spark, version)
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise RuntimeError(f"{written} could not be moved to {version}")
    files.mkdirs(_hadoop_path(spark, f"{version}/{MOVED}")[0])
    return True


def _plain(path: str) -> str:
    return path.removeprefix("file:").replace("//", "/").rstrip("/") + "/"


class Warehouse:
    """Tables whose files live under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs: dict[str, TableSpec] = {}
        self._kept: dict[str, TableSpec] = {}
        # A job of many small writes can turn this off, and enter its tables once at the end.
        self.in_catalog = True

    @classmethod
    def open(cls, spark: SparkSession, root: str | None, label: str) -> Warehouse:
        """The warehouse at ``root``, with the tables it holds; without a root, a new scratch workspace."""
        return cls(spark, root or workspace(spark, label))

    # catalog ---------------------------------------------------------------

    def _base(self, name: str) -> str:
        return f"{self.root}/tables/{name.replace('.', '/')}"

    def location(self, name: str) -> str | None:
        """Current data folder of a table under this root, else None."""
        return latest_version(self.spark, self._base(name))

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def _may_enter(self, name: str) -> bool:
        """True if the catalog has no entry of that name, or one of this root or a scratch workspace."""
        if not self.spark.catalog.tableExists(name):
            return True
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
        held = _plain(next((r["data_type"] for r in rows if r["col_name"] == "Location"), ""))
        scratch = f"{_plain(checkpoint_root(self.spark))}batchwise/"
        if held.startswith((_plain(self.root), scratch)):
            self.spark.sql(f"DROP TABLE {_quote(name)}")
            return True
        return False

    def _register(self, spec: TableSpec, path: str, recover: bool = True) -> None:
        """Enter a table version in the catalog. The table itself doesn't depend on it, so failures are only logged."""
        self._keep_spec(spec)
        if not self.in_catalog:
            return
        try:
            if "." in spec.name:
                self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{spec.name.split('.', 1)[0]}`")
            if not self._may_enter(spec.name):
                log.warning("%s is in the catalog with other files; %s is not entered", spec.name, path)
                return
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.stored_schema.fields)
            part = f"PARTITIONED BY (`{spec.partition_by}`)" if spec.partition_by else ""
            self.spark.sql(
                f"CREATE TABLE {_quote(spec.name)} ({cols}) USING parquet {part} LOCATION '{path}' "
                "TBLPROPERTIES ('format-version' = '2')"
            )
            if spec.partition_by and recover:
                self.spark.catalog.recoverPartitions(spec.name)
        except Exception as error:
            log.warning("%s could not be entered in the catalog: %s", spec.name, error)

    def declare(self, spec: TableSpec) -> None:
        """Make a table's spec known without creating it (a replace creates it)."""
        self.specs[spec.name] = spec

    def tables(self) -> list[str]:
        """Names of all tables that are stored here, whoever wrote them."""
        found, folders = [], [""]
        while folders:
            below = folders.pop()
            path, files = _hadoop_path(self.spark, f"{self.root}/tables{below}")
            names = [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []
            if any(name.startswith("v-") for name in names):
                found.append(below.strip("/").replace("/", "."))
            else:
                folders += [f"{below}/{name}" for name in names]
        return sorted(name for name in found if self.exists(name))

    def _spec_path(self, name: str) -> str:
        return f"{self.root}/_meta/tables/{name}.json"

    def _keep_spec(self, spec: TableSpec) -> None:
        """Store a table's declaration beside the tables, so that any session can describe it."""
        if self._kept.get(spec.name) == spec:
            return
        path, files = _hadoop_path(self.spark, self._spec_path(spec.name))
        out = files.create(path, True)
        fields = [f.jsonValue() for f in spec.extra]
        out.write(json.dumps({"schema": spec.schema.jsonValue(), "partition_by": spec.partition_by, "extra": fields}).encode())
        out.close()
        self._kept[spec.name] = spec

    def create(self, spec: TableSpec) -> bool:
        """Create an empty table unless it already exists here; True when created."""
        self.specs[spec.name] = spec
        if self.exists(spec.name):
            return False
        path = next_version(self.spark, self._base(spec.name))
        # An empty write lays down the folder (and schema) that is the table.
        self._write(spec, self.spark.createDataFrame([], spec.schema), path, "errorifexists")
        self._register(spec, path, recover=False)
        return True

    def spec(self, name: str) -> TableSpec:
        """A table's declaration, by this session or by the one that wrote the table."""
        if name not in self.specs:
            if not path_exists(self.spark, self._spec_path(name)):
                raise RuntimeError(f"table {name} does not exist")
            kept = json.loads(self.spark.read.text(self._spec_path(name), wholetext=True).first()[0])
            extra = tuple(T.StructField.fromJson(f) for f in kept["extra"])
            self.specs[name] = TableSpec(name, T.StructType.fromJson(kept["schema"]), kept["partition_by"], extra)
        return self.specs[name]

    # reads -----------------------------------------------------------------

    def read(self, name: str, extra: bool = False) -> DataFrame:
        """The table's rows, read by path with the declared schema (partition types kept).

        With ``extra``, columns that the files hold besides the declared ones are read too.
        """
        loc = self.location(name)
        if loc is None:
            raise RuntimeError(f"table {name} does not exist")
        spec = self.spec(name)
        schema = T.StructType([*spec.stored_schema, *(spec.extra if extra else ())])
        return self.spark.read.schema(schema).parquet(loc)

    def read_dates(self, name: str, dates: set[str]) -> DataFrame:
        """The rows of some dates with extra columns. Of a table partitioned by date, only their folders are listed."""
        if self.spec(name).partition_by != "date":
            return self.read(name, extra=True).where(F.col("date").isin(*dates))
        loc, spec = self.location(name), self.spec(name)
        found = [path for date in sorted(dates) if path_exists(self.spark, path := f"{loc}/date={date}")]
        schema = T.StructType([*spec.stored_schema, *spec.extra])
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", loc).parquet(*found)

    def read_all(self, names: list[str]) -> DataFrame:
        """The rows of several tables of one kind, with their table_name and extra columns."""
        parts = [self.read(n, extra=True).drop(DAY_COLUMN).withColumn("table_name", F.lit(n)) for n in names]
        return reduce(DataFrame.unionByName, parts)

    # writes ----------------------------------------------------------------

    def _shape(self, spec: TableSpec, df: DataFrame, *more: Column) -> DataFrame:
        """Columns matched by name, cast to the declared types, plus the day column if any, and ``more``."""
        fields = [*spec.schema.fields, *spec.extra]
        given = set(df.columns)
        missing = {f.name for f in spec.extra} - given
        cols = [(F.lit(None) if f.name in missing else F.col(f.name)).cast(f.dataType).alias(f.name) for f in fields]
        out = df.select(*cols, *more)
        if spec.partition_by == DAY_COLUMN:
            out = out.withColumn(DAY_COLUMN, utc_day("created_at"))
        return out

    def _write(self, spec: TableSpec, df: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
        w = self._shape(spec, df)
        if spec.partition_by:
            # Rebalance by the partition column: one writer per partition value
            # for small partitions, split into advisory-sized tasks for big ones.
            w = w.hint("rebalance", spec.partition_by)
        writer = w.write.mode(mode).format("parquet")
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if spec.partition_by:
            writer = writer.partitionBy(spec.partition_by)
        writer.save(path)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole table by a new version."""
        spec = self.spec(name)
        path = next_version(self.spark, self._base(name))
        self._write(spec, df, path, "errorifexists")
        self._register(spec, path)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace the partitions that df has rows of; others keep their files."""
        spec, loc = self.spec(name), self.location(name)
        self._write(spec, df, loc, "overwrite", dynamic=True)
        self._refresh(spec, loc)

    def replace_tables(self, rows: DataFrame, specs: dict[str, TableSpec]) -> None:
        """Replace one table for each ``table_name`` of ``specs`` by its part of ``rows``.

        Tables with the same layout are written together, every row once. Each table's folder then
        becomes its new version. A table without rows becomes empty.
        """
        layouts: dict[tuple, list[str]] = {}
        for target, spec in specs.items():
            self.declare(spec)
            layouts.setdefault((spec.partition_by, spec.schema.json()), []).append(target)
        staged = f"{self.root}/_staging/tables-{uuid.uuid4().hex[:12]}"
        for number, targets in enumerate(layouts.values()):
            spec = specs[targets[0]]
            which = F.array_position(F.array(*map(F.lit, targets)), F.col("table_name")).alias("_target")
            shaped = self._shape(spec, rows.where(F.col("table_name").isin(*targets)), which)
            keys = ["_target", spec.partition_by] if spec.partition_by else ["_target"]
            shaped.hint("rebalance", *keys).write.partitionBy(*keys).parquet(f"{staged}/{number}")
            for place, target in enumerate(targets, 1):
                path = next_version(self.spark, self._base(specs[target].name))
                if not publish(self.spark, f"{staged}/{number}/_target={place}", path):
                    self._write(spec, shaped.limit(0), path, "errorifexists")
                self._register(specs[target], path)

    def replace_in_turn(self, name: str, rows: DataFrame, turns: int) -> Iterator[int]:
        """Replace the whole table by the rows whose ``turn`` is 1, then by those of 2, up to ``turns``; yields each turn done.

        All versions are written before the first swap, together and every row once. Each turn must have rows.
        """
        spec, base = self.spec(name), self._base(name)
        staged = f"{self.root}/_staging/turns-{uuid.uuid4().hex[:12]}"
        keys = ["turn", spec.partition_by] if spec.partition_by else ["turn"]
        self._shape(spec, rows, F.col("turn")).hint("rebalance", *keys).write.partitionBy(*keys).parquet(staged)
        path = None
        try:
            for turn, version in zip(range(1, turns + 1), next_versions(self.spark, base)):
                if not publish(self.spark, f"{staged}/turn={turn}", version):
                    raise RuntimeError(f"turn {turn} of {name} has no rows")
                path = version
                yield turn
        finally:
            if path:
                self._register(spec, path)

    def enter(self, name: str) -> None:
        """Enter a table's current version in the catalog."""
        self._refresh(self.spec(name), self.location(name))

    def _refresh(self, spec: TableSpec, path: str) -> None:
        """Let the catalog see new partitions and files of the current version."""
        self._register(spec, path)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, columns matched by name; the table must already exist."""
        loc = self.location(name)
        if loc is None:
            raise RuntimeError(f"cannot append: table {name} does not exist")
        spec = self.spec(name)
        self._write(spec, df, loc, "append")
        self._refresh(spec, loc)

    def replace_dates(self, name: str, df: DataFrame, dates: list[str]) -> None:
        """Make the table's rows of ``dates`` exactly df's rows; other dates untouched."""
        spec = self.spec(name)
        loc = self.location(name)
        if loc is None:
            raise RuntimeError(f"table {name} does not exist")
        # A dynamic overwrite leaves dates as they were that get no rows.
        if spec.partition_by == "date" and {r[0] for r in df.select("date").distinct().collect()}.issuperset(dates):
            self.replace_partitions(name, df)
            return
        keep = self.read(name, extra=True).where(~F.coalesce(F.col("date").isin(*dates), F.lit(False)))
        self.replace(name, keep.unionByName(self._shape(spec, df), allowMissingColumns=True))

    # load log --------------------------------------------------------------

    @property
    def log_path(self) -> str:
        return f"{self.root}/_meta/load_log"

    def load_log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, LOG)

    def next_load_id(self, name: str) -> int:
        last = self.load_log().where(F.col("table_name") == name).agg(F.max("load_id")).first()[0]
        return (last or 0) + 1

    def record_load(self, name: str, operation: str, per_partition: DataFrame, batch_id: int | None = None) -> int:
        """Append one log row per partition touched (partition_value, added_records, removed_records)."""
        load_id = self.next_load_id(name)
        rows = per_partition.select(
            F.lit(name).alias("table_name"), F.lit(load_id).cast("long").alias("load_id"),
            F.lit(batch_id).cast("long").alias("batch_id"), F.current_timestamp().alias("loaded_at"),
            F.lit(operation).alias("operation"), F.col("partition_value").cast("string"),
            F.col("added_records").cast("long"), F.col("removed_records").cast("long"),
        )
        rows.coalesce(1).write.mode("append").parquet(self.log_path)
        return load_id


def log_partition(spec: TableSpec) -> F.Column:
    """The load log's partition value of a facts row: its date for partitioned tables, else NULL."""
    return F.col("date") if spec.partition_by else F.lit(None).cast("string")


def partition_counts(spec: TableSpec, df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(log_partition(spec).alias("partition_value")).agg(F.count(F.lit(1)).alias(column))


def write_with_log(
    wh: Warehouse, name: str, mode: str, df: DataFrame, batch_id: int | None = None, fallback: str | None = None,
    dates: list[str] | None = None,
) -> str:
    """Write df into a facts table by write mode, and log rows added and removed per partition.

    The rows are computed once, into a staging folder. If the write fails and ``fallback`` names
    another mode, that one is used. ``dates`` are those to replace, by default those of df. Returns the mode that was used; a failure of the log is raised.
    """
    if mode not in ("append", "replace", "replace_dates"):
        raise ValueError(f"unknown write mode {mode!r}")
    spec = wh.spec(name)
    staged = f"{wh.root}/_staging/rows-{uuid.uuid4().hex[:12]}"
    df.write.parquet(staged)
    df = wh.spark.read.schema(df.schema).parquet(staged)
    added = partition_counts(spec, df, "added_records").checkpoint()
    if dates is None:
        dates = [r[0] for r in df.select("date").distinct().collect()]
    none = added.limit(0).withColumnRenamed("added_records", "removed_records")
    removed = none
    if mode != "append":
        old = wh.read(name) if wh.exists(name) else wh.spark.createDataFrame([], spec.stored_schema)
        old = old.where(F.col("date").isin(*dates)) if mode == "replace_dates" else old
        # The counts must describe the table before the write changes it.
        removed = partition_counts(spec, old, "removed_records").checkpoint()

    def write(how: str) -> None:
        if how == "append":
            wh.append(name, df)
        elif how == "replace_dates":
            wh.replace_dates(name, df, dates)
        else:
            wh.replace(name, df)

    try:
        write(mode)
    except Exception as error:
        if fallback is None:
            raise
        log.warning("%s of %s failed (%s); using %s instead", mode, name, error, fallback)
        mode, removed = fallback, none
        write(mode)
    removed = removed.withColumnRenamed("partition_value", "_rp")
    counts = added.join(removed, F.col("partition_value").eqNullSafe(F.col("_rp")), "full").select(
        F.coalesce("partition_value", "_rp").alias("partition_value"),
        F.coalesce("added_records", F.lit(0)).alias("added_records"),
        F.coalesce("removed_records", F.lit(0)).alias("removed_records"),
    )
    wh.record_load(name, mode, counts, batch_id)
    return mode
