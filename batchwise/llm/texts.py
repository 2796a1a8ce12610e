"""Helpers shared by the text operators: Arrow passes, label samples and n-gram presence."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchwise.tables.warehouse import workspace

#: Most bytes of text that one call of a text function gets, unless a single text is longer.
CHUNK_BYTES = 4 << 20
#: Most bytes that a Remembered takes, estimated from the lengths of its keys.
REMEMBERED_BYTES = 96 << 20
#: The setting by which Spark removes shuffle files at the end of a query instead of some time later.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Remembered(dict):
    """Values that are computed when first asked for; the older half goes when they take too much memory."""

    def __init__(self, compute: Callable):
        self._compute = compute
        self._bytes = 0

    def __missing__(self, key):
        self.trim()
        value = self._compute(key)
        self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        """Remember a value that was computed elsewhere. Nothing goes before the next call of `trim`."""
        self[key] = value
        self._bytes += 300 + (8 * len(key) if isinstance(key, str) else 0)

    def trim(self) -> None:
        if self._bytes >= REMEMBERED_BYTES:
            for old in list(islice(self, len(self) // 2)):
                del self[old]
            self._bytes //= 2


def saved(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept as Parquet in the session's shared checkpoint folder.

    This takes a fraction of the room of `checkpoint()`, which doesn't compress. The files stay there;
    what was shuffled to compute them is dropped once they are written.
    """
    spark = frame.sparkSession
    path = workspace(spark, "saved")
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def _chunks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that each hold at most CHUNK_BYTES of text (or list items), or one row."""
    column = batch.column(text)
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    sizes = pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(
    frame: DataFrame,
    text: str,
    results: str,
    make: Callable[[], Callable[..., Sequence]],
    drop: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Append columns computed from a text column in one pass of Python.

    `make` runs once per task. What it returns is called with a list of texts (None for null), and
    one list for each column named in `also`; it returns a sequence of values for each column that
    the DDL string `results` declares. Columns of `frame` that are in `drop`, or have the name of
    a result, are left out.
    """
    added = StructType.fromDDL(results)
    gone = {name.lower() for name in [*added.names, *drop]}
    kept = [field for field in frame.schema if field.name.lower() not in gone]
    types = [field.type for field in to_arrow_schema(added)]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in _chunks(batch, text):
                values = apply(part.column(text).to_pylist(), *(part.column(c).to_pylist() for c in also))
                columns = [part.column(name) for name in names]
                columns += [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *added.names])
        # The worker goes on with other tasks. What refers to itself, as encoders do, would stay in its memory.
        del apply
        gc.collect()
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, StructType([*kept, *added]))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the id as text falls into the held-out fold; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def label_sample(labelled: DataFrame, doc_id: str, label: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label, or all if it has fewer, chosen by a hash of the id.

    Labels are only counted; a label's count says up to which hash its rows are taken, so no label's rows
    have to be ranked together. Rows that repeat an id are chosen together, so the whole is cut at twice
    the expected size.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    counts = usable.groupBy(label).agg(F.count("*").alias("rows")).collect()
    drawn = F.xxhash64(F.lit("label sample"), F.col(doc_id))
    chosen = F.lit(False)
    for value, rows in counts:
        last = (per_label << 64) // max(rows, per_label) - (1 << 63) - 1
        chosen |= (F.col(label) == F.lit(value)) & (drawn <= F.lit(last))
    return usable.where(chosen).limit(2 * per_label * max(len(counts), 1))


def ngram_buckets(text: str, longest: int, buckets: int) -> np.ndarray:
    """Presence of each hashed character n-gram of length 1 to `longest`, as a 0/1 array.

    `buckets` is a power of two.
    """
    present = np.zeros(buckets, dtype=np.uint8)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    grams = np.zeros(len(codes) + 1, dtype=np.uint32)
    for n in range(1, min(longest, len(codes)) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
        present[(grams * np.uint32(0x9E3779B1)) >> shift] = 1
    return present
