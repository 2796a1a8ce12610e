"""Remove byte strings that stand more than once in a corpus.

Every window of `size` bytes that starts in two places is found, within a text or across texts, and all
bytes that such windows cover are removed. Comparing all windows would take a row for each byte, so they
are handled in runs:

1. Each window's anchor is its short substring with the least hash. Equal windows have equal anchors at
   the same place, and neighbouring windows mostly share theirs. A run is the stretch of text that the
   windows with one anchor cover, and there is about one for every 50 bytes.
2. A run that stands twice, as a whole, makes all of its windows repeated. A run whose anchor stands
   nowhere else has no repeated window.
3. What is left are different runs around equal anchors, at the edges of repeated passages. Only for one
   run of each kind are the single windows compared, by their hashes.

Hashes have 64 bits, and rows are counted before they are joined, so a passage that a third of all texts
holds is no larger a group than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import map_texts, saved

#: Bytes of an anchor, and most window starts that are looked at together.
ANCHOR, BLOCK = 104, 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class _Hashes:
    """Hashes of any substrings of a piece of text, from sums over its prefixes."""

    def __init__(self, data: bytes):
        limit = BLOCK + 4096
        codes = _mixed(np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(_BASE, limit)[: len(codes)], out=self._sums[1:])
        self._back = _powers(_INVERSE, limit)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


def _blocks(data: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of a text that together hold each window once."""
    for at in range(0, max(0, len(data) - size + 1), BLOCK):
        yield at, data[at : at + BLOCK + size - 1]


def runs_of(data: bytes, size: int) -> np.ndarray:
    """For each run: first window, number of windows, hash of its anchor and of its whole text."""
    found = [np.zeros((4, 0), dtype=np.int64)]
    width = size - ANCHOR + 1
    for at, piece in _blocks(data, size):
        hashes, count = _Hashes(piece), len(piece) - size + 1
        grams = hashes.of(slice(0, len(piece) - ANCHOR + 1), slice(ANCHOR, len(piece) + 1))
        # The place goes into the lower bits, so the least value also tells the first place that has it.
        keys = (grams & ~np.uint64(0x1FFFFF)) | np.arange(len(grams), dtype=np.uint64)
        rows = np.full(-(-len(keys) // width) * width, np.uint64(2**64 - 1))
        rows[: len(keys)] = keys
        rows = rows.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(0x1FFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        counts = np.diff(starts, append=count)
        whole = hashes.of(starts, starts + counts + size - 1)
        place = ((anchors[starts] - starts) * 4096 + counts).astype(np.uint64)
        whole = _mixed(whole + place)
        found.append(np.stack([starts + at, counts, grams[anchors[starts]].view(np.int64), whole.view(np.int64)]))
    return np.concatenate(found, axis=1)


def windows_of(data: bytes, starts: list[int], counts: list[int], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of each window in some runs of a text."""
    wanted = np.zeros(max(0, len(data) - size + 1), dtype=bool)
    for start, count in zip(starts, counts, strict=True):
        wanted[start : start + count] = True
    places, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for at, piece in _blocks(data, size):
        own = np.flatnonzero(wanted[at : at + BLOCK])
        if len(own):
            places.append(own + at)
            hashes.append(_Hashes(piece).of(own, own + size).view(np.int64))
    return np.concatenate(places), np.concatenate(hashes)


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Ids and texts with a key; rows that repeat both share it, as they do the result."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id), body.alias("body"), F.xxhash64(F.lit("row"), doc_id, body).alias("row"))


def _run_rows(keyed: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                start, count, anchor, whole = runs_of(body.as_py().encode(), size)
                if len(start):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(start), row)), *map(pa.array, (start, count, anchor, whole))],
                        names=["row", "start", "count", "anchor", "whole"],
                    )

    return keyed.select("row", "body").mapInArrow(run, "row long, start long, count long, anchor long, whole long")


def _window_rows(runs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body, starts, counts in zip(*(column for column in batch.columns), strict=True):
                places, hashes = windows_of(body.as_py().encode(), starts.as_py(), counts.as_py(), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), row.as_py())), pa.array(places), pa.array(hashes)],
                    names=["row", "start", "hash"],
                )

    return runs.select("row", "body", "starts", "counts").mapInArrow(run, "row long, start long, hash long")


def repeated_spans(keyed: DataFrame, size: int) -> DataFrame:
    """Stretches (row, start, end) of windows that stand more than once. They may overlap."""
    runs = saved(_run_rows(keyed, size))
    runs = saved(runs.join(_repeated(runs, "anchor"), "anchor"))
    one = F.min(F.struct("row", "start", "count")).alias("one")
    kinds = saved(runs.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), one))
    twice = kinds.where(F.col("copies") > 1).select("anchor", "whole")
    whole = runs.join(twice, ["anchor", "whole"]).select("row", "start", (F.col("start") + F.col("count") - 1 + size).alias("end"))
    open_runs = kinds.join(_repeated(kinds, "anchor"), "anchor").select("one.*").groupBy("row")
    open_runs = open_runs.agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    windows = saved(_window_rows(keyed.select("row", "body").join(open_runs, "row"), size))
    single = windows.join(_repeated(windows, "hash"), "hash").select("row", "start", (F.col("start") + size).alias("end"))
    return saved(whole).union(saved(single))


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """Values of a column that more than one row has.

    They are saved, as Spark splits a frequent value in a join only if neither side is grouped in the same stage.
    """
    return saved(rows.groupBy(column).count().where(F.col("count") > 1).select(column))


def _kept(data: bytes, starts: list[int] | None, ends: list[int] | None) -> tuple[bytes, int]:
    """What is left of a text without some stretches, and how many separate ones there are."""
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(edges, np.array(starts or [], dtype=np.int64), 1)
    np.add.at(edges, np.array(ends or [], dtype=np.int64), -1)
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(data, dtype=np.uint8)[~gone].tobytes(), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 200) -> DataFrame:
    """One row for each input row: the id, `n_bytes`, `n_removed`, `n_spans` and `kept_sha256`.

    Removed are all bytes of the UTF-8 text that lie in a string of `size` bytes which also starts
    elsewhere, in the same text or another; both places lose it. `n_spans` counts the separate stretches
    removed, and `kept_sha256` is over the bytes left. Null counts as an empty text. Texts shorter than
    `size` lose nothing.
    """
    keyed = _keyed(docs, doc_id, text)
    spans = repeated_spans(keyed, size).groupBy("row")
    spans = spans.agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def make():
        def results(texts: list[str], starts: list, ends: list) -> list:
            rows = []
            for body, first, last in zip(texts, starts, ends, strict=True):
                data = body.encode()
                kept, count = _kept(data, first, last) if first else (data, 0)
                rows.append((len(data), len(data) - len(kept), count, hashlib.sha256(kept).hexdigest()))
            return list(zip(*rows, strict=True))

        return results

    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    found = map_texts(keyed.join(spans, "row", "left"), "body", fields, make, drop=("body", "row"), also=("starts", "ends"))
    return found.drop("starts", "ends")
