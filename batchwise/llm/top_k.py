"""Exact search for the vectors with the largest inner products.

Vectors are searched in descending order of length, as a long vector can score high with any query.
Both sides are rotated by the singular vectors of a sample, which moves most of a vector's length into
its first components. A product over those, plus the product of the two remaining lengths (the
Cauchy-Schwarz bound), is more than the true score; where that can't reach a query's twentieth best
score so far, the vector is skipped. The rotation only decides how much is skipped, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.llm.texts import saved
from batchwise.tables.warehouse import workspace

#: Most queries that are searched in one pass over the vectors, and vectors that set the first bounds.
QUERY_BLOCK, HEAD = 20_000, 2_000
CANDIDATES = "query_id long, vec_id long, score long"
#: Vectors compared at once within a task.
STEP = 256


def whole_components(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null for vectors that are null or hold null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: pa.Array | list, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    if isinstance(vectors, pa.Array) and len(vectors):
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        if (lengths == width).all():
            return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        vectors = vectors.to_pylist()
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


@dataclass
class _Search:
    """A block of queries, and the best scores found for them so far."""

    ids: np.ndarray
    queries: np.ndarray
    rotation: np.ndarray
    first: int
    k: int
    least: np.ndarray

    def __post_init__(self):
        self.rotated = self.queries @ self.rotation
        self.rest = np.linalg.norm(self.rotated[:, self.first :], axis=1)
        self.lengths = np.linalg.norm(self.queries, axis=1)
        self.found = np.zeros((3, 0), dtype=np.int64)  # query number, score, vector id

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare a few vectors with all queries that they may still matter to."""
        rotated = vectors @ self.rotation
        slack = 1e-6 * (1 + self.lengths * np.linalg.norm(vectors, axis=1).max(initial=0))
        open_ = np.flatnonzero(self.lengths * np.linalg.norm(vectors, axis=1).max(initial=0) + slack >= self.least)
        bound = self.rotated[open_, : self.first] @ rotated[:, : self.first].T
        bound += np.outer(self.rest[open_], np.linalg.norm(rotated[:, self.first :], axis=1))
        query, vector = np.nonzero(bound + slack[open_, None] >= self.least[open_, None])
        query = open_[query]
        if 8 * len(query) > len(open_) * len(ids):
            scores = (self.queries @ vectors.T)[query, vector]
        else:
            scores = np.einsum("ij,ij->i", self.queries[query], vectors[vector])
        good = (scores >= self.least[query]) & (self.ids[query] != ids[vector])
        new = np.stack([query[good], scores[good].astype(np.int64), ids[vector[good]]])
        self.found = np.concatenate([self.found, new], axis=1)
        if new.shape[1]:
            self._keep_best()

    def _keep_best(self) -> None:
        query, score, vector = self.found
        order = np.lexsort((vector, -score, query))
        query = query[order]
        starts = np.searchsorted(query, query)
        place = np.arange(len(query)) - starts
        self.found = self.found[:, order[place < self.k]]
        last = place == self.k - 1
        np.maximum.at(self.least, query[last], score[order][last])


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, head, k: int) -> DataFrame:
    """Candidates (query_id, vec_id, score) for a block of queries: at least the k best."""
    width, first = queries.shape[1], max(1, queries.shape[1] // 4)
    known = _Search(ids, queries, rotation, first, k, np.full(len(ids), -np.inf))
    for at in range(0, len(head[0]), STEP):
        known.add(head[0][at : at + STEP], head[1][at : at + STEP])
    least = known.least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(ids, queries, rotation, first, k, least.copy())
        for batch in batches:
            numbers, rows = batch.column(0).to_numpy(zero_copy_only=False), _matrix(batch.column(1), width)
            for at in range(0, len(numbers), STEP):
                search.add(numbers[at : at + STEP], rows[at : at + STEP])
        query, score, vector = search.found
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vector), pa.array(score)], names=["query_id", "vec_id", "score"])

    return vectors.select("vec_id", "vector").mapInArrow(run, CANDIDATES)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner products for each query, as (query_id, rank, vec_id, score).

    `vectors` has `vec_id` and `vector`, whose components are whole numbers. Queries are the rows for
    which `is_query` holds; each is compared with every row of another id, and ties go to the smaller
    id. Rows whose id or vector is null take no part, shorter vectors count as ending in zeros, and
    rows that repeat a query's id are asked once. If there are fewer than k other rows, all are returned.

    The sorted vectors are saved once, and each block of queries is a job over them whose candidates are
    saved too, so the driver holds one block and the longest vectors at a time. Each task returns only
    vectors that reach the bounds set by those.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    vectors = vectors.select("vec_id", "vector", length.alias("length"))
    ordered = saved(vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id"))
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1)
    longest = vectors.orderBy(F.desc("length"), "vec_id").limit(HEAD).select("vec_id", "vector").collect()
    head = np.array([row[0] for row in longest], dtype=np.int64), _matrix([row[1] for row in longest], width)
    rotation = np.linalg.svd(head[1].T @ head[1])[0]
    spark = vectors.sparkSession
    path = workspace(spark, "top-products")
    for block in _query_blocks(vectors.where(is_query).dropDuplicates(["vec_id"])):
        ids, queries = np.array([row[0] for row in block], dtype=np.int64), _matrix([row[1] for row in block], width)
        _search_block(ordered, ids, queries, rotation, head, k).write.mode("append").parquet(path)
    found = spark.read.schema(CANDIDATES).parquet(path)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    """Queries in blocks of bounded size; the last block may be empty."""
    block = []
    for row in queries.select("vec_id", "vector").toLocalIterator():
        if len(block) == QUERY_BLOCK:
            yield block
            block = []
        block.append(row)
    yield block
