"""Near-duplicate texts by SimHash fingerprints and Golay-code keys.

A text's 64-bit fingerprint takes each bit by majority over the hashes of its word shingles. Texts
link if their fingerprints differ in at most three bits. To find those links without comparing all
pairs, a fingerprint is cut into three segments of at most 23 bits, and each is decoded with the
binary Golay code, whose codewords lie within three bits of any word. A segment's own codeword is
also among the codewords that lie nearest to some word one bit away from it, so two segments that
differ in at most one bit meet under a 12-bit codeword index (each segment has one or six of them).

Three differing bits fall on the three segments in one of two ways:

* one segment has none and another at most one: they meet under (first as it is, codeword of second);
* each segment has exactly one: they meet under the codewords of the first two segments and the half
  of the third that is the same, and the parity of all three is flipped.

So every key has 33 bits or more, and texts that are not alike rarely meet.

Every pair that meets is then checked bit by bit.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import map_texts

#: Lowest bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 3


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash over shingles of `words` words; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(
    docs: DataFrame, text: str = "text", words: int = 3, drop: tuple[str, ...] = ()
) -> DataFrame:
    """Append `bits`, the fingerprint of each text as a signed long."""

    def make():
        def prints(texts: list[str | None]) -> list:
            return [np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64)]

        return prints

    return map_texts(docs, text, "bits long", make, drop=drop)


@cache
def _golay_decoder() -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    generator = 0b101011100011
    messages = np.arange(1 << 12, dtype=np.uint32)
    codewords = np.zeros(1 << 12, dtype=np.uint32)
    for bit in range(12):
        codewords ^= ((messages >> np.uint32(bit)) & 1) * np.uint32(generator << bit)
    nearest = np.zeros(1 << 23, dtype=np.uint16)
    ones = [1 << i for i in range(23)]
    errors = [0, *ones]
    errors += [a | b for i, a in enumerate(ones) for b in ones[:i]]
    errors += [a | b | c for i, a in enumerate(ones) for j, b in enumerate(ones[:i]) for c in ones[:j]]
    for error in errors:
        nearest[codewords ^ np.uint32(error)] = messages
    return nearest


def segment_keys(segments: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword index of each segment, and those of it and all words one bit away (one column each)."""
    nearest = _golay_decoder()
    flips = np.array([0, *(1 << i for i in range(width))], dtype=np.uint32)
    around = nearest[segments[:, None] ^ flips[None, :]].astype(np.int64)
    return around[:, 0], around


def _keys(bits: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Rows (fingerprint number, key) to be found by, and rows to search with."""
    parts = [((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.uint32) for low, width in SEGMENTS]
    coded = [segment_keys(part, width) for part, (_, width) in zip(parts, SEGMENTS, strict=True)]
    number = np.arange(len(bits), dtype=np.int64)
    stored, sought = [], []
    for first in range(3):
        for second in range(3):
            if first != second:
                case = np.int64(3 * first + second) << 40
                exact = case | (parts[first].astype(np.int64) << 12)
                own, near = coded[second]
                stored.append(np.stack([number, exact | own]))
                sought.append(_distinct(number, exact[:, None] | near))
    odd = [np.bitwise_count(part).astype(np.int64) & 1 for part in parts]
    parity, flipped = odd[0] | odd[1] << 1 | odd[2] << 2, 7 - (odd[0] | odd[1] << 1 | odd[2] << 2)
    (own0, near0), (own1, near1) = coded[:2]
    both = (near0[:, :, None] << 12 | near1[:, None, :]).reshape(len(bits), near0.shape[1] * near1.shape[1])
    both = _distinct(number, both)
    for case, half in ((9, parts[2] >> 10), (10, parts[2] & 1023)):
        half = np.int64(case) << 40 | half.astype(np.int64) << 27
        stored.append(np.stack([number, half | parity << 24 | own0 << 12 | own1]))
        sought.append(np.stack([both[0], (half | flipped << 24)[both[0]] | both[1]]))
    return stored, sought


def _distinct(number: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys, axis=1)
    new = np.ones(keys.shape, dtype=bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.stack([np.broadcast_to(number[:, None], keys.shape)[new], keys[new]])


def _key_rows(prints: DataFrame, search: bool) -> DataFrame:
    """One row (key, bits) for each key of each fingerprint."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 2048):
                some = values[at : at + 2048]
                rows = np.concatenate(_keys(some.view(np.uint64))[search], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(rows[1]), pa.array(some[rows[0]])], names=["key", "bits"])

    return prints.select("bits").mapInArrow(run, "key long, bits long")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs (low, high) of distinct fingerprints `bits` that differ in one to three bits."""
    stored = _key_rows(prints, False).withColumnRenamed("bits", "low")
    sought = _key_rows(prints, True).withColumnRenamed("bits", "high")
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= MOST_BITS
    met = stored.join(sought, (stored["key"] == sought["key"]) & near & (F.col("low") != F.col("high")))
    return met.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).distinct()


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, the columns in `keep`, `bits`, `root_bits` and `component_id`.
    `root_bits` is a fingerprint that only this group has; `component_id` is the smallest id in the
    group, which other groups may share if ids are null or repeat.
    Exact copies share a fingerprint and count once in the search, so their number adds no pairs.
    Null and wordless texts have fingerprint 0. Null ids are kept but never name a group, unless all
    of its ids are null. An empty input gives an empty result.
    """
    prints = add_fingerprints(docs.select(doc_id, text, *keep), text, words, drop=(text,)).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min(doc_id).alias("first")).checkpoint()
    links = fingerprint_links(nodes).checkpoint()
    groups = _components(nodes, links)
    return prints.join(groups, "bits").select(doc_id, *keep, "bits", "root_bits", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the group's smallest id.

    Ids may be null or repeat: rows of different groups are kept whatever their ids. Only ids and text
    hashes are grouped; the texts of the chosen rows are then read by a semi-join, and only rows that
    repeat both are compared whole.
    """
    hashed = docs.withColumn("_text_hash", F.xxhash64(text))
    groups = group_near_duplicates(hashed, doc_id, text, words, keep=("_text_hash",))
    heads = groups.where(F.col(doc_id).eqNullSafe(F.col("component_id")))
    heads = heads.groupBy("root_bits", "component_id", "_text_hash").count()
    head = F.min(F.struct("_text_hash", "count", "component_id")).alias("head")
    chosen = heads.groupBy("root_bits").agg(head).checkpoint()
    chosen = chosen.select(F.col("head.component_id").alias("_id"), F.col("head._text_hash").alias("_hash"), "head.count")

    def rows(wanted: DataFrame) -> DataFrame:
        same = hashed[doc_id].eqNullSafe(wanted["_id"]) & (hashed["_text_hash"] == wanted["_hash"])
        return hashed.join(wanted, same, "left_semi")

    repeated = rows(chosen.where(F.col("count") > 1)).dropDuplicates([doc_id, "_text_hash"])
    return rows(chosen.where(F.col("count") == 1)).unionByName(repeated).drop("_text_hash")


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest `first` that each fingerprint reaches over the links, as `component_id`, and whose it is.

    Each linked fingerprint points to the smallest neighbour known so far. A round takes the least
    pointer among the neighbours, then follows pointers one step further, so chains halve each time.
    """
    ends = links.select("low", "high").union(links.select("high", "low")).toDF("bits", "other")
    pointer = F.struct(F.col("first").isNull().alias("unnamed"), "first", "bits")
    linked = nodes.join(ends.select("bits").distinct(), "bits", "left_semi")
    state = linked.select("bits", pointer.alias("to"))
    changed = links.limit(1).count()
    while changed:
        seen = ends.join(state.select(F.col("bits").alias("other"), "to"), "other").groupBy("bits")
        least = seen.agg(F.min("to").alias("near")).join(state, "bits")
        least = least.select("bits", F.least("near", "to").alias("next"), F.col("to").alias("old"))
        jump = least.select(F.col("bits").alias("at"), F.col("next").alias("further"))
        moved = least.join(jump, least["next"]["bits"] == jump["at"])
        moved = moved.select("bits", F.least("next", "further").alias("to"), "old").checkpoint()
        changed = moved.where(F.col("to") != F.col("old")).limit(1).count()
        state = moved.select("bits", "to")
    named = state.select("bits", F.col("to.bits").alias("root"), F.col("to.first").alias("least"))
    root, least = F.coalesce("root", "bits").alias("root_bits"), F.coalesce("least", "first").alias("component_id")
    return nodes.join(named, "bits", "left").select("bits", root, least)
