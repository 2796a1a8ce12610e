"""Find benchmark passages in training documents with suffix arrays.

Words are numbered by the benchmark's vocabulary. A training suffix can only begin a match if enough
known words follow one another there, so each shard of documents sorts just those suffixes. Every
benchmark suffix is then looked up in the shard's sorted suffixes by binary search, which gives all
places where its first words stand verbatim. From there, the longest match is found by a second binary
search, of the document's words in the sorted suffixes of the whole benchmark.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.texts import map_texts, saved

#: Words are runs of digits, letters a to z and characters outside ASCII, as UTF-8 bytes.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Most benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
MATCH = ("longest_match", "match_start", "match_item", "match_word")
RESULTS = (
    "n_words long, n_hit long, item_ids array<string>, longest_match long, match_start long, match_item string,"
    " match_word long, hit_bits binary"
)


def words_of(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


def sorted_suffixes(codes: np.ndarray, longest: int) -> np.ndarray:
    """Positions of all suffixes of `codes` in the order of their first `longest` codes, by prefix doubling."""
    rank, width = codes.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        pair = rank * (following.max(initial=0) + 1) + following
        order = np.argsort(pair, kind="stable")
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[:1]]) != 0)
        width *= 2
        if width >= min(longest, len(codes)):
            return order


class BenchmarkSuffixes:
    """The benchmark's suffixes: each cut to the window in which a match counts, and whole for the longest match."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.codes: dict[bytes, int] = {}
        owners: dict[bytes, set[str]] = defaultdict(set)
        self.names, firsts, parts, starts, at_first = [item for item, _ in items], [], [], [], 0
        for item, text in items:
            numbers = [self.codes.setdefault(word, len(self.codes) + 1) for word in words_of(text)]
            data = np.array(numbers, dtype=">u4").tobytes()
            for at in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners[data[4 * at : 4 * (at + window)]] |= {item} - {None}
            firsts.append(at_first)
            parts.append(np.array([*numbers, 0], dtype=np.uint32))
            starts.append(np.arange(len(numbers) + 1) <= len(numbers) - window)
            at_first += len(numbers) + 1
        self.suffixes = sorted(owners)
        self.owners = [sorted(owners[s]) for s in self.suffixes]
        self.shortest = min((len(s) // 4 for s in self.suffixes), default=window)
        self.firsts = np.array(firsts, dtype=np.int64)
        codes = np.concatenate([np.zeros(1, dtype=np.uint32), *parts])[1:]
        self.data = codes.astype(">u4").tobytes()
        self.reach = max(map(len, parts), default=0)
        order = sorted_suffixes(codes, self.reach) if parts else np.zeros(0, dtype=np.int64)
        self.order = order[np.concatenate(starts)[order]] if parts else order

    def longest(self, words: bytes) -> tuple[int, int]:
        """Length of the longest match of the first of some words with any item, and its place in the benchmark."""
        size, data = len(words), self.data
        low = bisect_left(self.order, words, key=lambda at: data[4 * at : 4 * at + size])
        best = (0, 0)
        for at in self.order[max(low - 1, 0) : low + 1].tolist():
            both = [np.frombuffer(part, dtype=">u4") for part in (words, data[4 * at : 4 * at + size])]
            length = len(both[1])
            differ = np.flatnonzero(both[0][:length] != both[1])
            best = max(best, (int(differ[0]) if len(differ) else length, at))
        return best

    def place(self, at: int) -> tuple[str | None, int]:
        """The item that holds a place in the benchmark, and the word's number in it."""
        item = int(np.searchsorted(self.firsts, at, side="right")) - 1
        return self.names[item], at - int(self.firsts[item])

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Suffix number, its length in words and the positions where it stands in a shard.

        `codes` holds the shard's words in order, with 0 for unknown words and between documents.
        """
        gaps = np.flatnonzero(codes == 0)
        runs = np.diff(gaps) - 1
        long = np.flatnonzero(runs >= self.shortest)
        counts = runs[long] - self.shortest + 1
        starts = np.repeat(gaps[long] + 1 - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        data, size = codes.astype(">u4").tobytes(), 4 * self.window
        order = sorted(starts.tolist(), key=lambda at: data[4 * at : 4 * at + size])
        keys = [data[4 * at : 4 * at + size] for at in order]
        places = np.array(order, dtype=np.int64)
        if not keys:
            return
        for number, suffix in enumerate(self.suffixes):
            low = bisect_left(keys, suffix)
            if low < len(keys) and keys[low].startswith(suffix):
                high = bisect_left(keys, suffix + b"\xff\xff\xff\xff", low)
                yield number, len(suffix) // 4, places[low:high]


def _longest_match(index: BenchmarkSuffixes, codes: np.ndarray, hit: np.ndarray, short: dict, best: tuple) -> tuple:
    """The columns of MATCH for one document, given the best match so far and whole short items by their places.

    A match lies within a run of hit words, so only places with a longer rest of their run are looked up.
    """
    turns = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    for at, end in zip(turns[::2], turns[1::2], strict=True):
        data = codes[at:end].astype(">u4").tobytes()
        for start in range(at, end):
            if end - start <= best[0]:
                break
            length, place = index.longest(data[4 * (start - at) : 4 * (start - at + index.reach)])
            if length >= index.window:
                found = (length, start, *index.place(place))
            else:
                found = (short[start][0], start, short[start][1], 0) if start in short else (0,)
            if found[0] > best[0]:
                best = found
    return best


def _search_texts(index: BenchmarkSuffixes, texts: list[str | None], *earlier: list) -> list:
    """The columns of RESULTS for a shard of texts; `earlier` holds hit_bits, item_ids and MATCH of earlier blocks."""
    known = index.codes.get
    split = [words_of(text) for text in texts]
    counts = np.array([len(words) for words in split], dtype=np.int64)
    firsts = np.cumsum(counts + 1) - counts  # a 0 stands before each document and after the last
    codes = np.zeros(int(counts.sum()) + len(texts) + 1, dtype=np.uint32)
    for first, words in zip(firsts.tolist(), split, strict=True):
        codes[first : first + len(words)] = [known(word, 0) for word in words]
    del split
    edges = np.zeros(len(codes) + 1, dtype=np.int64)
    found: dict[int, set[str]] = defaultdict(set)
    short: dict[int, dict[int, tuple[int, str | None]]] = defaultdict(dict)
    for number, length, places in index.search(codes):
        np.add.at(edges, places, 1)
        np.add.at(edges, places + length, -1)
        owners = np.searchsorted(firsts, places, side="right") - 1
        for doc in np.unique(owners).tolist():
            found[doc].update(index.owners[number])
        if length < index.window:
            name = index.owners[number][0] if index.owners[number] else None
            for doc, start in zip(owners.tolist(), (places - firsts[owners]).tolist(), strict=True):
                short[doc][start] = max(short[doc].get(start, (0, name)), (length, name), key=lambda match: match[0])
    hit = np.cumsum(edges[:-1]) > 0
    rows = []
    for doc, (first, count) in enumerate(zip(firsts.tolist(), counts.tolist(), strict=True)):
        own = hit[first : first + count]
        bits, items, *match = (column[doc] for column in earlier) if earlier else (None, (), 0, None, None, None)
        if own.any():
            match = _longest_match(index, codes[first : first + count], own, short[doc], tuple(match))
        if bits:
            own = own | np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=count).astype(bool)
        n_hit = int(own.sum())
        rows.append((count, n_hit, sorted(found[doc].union(items)), *match, np.packbits(own).tobytes() if n_hit else None))
    return list(zip(*rows, strict=True))


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for item, passage in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        block.append((item, passage))
        size += 4 * len(passage or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    drop: tuple[str, ...] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Append what each document shares with the benchmark.

    A passage counts if `window` consecutive words of an item stand in the document, or all words of
    a shorter item. Appended are `n_words`, `n_hit` (words inside such passages), `item_ids` (sorted as
    text), and the longest verbatim match with one item: its number of words `longest_match`, its first word's
    number `match_start` in the document, an item that holds it, `match_item`, and the word's number there,
    `match_word`. Without a match, the length is 0 and the others are null.

    Null and wordless texts have no words, and neither match nor are matched. An item without id adds
    hits but no name. A benchmark of any size is searched in blocks of `block_bytes`. Each block but the
    last is a job of its own, whose result is saved for the next, so memory stays bounded.
    """
    blocks = _blocks(benchmark, item_id, item_text, block_bytes)
    block, found, also = next(blocks), docs, ()
    while block is not None:
        following = next(blocks, None)
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(block, window))

        def make(index=index):
            return lambda texts, *earlier: _search_texts(index.value, texts, *earlier)

        found = map_texts(found, text, RESULTS, make, drop=drop if following is None else (), also=also)
        if following is not None:
            found = saved(found)
            index.unpersist()
        block, also = following, ("hit_bits", "item_ids", *MATCH)
    return found.drop("hit_bits")


def contaminated(share: int = 20):
    """True if hit words make up at least one in `share` words of a document."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
