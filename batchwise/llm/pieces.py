"""Byte-pair encoding over whole texts with spaces kept, in merge rounds on flat arrays.

A vocabulary of this kind scores its pieces. From the characters of a text, the neighbours whose union
is the best-scored piece are joined, the leftmost first, until no union is a piece. Characters that are
no piece become one token for each byte.

A piece can't span two characters that stand side by side in no piece, so a text is cut there into
words first. Each word is encoded once for each task: all new words of a chunk of texts lie in one
array of symbols, and every round joins the best pair of every word at once.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from batchwise.llm.texts import Remembered, map_texts

SPACE = "▁"
#: Words of more symbols are joined one pair at a time, from a heap, as each may need a round for every symbol.
LONG_WORD = 256
#: Texts whose new words are encoded together have about this many characters.
ROUND_SYMBOLS = 1 << 20
#: The rank of a pair whose union is no piece.
_NEVER = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Pieces:
    """The pieces of a vocabulary by id, the scores of those that text can form, and the ids of bytes."""

    texts: tuple[str, ...]
    scores: dict[int, float]
    bytes: tuple[int, ...]
    silent: frozenset[int]
    unknown: tuple[int, str]

    @classmethod
    def read(cls, path: str) -> Pieces:
        """Read a model file; raises ValueError if it asks for steps that this encoder lacks."""
        model = model_format.ModelProto.FromString(Path(path).read_bytes())
        kinds = model_format.ModelProto.SentencePiece
        spec, trained = model.normalizer_spec, model.trainer_spec
        found = {kind: [i for i, p in enumerate(model.pieces) if p.type == kind] for kind in kinds.Type.values()}
        if (
            trained.model_type != trained.BPE or trained.treat_whitespace_as_suffix or len(found[kinds.BYTE]) != 256
            or found[kinds.USER_DEFINED] or found[kinds.UNUSED] or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces
        ):
            raise ValueError(f"{path} is not a BPE model with byte pieces and unchanged text")
        return cls(
            tuple(p.piece for p in model.pieces),
            {i: model.pieces[i].score for i in found[kinds.NORMAL]},
            tuple(sorted(found[kinds.BYTE], key=lambda i: int(model.pieces[i].piece[1:-1], 16))),
            frozenset(found[kinds.CONTROL]),
            (trained.unk_id, trained.unk_surface),
        )

    @cached_property
    def byte_of(self) -> dict[int, int]:
        return {piece: byte for byte, piece in enumerate(self.bytes)}

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids. Bytes that are no UTF-8 become replacement characters."""
        text = self.surface(ids)
        return text.removeprefix(" ")

    def surface(self, ids: Iterable[int]) -> str:
        """The text of token ids from within a text, where a first space counts."""
        parts: list[bytes] = []
        for i in ids:
            if i in self.byte_of:
                parts.append(bytes([self.byte_of[i]]))
            elif i == self.unknown[0]:
                parts.append(self.unknown[1].encode())
            elif i not in self.silent:
                parts.append(self.texts[i].replace(SPACE, " ").encode())
        return b"".join(parts).decode("utf-8", "replace")


class Encoder:
    """Encodes words and texts with a vocabulary.

    Symbols are numbers: those of the pieces, then one for each character that stands only inside pieces.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        symbol = {pieces.texts[i]: i for i in pieces.scores}
        for char in sorted({char for piece in symbol for char in piece} - symbol.keys()):
            symbol[char] = len(pieces.texts) + len(symbol)
        self._symbol = symbol
        ranks = {score: rank for rank, score in enumerate(sorted(set(pieces.scores.values()), reverse=True))}
        joins = sorted(
            (symbol[piece[:k]] << 32 | symbol[piece[k:]], ranks[pieces.scores[i]], i)
            for i in pieces.scores
            for piece in [pieces.texts[i]]
            for k in range(1, len(piece))
            if piece[:k] in symbol and piece[k:] in symbol
        )
        self._pairs = np.array([pair for pair, _, _ in joins] or [-1], dtype=np.int64)
        self._ranks = np.array([rank for _, rank, _ in joins] or [_NEVER], dtype=np.int32)
        self._unions = np.array([union for _, _, union in joins] or [-1], dtype=np.int32)
        # Characters that may have a neighbour in a piece are numbered from 1.
        longer = [piece for piece in symbol if len(piece) > 1]
        inner = {char: n for n, char in enumerate(sorted({char for piece in longer for char in piece}), 1)}
        self._inner = np.zeros(0x110000, dtype=np.int32)
        self._inner[[ord(char) for char in inner]] = list(inner.values())
        self._beside = np.zeros((len(inner) + 1, len(inner) + 1), dtype=bool)
        for piece in longer:
            for left, right in zip(piece, piece[1:]):
                self._beside[inner[left], inner[right]] = True
        self._spelt = Remembered(self._spell)
        self._known = Remembered(lambda word: next(self._entries([word])))

    def words(self, text: str) -> list[str]:
        """A text, its spaces marked, cut wherever no piece can span two neighbours."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        inner = self._inner[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        ends = (np.flatnonzero(~self._beside[inner[:-1], inner[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]

    @cached_property
    def _joins(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and union by pair of symbols."""
        pairs = zip((self._pairs >> 32).tolist(), (self._pairs & 0xFFFFFFFF).tolist())
        return dict(zip(pairs, zip(self._ranks.tolist(), self._unions.tolist())))

    def _looked_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and union of each pair of symbols."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at], _NEVER), self._unions[at]

    def _rounds(self, words: Sequence[str]) -> list[list[int]]:
        """Symbols of each word once no pair is left. In each round, every word joins its best pair."""
        symbols = np.array([self._symbol.get(char, -1 - ord(char)) for word in words for char in word], dtype=np.int32)
        sizes, number = np.array([len(word) for word in words], dtype=np.int64), np.arange(len(words))
        ranks, unions = self._looked_up(symbols, np.append(symbols[1:], -1)[: len(symbols)])
        done: list[list[int]] = [[]] * len(words)
        while len(number):
            starts = np.cumsum(sizes) - sizes
            ranks[starts + sizes - 1] = _NEVER
            best = np.minimum.reduceat(ranks, starts)
            over = best == _NEVER
            if over.any():
                ends, flat = np.cumsum(sizes[over]).tolist(), symbols[np.repeat(over, sizes)].tolist()
                for k, start, end in zip(number[over].tolist(), [0, *ends], ends):
                    done[k] = flat[start:end]
                stay = np.repeat(~over, sizes)
                symbols, ranks, unions = symbols[stay], ranks[stay], unions[stay]
                sizes, number, best = sizes[~over], number[~over], best[~over]
                if not len(number):
                    break
            # The leftmost place of each word's best pair takes the union, and the symbol after it goes.
            places = np.flatnonzero(ranks == np.repeat(best, sizes))
            word = np.repeat(np.arange(len(number)), sizes)[places]
            first = places[np.diff(word, prepend=-1) > 0]
            symbols[first] = unions[first]
            stay = np.ones(len(symbols), dtype=bool)
            stay[first + 1] = False
            symbols, ranks, unions, sizes = symbols[stay], ranks[stay], unions[stay], sizes - 1
            joined = first - np.arange(len(first))
            changed = np.concatenate([joined[joined > 0] - 1, joined[joined < len(symbols) - 1]])
            ranks[changed], unions[changed] = self._looked_up(symbols[changed], symbols[changed + 1])
        return done

    def _one_by_one(self, word: str) -> list[int]:
        """The same for one long word, with its pairs in a heap."""
        symbols = np.array([self._symbol.get(char, -1 - ord(char)) for char in word], dtype=np.int32)
        ranks, unions = (found.tolist() for found in self._looked_up(symbols[:-1], symbols[1:]))
        symbols = symbols.tolist()
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
        heap = [(rank, i, symbols[i], symbols[i + 1], unions[i]) for i, rank in enumerate(ranks) if rank != _NEVER]
        heapq.heapify(heap)
        while heap:
            _, i, left, right, union = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = union, None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                found = self._joins.get((symbols[a], symbols[b])) if a >= 0 and b >= 0 else None
                if found:
                    heapq.heappush(heap, (found[0], a, symbols[a], symbols[b], found[1]))
        return [symbol for symbol in symbols if symbol is not None]

    def _spell(self, symbol: int) -> tuple[int, str, str]:
        """Number of tokens, ids and text of a joined symbol. A character that is no piece gives its bytes."""
        ids = [symbol]
        if not 0 <= symbol < len(self.pieces.texts):
            char = chr(-1 - symbol) if symbol < 0 else self._inside[symbol]
            ids = [self.pieces.bytes[byte] for byte in char.encode("utf-8", "surrogatepass")]
        return len(ids), ",".join(map(str, ids)), self.pieces.surface(ids)

    @cached_property
    def _inside(self) -> dict[int, str]:
        return {number: char for char, number in self._symbol.items() if number >= len(self.pieces.texts)}

    def _entries(self, words: Sequence[str]) -> Iterator[tuple[int, str, str]]:
        """Number of tokens, ids and text of each word that `words` cut."""
        short = [k for k, word in enumerate(words) if len(word) <= LONG_WORD]
        found = dict(zip(short, self._rounds([words[k] for k in short]), strict=True))
        for k, word in enumerate(words):
            spelt = [self._spelt[symbol] for symbol in (found[k] if k in found else self._one_by_one(word))]
            yield sum([s[0] for s in spelt]), ",".join([s[1] for s in spelt]), "".join([s[2] for s in spelt])

    def _learn(self, words: list[str]) -> None:
        """Encode words together, ahead of their use."""
        for word, entry in zip(words, self._entries(words), strict=True):
            self._known.keep(word, entry)

    def entries(self, texts: Sequence[str]) -> Iterator[list[tuple[int, str, str]]]:
        """For each word of each text: number of tokens, ids joined by commas, and the text decoded from them."""
        start = 0
        while start < len(texts):
            self._known.trim()
            cut, new, size = [], {}, 0
            while start < len(texts) and size < ROUND_SYMBOLS:
                cut.append(self.words(texts[start]))
                new |= dict.fromkeys(word for word in cut[-1] if word not in self._known)
                size += len(texts[start])
                start += 1
            self._learn(list(new))
            for words in cut:
                yield [self._known[word] for word in words]

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return [int(i) for _, ids, _ in next(self.entries([text])) for i in ids.split(",")]


def add_piece_ids(docs: DataFrame, pieces: Pieces, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `piece_ids`, the ids of each whole text (null counts as empty, and has none)."""

    def make():
        encoder = Encoder(pieces)
        return lambda texts: [[encoder.encode(text or "") for text in texts]]

    return map_texts(docs, text, "piece_ids array<int>", make, drop=drop)


def add_decoded_text(rows: DataFrame, pieces: Pieces, ids: str = "piece_ids", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `decoded`, the text of each row's token ids (null stays null)."""

    def make():
        return lambda rows: [[None if row is None else pieces.decode(row) for row in rows]]

    return map_texts(rows, ids, "decoded string", make, drop=drop)


def piece_digests(docs: DataFrame, pieces: Pieces, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `n_tokens`, and SHA-256 digests of each text's ids and of the text decoded from them.

    `ids_sha256` is over the decimal ids with commas between them. Null counts as empty, which has no tokens.
    """

    def make():
        encoder = Encoder(pieces)

        def digests(texts: list[str | None]) -> list:
            rows = []
            for words in encoder.entries([text or "" for text in texts]):
                counts, ids, decoded = zip(*words, strict=True) if words else ((), (), ())
                rows.append((sum(counts), _sha256(",".join(ids)), _sha256("".join(decoded).removeprefix(" "))))
            return list(zip(*rows, strict=True)) if rows else [[], [], []]

        return digests

    return map_texts(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", make, drop=drop)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
