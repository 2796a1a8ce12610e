"""Byte-pair encoding by dynamic programming over prefixes.

Merging pairs by rank leaves exactly one tokenisation for every prefix of a word, and the tokenisation
of a longer prefix extends that of a shorter one by a single token. So it suffices to store each
prefix's last token. An automaton over the vocabulary names the tokens that end at a position; of
these, the last token is the one that may stand after the last token of the prefix before it. Two
tokens may stand side by side if no merge would have joined pieces across their boundary first.

It reads tokenizer files whose words are normalised (NFC, lower case), split at white space and
between letters, digits and other signs, and end in a marked symbol (`</w>`).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path
from unicodedata import normalize

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from batchwise.llm.texts import Remembered, map_texts

WORD_END = "</w>"
#: Stands for the word end, as one character, while a word is searched for tokens.
_END = "\0"
_NORMALISERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]



def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, the merges in order as (left id, right id, merged id), and special tokens by text."""

    tokens: dict[int, str]
    merges: tuple[tuple[int, int, int], ...]
    special: dict[str, int]
    pattern: str

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizer file; raises ValueError if it asks for steps that this encoder lacks."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, splits = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            model.get("end_of_word_suffix") != WORD_END
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALISERS
            or [s["type"] for s in splits] != ["Split", "ByteLevel"]
            or spec["decoder"] is not None
        ):
            raise ValueError(f"{path} is not a BPE vocabulary with marked word ends")
        ids = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        merges = tuple((ids[a], ids[b], ids[a + b]) for a, b in pairs)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in ids.items()} | {i: t for t, i in special.items()}
        return cls(tokens, merges, special, splits[0]["pattern"]["Regex"])


class Encoder:
    """Encodes words and texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.special = vocabulary.special
        self._symbols = _byte_symbols()
        self._rank: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._joined: dict[tuple[int, int], int] = {}
        self._fits = Remembered(lambda pair: self._apart(pair >> 32, pair & 0xFFFFFFFF, 1 << 60))
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            self._joined.setdefault((left, right), rank)
            if merged not in self._rank:
                self._rank[merged], self._halves[merged] = rank, (left, right)
        self._automaton = ahocorasick.Automaton()
        for number, token in self.tokens.items():
            halves = self._halves.get(number)
            if token not in self.special and (not halves or self._apart(*halves, self._rank[number])):
                spelt = token.removesuffix(WORD_END) + _END * token.endswith(WORD_END)
                self._automaton.add_word(spelt, (number, len(spelt)))
        self._automaton.make_automaton()
        self._word = regex.compile(vocabulary.pattern)
        self._marked = regex.compile("(" + ("|".join(map(regex.escape, self.special)) or r"(?!)") + ")")
        self._known = Remembered(self._entry)

    def _apart(self, left: int, right: int, before: int) -> bool:
        """True if no merge ranked under `before` joins pieces across the boundary of two tokens.

        The merges that built both tokens are undone from the last to the first. At each step the two
        pieces at the boundary were neighbours until the merge just undone; had their own merge come
        earlier, it would have joined them. Of equal merges, the one further left comes first.
        """
        limit = before
        while True:
            if self._joined.get((left, right), limit) < limit:
                return False
            undo_left, undo_right = self._rank.get(left, -1), self._rank.get(right, -1)
            if undo_left < 0 and undo_right < 0:
                return True
            if undo_left > undo_right:
                limit, left = undo_left, self._halves[left][1]
            else:
                limit, right = undo_right + 1, self._halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word that is normalised and split off already."""
        symbols = self._symbols
        spelt = "".join([symbols[b] for b in word.encode()]) + _END
        # By length of prefix: its last token, and the length of the prefix before that token.
        last, before = [-1] * (len(spelt) + 1), [0] * (len(spelt) + 1)
        fits = self._fits
        for end, (token, length) in self._automaton.iter(spelt):
            end += 1
            if last[end] < 0:
                start = end - length
                if not start or (last[start] >= 0 and fits[last[start] << 32 | token]):
                    last[end], before[end] = token, start
        ids, at = [], len(spelt)
        while at:
            ids.append(last[at])
            at = before[at]
        return ids[::-1]

    def _entry(self, chunk: str) -> tuple[int, str, str]:
        """Number of tokens, ids and tokens of a normalised text without white space."""
        words = [chunk] if chunk.isalpha() else self._word.findall(chunk)
        if len(words) > 1:
            parts = [self._known[word] for word in words]
            return sum(part[0] for part in parts), *(" ".join([part[k] for part in parts]) for k in (1, 2))
        ids = self.encode_word(words[0])
        return len(ids), " ".join(map(str, ids)), self.decode(ids)

    def entries(self, text: str) -> list[tuple[int, str, str]]:
        """For each piece of a whole text: number of tokens, ids and tokens as text."""
        found, known = [], self._known
        for part in self._marked.split(text) if "<" in text else [text]:
            if part in self.special:
                found.append((1, str(self.special[part]), part))
                continue
            # A capital sigma becomes the same letter everywhere in a word.
            plain = normalize("NFC", part).replace("Σ", "σ").lower()
            # split() also cuts at four control characters that aren't white space here.
            odd = any(sign in plain for sign in "\x1c\x1d\x1e\x1f")
            found += [known[chunk] for chunk in (self._word.findall(plain) if odd else plain.split())]
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.array(" ".join([ids for _, ids, _ in self.entries(text)]).split(), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of `ids`, with one space between them; word ends stay marked."""
        return " ".join([self.tokens[i] for i in ids])


def add_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `token_ids`, the ids of each whole text (null counts as empty, and has none)."""

    def make():
        encoder = Encoder(vocabulary)
        return lambda texts: [[encoder.encode(text or "") for text in texts]]

    return map_texts(docs, text, "token_ids array<int>", make, drop=drop)


def token_digests(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `n_tokens`, and SHA-256 digests of each text's ids and of the text decoded from them.

    `ids_sha256` is over the decimal ids with one space between them, `decoded_sha256` over the
    decoded text. Null counts as empty, which has no tokens.
    """

    def make():
        encoder = Encoder(vocabulary)

        def digests(texts: list[str | None]) -> list:
            rows = []
            for text in texts:
                found = encoder.entries(text or "")
                counts, ids, tokens = zip(*found, strict=True) if found else ((), (), ())
                rows.append((sum(counts), _sha256(" ".join(ids)), _sha256(" ".join(tokens))))
            return list(zip(*rows, strict=True)) if rows else [[], [], []]

        return digests

    return map_texts(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", make, drop=drop)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
