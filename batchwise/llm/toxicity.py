"""Toxicity scores from a lexicon, its misspellings and their context.

The lexicon holds words that labelled toxic texts have far more often than others. Its words form a trie.
A Levenshtein automaton accepts what is at most one edit away from a word; run over the trie, it accepts
what is at most one edit away from any word of the lexicon. The combined automaton's states are worked
out when a text first needs them. Letters joined by one digit or sign (as in `w0rd` or `w*rd`) are also
matched as a whole, unless either side is a term by itself.

A term inside quotation marks, or near a word that reports speech, is likely quoted. It counts
separately, and a small logistic model weighs terms as they stand, misspelled terms and quoted ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.llm.quality import fit_logistic, logistic
from batchwise.llm.texts import Remembered, label_sample, map_texts

#: A run of letters and, if one digit or sign joins it to more letters, that sign and those letters.
#: Apostrophes belong to ordinary spelling.
_WORD = re.compile(r"([^\W\d_]++)(?=((?:[^\w\s'’]|[\d_])[^\W\d_]++)?)")
#: Characters on each side of a term that decide whether it is quoted.
CONTEXT = 60
#: Opening and closing quotation marks, and words that report what someone said.
_OPEN, _CLOSE = "\"'“„«‘‚‹", "\"'”“»’‘›"
_REPORTS = re.compile(r"\b(said|says|called|wrote|quoted?|word|term|dit|écrit|sagte|schrieb|dijo|escribió)\b")


class FuzzyLexicon:
    """Accepts words at most one edit (a letter added, left out or changed) away from a lexicon's."""

    def __init__(self, words: dict[str, float], shortest: int = 5):
        self.words = words
        self._shortest = shortest
        self._children: list[dict[str, int]] = [{}]
        self._ends: dict[int, str] = {}
        for word in words:
            node = 0
            for letter in word:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            self._ends[node] = word
        self._start = frozenset([(0, 0), *((child, 1) for child in self._children[0].values())])
        self._steps = Remembered(lambda key: self._step(*key))
        self._known = Remembered(self.match)
        # A sign or digit in a word is its one edit, so the letters on both sides must be a term's own.
        self._sides: dict[tuple[str, str], float] = {}
        for word, weight in words.items():
            for at in range(1, len(word)) if len(word) >= shortest else ():
                for sides in ((word[:at], word[at:]), (word[:at], word[at + 1 :])):
                    self._sides[sides] = max(weight, self._sides.get(sides, weight))

    def _step(self, state: frozenset, letter: str) -> frozenset:
        """Trie nodes reached, each with the edits that it took."""
        after = set()
        for node, edits in state:
            child = self._children[node].get(letter)
            if child is not None:
                after.add((child, edits))
                if not edits:
                    after.update((skipped, 1) for skipped in self._children[child].values())
            if not edits:
                after.add((node, 1))
                after.update((other, 1) for other in self._children[node].values())
        return frozenset(after)

    def match(self, word: str) -> tuple[float, bool] | None:
        """Weight of the lexicon's word that this one is or is meant to be, and whether it is that word."""
        if word in self.words:
            return self.words[word], True
        state = self._start
        for letter in word:
            state = self._steps[state, letter]
            if not state:
                return None
        near = [self._ends[node] for node, _ in state if node in self._ends]
        near = [self.words[term] for term in near if min(len(term), len(word)) >= self._shortest]
        return (max(near), False) if near else None

    def features(self, text: str | None) -> np.ndarray:
        """Summed weights of distinct terms: as they stand, misspelled, and quoted."""
        total = np.zeros(3)
        text, known = (text or "").lower(), self._known
        found = set(_WORD.findall(text))
        terms = {}
        for word, rest in found:
            verdict = known[word]
            if verdict is not None:
                terms[word] = verdict
            elif rest and (word, rest[1:]) in self._sides and known[rest[1:]] is None:
                terms[word + rest] = self._sides[word, rest[1:]], False
        for word, (weight, exact) in terms.items():
            places = [m.start() for m in re.finditer(rf"\b{re.escape(word)}\b", text)]
            quoted = all(_quoted(text, at, at + len(word)) for at in places)
            total[2 if quoted and places else 0 if exact else 1] += weight
        return total


def _quoted(text: str, start: int, end: int) -> bool:
    """True if a term stands between quotation marks, or a word nearby reports speech."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    opened = [i for i, sign in enumerate(before) if sign in _OPEN and (i == 0 or not before[i - 1].isalnum())]
    closed = [i for i, sign in enumerate(after) if sign in _CLOSE and not after[i + 1 : i + 2].isalnum()]
    return bool(opened and closed) or bool(_REPORTS.search(before))


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their weights, and the weights of the three kinds of finds and the constant."""

    words: dict[str, float]
    weights: np.ndarray

    def scorer(self):
        lexicon = FuzzyLexicon(self.words)

        def scores(texts: list[str | None]) -> list:
            features = np.array([lexicon.features(text) for text in texts]).reshape(-1, 3)
            return [logistic(features @ self.weights[:3] + self.weights[3])]

        return scores


def learn_lexicon(sample: DataFrame, text: str, label: str, terms: int, least: int = 4) -> dict[str, float]:
    """Up to `terms` words that toxic texts have much more often, with the logarithm of how much more."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))
    totals = sample.agg(F.sum(F.col(label)), F.sum(1 - F.col(label))).first()
    counts = sample.select(label, F.explode(words).alias("word")).groupBy("word")
    counts = counts.agg(F.sum(label).alias("toxic"), F.sum(1 - F.col(label)).alias("other"))
    rates = (F.col("toxic") + 0.5) / (totals[0] or 1), (F.col("other") + 0.5) / (totals[1] or 1)
    weighed = counts.select("word", "toxic", F.log(rates[0] / rates[1]).alias("weight"))
    chosen = weighed.where((F.col("toxic") >= least) & (F.col("weight") > 2.5) & (F.length("word") > 2))
    return dict(map(tuple, chosen.orderBy(F.desc("toxic"), "word").limit(terms).select("word", "weight").collect()))


def fit_toxicity_model(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_label: int = 3000,
    terms: int = 500,
) -> ToxicityModel:
    """Learn terms and weights from at most `per_label` texts of each label.

    Without texts of both labels there are no terms, and every text gets the same score.
    """
    sample = label_sample(labelled.select(doc_id, text, label), doc_id, label, per_label).checkpoint()
    words = learn_lexicon(sample, text, label, terms)

    def make():
        lexicon = FuzzyLexicon(words)
        return lambda texts: [[lexicon.features(text).tolist() for text in texts]]

    rows = map_texts(sample.select(label, text), text, "found array<double>", make, drop=(text,)).collect()
    labels = np.array([float(row[0]) for row in rows])
    return ToxicityModel(words, fit_logistic(np.array([row[1] for row in rows]).reshape(-1, 3), labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `score`, from 0 (harmless) to 1 (toxic). Null and empty texts have no terms, so score low."""
    return map_texts(docs, text, "score double", model.scorer, drop=drop)
