"""Language identification with a string kernel and kernel ridge regression.

Two texts are similar if they share many of their character n-grams of length 1 to 3, however often
each occurs (a blended-spectrum presence kernel, normalised to length one). The regression is fitted
on a bounded sample against a few landmark texts (Nystroem's approximation), one language against
the rest. The kernel is a scalar product of presence vectors, so the landmarks' share folds into one
weight per n-gram and language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame

from batchwise.llm.texts import label_sample, map_texts, ngram_buckets

LONGEST = 3
BUCKETS = 1 << 15
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Weights of hashed n-grams (rows) for each language (columns)."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[str | None], block: int = 64) -> tuple[list[str], list[float]]:
        """Language and score of each text; `und` and 0 if it is null or has no letter."""
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if text and _LETTER.search(text)] if self.languages else []
        for at in range(0, len(known), block):
            rows = known[at : at + block]
            present = _unit_rows([texts[i] for i in rows])
            values = present @ self.weights
            best = values.argmax(axis=1)
            chance = np.clip((1 + values[np.arange(len(rows)), best]) / 2, 0, 1)
            for i, k, score in zip(rows, best.tolist(), chance.tolist(), strict=True):
                languages[i], scores[i] = self.languages[k], score
        return languages, scores


def _unit_rows(texts: list[str]) -> np.ndarray:
    present = np.stack([ngram_buckets(text.lower(), LONGEST, BUCKETS) for text in texts]).astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def fit_language_model(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = 300,
    landmarks: int = 50,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Learn to tell the languages named in `lang` apart.

    At most `per_language` texts of each language are learned from, and `landmarks` of those serve
    as landmarks. Their presence vectors are computed in Spark tasks and reach the driver as bits.
    Without labelled rows the model knows no language and answers `und`.
    """

    def make():
        def bits(texts: list[str | None]) -> list:
            return [[np.packbits(ngram_buckets((t or "").lower(), LONGEST, BUCKETS)).tobytes() for t in texts]]

        return bits

    sample = label_sample(labelled.select(doc_id, text, lang), doc_id, lang, per_language)
    rows = map_texts(sample.select(lang, text), text, "bits binary", make, drop=[text]).collect()
    rows = sorted((row[0], row[1]) for row in rows)
    if not rows:
        return LanguageModel((), np.zeros((BUCKETS, 0), dtype=np.float32))
    names = [name for name, _ in rows]
    languages = tuple(sorted(set(names)))
    present = np.unpackbits(np.array([np.frombuffer(b, dtype=np.uint8) for _, b in rows]), axis=1).astype(np.float32)
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    chosen = [i for name in languages for i in [k for k, n in enumerate(names) if n == name][:landmarks]]
    marks = present[chosen]
    kernel = (present @ marks.T).astype(np.float64)
    among = kernel[chosen]
    wanted = np.array([[1.0 if name == lang else -1.0 for lang in languages] for name in names])
    system = kernel.T @ kernel + ridge * among + 1e-6 * np.eye(len(chosen))
    shares = np.linalg.solve(system, kernel.T @ wanted)
    return LanguageModel(languages, (marks.T @ shares).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", drop: tuple[str, ...] = ()
) -> DataFrame:
    """Append `lang_pred` (a learned language, or `und` for a text without letters) and `score` (0 to 1)."""
    return map_texts(docs, text, "lang_pred string, score double", lambda: model.predict, drop=drop)
