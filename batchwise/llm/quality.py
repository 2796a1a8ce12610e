"""Quality scores from a linear classifier over character n-grams.

Each n-gram's presence counts by its class log-count ratio: how much more often good texts have it than
bad ones. A linear support vector machine is then fitted to those scaled indicators by dual coordinate
descent. Its margins become scores between 0 and 1 by a logistic curve fitted on texts set aside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from batchwise.llm.texts import label_sample, map_texts, ngram_buckets

LONGEST = 3
BUCKETS = 1 << 15


@dataclass(frozen=True)
class QualityModel:
    """One weight for each hashed n-gram, then the curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, texts: list[str | None]) -> list[np.ndarray]:
        margins = [self.weights @ ngram_buckets(text or "", LONGEST, BUCKETS) for text in texts]
        return [logistic(self.slope * (np.array(margins, dtype=float) + self.bias) + self.shift)]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = logistic(x @ weights)
        slope = x.T @ (labels - chance) - ridge * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


def _hinge_weights(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, penalty: float, rounds: int) -> tuple:
    """Weights and constant of a hinge-loss model over the n-grams listed in each row.

    Each round visits the rows in a new order and solves for one dual variable at a time. The rarer
    class weighs more, so that both classes have the same weight in total.
    """
    weights, bias = np.zeros(len(scale)), 0.0
    most = [penalty * len(signs) / (2 * max((signs == sign).sum(), 1)) for sign in signs]
    norms = [float((scale[row] ** 2).sum()) + 1 for row in rows]
    dual, draw = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            row, sign = rows[i], signs[i]
            gap = sign * (weights[row] @ scale[row] + bias) - 1
            new = min(max(dual[i] - gap / norms[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign
                weights[row] += step * scale[row]
                bias += step
                dual[i] = new
    return weights * scale, bias


def fit_quality_model(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_label: int = 1500,
    penalty: float = 0.01,
    rounds: int = 15,
) -> QualityModel:
    """Learn what tells texts labelled 1 from those labelled 0, from at most `per_label` of each.

    Spark tasks turn the texts into n-gram numbers, and the driver fits the weights. If a label is
    missing, every text gets the share of 1 among the labels as its score (0.5 without labels).
    """

    def make():
        def numbers(texts: list[str | None]) -> list:
            return [[np.flatnonzero(ngram_buckets(t or "", LONGEST, BUCKETS)).astype(np.int32) for t in texts]]

        return numbers

    sample = label_sample(labelled.select(doc_id, text, label), doc_id, label, per_label).select(label, text)
    found = map_texts(sample, text, "grams array<int>", make, drop=(text,)).toArrow()
    labels = found.column(0).to_numpy().astype(int)
    rows = [np.asarray(row.values, dtype=np.int32) for chunk in found.column(1).chunks for row in chunk]
    if len(set(labels.tolist())) < 2:
        share = labels.mean() if len(labels) else 0.5
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, 60.0 * (share - 0.5))
    counts = np.ones((2, BUCKETS))
    for row, one in zip(rows, labels, strict=True):
        counts[one, row] += 1
    shares = counts / (np.bincount(labels, minlength=2)[:, None] + 2)
    scale = np.log(shares[1] / shares[0])
    signs = 2.0 * labels - 1
    apart = np.arange(len(rows)) % 5 == 0
    weights, bias = _hinge_weights([r for r, a in zip(rows, apart, strict=True) if not a], signs[~apart], scale, penalty, rounds)
    margins = np.array([weights[r].sum() + bias for r, a in zip(rows, apart, strict=True) if a])
    slope, shift = fit_logistic(margins[:, None], labels[apart].astype(float))
    return QualityModel(weights, bias, slope, shift)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append `score`, from 0 (poor) to 1 (good). Null counts as an empty text, which gets a score too."""
    return map_texts(docs, text, "score double", lambda: model.scores, drop=drop)
