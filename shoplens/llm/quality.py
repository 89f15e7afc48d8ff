"""Text quality from a linear classifier on naive Bayes features.

N-gram indicators are scaled by the log ratio of their frequency in good and bad
texts, and a support vector machine is fitted on them.  Beside the words themselves
there are n-grams of their forms (capitals, small letters, digits, marks), because
shouting, symbol noise, tables and repeated words look alike in every language.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shoplens.llm import training
from shoplens.llm.worker_memory import remembered

#: Labelled documents that the model is fitted on at most.
SAMPLE_ROWS = 20_000
MEMO_WORDS = 300_000
REPEATED = zlib.crc32(b"=")

def word_form(word: str) -> str:
    """Runs of capitals, small letters and digits as ``A``, ``a`` and ``0``; marks stay."""
    bare = word.rstrip(".,;:!?*#%&$")
    marks = word[len(bare):]
    if bare.isalpha():
        if bare.islower():
            return "a" + marks
        if bare.isupper():
            return "A" + marks
    kinds = "".join("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
                    for c in bare)
    return re.sub(r"([Aa0])\1+", r"\1", kinds) + marks


class _Forms(dict):
    """Hashes of a word and of its form, packed into one integer and remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        self[word] = packed = zlib.crc32(word.encode()) << 32 | zlib.crc32(word_form(word).encode())
        return packed


def text_ngrams(text: str) -> np.ndarray:
    """Buckets of the text's distinct words, and of its form n-grams of one and two words, sorted."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint32)
    hashed = np.fromiter(map(remembered("word forms", _Forms).__getitem__, words), np.uint64, len(words))
    forms = hashed & np.uint64(0xFFFFFFFF)
    forms[1:][hashed[1:] == hashed[:-1]] = REPEATED
    pairs = forms[:-1] * np.uint64(0x9E3779B97F4A7C15) + forms[1:]
    own = (hashed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = pd.unique(np.concatenate([forms, pairs, own])) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed >> np.uint64(64 - training.BUCKET_BITS)).astype(np.uint32)


class NaiveBayesSvm:
    """Hinge loss by dual coordinate descent on indicators scaled by log-count ratios."""

    def __init__(self, buckets: int = training.BUCKETS):
        self.weights = self.ratio = np.zeros(buckets, np.float32)
        self.bias, self.slope, self.shift = 0.0, 0.0, 0.0

    def _scaled(self, terms: np.ndarray) -> np.ndarray:
        """The terms' log-count ratios, brought to length 1, so terms that tell nothing don't dilute the others."""
        ratio = self.ratio[terms]
        return ratio / max(float(np.sqrt(ratio @ ratio)), 1e-6)

    def decision(self, terms: np.ndarray) -> float:
        return float(self.weights[terms] @ self._scaled(terms) + self.bias)

    def probability(self, terms: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.decision(terms) + self.shift, -30, 30))))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 10,
            seed: int = 7) -> "NaiveBayesSvm":
        if len(set(labels.tolist())) < 2:
            self.shift = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
            return self
        buckets = len(self.weights)
        count = [np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == side]).astype(np.int64),
                             minlength=buckets) + 1.0 for side in (0, 1)]
        ratio = (np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())).astype(np.float32)
        ratio[count[0] + count[1] < 4] = 0
        self.ratio = ratio
        signs = 2.0 * labels - 1
        weights, bias, dual = np.zeros(buckets, np.float32), 0.0, np.zeros(len(rows))
        values = [self._scaled(r) for r in rows]
        norms = [float(v @ v) + 1 for v in values]
        random = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in random.permutation(len(rows)):
                terms, value = rows[i], values[i]
                slack = signs[i] * (weights[terms] @ value + bias) - 1
                new = min(max(dual[i] - slack / norms[i], 0), cost)
                step = (new - dual[i]) * signs[i]
                if step:
                    dual[i] = new
                    weights[terms] += step * value
                    bias += step
        self.weights, self.bias = weights, float(bias)
        self._calibrate(np.array([self.decision(r) for r in rows]), labels)
        return self

    def _calibrate(self, decisions: np.ndarray, labels: np.ndarray) -> None:
        """Fit a logistic curve from decision to probability, with smoothed targets."""
        good = labels.sum()
        target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
        x = np.stack([decisions, np.ones_like(decisions)], axis=1)
        curve = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
            step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * curve)
            curve -= np.clip(step, -1, 1)
        self.slope, self.shift = map(float, curve)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``document, score`` for every row of ``docs(doc_id, text, ...)``; 1 is surely good.

    Learns from ``labels(doc_id, quality)`` outside the held-out fold.  NULL and
    empty texts have no n-grams and get the model's base rate.  Without labels
    of both kinds, every text gets the share of good labels.
    """
    sample = training.labelled_sample(docs, labels, "quality", sample_rows)
    model = NaiveBayesSvm().fit(*training.examples(sample, text_ngrams))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return training.score_texts(docs, lambda text: shared.value.probability(text_ngrams(text)))
