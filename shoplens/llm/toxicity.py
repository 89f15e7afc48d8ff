"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each, and
the product of two terms' vectors is the weight of their meeting in one text.  So
a word that is harmless alone can count against a text that also names a target.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame

from shoplens.llm import training

#: Labelled documents that the model is fitted on at most.
SAMPLE_ROWS = 20_000
FACTORS = 4
EPOCHS = 8
#: Characters of a word's beginning that form a term of their own, for inflected words.
STEM_CHARS = 5
#: Standard deviations from chance at which a term counts as telling.
MIN_DEVIATIONS = 4
#: The same for a term beside another one; far more pairs than terms are tried.
MIN_PAIR_DEVIATIONS = 6
MEMO_WORDS = 300_000


class _Terms(dict):
    """Both terms of a word, packed into one integer and remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        bare = word.strip(".,;:!?\"'()[]")
        whole = zlib.crc32(bare.encode()) % training.BUCKETS
        stem = zlib.crc32(b"^" + bare[:STEM_CHARS].encode()) % training.BUCKETS
        self[word] = packed = whole << 32 | stem
        return packed


_terms = _Terms()


def text_terms(text: str) -> np.ndarray:
    """Buckets of the text's distinct words and word beginnings, sorted."""
    words = set(text.lower().split())
    packed = np.fromiter(map(_terms.__getitem__, words), np.uint64, len(words))
    return np.unique(packed.view(np.uint32))


def telling_partners(rows: list[np.ndarray], labels: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Mask of the terms that tell toxic texts from others among the texts with some telling term.

    Most pairs meet in few texts, where one toxic text is many standard deviations
    from chance, so the bound is Bernstein's, which holds for small counts too.
    """
    found = np.zeros(len(telling), bool)
    ids, flat = np.unique(np.concatenate(rows), return_inverse=True)
    lengths = np.array([len(r) for r in rows])
    texts = np.split(flat.astype(np.int32), np.cumsum(lengths)[:-1])
    held = telling[ids][flat]
    terms, holders = flat[held], np.repeat(np.arange(len(rows)), lengths)[held]
    order = np.argsort(terms, kind="stable")
    terms, holders = terms[order], holders[order]
    for among in np.split(holders, np.flatnonzero(np.diff(terms)) + 1):
        share = labels[among].mean() if len(among) else 0
        if not 0 < share < 1:
            continue
        beside = np.concatenate([texts[i] for i in among])
        excess = np.abs(np.bincount(beside, np.repeat(labels[among] - share, lengths[among]), len(ids)))
        variance = np.bincount(beside, minlength=len(ids)) * share * (1 - share)
        found[ids[excess ** 2 > MIN_PAIR_DEVIATIONS ** 2 * (variance + excess / 3)]] = True
    return found


class FactorizationMachine:
    def __init__(self, buckets: int = training.BUCKETS, factors: int = FACTORS):
        self.bias = 0.0
        self.weights = np.zeros(buckets, np.float32)
        self.vectors = np.zeros((buckets, factors), np.float32)
        self.known = np.zeros(buckets, bool)

    def decision(self, terms: np.ndarray) -> float:
        """Log odds of a text; terms that the model has not learned count for nothing, its length included."""
        terms = terms[self.known[terms]]
        vectors = self.vectors[terms]
        total = vectors.sum(axis=0)
        pairs = (total @ total - np.einsum("ij,ij->", vectors, vectors)) / 2
        return float(self.bias + self.weights[terms].sum() + pairs / max(len(terms), 1))

    def probability(self, terms: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.decision(terms), -30, 30))))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS,
            rate: float = 1.0, decay: float = 1e-4, seed: int = 7) -> "FactorizationMachine":
        """Logistic loss by AdaGrad, one text at a time.

        Terms that occur in toxic texts as often as chance would have it, also
        among the texts with any one telling term, are left out; in a long text
        their noise would drown the few that matter.  So a pair is learned if one
        of its terms tells something alone.
        """
        if len(set(labels.tolist())) < 2:
            self.bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
            return self
        random = np.random.default_rng(seed)
        share = labels.mean()
        seen = np.bincount(np.concatenate(rows).astype(np.int64), minlength=len(self.weights))
        toxic = np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y]).astype(np.int64),
                            minlength=len(self.weights))
        spread = np.sqrt(np.maximum(seen, 1) * share * (1 - share))
        telling = (seen > 2) & (np.abs(toxic - seen * share) > MIN_DEVIATIONS * spread)
        self.known = known = telling | telling_partners(rows, labels, telling)
        rows = [r[known[r]] for r in rows]
        self.vectors[known] = random.normal(0, 0.05, (int(known.sum()), self.vectors.shape[1]))
        steps = np.full(len(self.weights), 1e-2, np.float32)
        vector_steps = np.full(len(self.weights), 1e-2, np.float32)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(epochs):
            for i in random.permutation(len(rows)):
                terms = rows[i]
                error = self.probability(terms) - labels[i]
                if abs(error) < 1e-3 or not len(terms):
                    continue
                gradient = error + decay * self.weights[terms]
                steps[terms] += gradient ** 2
                self.weights[terms] -= rate * gradient / np.sqrt(steps[terms])
                vectors = self.vectors[terms]
                gradients = error * (vectors.sum(axis=0) - vectors) / len(terms) + decay * vectors
                vector_steps[terms] += (gradients ** 2).mean(axis=1)
                self.vectors[terms] -= rate * gradients / np.sqrt(vector_steps[terms])[:, None]
                self.bias -= 0.01 * error
        return self


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``document, score`` for every row of ``docs(doc_id, text, ...)``; 1 is surely toxic.

    Learns from ``labels(doc_id, toxic)`` outside the held-out fold.  NULL and
    empty texts have no terms and get the model's base rate.  Without labels of
    both kinds, every text gets the share of toxic labels.
    """
    sample = training.labelled_sample(docs, labels, "toxic", sample_rows)
    model = FactorizationMachine().fit(*training.examples(sample, text_terms))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return training.score_texts(docs, lambda text: shared.value.probability(text_terms(text)))
