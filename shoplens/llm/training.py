"""Labelled examples for the text classifiers, and features as hashed terms."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed terms share this many columns of a model.
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold that no model learns from, fixed by the document's id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label`` of up to ``max_rows`` labelled documents outside the held-out fold.

    Beyond that many, the rows with the least hash of their id are taken, so the
    sample is even over the corpus and the same on every run.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "label"))


def examples(sample: DataFrame, terms: Callable[[str], np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sample's features and labels on the driver, in a fixed order; bounded by the sample."""

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            found = [terms(t.as_py() or "").astype("<u4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())],
                ["doc_id", "label", "terms"])

    rows = sorted(sample.mapInArrow(extract, "doc_id long, label int, terms binary").collect())
    return ([np.frombuffer(r["terms"], "<u4") for r in rows],
            np.array([r["label"] for r in rows], np.int64))


def score_texts(docs: DataFrame, score: Callable[[str], float]) -> DataFrame:
    """All columns of ``docs`` as the struct ``document``, and the ``score`` of its text."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            document = batch.column("document")
            scores = [score(t.as_py() or "") for t in document.field("text")]
            yield pa.RecordBatch.from_arrays([document, pa.array(scores, pa.float64())],
                                             ["document", "score"])

    rows = docs.select(F.struct("*").alias("document"))
    return rows.mapInArrow(run, rows.withColumn("score", F.lit(0.0)).schema)


def report(scored: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every scored document."""
    return scored.select("document.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
