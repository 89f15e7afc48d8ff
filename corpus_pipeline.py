"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists what happens to the corpus, in order.  Each stage takes
``(spark, docs, tables_dir)``, works on all documents that its predecessor kept
and returns documents with the same columns; the last returns packed pieces.
``run`` writes every stage's result to the shared folder before the next starts,
so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, packing, quality, simhash, substring_dedup
from shoplens.llm.queries import BYTE_TOKENIZER, PACKED_END, tokenizer_path
from shoplens.plans.jobs import read_table
from shoplens.session import materialize

MIN_QUALITY = 0.3
#: Documents that pass between Spark and Python at once.  Spark's own 10,000 take hundreds of MB in
#: each of an executor's workers, which stay from stage to stage.
BATCH_ROWS = 1_000
#: Column for the number of a row while near duplicates are sought.
ROW = "_row_number"


def _documents(rows: DataFrame, like: DataFrame) -> DataFrame:
    """The struct ``document`` as columns again, with the length of the text as it is now."""
    docs = rows.select("document.*")
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(like.schema["n_chars"].dataType))
    return docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    From here on the session passes ``BATCH_ROWS`` rows to Python at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    scored = quality.score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.where(F.col("score") >= MIN_QUALITY).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest ``doc_id``.

    Rows are told apart by a number of their own, stored with them.  So one row
    stays where several have the same ``doc_id`` and text, and rows without a
    ``doc_id`` count like any other, but give way to one that has it.
    """
    rows = materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    first = (groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
             .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW)).alias("first")))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without long passages that stand in an earlier one; those left empty go."""
    cut = substring_dedup.remove_repeats(docs)
    return _documents(cut.where("n_removed = 0 or n_removed < n_words"), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the words of benchmark items."""
    clean = decontamination.remove_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return _documents(clean.select(F.struct("*").alias("document")), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), PACKED_END, keep_encoder=False)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
