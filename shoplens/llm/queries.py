"""The operators over a folder of tables, with their production parameters.

Each function takes ``(spark, tables_dir)`` and returns one row for each row of
its table (for packing, one for each piece).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (decontamination, html_text, line_dedup, packing, quality, simhash,
                          substring_dedup, token_counts, token_files, toxicity, training, winnowing)
from shoplens.plans.jobs import read_table
from shoplens.session import new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Ids that end a document: in token files, and in packed sequences.
FILE_END, PACKED_END = 2, 1


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return training.report(toxicity.score_toxicity(docs.select("doc_id", "text"), labels), 0.5)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted through a cache that starts empty."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     tokenizer_path(WORD_TOKENIZER), new_scratch_dir(spark, "token-counts"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a long passage of an earlier one."""
    return substring_dedup.repeat_report(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def winnowed_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return winnowing.fingerprint_report(read_table(spark, tables_dir, "documents"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in token files that are written and read back."""
    path = new_scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"),
                                  tokenizer_path(WORD_TOKENIZER), path, FILE_END)
    return token_files.read_token_files(spark, path)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text quality of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return training.report(quality.score_quality(docs.select("doc_id", "text"), labels), 0.3)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark item."""
    return decontamination.contamination_report(read_table(spark, tables_dir, "documents"),
                                                read_table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                  tokenizer_path(BYTE_TOKENIZER), PACKED_END)


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that stand in an earlier one, and what stays without them."""
    return line_dedup.line_report(read_table(spark, tables_dir, "documents"))
