"""Token counts of documents through a cache keyed by content and tokenizer.

Counting is dear and corpora repeat themselves, both within one delivery and
from one to the next.  So a text is identified by the digest of its normalised
content, counts are stored under that digest and the tokenizer file's own
digest, and only texts that the cache lacks are encoded, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import encoding

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def _normalised(text):
    """White space as single blanks, which tokenizers that drop white space count alike."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\r]+", " ")


def _cached(spark: SparkSession, cache_path: str, tokenizer: str) -> DataFrame:
    # Two runs may have stored the same text at the same time, with the same count.
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
            .where(F.col("tokenizer") == tokenizer)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    The tokenizer must drop white space (a word-level BPE); counts are those of
    the whole text without added special tokens.  ``cache_path`` is a Parquet
    folder that is created if absent and grows by the texts it lacked.  A NULL
    text counts as empty: 0 bytes, 0 tokens.  Repeated rows stay repeated, an
    empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    definition = encoding.tokenizer_definition(tokenizer_path)
    tokenizer = encoding.tokenizer_digest(definition)
    shared = spark.sparkContext.broadcast(definition)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)

    def encode(batches):
        import pyarrow as pa

        encoder = encoding.encoder(shared.value)
        for rows, texts in encoding.text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("digest"), pa.array(encoder.encode(texts)[1])], ["digest", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.sha2(_normalised(F.col("text")), 256).alias("digest")
    missing = (texts.select(digest, _normalised(F.col("text")).alias("text"))
               .join(_cached(spark, cache_path, tokenizer), "digest", "left_anti")
               .dropDuplicates(["digest"]))
    (missing.mapInArrow(encode, "digest string, n_tokens long")
     .select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache_path))
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest)
            .join(_cached(spark, cache_path, tokenizer), "digest")
            .select("doc_id", "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
