"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it, so texts that differ little differ in few bits.  Fingerprints
are cut into blocks: two that differ in at most ``max_bits`` bits agree in all
but that many blocks, so a join on the agreeing blocks meets every such pair,
and the Hamming distance is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.worker_memory import forget
from shoplens.session import materialize

SEED = 42
#: Distinct fingerprints in a bucket up to which its pairs are compared one by one.
PAIRED_MEMBERS = 32

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """XXH64 of every run of ``shingle_words`` words, A-Z lower-cased, repeats included."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8").translate(_LOWER).split()
    if len(words) < shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return np.array([xxh64_intdigest(s, SEED) for s in shingles], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """Bits set in more than half of the hashes; zero without any."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every text as a signed 64-bit integer."""

    def compute(batches):
        import pyarrow as pa

        forget()
        for batch in batches:
            found = np.array([fingerprint(shingle_hashes(t.as_py() or "", shingle_words))
                              for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


def _bucket_keys(max_bits: int):
    """Hashes of every choice of agreeing blocks; there are ``max_bits + 2`` blocks."""
    count = max_bits + 2
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[
        F.struct(F.lit(i).alias("choice"),
                 F.col("bits").bitwiseAND(sum(signed[b] for b in blocks)).alias("value"))
        for i, blocks in enumerate(combinations(range(count), 2))])


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``src, dst`` between distinct ``bits`` that keep together all within ``max_bits``.

    Small buckets are joined with themselves.  In a large one the pairs would
    grow with the square of its size, so its members meet at values in between
    instead: two fingerprints up to ``max_bits`` apart have a common value
    within half of that of either, and every member links to the least one
    that it meets there.
    """
    keyed = distinct.select("bits", F.explode(_bucket_keys(max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = keyed.join(sizes, "key")
    small = shared.where(F.col("members") <= PAIRED_MEMBERS).select("key", "bits")
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    pairs = (small.withColumnRenamed("bits", "src")
             .join(small.withColumnRenamed("bits", "dst"), "key")
             .where((F.col("src") < F.col("dst")) & near).select("src", "dst"))
    crowded = shared.where(F.col("members") > PAIRED_MEMBERS).select("bits").distinct()
    reach = -(-max_bits // 2)
    flips = [0] + [sum(1 << b for b in bits) for n in range(1, reach + 1)
                   for bits in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    meeting = crowded.select("bits", F.explode(F.transform(
        F.array(*map(F.lit, signed)), lambda f: F.col("bits").bitwiseXOR(f))).alias("between"))
    least = meeting.groupBy("between").agg(F.min("bits").alias("src"), F.count("*").alias("n"))
    stars = (meeting.join(least.where("n > 1"), "between")
             .where(F.col("src") < F.col("bits")).where(
                 F.bit_count(F.col("src").bitwiseXOR(F.col("bits"))) <= max_bits)
             .select("src", F.col("bits").alias("dst")))
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the least ``doc_id`` that a chain of links reaches,
    where documents link if their fingerprints differ in ``max_bits`` bits or
    fewer.  Texts without words, NULL included, have fingerprint zero and link
    like any other.  Repeated rows stay repeated; an empty table gives an empty
    result.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: near fingerprints meet half-way")
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(
        marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    # The least document of a group, not of a fingerprint, names the component.
    named = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return (marked.join(named.join(first, "component").select("bits", "component_id"), "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    "component_id"))
