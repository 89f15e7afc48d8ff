"""Exact removal of long passages that already stand in an earlier document.

A passage is a window of consecutive words.  Every document is cut into blocks
of half a window, and any window holds one of them whole, wherever it starts.
So only the blocks are indexed, and every rolling run of that length probes the
index.  Where a probe hits, the windows around it are looked up across the
corpus, and neighbouring repeated windows grow into maximal exact repeats.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.worker_memory import forget
from shoplens.session import materialize

WINDOW_WORDS = 50
WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words hashed at once, so that memory follows this and the longest text.
SLICE_WORDS = 1_000_000


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of every run of ``size`` word hashes, in order."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _BASE + words[i:i + count]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _joined_texts(texts, size: int):
    """``(hashes of the runs, starts of the texts, positions that run within one text)`` in slices."""
    held, starts, total = [], [], 0

    def done():
        words = _word_hashes([w for words in held for w in words])
        lengths = np.array([len(words) for words in held])
        ends = np.repeat(np.cumsum(lengths), lengths)
        offsets = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        hashes = window_hashes(words, size)
        inside = np.arange(len(hashes)) + size <= ends[:len(hashes)]
        return hashes[inside], offsets[:len(hashes)][inside]

    for text in texts:
        held.append((text.as_py() or "").encode("utf-8").split())
        total += len(held[-1])
        if total >= SLICE_WORDS:
            yield done()
            held, total = [], 0
    if held:
        yield done()


def _mark_repeated_blocks(docs: DataFrame, block: int, groups: int) -> DataFrame:
    """``group, hits``: hashes of indexed blocks that occur again, for each group that probes them.

    Hashes travel packed, four bytes each, to the bucket that the rest of their
    bits name; buckets and groups grow in number with the input, not in size.
    """
    buckets = 2 * groups

    def probe(batches):
        import pyarrow as pa

        forget()
        for batch in batches:
            of = np.asarray(batch.column("group"))
            for group in np.unique(of):
                texts = batch.column("document").field("text").filter(pa.array(of == group))
                for hashes, offsets in _joined_texts(texts, block):
                    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint32)
                    order = np.argsort(bucket, kind="stable")
                    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                    low, anchor = hashes.astype("<u4")[order], (offsets % block == 0)[order]
                    rows = [(b, int(group), low[i:j].tobytes(), low[i:j][anchor[i:j]].tobytes())
                            for b, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                            ["bucket", "group", "probes", "blocks"])

    def match(table):
        import pyarrow as pa

        forget()
        blocks = np.unique(np.frombuffer(b"".join(table.column("blocks").to_pylist()), "<u4"))
        probes = [np.frombuffer(p, "<u4") for p in table.column("probes").to_pylist()]
        values = np.sort(np.concatenate(probes))
        again = values[1:][values[1:] == values[:-1]]
        hits = np.intersect1d(blocks, again)
        found = [np.intersect1d(hits, p).tobytes() for p in probes]
        bucket = table.column("bucket")[0].as_py()
        rows = [(g, bucket, f) for g, f in zip(table.column("group").to_pylist(), found) if f]
        return pa.table({"group": pa.array([r[0] for r in rows], pa.int32()),
                         "bucket": pa.array([r[1] for r in rows], pa.int32()),
                         "hits": pa.array([r[2] for r in rows], pa.binary())})

    return (docs.mapInArrow(probe, "bucket int, group int, probes binary, blocks binary")
            .groupBy("bucket").applyInArrow(match, "group int, bucket int, hits binary"))


def _suspect_windows(docs: DataFrame, hits: DataFrame, window: int, buckets: int,
                     keep_texts: bool) -> DataFrame:
    """Every document with the hashes and starts of its windows whose blocks all occur again.

    Without ``keep_texts``, only documents with such windows keep their text.
    """
    block = window // 2

    def look(documents, found):
        import pyarrow as pa

        forget()
        keys = [np.frombuffer(h, "<u4").astype(np.uint64) + (np.uint64(b) << np.uint64(32)) for b, h in
                zip(found.column("bucket").to_pylist(), found.column("hits").to_pylist())]
        known = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
        column = documents.column("document").combine_chunks()
        counts, digests, starts, hashes = [], [], [], []
        for text in column.field("text"):
            words = (text.as_py() or "").encode("utf-8").split()
            counts.append(len(words))
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            at, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(known) and len(words) >= window:
                hashed = _word_hashes(words)
                runs = window_hashes(hashed, block)
                key = (runs & np.uint64(0xFFFFFFFF)) + (
                    ((runs >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32))
                place = np.minimum(np.searchsorted(known, key), len(known) - 1)
                # A repeated window repeats all of the text's own blocks that it holds, one at least.
                single = (known[place] != key) & (np.arange(len(key)) % block == 0)
                before = np.concatenate([[0], np.cumsum(single)])
                first = np.arange(len(words) - window + 1)
                at = np.flatnonzero(before[first + window - block + 1] == before[first])
                if len(at):
                    values = window_hashes(hashed, window)[at].view(np.int64)
            starts.append(at)
            hashes.append(values)
        if not keep_texts:
            texts = [text if len(at) else None for text, at in zip(column.field("text").to_pylist(), starts)]
            column = _with_texts(column, texts)
        return pa.table({"document": column, "n_words": pa.array(counts, pa.int64()),
                         "words_sha256": digests, "starts": pa.array(starts, pa.list_(pa.int64())),
                         "hashes": pa.array(hashes, pa.list_(pa.int64()))})

    schema = docs.select("document", F.lit(0).cast("long").alias("n_words"), F.lit("").alias("words_sha256"),
                         F.array().cast("array<long>").alias("starts"),
                         F.array().cast("array<long>").alias("hashes")).schema
    return docs.groupBy("group").cogroup(hits.groupBy("group")).applyInArrow(look, schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, keep_texts: bool = True) -> DataFrame:
    """``document, n_words, n_removed, kept_sha256`` for every row of ``docs(doc_id, text, ...)``.

    Removes each word covered by a run of ``window`` words (an even number) that
    also starts in a document with a smaller ``doc_id``, judged on the texts as
    they came.  ``document`` holds all columns of the row; its text is cut, and
    left as it was if nothing is removed.  Without ``keep_texts`` it may be NULL
    there, which saves storing texts that a caller does not read.  The digest is that of the kept words
    joined by blanks.  NULL and empty texts have no words.  Rows that repeat a
    ``doc_id`` never remove each other's words.  An empty table gives an empty
    result.
    """
    if window % 2:
        raise ValueError("window must be even: its halves are the indexed blocks")
    spark = docs.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both passes read the same columns, so Spark deals the texts out once and reads them twice.
    grouped = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("group"),
                          F.struct("*").alias("document")).repartition(groups, "group")
    hits = _mark_repeated_blocks(grouped, window // 2, groups)
    marked = materialize(_suspect_windows(grouped, hits, window, 2 * groups, keep_texts), "repeat-windows")

    # Of texts with the same words, the first stands for all: later ones go as a whole.
    suspects = marked.where(F.size("starts") > 0).select(
        F.col("document.doc_id").alias("doc_id"), "words_sha256", "starts", "hashes")
    originals = suspects.groupBy("words_sha256").agg(F.min("doc_id").alias("first_doc"))
    windows = (suspects.groupBy("words_sha256")
               .agg(F.min("doc_id").alias("doc_id"), F.min_by(F.struct("starts", "hashes"), "doc_id").alias("found"))
               .select("doc_id", F.xxhash64("words_sha256").alias("words"),
                       F.explode(F.arrays_zip("found.starts", "found.hashes")).alias("w"))
               .select("doc_id", "words", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash")))
    earliest = (windows.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
                .where("earliest < latest"))
    repeated = (windows.join(earliest, "hash").where("earliest < doc_id")
                .groupBy("words").agg(F.sort_array(F.collect_list("start")).alias("repeats")))
    # The small tables are joined first, so the texts cross the cluster once.
    verdicts = (originals.withColumn("words", F.xxhash64("words_sha256"))
                .join(repeated, "words", "left").drop("words"))
    judged = (marked.where(F.size("starts") > 0).drop("starts", "hashes").join(verdicts, "words_sha256")
              .withColumn("copy", F.col("document.doc_id") > F.col("first_doc")))

    def cut(batches):
        import pyarrow as pa

        forget()
        for batch in batches:
            document = batch.column("document")
            texts, removed, digests = [], [], []
            rows = zip(document.field("text").to_pylist(), batch.column("n_words").to_pylist(),
                       batch.column("repeats").to_pylist(), batch.column("copy").to_pylist(),
                       batch.column("words_sha256").to_pylist())
            for text, n_words, repeats, copy, digest in rows:
                gone = np.zeros(n_words + 1, np.int64)
                if copy:
                    gone[0] = 1
                elif repeats:
                    np.add.at(gone, repeats, 1)
                    np.add.at(gone, np.add(repeats, window), -1)
                hit = np.cumsum(gone)[:n_words] > 0
                if hit.any():
                    text, digest = _without(text, hit)
                texts.append(text)
                removed.append(int(hit.sum()))
                digests.append(digest)
            yield pa.RecordBatch.from_arrays(
                [_with_texts(document, texts), batch.column("n_words"),
                 pa.array(removed, pa.int64()), pa.array(digests)],
                ["document", "n_words", "n_removed", "kept_sha256"])

    untouched = marked.where(F.size("starts") == 0).select(
        "document", "n_words", F.lit(0).cast("long").alias("n_removed"),
        F.col("words_sha256").alias("kept_sha256"))
    return untouched.unionByName(judged.mapInArrow(cut, untouched.schema))


def _with_texts(document, texts: list[str | None]):
    """The Arrow struct column with other texts."""
    import pyarrow as pa

    fields = {f.name: c for f, c in zip(document.type, document.flatten())} | {
        "text": pa.array(texts, pa.string())}
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _without(text: str, hit: np.ndarray) -> tuple[str, str]:
    """The text without the hit words and the space after them, and the kept words' digest."""
    data = text.encode("utf-8")
    at = [m.start() for m in WORD.finditer(data)] + [len(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[1], hit, [1]]).astype(np.int8)))
    kept = b"".join(data[at[a]:at[b]] for a, b in zip(edges[::2], edges[1::2]))
    return kept.decode("utf-8"), hashlib.sha256(b" ".join(kept.split())).hexdigest()


def repeat_report(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every document."""
    return remove_repeats(docs.select("doc_id", "text"), window, keep_texts=False).select(
        "document.doc_id", "n_words", "n_removed", "kept_sha256")
