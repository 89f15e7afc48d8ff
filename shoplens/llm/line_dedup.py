"""Removing lines that stand in an earlier document.

Lines are hashed and dealt out by ranges of the hash, each range sorted by
document and position, so one pass over a range meets the first document of
every line first.  What comes back is not text but one compressed bitmap for
each document that loses lines, with a bit for every line that stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

#: Shorter lines stay wherever they are.
MIN_CHARS = 10
BLANKS = " \t\n\x0b\f\r"


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line that may go, with a hash of 128 bits.

    ``version`` tells rows apart that share a ``doc_id`` but not the text.
    """
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines")).select(
        "doc_id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line", "key"))
    key = F.translate(F.btrim("key", F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    return lines.withColumn("key", key).where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"),
        "doc_id", "line", "version", "n_lines")


def _later_lines(batches: Iterator) -> Iterator:
    """Lines of a sorted range whose key stood in an earlier document.

    The first key of a range may have begun in the range before.  Its first
    document is therefore passed on as ``unsure``, and so is the first document
    of the last key, by which the next range can be judged; that row has line -1.
    """
    import pyarrow as pa

    head = last = None  # (hash, hash2, first document)
    schema = tail = None
    for batch in batches:
        if not batch.num_rows:
            continue
        schema = schema or pa.schema([*batch.schema, pa.field("unsure", pa.bool_())])
        one, two, doc = (batch.column(c).to_numpy() for c in ("hash", "hash2", "doc_id"))
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        first = doc[np.maximum.accumulate(np.where(fresh, np.arange(len(doc)), 0))]
        if last and last[:2] == (one[0], two[0]):
            first[:fresh[1:].argmax() + 1 if fresh[1:].any() else len(doc)] = last[2]
        head = head or (one[0], two[0], first[0])
        last = (one[-1], two[-1], first[-1])
        unsure = (one == head[0]) & (two == head[1]) & (doc == head[2])
        chosen = np.flatnonzero((doc != first) | unsure)
        found = batch.take(pa.array(chosen))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(unsure[chosen])], schema=schema)
        tail = batch.slice(batch.num_rows - 1)
    if tail is not None:
        row = tail.to_pylist()[0] | {"doc_id": int(last[2]), "line": -1, "unsure": True}
        yield pa.RecordBatch.from_pylist([row], schema=schema)


def _pack(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        packed = []
        for n_lines, gone in zip(batch.column("n_lines").to_pylist(), batch.column("gone")):
            keep = np.ones(n_lines, bool)
            keep[gone.values.to_numpy()] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(packed, pa.binary())],
            ["doc_id", "version", "keep"])


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, version, keep`` for each document of ``docs(doc_id, text)`` that loses lines.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z.  One of at least ``min_chars`` characters that stands in
    several documents stays in that with the least ``doc_id`` alone, there as
    often as it occurs.  ``keep`` is a compressed bitmap over the lines, and
    ``version`` the hash of the text it belongs to.

    Rows with one ``doc_id`` count as one document.  Rows without a ``doc_id``,
    NULL and empty texts never lose lines, nor make others lose any.
    """
    lines = (_hashed_lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_chars)
             .repartitionByRange("hash", "hash2", "doc_id")
             .sortWithinPartitions("hash", "hash2", "doc_id", "line"))
    later = materialize(lines.mapInArrow(_later_lines, lines.withColumn("unsure", F.lit(True)).schema),
                        "later-lines")
    least = F.min("doc_id").over(Window.partitionBy("hash", "hash2"))
    settled = (later.where("unsure").withColumn("least", least)  # a few rows for each range
               .where("doc_id > least and line >= 0").select(later.columns))
    gone = later.where("not unsure").unionByName(settled).groupBy("doc_id", "version").agg(
        F.first("n_lines").alias("n_lines"), F.collect_list("line").alias("gone"))
    return gone.mapInArrow(_pack, "doc_id long, version long, keep binary")


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``document, n_lines, n_dropped`` for every row of ``docs``, its text without the lines that go.

    ``document`` holds all columns of the row, whatever their names.  ``n_lines``
    counts the lines before any went; an empty and a NULL text have one.
    """

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            document, texts, counts, dropped = batch.column("document"), [], [], []
            for text, packed in zip(document.field("text"), batch.column("keep")):
                text, packed = text.as_py(), packed.as_py()
                counts.append((text or "").count("\n") + 1)
                dropped.append(0)
                if packed is not None:
                    lines = text.split("\n")
                    keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
                    text = "\n".join([line for line, stays in zip(lines, keep.tolist()) if stays])
                    dropped[-1] = len(lines) - int(keep.sum())
                texts.append(text)
            columns = {f.name: c for f, c in zip(document.type, document.flatten())}
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays(columns.values(), columns.keys()),
                 pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                ["document", "n_lines", "n_dropped"])

    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("version"))
    marked = (rows.join(bitmaps.withColumnRenamed("doc_id", "id"), ["id", "version"], "left")
              .select("document", "keep"))
    none = F.lit(0).cast("long")
    return marked.mapInArrow(cut, marked.select("document", none.alias("n_lines"), none.alias("n_dropped")).schema)


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``keep_lines`` by the bitmaps of the same documents."""
    return keep_lines(docs, line_bitmaps(docs, min_chars))


def line_report(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` for every document.

    The digest is that of the lines that stay, joined by line feeds.
    """
    return remove_repeated_lines(docs.select("doc_id", "text"), min_chars).select(
        "document.doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("kept_sha256"))
