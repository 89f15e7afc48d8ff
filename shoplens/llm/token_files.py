"""Token ids of a corpus as compact binary segments, and the way back.

Documents are encoded in ascending ``doc_id`` order and their ids packed by
patched frame of reference: a block stores its smallest id once, every id as
the difference from it in just enough bits for most of the block, and the few
larger differences in a list of exceptions.  An index of block starts lets a
reader decode any range without what lies before it.

A segment is one row of a Parquet folder, so Spark's own commit protocol covers
the files: a lost executor leaves no half-written segment behind.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import encoding

BLOCK_IDS = 4096
#: Share of a block's ids that its bit width must hold; the rest are exceptions.
PACKED_SHARE = 0.95
#: A segment is closed at the end of the document that brings it to so many ids.
SEGMENT_IDS = 1 << 20

SEGMENT_SCHEMA = ("shard int, start long, doc_ids array<long>, doc_tokens array<long>, "
                  "block_starts array<long>, blocks binary")


def pack_block(ids: np.ndarray) -> bytes:
    """One block: smallest id (4 bytes), number of ids (4), exceptions (4), bit width (1),
    the packed low bits, then the exceptions' positions and remaining high bits (4 each)."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    at = min(int(len(rest) * PACKED_SHARE), len(rest) - 1)
    width = int(np.partition(rest, at)[at]).bit_length()
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    where = np.flatnonzero(high).astype("<u4")
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    header = np.array([low, len(ids), len(where)], "<u4").tobytes() + bytes([width])
    return (header + np.packbits(bits).tobytes() + where.tobytes()
            + high[where].astype("<u4").tobytes())


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    low, count, exceptions = (int(x) for x in np.frombuffer(data, "<u4", 3, start))
    width, at = data[start + 12], start + 13
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width)
    ids = np.zeros(count, np.uint32)
    for i, column in enumerate(bits.reshape(count, width).T):
        ids |= column.astype(np.uint32) << np.uint32(i)
    where = np.frombuffer(data, "<u4", exceptions, at + size)
    ids[where] |= np.frombuffer(data, "<u4", exceptions, at + size + 4 * exceptions) << np.uint32(width)
    return ids + np.uint32(low)


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """All blocks of a run of ids, and where each starts."""
    blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return [0, *np.cumsum([len(b) for b in blocks])[:-1].tolist()][:len(blocks)], b"".join(blocks)


def unpack(block_starts: list[int], blocks: bytes, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment, decoding only the blocks that hold them."""
    first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
    parts = [unpack_block(blocks, at) for at in block_starts[first:last]]
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    return ids[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode ``docs(doc_id, text)`` into segments below ``path``, a new folder.

    Every document ends with ``end_id``; a NULL or empty text is that id alone.
    Rows that repeat a ``doc_id`` follow each other, ordered by text.  An empty
    table writes an empty folder.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoding.tokenizer_definition(tokenizer_path))

    def segments(batches):
        import pyarrow as pa

        encoder = encoding.encoder(shared.value)
        shard, start, size, doc_ids, counts, held = 0, 0, 0, [], [], []

        def segment():
            block_starts, blocks = pack(np.concatenate(held))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "start": start, "doc_ids": doc_ids, "doc_tokens": counts,
                "block_starts": block_starts, "blocks": blocks}], schema=arrow_schema)

        arrow_schema = pa.schema([
            ("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())),
            ("blocks", pa.binary())])
        for rows, texts in encoding.text_slices(batches):
            shard = rows.column("shard")[0].as_py()
            ids, lengths = encoder.encode(texts)
            ends = np.cumsum(lengths)
            held.append(np.insert(ids, ends, end_id).astype(np.uint32))
            doc_ids += rows.column("doc_id").to_pylist()
            counts += (lengths + 1).tolist()
            size += len(held[-1])
            if size >= SEGMENT_IDS:
                yield segment()
                start, size, doc_ids, counts, held = start + size, 0, [], [], []
        if held:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
     .mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it; the checksum covers the
    document's ids as little-endian 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def documents(batches):
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                counts = np.asarray(one["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                ids = unpack(one["block_starts"], one["blocks"], 0, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([one["shard"]] * len(counts), pa.int32()),
                    "doc_id": pa.array(one["doc_ids"], pa.int64()),
                    "start": pa.array(one["start"] + ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes())
                                           for a, b in zip(ends - counts, ends)], pa.int64())})

    # One row for each shard, so neither the window nor the broadcast grows with the documents.
    sizes = (segments.select("shard", F.aggregate("doc_tokens", F.lit(0).cast("long"),
                                                  lambda a, x: a + x).alias("n"))
             .groupBy("shard").agg(F.sum("n").alias("n")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (segments.mapInArrow(documents, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(offsets), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))
