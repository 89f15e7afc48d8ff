"""Packing documents into training sequences as a cutting-stock problem.

Whole blocks of a long document fill sequences by themselves; what remains of
each document is a piece to be cut from the stock of sequences.  Pieces are
counted by length class, short ones of equal length in bundles that fill their
class exactly.  A small linear program over filling patterns is solved by column
generation, and the rounded patterns are handed out to the pieces by their rank
within their length.  Only the histogram of classes and the patterns
pass through Spark's driver; both are bounded by the number of classes.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import encoding
from shoplens.llm.worker_memory import forget
from shoplens.session import materialize

#: Lengths are counted in classes this wide; half of it is the mean padding for each piece.
CLASS_TOKENS = 8
#: Pieces up to this length go in bundles of ``CLASS_TOKENS`` equal ones, which need no padding.
SHORT_TOKENS = 64


def best_pattern(values: np.ndarray, widths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of greatest total value that fits (knapsack with repetition)."""
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(widths, room, side="right")
        best[room] = best[room - 1]
        if fits:
            totals = best[room - widths[:fits]] + values[:fits]
            i = int(totals.argmax())
            if totals[i] > best[room] + 1e-12:
                best[room], chosen[room] = totals[i], i
    pattern, room = np.zeros(len(widths)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= widths[chosen[room]]
    return float(best[capacity]), pattern


def solve_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int,
                   max_columns: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, in fractions, covering ``demand``.

    Revised simplex: the duals price the widths, the knapsack finds the pattern
    that they value most, and it enters the basis while it is worth more than
    the one sequence it costs.  Any basis covers the demand, so stopping after
    ``max_columns`` costs padding, never a document.
    """
    patterns = np.diag(capacity // widths).astype(float)
    inverse = np.diag(1 / patterns.diagonal())
    used = inverse @ demand
    for _ in range(max_columns):
        value, pattern = best_pattern(inverse.sum(axis=0), widths, capacity)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * change, 0)
        used[out] = ratios[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out] = pattern
    return patterns, used


def fill_exactly(widths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """From the pieces ``left``, the longest and those that best fill the rest of a sequence."""
    pattern = np.zeros(len(widths), np.int64)
    longest = int(np.flatnonzero(left)[-1])
    pattern[longest] = 1
    room = capacity - int(widths[longest])
    last = np.full(room + 1, -1)  # the class whose piece brought a sum within reach
    last[0] = len(widths)
    for i in np.flatnonzero(left - pattern)[::-1]:
        count = np.zeros(room + 1, np.int64)
        for total in range(int(widths[i]), room + 1):
            before = total - int(widths[i])
            if last[total] < 0 <= last[before] and count[before] < left[i] - pattern[i]:
                last[total], count[total] = i, count[before] + 1
        if last[room] >= 0:
            break
    total = int(np.flatnonzero(last >= 0)[-1])
    while total:
        pattern[last[total]] += 1
        total -= int(widths[last[total]])
    return pattern


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, np.ndarray, dict]]:
    """``(times, first sequence, {class: pieces})`` for every pattern, covering the histogram."""
    widths = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[w] for w in widths], np.int64)
    patterns, used = solve_patterns(widths, demand.astype(float), capacity)
    chosen = [(int(n), patterns[:, i].round().astype(np.int64))
              for i, n in enumerate(np.floor(used + 1e-6)) if n]
    left = demand - sum((n * p for n, p in chosen), np.zeros_like(demand))
    while (left < 0).any():  # a rounding error of the solver: use such a pattern once less
        i = next(i for i, (n, p) in enumerate(chosen) if n and (p[left < 0] > 0).any())
        chosen[i] = (chosen[i][0] - 1, chosen[i][1])
        left = left + chosen[i][1]
    while left.any():
        pattern = fill_exactly(widths, left, capacity)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        chosen.append((times, pattern))
        left = left - times * pattern
    plan, first = [], 0
    for times, pattern in chosen:
        plan.append((times, first, {int(widths[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}))
        first += times
    return plan


def length_supplies(kinds: dict[int, int], short: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length class, what it is made of: ``(kind, first rank, pieces each, how many)``.

    Pieces are counted by kind: that of a short piece is its length, that of
    others is ``short`` and their class.  ``CLASS_TOKENS`` pieces of length n are
    one unit of class n; the few left over count singly in the class that holds one.
    """
    supplies: dict[int, list[tuple[int, int, int, int]]] = {}
    for kind, count in sorted(kinds.items()):
        if kind > short:
            supplies.setdefault(kind - short, []).append((kind, 0, 1, count))
            continue
        bundles, single = divmod(count, CLASS_TOKENS)
        if bundles:
            supplies.setdefault(kind, []).append((kind, 0, CLASS_TOKENS, bundles))
        if single:
            supplies.setdefault(-(-kind // CLASS_TOKENS), []).append((kind, count - single, 1, single))
    return supplies


def sequence_slots(kinds: dict[int, int], short: int, capacity: int) -> list[tuple[int, ...]]:
    """Which ranks of each kind go to which sequences, by the packing plan.

    Each row is ``kind, from_rank, to_rank, pieces, lead, each, first_sequence``:
    every ``pieces`` ranks are a unit, and every ``each`` units share a sequence,
    the first of which has ``lead`` units from rows before it.
    """
    supplies = length_supplies(kinds, short)
    plan = packing_plan({c: sum(s[3] for s in parts) for c, parts in supplies.items()}, capacity) if supplies else []
    slots = []
    for times, first_sequence, pattern in plan:
        for length_class, each in pattern.items():
            lead, wanted = 0, times * each
            while wanted:
                kind, rank, pieces, units = supplies[length_class].pop()
                taken = min(units, wanted)
                slots.append((kind, rank, rank + taken * pieces, pieces, lead % each, each,
                              first_sequence + lead // each))
                if taken < units:
                    supplies[length_class].append((kind, rank + taken * pieces, pieces, units - taken))
                lead, wanted = lead + taken, wanted - taken
    return slots


def _pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, keep_encoder: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(encoding.tokenizer_definition(tokenizer_path))

    def cut(batches):
        import pyarrow as pa

        encoder = encoding.encoder(shared.value)
        for rows, texts in encoding.text_slices(batches):
            ids, lengths = encoder.encode(texts)
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            out = []
            stop = 0
            for doc_id, n in zip(rows.column("doc_id").to_pylist(), (lengths + 1).tolist()):
                own = ids[stop:stop + n].tobytes()
                stop += n
                out += [(doc_id, i, min(capacity, n - i), zlib.crc32(own[4 * i:4 * (i + capacity)]), n)
                        for i in range(0, n, capacity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in zip(*out)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        if not keep_encoder:
            del encoder
            forget()

    return (docs.select("doc_id", "text")
            .mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
            .withColumn("shard", F.spark_partition_id()))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                   sequence_tokens: int = 2048, keep_encoder: bool = True) -> DataFrame:
    """Place every token of ``docs(doc_id, text)`` in sequences of ``sequence_tokens``.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  A document is its tokens and ``end_id``, so a NULL
    or empty text is one piece of length 1.  Documents are cut only where a
    whole sequence is full.  Repeated rows are packed as often as they occur; an
    empty table gives an empty result.

    Without ``keep_encoder``, a worker frees its encoder after each task.  That
    takes longer, but suits executors on which earlier jobs have left many workers.
    """
    spark = docs.sparkSession
    capacity = sequence_tokens // CLASS_TOKENS
    short = min(SHORT_TOKENS, capacity)
    kind = F.when(F.col("length") <= short, F.col("length")).otherwise(
        F.ceil(F.col("length") / CLASS_TOKENS) + short).cast("int")
    pieces = materialize(_pieces(docs, tokenizer_path, end_id, sequence_tokens, keep_encoder)
                         .withColumn("kind", kind), "pieces")
    kinds = {r["kind"]: r["count"] for r in pieces.groupBy("kind").count().collect()}
    slots = spark.createDataFrame(
        sequence_slots(kinds, short, capacity),
        "kind int, from_rank long, to_rank long, pieces int, lead int, each int, first_sequence long")

    # Rank within a kind without gathering it: within each shard, plus the shards before it.
    before = Window.partitionBy("kind").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieces.groupBy("kind", "shard").count()
               .select("kind", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    order = Window.partitionBy("kind", "shard").orderBy("doc_id", "start", "length", "ids_crc32")
    ranked = (pieces.withColumn("in_shard", F.row_number().over(order) - 1)
              .join(offsets, ["kind", "shard"])
              .withColumn("rank", F.col("in_shard") + F.col("before")))
    # The patterns' rows are bounded by the number of kinds, whatever the corpus.
    placed = ranked.join(F.broadcast(slots), "kind").where(
        (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    unit = F.col("lead") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("pieces"))
    sequence = F.col("first_sequence") + F.floor(unit / F.col("each")).cast("long")
    ahead = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "kind", "rank")
             .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("sequence_id", sequence)
            .withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
