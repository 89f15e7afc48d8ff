"""Stretches of text that repeat one phrase over and over.

Texts are compressed into a grammar by Re-Pair: the most frequent pair of
neighbouring words becomes a symbol of its own, again and again.  A repetition
that crosses the middle of a symbol is looked for once, however often the symbol
occurs, and carried over to all places that derive from it.  The longest of the
intervals found for a period are the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.encoding import text_slices

#: A run has at least so many words, and repeats its period at least so often.
MIN_WORDS, MIN_REPEATS = 6, 4
#: Every word of a run stands in a sequence of this length that the same text holds twice.
PROBE_WORDS = 4

RUN = "struct<start:long,length:long,period:long>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _repeating(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Whether each word lies in a sequence of ``PROBE_WORDS`` that its part holds more than once."""
    covered = np.zeros(len(words) + 1, np.int64)
    starts = len(words) - PROBE_WORDS + 1
    if starts > 0:
        code = part[:starts].astype(np.uint64)
        for i in range(PROBE_WORDS):
            code = (code ^ words[i:starts + i].astype(np.uint64)) * _MIX
            code ^= code >> np.uint64(29)
        group = pd.factorize(code)[0]
        twice = (np.bincount(group)[group] > 1) & (part[:starts] == part[PROBE_WORDS - 1:])
        np.add.at(covered, np.flatnonzero(twice), 1)
        np.add.at(covered, np.flatnonzero(twice) + PROBE_WORDS, -1)
    return np.cumsum(covered[:-1]) > 0


def _prefix_runs(words: list[int]) -> list[tuple[int, int]]:
    """``(period, length)`` of the prefixes that repeat their least period at least twice.

    Of those with one period, only the longest is listed.
    """
    border, found = [0] * len(words), []
    length = 0
    for i in range(1, len(words)):
        word = words[i]
        while length and words[length] != word:
            length = border[length - 1]
        if words[length] == word:
            length += 1
        border[i] = length
        period = i + 1 - length
        if 2 * period <= i + 1:
            if found and found[-1][0] == period:
                found[-1] = (period, i + 1)
            else:
                found.append((period, i + 1))
    return found


def _crossing_runs(left: list[int], right: list[int]) -> list[tuple[int, int, int]]:
    """``(start, stop, period)`` of the runs in ``left + right`` that hold words of both.

    A run of four periods has at least two of them on one side, where it is a
    prefix or suffix that repeats; from there it is followed across the middle.
    """
    both, middle, size = left + right, len(left), len(left) + len(right)
    found = []
    for period, length in _prefix_runs(right):
        start = middle
        while start and both[start - 1] == both[start - 1 + period]:
            start -= 1
        found.append((start, middle + length, period))
    for period, length in _prefix_runs(left[::-1]):
        stop = middle
        while stop < size and both[stop] == both[stop - period]:
            stop += 1
        found.append((middle - length, stop, period))
    return [(a, b, p) for a, b, p in found
            if a < middle < b and b - a >= max(MIN_WORDS, MIN_REPEATS * p)]


def _chosen_pairs(symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to replace a pair in this round, and the number of the pair.

    Frequent pairs go first: one is left for a later round only where it
    overlaps a more frequent one, or itself.
    """
    pair = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:].astype(np.uint64)
    number = pd.factorize(pair)[0]
    joined = part[1:] == part[:-1]
    count = np.bincount(number[joined], minlength=number.max() + 1)
    # Equally frequent pairs are ranked at random, or those in a row would go one at a time.
    ranked = np.empty(len(count), np.int64)
    ranked[np.lexsort((np.arange(len(count), dtype=np.uint64) * _MIX, count))] = np.arange(1, len(count) + 1)
    rank = np.where(joined, ranked[number], 0)
    first = np.flatnonzero(np.diff(rank, prepend=-1))  # a pair that follows itself is one stretch
    stretch = np.zeros(len(rank), np.int64)
    stretch[first[1:]] = 1
    stretch = np.cumsum(stretch)
    around = np.concatenate([[0], rank[first], [0]])
    highest = (around[1:-1] > around[:-2]) & (around[1:-1] > around[2:])
    at = np.flatnonzero(highest[stretch] & ((np.arange(len(rank)) - first[stretch]) % 2 == 0))
    return at, number[at]


def find_runs(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Rows ``start, stop, period`` of all runs in ``words``, by start, then period.

    ``part`` numbers the texts, in order; no run leaves its text.
    """
    place = np.arange(len(words))
    for _ in range(2):  # the second time, the parts that are left are shorter
        kept = np.flatnonzero(_repeating(words, part))
        if not len(kept):
            return np.zeros((0, 3), np.int64)
        apart = np.diff(kept, prepend=kept[0]) > 1
        apart[1:] |= part[kept[1:]] != part[kept[:-1]]
        words, place, part = words[kept], place[kept], np.cumsum(apart)
    return _longest(_runs_by_grammar(words, part), place)


def _runs_by_grammar(text: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Intervals with their periods, each run among them; others may be pieces of a run."""
    symbols, start = text.astype(np.int64), np.arange(len(text))
    size = np.ones(len(text), np.int64)
    found = [np.zeros((0, 3), np.int64)]
    while len(symbols) > 1 and (part[1:] == part[:-1]).any():
        at, number = _chosen_pairs(symbols, part)
        _, once, rule = np.unique(number, return_index=True, return_inverse=True)
        places = start[at]
        order = np.argsort(rule, kind="stable")
        ends = np.cumsum(np.bincount(rule))
        for i in np.flatnonzero(size[at[once]] + size[at[once] + 1] >= MIN_WORDS):
            here = at[once[i]]
            a, b, c = start[here], start[here + 1], start[here + 1] + size[here + 1]
            runs = _crossing_runs(text[a:b].tolist(), text[b:c].tolist())
            if runs:
                same = places[order[ends[i - 1] if i else 0:ends[i]]]
                moved = np.array(runs)[None] + same[:, None, None] * np.array([1, 1, 0])
                found.append(moved.reshape(-1, 3))
        size[at] += size[at + 1]
        symbols[at] = symbols.max() + 1 + rule
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, start, size, part = symbols[stays], start[stays], size[stays], part[stays]
        symbols = pd.factorize(symbols)[0]
    return np.concatenate(found)


def _longest(runs: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The intervals that lie in no other of the same period, at their places in the texts."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 1] + runs[:, 2] * (len(place) + 1)  # periods ascend, so each starts afresh
    runs = runs[np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])]
    runs = np.stack([place[runs[:, 0]], place[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The runs of all texts with places counted in each, the number in each, and the texts without repeats."""
    split = [t.encode("utf-8").split() for t in texts]
    ends = np.cumsum([len(words) for words in split])
    flat = np.empty(ends[-1], object)
    flat[:] = [word for words in split for word in words]
    part = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    runs = find_runs(pd.factorize(flat)[0], part) if len(flat) else np.zeros((0, 3), np.int64)
    gone = np.zeros(len(flat) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 1], -1)
    stays = np.cumsum(gone[:-1]) == 0
    text_of = part[runs[:, 0]]
    for i in np.unique(text_of):
        first = ends[i] - len(split[i])
        split[i] = flat[first:ends[i]][stays[first:ends[i]]].tolist()
    begins = np.concatenate([[0], ends[:-1]])[text_of]
    listed = np.stack([runs[:, 0] - begins, runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return listed, np.bincount(text_of, minlength=len(texts)), [b" ".join(words) for words in split]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``document, runs, collapsed`` for every row of ``docs``, which has a ``text``.

    Words are what ASCII white space separates, numbered from 0.  A run is a
    stretch of at least ``MIN_WORDS`` words in which words one period apart are
    equal, that holds its least period ``MIN_REPEATS`` times and can't be
    extended.  ``runs`` lists them by start, then period.  ``collapsed`` is the
    text with one period left of each run, its words joined by blanks.

    ``document`` holds all columns of the row, whatever their names.  NULL and
    empty texts have no words and no runs.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            document = batch.column("document")
            inner = pa.RecordBatch.from_arrays([document.field("text"), document], ["text", "document"])
            for part, texts in text_slices([inner]):
                runs, counts, collapsed = _collapse(texts)
                fields = [pa.array(runs[:, i], pa.int64()) for i in range(3)]
                listed = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["document", "runs", "collapsed"])

    rows = docs.select(F.struct("*").alias("document"))
    target = rows.select("document", F.array().cast(f"array<{RUN}>").alias("runs"), F.lit("").alias("collapsed"))
    return rows.mapInArrow(run, target.schema)


def run_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_runs``, the most repetitive run and digests, for every document.

    That run has the greatest length for its period; ``exponent_milli`` is this
    ratio in thousandths, rounded down.  Of equal ones the first counts, then
    that with the least period.  Without runs its columns are NULL.
    ``runs_sha256`` covers the lines ``start,length,period`` of all runs,
    ``collapsed_sha256`` the text without repeats.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    # Runs are listed by start, then period, so a later one must be strictly better.
    better = lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast(RUN), better)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "document.doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
