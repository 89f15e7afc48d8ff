"""Repetitive stretches against a search of every period."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import periodic_runs


def plain_runs(words):
    """``(start, stop, period)`` of every run, by start, then period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            stop = i + period
            least = next(p for p in range(1, period + 1)
                         if all(words[k] == words[k + p] for k in range(start, stop - p)))
            if i > start and stop - start >= max(6, 4 * period) and least == period:
                found.append((start, stop, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


phrase = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=8), st.integers(1, 7))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(phrase, max_size=6), min_size=1, max_size=4))
def test_runs_equal_brute_force(made):
    texts = [[word for words, times in text for word in words * times] for text in made]
    expected, before = [], 0
    for text in texts:
        expected += [(a + before, b + before, p) for a, b, p in plain_runs(text)]
        before += len(text)
    flat = np.array([word for text in texts for word in text], np.int64)
    part = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    assert [tuple(run) for run in periodic_runs.find_runs(flat, part).tolist()] == expected


def test_a_long_repetition_takes_linear_time():
    words = np.array(list(range(2_500)) * 40 + [0] * 100_000)
    assert periodic_runs.find_runs(words, np.zeros(len(words), int)).tolist() == [
        [0, 100_001, 2_500], [100_000, 200_000, 1]]


def expected_row(text):
    words = (text or "").encode().split()
    runs = plain_runs(words)
    best = max(runs, key=lambda r: ((r[1] - r[0]) / r[2], -r[0], -r[2]), default=None)
    gone = {i for a, b, p in runs for i in range(a + p, b)}
    listed = "".join(f"{a},{b - a},{p}\n" for a, b, p in runs)
    kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
    figures = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
    return (len(runs), *figures, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_report_equals_brute_force(spark, docs, texts):
    rng = random.Random(3)
    made = {1: "so " * 6, 2: "so " * 5, 3: "a b " * 4 + "c " + "d e f " * 4, 4: "x y " * 9, 5: "é ß " * 7 + "é",
            6: None, 7: "", 8: " ".join(rng.choices("ab", k=500))}
    rows = periodic_runs.run_report(spark.createDataFrame([*made.items()], "doc_id long, text string")).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: expected_row(t) for i, t in made.items()}
    short = {i: t for i, t in texts.items() if len(t or "") < 3000}
    rows = periodic_runs.run_report(docs).collect()
    assert len(rows) == len(texts)
    assert {r[0]: tuple(r)[1:] for r in rows if r[0] in short} == {i: expected_row(t) for i, t in short.items()}
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_collapsed_texts_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "go on and on and on and on and on", "r"), (1, "go on and on and on and on and on", "s")],
                                 "doc_id long, text string, runs string")
    rows = periodic_runs.collapse_runs(docs).orderBy("document.runs").collect()
    assert [(r["document"]["runs"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in rows] == [
        ("r", "go on and", [(1, 9, 2)]), ("s", "go on and", [(1, 9, 2)])]
