"""Repeated lines against a plain count of the documents that hold each."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from shoplens.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain_cut(texts):
    """The lines of each text that stay."""
    first = {}
    for doc_id in sorted(texts):
        for line in (texts[doc_id] or "").split("\n"):
            first.setdefault(key(line), doc_id)
    return {i: [line for line in (t or "").split("\n") if len(key(line)) < 10 or first[key(line)] == i]
            for i, t in texts.items()}


@pytest.fixture(scope="module")
def lined():
    rng = random.Random(8)
    lines = ["".join(rng.choices("ab ÄÉ", k=rng.randint(0, 14))) for _ in range(60)]
    lines += ["A Line That Everyone Has", "  a line that everyone has\t", "ten chars!", "nine char", "", "é" * 10]
    texts = {i * 2: "\n".join(rng.choices(lines, k=rng.randint(1, 25))) for i in range(80)}
    texts |= {1000: None, 1001: "", 1002: "\n\n", 1003: "a line that everyone has", 1004: texts[0], 1005: "x\r\ny" * 900}
    return texts


@pytest.mark.parametrize("partitions", [1, 40])
def test_lines_equal_brute_force(spark, lined, partitions):
    """Also where one key is spread over several ranges."""
    docs = spark.createDataFrame([*lined.items()], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", partitions == 1)
    try:
        found = {r[0]: tuple(r)[1:] for r in line_dedup.line_report(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    kept = plain_cut(lined)
    for doc_id, text in lined.items():
        n_lines = (text or "").count("\n") + 1
        digest = hashlib.sha256("\n".join(kept[doc_id]).encode()).hexdigest()
        assert found[doc_id] == (n_lines, n_lines - len(kept[doc_id]), digest), doc_id
    assert sum(n > 0 for _, n, _ in found.values()) > 60


def test_bitmaps_hold_a_bit_for_each_line(spark):
    docs = spark.createDataFrame([(1, "the same line\nb"), (2, "a\nThe same line\nc")], "doc_id long, text string")
    row, = line_dedup.line_bitmaps(docs).collect()
    bits = np.unpackbits(np.frombuffer(zlib.decompress(row["keep"]), np.uint8), count=3)
    assert row["doc_id"] == 2 and bits.tolist() == [1, 0, 1]


def test_repeated_and_missing_ids(spark):
    """Rows of one id are one document, each cut by its own text; rows without an id stay whole."""
    rows = [(1, "a shared line\nx"), (2, "a shared line\ny"), (2, "z\na shared line"), (2, "a shared line\ny"),
            (None, "a shared line"), (3, "another line here"), (3, "another line here")]
    docs = spark.createDataFrame([(*r, "k", "h") for r in rows], "doc_id long, text string, keep string, hash string")
    cut = line_dedup.remove_repeated_lines(docs).select("document.*").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in cut) == [
        (0, "a shared line"), (1, "a shared line\nx"), (2, "y"), (2, "y"), (2, "z"),
        (3, "another line here"), (3, "another line here")]
    assert {(r["keep"], r["hash"]) for r in cut} == {("k", "h")}
    assert line_dedup.line_report(docs.limit(0)).count() == 0
