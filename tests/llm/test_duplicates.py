"""SimHash groups, repeated passages and benchmark words against brute force."""

import hashlib
import re
import time

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import components, decontamination, simhash, substring_dedup
from tests.test_plans import plan


def split(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text):
    words = split(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=2):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("paired", [simhash.PAIRED_MEMBERS, 1])
def test_groups_equal_brute_force(docs, texts, paired, monkeypatch):
    """With pairs compared one by one, and with every bucket treated as a crowded one."""
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", paired)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(set(groups.values())) < len(groups)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("paired", [simhash.PAIRED_MEMBERS, 1])
def test_links_keep_all_near_fingerprints_together(spark, paired, monkeypatch):
    import random

    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", paired)
    rng = random.Random(4)
    values = {0, -1, 1 << 62}
    for _ in range(12):
        value = rng.getrandbits(64) - (1 << 63)
        for _ in range(6):
            values.add(value)
            value ^= 1 << rng.randrange(63)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "bits long"), 2)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    groups = plain_groups({v: v & (1 << 64) - 1 for v in values})
    assert {v: found.get(v, v) for v in values} == groups


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100 - i, 99 - i) for i in range(0, 20)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {r["node"]: r["component"] for r in found.collect()} == (
        dict.fromkeys(range(61), 0) | dict.fromkeys(range(80, 101), 80))


def plain_repeats(texts, window=50):
    first = {}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc_id)
    out = {}
    for doc_id, text in texts.items():
        words = split(text)
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc_id
                for j in range(i, i + window)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(docs, texts):
    expected = plain_repeats(texts)
    rows = substring_dedup.repeat_report(docs).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    assert sum(n > 0 for _, n, _ in expected.values()) > 20
    assert substring_dedup.repeat_report(docs.limit(0)).count() == 0
    assert substring_dedup.repeat_report(docs.union(docs)).count() == 2 * len(rows)


def test_window_lists_are_not_joined_before_they_are_matched(docs):
    tree = plan(substring_dedup.repeat_report(docs)).split("\n\n")[0]
    assert len(re.findall(r"Join", tree)) == 3, tree


def test_cut_texts_keep_their_other_columns(docs, texts):
    for row in substring_dedup.remove_repeats(docs).collect():
        document = row["document"]
        kept = hashlib.sha256(" ".join(split(document["text"])).encode()).hexdigest()
        assert kept == row["kept_sha256"] and document["group"] == "x"
        assert row["n_removed"] or document["text"] == texts[document["doc_id"]]


def plain_hits(text, items, window):
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        own = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(item))
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("chars", [decontamination.AUTOMATON_CHARS, 500])
def test_benchmark_words_equal_brute_force(spark, docs, texts, chars, monkeypatch):
    """In one pass, and with the items in several automata."""
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
    some = [t for t in texts.values() if t and len(t.split()) > 30][:6]
    items = [(i, " ".join(t.split()[5 + i:25 + 2 * i]).upper() if i % 2 else t) for i, t in enumerate(some)]
    items += [(20, "word"), (21, None), (22, "--"), (23, " ".join(some[0].split()[3:7])), (24, items[1][1]),
              (25, " ".join(some[1].split()[8:14]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: plain_hits(t, items, 10) for i, t in texts.items()}
    rows = decontamination.contamination_report(docs, benchmark).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    cleaned = decontamination.remove_benchmark_text(docs, benchmark, max_share=1).collect()
    assert {r["doc_id"] for r in cleaned} == texts.keys()
    for row in cleaned:
        n_words, n_hit = expected[row["doc_id"]][:2]
        assert n_hit or row["text"] == texts[row["doc_id"]]
        assert len(decontamination.words_of(row["text"])) == n_words - n_hit and row["score"] == "x"
    assert decontamination.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination_report(docs.limit(0), benchmark).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab ", max_size=16), max_size=5), st.text("abc ", max_size=40), st.integers(1, 4))
def test_windows_of_few_different_words(items, text, window):
    items = list(enumerate(items))
    spans, found = decontamination.ItemAutomaton(items, window).search(decontamination.words_of(text))
    expected = plain_hits(text, items, window)
    assert (sum(b - a for a, b in spans), len(found)) == (expected[1], expected[2])


def test_an_item_that_repeats_one_word_takes_linear_time():
    start = time.perf_counter()
    automaton = decontamination.ItemAutomaton([(1, "so " * 100_000)], 10)
    assert automaton.search([b"so"] * 100_000) == ([(0, 100_000)], {1})
    assert time.perf_counter() - start < 10


def test_benchmark_text_is_found_and_cut_by_one_worker(spark, docs):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    tree = plan(decontamination.remove_benchmark_text(docs, benchmark)).split("\n\n")[0]
    assert len(re.findall(r"MapInArrow", tree)) == 1, tree


def test_items_without_an_id_mark_words_too(spark):
    docs = spark.createDataFrame([(1, "so a b c d then e f"), (2, "other")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "a b c"), (None, "c d"), (7, "e f")], "item_id long, text string")
    found = decontamination.find_benchmark_words(docs, benchmark).orderBy("document.doc_id").collect()
    assert [(r["spans"], r["items"]) for r in found] == [([1, 5, 6, 8], ["7"]), ([], [])]
