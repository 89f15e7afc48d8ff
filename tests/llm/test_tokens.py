"""Token counts, token files and packed sequences against the tokenizers library."""

import os
import zlib
from collections import defaultdict
from functools import lru_cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm import encoding, packing, token_counts, token_files
from shoplens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path

WORD, BYTE = tokenizer_path(WORD_TOKENIZER), tokenizer_path(BYTE_TOKENIZER)


tokenizer = lru_cache(Tokenizer.from_file)


def plain_ids(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [WORD, BYTE])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab'sé1 .\n\t\r  \x1cΣ|<>é"), max_size=25), max_size=5))
def test_ids_equal_those_of_whole_texts(path, texts):
    encoder = encoding.encoder(encoding.tokenizer_definition(path))
    ids, lengths = encoder.encode(texts)
    parts = np.split(ids, np.cumsum(lengths)[:-1]) if texts else []
    assert [p.tolist() for p in parts] == [encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_spellings_that_change_in_lower_case_keep_their_ids(path):
    texts = ["AİI. İ, İ", "ΑΣ. ΑΣ ας", "<|ENDOFTEXT|> <|endoftext|>", "I'LL The THE\n the.", "\u0958. \u212a,", " \n "]
    ids, lengths = encoding.encoder(encoding.tokenizer_definition(path)).encode(texts)
    assert [p.tolist() for p in np.split(ids, np.cumsum(lengths)[:-1])] == [plain_ids(path, t) for t in texts]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_words_of_plain_letters_skip_the_search_for_their_ends(path, monkeypatch):
    words = ["".join(w) for w in product("bdt", "aeiou", "nrst", ("", "ing", "tion"))]
    encoder = encoding.PieceEncoder(encoding.tokenizer_definition(path))
    encoder.encode([".", ",", "first"])
    monkeypatch.setattr(encoder, "_tokenizer", None)
    ids, _ = encoder.encode(["first " + " ".join(words) + "."])
    assert ids.tolist() == plain_ids(path, "first " + " ".join(words) + ".")


def test_counts_come_from_the_library_and_the_cache_holds_each_text_once(spark, docs, texts, workdir):
    cache = os.path.join(workdir, "cache")
    expected = {i: (len((t or "").encode()), len(plain_ids(WORD, t))) for i, t in texts.items()}
    for _ in range(2):  # the second run finds every count in the cache
        rows = token_counts.count_tokens(docs, WORD, cache, limit=100).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == expected
        assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in rows)
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count() < len(texts)


def test_repeated_rows_and_an_empty_table_are_counted_as_they_are(spark, docs, workdir):
    cache = os.path.join(workdir, "cache")
    assert token_counts.count_tokens(docs.union(docs), WORD, cache).count() == 2 * docs.count()
    assert token_counts.count_tokens(docs.limit(0), WORD, cache).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(100, 140), min_size=1, max_size=300))
def test_blocks_round_trip(ids):
    assert token_files.unpack_block(token_files.pack_block(np.array(ids, np.uint32))).tolist() == ids


def test_a_range_is_read_from_its_own_blocks():
    ids = np.random.default_rng(3).integers(0, 50_000, 3 * token_files.BLOCK_IDS + 17).astype(np.uint32)
    starts, blocks = token_files.pack(ids)
    for a, b in ((0, 5), (4000, 9000), (len(ids) - 3, len(ids)), (7, 7)):
        assert token_files.unpack(starts, blocks, a, b).tolist() == ids[a:b].tolist()
    assert len(blocks) < 2.2 * len(ids)


def test_files_hold_all_documents_in_order(spark, docs, texts, workdir, monkeypatch):
    token_files.write_token_files(docs, WORD, f"{workdir}/ids", end_id=2)
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = plain_ids(WORD, texts[doc_id]) + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, f"{workdir}/ids").collect())) == expected
    token_files.write_token_files(docs.limit(0), WORD, f"{workdir}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


def check_packing(rows, texts, copies=1):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids = np.array(plain_ids(BYTE, texts[doc_id]) + [1], "<u4")
        covered = np.zeros(len(ids), int)
        for r in own:
            part = ids[r["start"]:r["start"] + r["length"]]
            covered[r["start"]:r["start"] + r["length"]] += 1
            assert (r["ids_crc32"], r["doc_tokens"]) == (zlib.crc32(part.tobytes()), len(ids))
        assert (covered == copies).all()
    used = []
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
        used.append(end)
    return sum(used) / (2048 * len(used))


def test_every_token_is_packed_once_with_little_padding(docs, texts):
    assert check_packing(packing.pack_documents(docs, BYTE, 1).collect(), texts) > 0.9
    check_packing(packing.pack_documents(docs.union(docs), BYTE, 1).collect(), texts, copies=2)
    assert packing.pack_documents(docs.limit(0), BYTE, 1).count() == 0


def test_many_short_documents_fill_their_sequences(spark):
    texts = {i: "a" * (i % 3) for i in range(10_240)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, BYTE, 1).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert len({r["sequence_id"] for r in rows}) <= sum(r["length"] for r in rows) // 2048 + 2


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 300), st.integers(1, 60), max_size=8), st.sampled_from([64, 40]))
def test_slots_give_every_rank_a_place(lengths, capacity):
    short = min(packing.SHORT_TOKENS, capacity)
    kinds = defaultdict(int)
    widest = {}
    for length, count in lengths.items():
        length = min(length, capacity * packing.CLASS_TOKENS)
        kind = length if length <= short else -(-length // packing.CLASS_TOKENS) + short
        kinds[kind] += count
        widest[kind] = max(length, widest.get(kind, 0))
    ranks, filled = defaultdict(list), defaultdict(int)
    for kind, start, stop, pieces, lead, each, first in packing.sequence_slots(kinds, short, capacity):
        for rank in range(start, stop):
            ranks[kind].append(rank)
            filled[first + (lead + (rank - start) // pieces) // each] += widest[kind]
    assert {kind: sorted(r) for kind, r in ranks.items()} == {kind: list(range(n)) for kind, n in kinds.items()}
    assert all(n <= capacity * packing.CLASS_TOKENS for n in filled.values())


def test_patterns_cover_the_histogram_and_waste_little():
    rng = np.random.default_rng(5)
    histogram = {c: 4000 - 15 * c + int(rng.integers(0, 50)) for c in range(1, 257)}
    plan = packing.packing_plan(histogram, 256)
    covered = defaultdict(int)
    for times, _, pattern in plan:
        assert sum(c * n for c, n in pattern.items()) <= 256
        for c, n in pattern.items():
            covered[c] += times * n
    assert dict(covered) == histogram
    least = sum(c * n for c, n in histogram.items()) / 256
    assert sum(times for times, _, _ in plan) <= 1.001 * least + 2
