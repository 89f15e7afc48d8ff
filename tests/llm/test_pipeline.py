"""Stages of the corpus pipeline on made-up documents."""

import random

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Also where rows repeat a doc_id or have none."""
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(rng.choices("abcdefghijklmnop", k=80)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, c), (None, c), (3, d), (3, e)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted(
        [(a, 1), (b, None), (c, None), (d, 3), (e, 3)])


def test_every_stage_does_its_part(spark, tmp_path):
    """Good texts, a near copy, a shared passage and a benchmark passage, among shouted junk."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, question = prose(60), prose(20)
    texts = [prose(120) for _ in range(200)] + [prose(60).upper() + "!!" for _ in range(60)]
    texts[3] = texts[2]
    texts[5] += " " + passage
    texts[6] = passage + " " + texts[6]
    texts[7] += " " + question
    docs = spark.createDataFrame([(i, t, "x", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_chars long")
    tables = str(tmp_path)
    docs.selectExpr("doc_id", "int(doc_id < 200) as quality", "0 as toxic").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tables}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in list(stages)[:-1]:
        docs = stages[name](spark, docs, tables).cache()
        assert docs.columns == ["doc_id", "text", "source", "n_chars"]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["quality classifier"]) == set(range(200))
    assert set(kept["SimHash near-dedup"]) == set(range(200)) - {3}
    assert passage in kept["substring dedup"][5] and passage not in kept["substring dedup"][6]
    last = kept["benchmark decontamination"]
    assert question not in last[7] and last[8] == texts[8] and len(last) == 199
    pieces = stages["packing"](spark, docs, tables).collect()
    assert {p["doc_id"] for p in pieces} == set(last)
