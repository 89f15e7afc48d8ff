"""Small tables made up for the text operators' tests, odd rows included."""

from __future__ import annotations

import random

import pytest

#: Columns that operators might use themselves.
CLASHING = ("group", "bits", "shard", "class", "score", "document", "hash", "bucket", "n_words", "host")


def invented_texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Texts of made-up words, with copies, edited copies, shared passages and odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßn", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(70)
    texts: list[str | None] = [prose(rng.randint(1, 300)) for _ in range(count)]
    for i in range(0, count, 6):
        texts.append(texts[i])
        texts.append(texts[i].replace(" ", "\n", 3) + " more")
        texts.append(prose(rng.randint(0, 40)) + " " + passage + " " + prose(20))
    texts += [None, "", " ", "\n\t ", "word", "a  b   c", "tabs\tand odd space", "x" * 5000,
              "<|endoftext|> inside <|startoftext|>", "Ünïcödé 漢字 😀 é", "it's 12,345 they're\r\n\r\nend ",
              prose(6000), "same " * 200]
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i * 3 + 1, t) + ("x",) * len(CLASHING) for i, t in enumerate(invented_texts())]
    random.Random(2).shuffle(rows)
    schema = "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def texts():
    return {i * 3 + 1: t for i, t in enumerate(invented_texts())}
