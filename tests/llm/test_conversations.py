"""Repaired conversations against a search through all role sequences."""

import hashlib
import random
import re

import pytest

from shoplens.llm import conversations

SOUND, SOUND_SO_FAR = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"s?(ua)*u?\Z")


def cheapest_by_search(kinds):
    """Keeps the least cost and audit for every sequence of initials that edits can give."""

    def with_inserts(found):
        longer = found
        for _ in range(3):
            longer = {roles + initial: (cost + 5, audit + "I")
                      for roles, (cost, audit) in longer.items() for initial in "ua"
                      if SOUND_SO_FAR.match(roles + initial)}
            found = found | {roles: min(best, found.get(roles, best)) for roles, best in longer.items()}
        return found

    found = with_inserts({"": (0, "")})
    for kind in kinds:
        after = {}
        for roles, (cost, audit) in found.items():
            edits = [(roles, cost + 2, "D")]
            if kind != conversations.MUST_GO:
                extra = cost + kind % 2 * 5
                edits += [(roles + "sua-"[kind // 2], extra, "K"), (roles + "u", extra + 1, "R"),
                          (roles + "a", extra + 1, "R")]
            for to, price, letter in edits:
                if SOUND_SO_FAR.match(to):
                    after[to] = min(after.get(to, (999, "")), (price, audit + letter))
        found = with_inserts(after)
    return min(best for roles, best in found.items() if SOUND.match(roles))


def test_edits_equal_a_search():
    rng = random.Random(2)
    for _ in range(400):
        kinds = bytes(rng.choice([0, 2, 4, 2, 4, 2, 4, 6, 1, 3, 5, 8]) for _ in range(rng.randint(0, 6)))
        assert conversations.cheapest_edits(kinds) == cheapest_by_search(kinds), list(kinds)


@pytest.mark.parametrize("block", [1, 2, 5])
def test_the_length_of_a_block_changes_nothing(block):
    rng = random.Random(5)
    for length in (0, 1, 5, 30, 200):
        kinds = bytes(rng.randrange(conversations.KINDS) for _ in range(length))
        assert conversations.cheapest_edits(kinds, block) == conversations.cheapest_edits(kinds)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_repaired_turns(spark):
    """Chat turns made up for the test."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),  # sound
        (2, 3, "user", "Hi!"), (2, 5, "user", "Hi!"), (2, 9, "assistant", "Yes. "),  # repeated, gaps
        (3, None, "user", None), (3, 1, "user", "  \t"), (3, 1, "tool", "x."),  # blank, unknown role
        (4, 0, "user", "Why?"), (4, 1, "assistant", "Because it"),  # cut off
        (None, 0, "user", "a."), (None, 1, "assistant", "b."),
        (5, 0, None, "a."), (5, 1, "assistant", "b.")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows],
                                  "conv_id long, turn long, role string, text string, mark string, place string")
    listed = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, 6, None)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversations.repair_report(turns, listed).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (4, 0, 1, 0, 1, 2, "KDK", digest("user:Hi!", "assistant:Yes. ")),
        3: (0, 2, 0, 0, 2, 6, "DDD", digest()),
        4: (0, 0, 0, 1, 0, 4, "DD", digest()),
        5: (0, 0, 0, 0, 1, 1, "RK", digest("user:a.", "assistant:b.")),
        6: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:a.", "assistant:b."))}
    assert sorted(map(tuple, conversations.repair_conversations(turns).where("conv_id in (2, 5)").collect())) == [
        (2, 0, "user", "Hi!"), (2, 1, "assistant", "Yes. "), (5, 0, "user", "a."), (5, 1, "assistant", "b.")]
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_a_conversation_longer_than_a_batch(spark):
    turns = spark.range(30_001).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                           "concat(id, '.') as text")
    row, = conversations.repair_report(turns).collect()
    assert (row["cost"], row["audit"]) == (2, "K" * 30_000 + "D")
    assert row["repaired_sha256"] == digest(*(f"{('user', 'assistant')[i % 2]}:{i}." for i in range(30_000)))
