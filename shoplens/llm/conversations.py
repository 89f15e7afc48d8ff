"""Repairing the order of speakers in conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn and then user and
assistant in turn.  What it costs to repair the rest of a conversation depends on
the speaker expected next, so it is a vector of four costs.  Less their least,
only some dozen vectors ever occur.  How each block of turns changes each of them
is worked out beforehand, and a conversation is priced by one lookup a block, from
its end.  Then each block is opened again from its right border, and the cheapest
edits are read off from the front, which settles ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
#: Turns in a block.
BLOCK_TURNS = 4
OUTPUT_ROWS = 1_000

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is for a truncated turn that stays

#: What has been said so far: nothing, a system turn, a user's turn last, an assistant's turn last.
STATES = NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with this initial; others don't fit.
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
           (USER, "a"): ASSISTANT}
#: The state after a turn that is inserted or gets the fitting role, and this role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = ("user", "user", "assistant", "user")

INITIALS = "sua-"  # the last stands for all other roles
SOUND, CUT_OFF, BLANK, REPEATED = range(4)
#: A turn's kind is its initial's place, doubled, plus 1 if it is truncated; or the last, if it must go.
KINDS = 2 * len(INITIALS) + 1
MUST_GO = KINDS - 1


def _edits(state: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """``(letter, cost, next state)`` of what can be done with a turn."""
    yield "D", DELETE, state
    if kind != MUST_GO:
        initial, truncated = INITIALS[kind // 2], TRUNCATED * (kind % 2)
        if (state, initial) in FOLLOWS:
            yield "K", KEEP + truncated, FOLLOWS[state, initial]
        yield "R", REROLE + truncated, NEXT[state]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in STATES:
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


#: Costs at the end of a conversation, by state.
END = _with_inserts([0, 99, 99, 0])


def _before(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """The costs before a turn, from those after it."""
    return _with_inserts([min(cost + costs[then] for _, cost, then in _edits(state, kind)) for state in STATES])


def _normal(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def block_tables(turns: int) -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All normalised cost vectors, and for each vector and block the vector before it and its added cost.

    A block's number has its turns' kinds as digits, the first turn's highest.
    """
    vectors, steps = [_normal(END)], []
    for vector in vectors:  # grows until no new vector turns up
        steps.append([])
        for kind in range(KINDS):
            costs = _before(vector, kind)
            if _normal(costs) not in vectors:
                vectors.append(_normal(costs))
            steps[-1].append((vectors.index(_normal(costs)), min(costs)))
    step = np.array(steps)
    before, added = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int64)
    for _ in range(turns):  # one more turn in front
        added = (added[:, None] + step[before, :, 1].transpose(0, 2, 1)).reshape(len(vectors), -1)
        before = step[before, :, 0].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, before, added


@lru_cache(maxsize=100_000)
def _open_block(kinds: bytes, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The cheapest edits of a block, the first in the alphabet if several are, and the state they lead to.

    ``after`` holds the costs behind the block.
    """
    costs = [after]
    for kind in reversed(kinds):
        costs.append(_before(costs[-1], kind))
    letters = ""
    for i, kind in enumerate(kinds):
        here, then = costs[len(kinds) - i], costs[len(kinds) - i - 1]
        letter = ""
        while letter in ("", "I"):
            choices = [(name, to) for name, cost, to in _edits(state, kind) if cost + then[to] == here[state]]
            if INSERT + here[NEXT[state]] == here[state]:
                choices.append(("I", NEXT[state]))
            letter, state = min(choices)
            letters += letter
    return letters, state


def cheapest_edits(kinds: bytes, block: int = BLOCK_TURNS) -> tuple[int, str]:
    """The least cost of repairing turns of these kinds, and the edits' letters.

    ``D`` deletes a turn, ``I`` inserts one, ``K`` keeps it and ``R`` gives it
    another role.  Of equally cheap edits, those first in the alphabet count.
    """
    vectors, before, added = block_tables(block)
    head = len(kinds) % block
    blocks = np.frombuffer(kinds, np.uint8, offset=head).reshape(-1, block).astype(np.int64)
    numbers = blocks @ KINDS ** np.arange(block - 1, -1, -1)
    vector, cost = 0, min(END)
    borders = [vector]
    for number in numbers[::-1].tolist():
        cost += int(added[vector, number])
        vector = int(before[vector, number])
        borders.append(vector)
    first = vectors[vector]
    for kind in reversed(kinds[:head]):
        first = _before(first, kind)
    cost += first[NOTHING]
    letters, state = _open_block(kinds[:head], vectors[borders.pop()], NOTHING)
    parts = [letters]
    for at in range(head, len(kinds), block):
        letters, state = _open_block(kinds[at:at + block], vectors[borders.pop()], state)
        parts.append(letters)
    if state == USER:
        parts.append("I")
    elif state == SYSTEM:
        parts.append("II")
    return cost, "".join(parts)


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn twice, sorted: a conversation's turns first with their kinds alone, then with role and text.

    So a worker knows all edits before the first text comes, and holds no texts.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    rows = rows.withColumn("place", F.row_number().over(in_order)).withColumn("copy", F.row_number().over(alike))
    bare = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(bare == "", BLANK).when(F.col("copy") > 1, REPEATED)
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND))
    initial = F.lit(len(INITIALS) - 1)
    for i, letter in enumerate(INITIALS[:-1]):
        initial = F.when(F.startswith("role", F.lit(letter)), i).otherwise(initial)
    rows = rows.withColumn("mark", initial * 4 + fault)
    nothing = F.lit(None).cast("string")
    twice = F.explode(F.array(F.struct(F.lit(False).alias("again"), nothing.alias("role"), nothing.alias("text")),
                              F.struct(F.lit(True).alias("again"), "role", "text")))
    return (rows.select("conv_id", "place", "turn", "mark", twice.alias("said"))
            .select("conv_id", "said.again", "place", "turn", "mark", "said.role", "said.text")
            .sortWithinPartitions("conv_id", "again", "place"))


def _faults(turns: list[int | None], marks: bytes) -> dict:
    """Counts of what is wrong with a conversation; turns are in order."""
    known = [t for t in turns if t is not None]
    initials = [INITIALS[mark // 4] for mark in marks]
    faults = [mark % 4 for mark in marks]
    return {"gaps": known[-1] - known[0] + 1 - len(set(known)) if known else 0,
            "blank": faults.count(BLANK), "duplicate": faults.count(REPEATED), "truncated": faults.count(CUT_OFF),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))}


def _edited(said: Iterator[tuple], letters: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns of a repaired conversation."""
    state = NOTHING
    for letter in letters:
        role, text = (ROLE[state], "") if letter == "I" else next(said)[-2:]
        if letter == "K":
            yield role, text
            state = FOLLOWS[state, role[0]]
        elif letter != "D":
            yield ROLE[state], text
            state = NEXT[state]


def _repaired(batches: Iterator) -> Iterator[tuple[object, dict, Iterator[tuple[str, str]]]]:
    """Each conversation's id, figures and repaired turns; those must be read before the next conversation."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    figures = {}
    for (conv_id, again), said in groupby(rows, key=lambda row: row[:2]):
        if again:
            yield conv_id, figures, _edited(said, figures["audit"])
        else:
            turns, marks = zip(*(row[3:5] for row in said))
            kinds = bytes(mark // 4 * 2 + mark % 4 if mark % 4 < BLANK else MUST_GO for mark in marks)
            cost, audit = cheapest_edits(kinds)
            figures = _faults(turns, bytes(marks)) | {"cost": cost, "audit": audit}


def _in_batches(work: Callable[[Iterator], Iterator[tuple]], names: str, types: str) -> Callable:
    """``work`` for ``mapInArrow``: it turns the input's batches into rows, whose first column is ``conv_id``."""

    def run(batches):
        import pyarrow as pa

        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field("conv_id").type, *map(pa.type_for_alias, types.split())]
        rows = work(chain([first], batches))
        while part := list(islice(rows, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*part), kinds)], names.split())

    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, with turns numbered from 0.

    Takes ``turns(conv_id, turn, role, text)`` and leaves other columns out.
    Turns are taken by number, those without one first, then by role and text.
    A NULL role or text reads as a blank, and turns without a ``conv_id`` are
    one conversation.  Blank and repeated turns go.  Others stay, get another
    role or go, and empty turns are put in, whatever is cheapest.
    """

    def work(batches):
        for conv_id, _, said in _repaired(batches):
            for turn, (role, text) in enumerate(said):
                yield conv_id, turn, role, text

    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return _marked(turns).mapInArrow(_in_batches(work, "conv_id turn role text", "int64 string string"),
                                     f"conv_id {conv_id}, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the result.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, ``illegal`` the neighbours
    whose roles may not follow each other.  ``audit`` has a letter for each edit
    (see ``cheapest_edits``).  ``repaired_sha256`` covers the lines ``role:text``.

    Conversations of ``conversations(conv_id)`` without any turn are listed with
    zeros, an empty ``audit`` and the digest of nothing.
    """

    def work(batches):
        for conv_id, figures, said in _repaired(batches):
            digest, between = hashlib.sha256(), ""
            for role, text in said:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, *figures.values(), digest.hexdigest()

    counts = "gaps blank duplicate truncated illegal cost"
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    found = _marked(turns).mapInArrow(
        _in_batches(work, f"conv_id {counts} audit repaired_sha256", "int64 " * 6 + "string string"),
        f"conv_id {conv_id}, {counts.replace(' ', ' long, ')} long, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    listed = conversations.select(F.col("conv_id").alias("listed")).distinct()
    nothing = dict.fromkeys(counts.split(), 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (listed.join(found, F.col("listed").eqNullSafe(F.col("conv_id")), "left")
            .withColumn("conv_id", F.col("listed")).select(found.columns).fillna(nothing))
