"""Finding and removing benchmark passages in training documents.

The normalised test items go into one generalised suffix automaton, which knows
every run of words of every item.  A document streams through it word by word;
the automaton tracks the longest run that ends at the current word and occurs in
some item, so the cost of a document depends on its own length alone.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.worker_memory import remembered
from shoplens.session import materialize

WINDOW_WORDS = 10
#: Characters of items in one automaton.  A larger benchmark is searched in several passes over the documents.
AUTOMATON_CHARS = 4_000_000

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: ASCII letters in lower case, digits and all bytes of other characters kept, the rest blank.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton over the words of all items, which tells the items of the windows that it meets.

    States are numbers into arrays, and words are numbers too.  Most states have
    one word that can follow; only those with more keep them in a dictionary.  A
    run of ``window`` words that the automaton knows is a window of some item,
    so only shorter items need marks of their own.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.word, self.target = array("i", [-1]), array("i", [0])
        self.branches: dict[int, dict[int, int]] = {}
        self.link, self.length = array("i", [0]), array("i", [0])
        worded = []
        for item_id, text in items:
            words = array("i", (self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)))
            worded.append((item_id, words))
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._find_windows()
        #: For each state that holds a window, the first item with it, by its place in ``ids``, and the others.
        self.ids = [item_id for item_id, _ in worded]
        self.item = array("i", [-1]) * len(self.length)
        self.others: dict[int, set[int]] = {}
        #: Items shorter than a window, by the state that holds them and their length.
        self.short: dict[int, dict[int, set[int]]] = {}
        for item, (_, words) in enumerate(worded):
            self._mark(item, words)
        self.least = min((n for sizes in self.short.values() for n in sizes), default=window)
        self._find_short()

    def _follow(self, state: int, word: int) -> int:
        """The state after ``word``, or 0 if nothing known ends so."""
        if self.word[state] == word:
            return self.target[state]
        return self.branches[state].get(word, 0) if state in self.branches else 0

    def _lead(self, state: int, word: int, target: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.target[state] = word, target
        else:
            self.branches.setdefault(state, {})[word] = target

    def _add(self, length: int) -> int:
        for column, value in ((self.word, -1), (self.target, 0), (self.link, 0), (self.length, length)):
            column.append(value)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the run that ends in ``word`` after ``state``, apart from longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1)
        self.word[clone], self.target[clone] = self.word[target], self.target[target]
        if target in self.branches:
            self.branches[clone] = dict(self.branches[target])
        self.link[clone], self.link[target] = self.link[target], clone
        while self._follow(state, word) == target:
            self._lead(state, word, clone)
            if not state:
                break
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        known = self._follow(last, word)
        if known:
            return self._split(last, word, known)
        new, state = self._add(self.length[last] + 1), last
        while not self._follow(state, word):
            self._lead(state, word, new)
            if not state:
                return new
            state = self.link[state]
        self.link[new] = self._split(state, word, self._follow(state, word))
        return new

    def _by_length(self) -> list[int]:
        """States in an order in which each comes after its link."""
        return np.argsort(np.frombuffer(self.length, np.int32), kind="stable")[1:].tolist()

    def _find_windows(self) -> None:
        """For each state, the state that holds the last ``window`` words of its runs, or 0."""
        self.holding = array("i", bytes(4 * len(self.length)))
        for state in self._by_length():
            if self.length[state] >= self.window:
                self.holding[state] = self.holding[self.link[state]] or state

    def _find_short(self) -> None:
        """For each state, the nearest one on its way of links that holds a whole short item, or 0."""
        self.shorter = array("i", bytes(4 * len(self.length)))
        for state in self._by_length() if self.short else ():
            self.shorter[state] = state if state in self.short else self.shorter[self.link[state]]

    def _mark(self, item: int, words: array) -> None:
        state = 0
        for i, word in enumerate(words):
            state = self._follow(state, word)
            if i + 1 >= self.window:
                held = self.holding[state]
                if self.item[held] < 0:
                    self.item[held] = item
                elif self.item[held] != item:
                    self.others.setdefault(held, set()).add(item)
        if 0 < len(words) < self.window:
            while self.length[self.link[state]] >= len(words):
                state = self.link[state]
            self.short.setdefault(state, {}).setdefault(len(words), set()).add(item)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of hit words as ``(start, stop)``, in order and apart, and the items found."""
        first, target, branches, link, lengths = self.word, self.target, self.branches, self.link, self.length
        window, least, number = self.window, self.least, self.numbers.get
        state = length = 0
        spans: list[tuple[int, int]] = []
        windows: set[int] = set()
        found: set[int] = set()
        for i, name in enumerate(words):
            word = number(name)
            if word is None:
                state = length = 0
                continue
            while True:
                if first[state] == word:
                    step = target[state]
                else:
                    step = branches[state].get(word) if state in branches else None
                if step or not state:
                    break
                state = link[state]
                length = lengths[state]
            state = step
            length += 1
            if length < least:
                continue
            size = 0
            if length >= window:
                size = window
                windows.add(self.holding[state])
            at = self.shorter[state]
            while at:
                for short, items in self.short[at].items():
                    if short <= length:
                        size = max(size, short)
                        found |= items
                at = self.shorter[link[at]]
            if size:
                start, stop = i + 1 - size, i + 1
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, stop))
        for held in windows:
            found.add(self.item[held])
            found |= self.others.get(held, set())
        return spans, {self.ids[item] for item in found} - {None}


def _automaton(items: list[tuple[str | None, str]], window: int) -> ItemAutomaton:
    key = ("automaton", window, len(items), zlib.crc32(repr(items).encode()))
    return remembered(key, lambda: ItemAutomaton(items, window))


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list[tuple[str | None, str]], bool]]:
    """The items in blocks of bounded size, each read on its own, and whether a block is the last; one at least."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = size // AUTOMATON_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for i in range(count):
        yield sorted(((r["item_id"], r["text"]) for r in items.where(block == i).collect()),
                     key=lambda item: (item[0] is None, item[0] or "", item[1])), i == count - 1


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                         finish: Callable[[Iterator], Iterator] | None = None,
                         schema: StructType | None = None) -> DataFrame:
    """``document, n_words, spans, items`` for every row of ``docs``, which has a ``text``.

    A word is hit if it lies inside an occurrence of ``window`` consecutive
    words of an item of ``benchmark(item_id, text)``, or of a whole shorter
    item.  ``spans`` lists the runs of hit words as start and stop positions in
    turn, ``items`` the items found, sorted; ``document`` holds all columns of
    the row, whatever their names.  NULL and empty texts have no words; so have
    such items, which are never found.  Items without an ``item_id`` mark words
    like any other, but are not listed.

    ``finish`` may turn the Arrow batches of this result into others, of
    ``schema``, in the worker that made them.  A second ``mapInArrow`` would take
    a second worker for each task, which stays in memory when the job is over.
    """
    spark = docs.sparkSession
    found = docs.select(F.struct("*").alias("document"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for number, (block, last) in enumerate(_item_blocks(benchmark)):
        shared = spark.sparkContext.broadcast(block)

        def search(batches, shared=shared):
            import pyarrow as pa

            automaton = _automaton(shared.value, window)
            for batch in batches:
                counts, spans, items = [], [], []
                earlier = zip(batch.column("document").field("text"), batch.column("spans").to_pylist(),
                              batch.column("items").to_pylist())
                for text, old_spans, old_items in earlier:
                    words = words_of(text.as_py())
                    new_spans, new_items = automaton.search(words)
                    counts.append(len(words))
                    spans.append(_joined(old_spans, new_spans))
                    items.append(sorted(new_items.union(old_items)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document"), pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                    ["document", "n_words", "spans", "items"])

        if number:  # a worker holds one automaton at a time
            found = materialize(found, "benchmark-words")
        if last and finish:
            return found.mapInArrow(lambda batches, search=search: finish(search(batches)), schema)
        found = found.mapInArrow(search, found.schema)
    return found


def _joined(old: list[int], new: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, stop in sorted([*zip(old[::2], old[1::2]), *new]):
        if out and out[-1] >= start:
            out[-1] = max(out[-1], stop)
        else:
            out += [start, stop]
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame,
                         window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document.

    The digest is that of the found ``item_id`` values, sorted and joined by
    commas.
    """
    found = find_benchmark_words(docs.select("doc_id", "text"), benchmark, window)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, at: at - total)
    return found.select("document.doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                          max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    Every run of hit words is cut out with what stands between them.  A document
    of which more than ``max_share`` is hit goes as a whole.  Other documents,
    NULL and empty ones too, stay as they are.
    """

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            document = batch.column("document")
            kept, texts = [], []
            rows = zip(document.field("text").to_pylist(), batch.column("n_words").to_pylist(),
                       batch.column("spans").to_pylist())
            for i, (text, n_words, flat) in enumerate(rows):
                spans = list(zip(flat[::2], flat[1::2]))
                if sum(b - a for a, b in spans) <= max_share * n_words:
                    kept.append(i)
                    texts.append(_without(text, spans) if spans else text)
            columns = {f.name: column for f, column in zip(document.type, document.take(kept).flatten())}
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return find_benchmark_words(docs, benchmark, window, cut, docs.schema)


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the runs of words between each start and stop."""
    data = text.encode("utf-8")
    at = [m.span() for m in WORD.finditer(data)]
    kept, end = [], 0
    for start, stop in spans:
        kept.append(data[end:at[start][0]])
        end = at[stop - 1][1]
    return b"".join([*kept, data[end:]]).decode("utf-8")
