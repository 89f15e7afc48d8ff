"""Fast exact encoding of many texts with one public BPE tokenizer.

Words repeat far more often than texts do, so each worker keeps the ids of the
pieces it has met and calls the tokenizer for new pieces only.  A text is cut
before a run of blanks or line feeds.  BPE tokenizers that split their input on
white space, or glue a blank to the word after it, never merge across such a
cut, so the joined ids are those of the whole text.  Where a tokenizer drops
white space, the pieces are the words alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from string import ascii_letters, ascii_lowercase, ascii_uppercase
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplens.llm.worker_memory import remembered

#: Stands before each piece of a text.  It is white space too, so no text that is cut holds it.
CUT = "\x1f"
#: White space other than blank and line feed.  A run that mixes them may be one token, so a
#: text holding any is encoded in one go.
OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0" + "".join(map(chr, (
    0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))) + "]")

#: Ids and pieces that a worker remembers before it starts afresh; about 200 MB together.
MEMO_IDS, MEMO_PIECES = 3_500_000, 1_200_000
#: New pieces in one call of the tokenizer, and words in one text of such a call.
JOINED_PIECES, JOINED_WORDS = 2_000, 100
#: Characters handled at once, so that memory follows this and the longest text.
SLICE_CHARS = 500_000


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's JSON, read where the job is planned; workers get it with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_digest(definition: str) -> str:
    return hashlib.sha256(definition.encode("utf-8")).hexdigest()


@lru_cache(maxsize=None)
def _stays_letter(char: str) -> bool:
    """Whether a tokenizer that lower-cases or composes its input still sees letters alone."""
    return char.isalpha() and normalize("NFC", char.lower()).isalpha()


def _mark_cuts(text: str) -> str:
    """The text with ``CUT`` before each run of blanks and line feeds."""
    text = text.replace(" ", CUT + " ").replace("\n", CUT + "\n")
    return text.replace(" " + CUT, " ").replace("\n" + CUT, "\n")


class PieceEncoder:
    """Encodes texts without added special tokens, remembering the ids of pieces."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder()
        special = [(i, t.content) for i, t in added.items() if t.special]
        self._mark_id, self._mark = special[0] if special else (None, None)
        self._drops_space = self._same_ids(" \na\n b ", "a b")
        self._drops_case = self._same_ids(" ".join(ascii_uppercase), " ".join(ascii_lowercase))
        #: What a word's piece starts with, and how the vocabulary writes it.
        self._blank = "" if self._drops_space else " "
        self._written_blank = self._blank_in_vocabulary()
        self._edges, self._edge_is_end = self._word_edges()
        self._letters = None
        if self._written_blank is not None and not any(t.content.replace(" ", "").isalpha() for t in added.values()):
            self._letters = self._letter_tokenizer()
        self._forget()

    def _same_ids(self, one: str, other: str) -> bool:
        one, other = self._tokenizer.encode_batch([one, other], add_special_tokens=False)
        return one.ids == other.ids

    def _blank_in_vocabulary(self) -> str | None:
        """How the model sees the blank before a word of plain letters; None if it sees more than that changed."""
        letters = ascii_lowercase if self._drops_case else ascii_letters
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if splitter is None or normalizer is not None and normalizer.normalize_str(letters) != letters:
            return None
        seen = [piece for piece, _ in splitter.pre_tokenize_str(self._blank + letters)]
        return seen[0].removesuffix(letters) if len(seen) == 1 and seen[0].endswith(letters) else None

    def _word_edges(self) -> tuple[np.ndarray | None, bool]:
        """Whether each id ends a word, or starts one, for a vocabulary that marks either."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) if self._drops_space else None
        if not suffix and not self._written_blank:
            return None, False
        vocabulary = self._tokenizer.get_vocab()
        edges = np.zeros(max(vocabulary.values()) + 1, bool)
        edges[[i for token, i in vocabulary.items()
               if (token.endswith(suffix) if suffix else token.startswith(self._written_blank))]] = True
        return edges, bool(suffix)

    def _letter_tokenizer(self):
        """The same model for words of plain letters, which need no normalizing and no search for their ends."""
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        return tokenizer

    def _forget(self) -> None:
        self._known: dict[str, int] = {"": 0}
        self._starts = np.zeros(2, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_joined(self, tokenizer, texts: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_pieces``, for ``words`` that ``texts`` hold in a row.

        The ids themselves tell where words end, which takes a third less time
        than a special token between them.
        """
        encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.asarray(e.ids, np.uint32) for e in encoded])
        edges = np.flatnonzero(self._edges[ids])
        if len(edges) != len(words):
            return self._encode_pieces(words)
        return ids, np.diff(edges, prepend=-1) if self._edge_is_end else np.diff(edges, append=len(ids))

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_pieces``, for words of the letters A to Z alone."""
        written = [self._written_blank + w[len(self._blank):] for w in words]
        return self._encode_joined(self._letters, [" ".join(written[i:i + JOINED_WORDS])
                                                   for i in range(0, len(written), JOINED_WORDS)], words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_pieces``, for words of letters alone."""
        return self._encode_joined(self._tokenizer, [("" if self._blank else " ").join(words)], words)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each piece.

        The pieces go in as one text with a special token between them, which is
        far quicker than one by one.
        """
        if self._mark:
            joined = self._tokenizer.encode_batch_fast([self._mark.join(pieces)], add_special_tokens=False)
            ids = np.asarray(joined[0].ids, np.uint32)
            marks = np.flatnonzero(ids == self._mark_id)
            if len(marks) == len(pieces) - 1:  # more, if a piece holds the token itself
                return ids[ids != self._mark_id], np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
        each = [np.asarray(e.ids, np.uint32)
                for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.concatenate(each), np.array([len(ids) for ids in each])

    def _learn(self, pieces: list[str]) -> None:
        """Remember new pieces.

        A letter and a full stop or comma after it are never merged, so a word
        is encoded once, whether or not one follows it.
        """
        known, blank = self._known, self._blank
        same: list[tuple[str, str]] = []  # pieces with the ids of another
        both: list[tuple[str, str, str]] = []  # pieces with the ids of a word and of the marks after it
        letters, words, rest = {}, {}, {}
        for piece in pieces:
            word = piece
            if piece[-1] in ".,":
                word = piece.rstrip(".,")
                if not _stays_letter(word[-1:]):
                    word = piece
            bare = word[1:] if blank and word[0] == blank else word
            is_word = bare.isalpha() and (not blank or bare is not word)
            plain = is_word and bare.isascii()
            mark = piece[len(word):]
            if plain and self._drops_case:
                word = word.lower()
            if mark:
                both.append((piece, word, mark))
                if mark not in known:
                    rest[mark] = None
            elif word != piece:
                same.append((piece, word))
            if word not in known:
                (letters if plain else words if is_word else rest)[word] = None
        by_edges = self._edges is not None
        self._store(list(letters), self._encode_letters if by_edges and self._letters
                    else self._encode_words if by_edges else self._encode_pieces)
        self._store(list(words), self._encode_words if by_edges else self._encode_pieces)
        self._store(list(rest), self._encode_pieces)
        known.update((piece, known[word]) for piece, word in same)
        if both:
            at = np.array([(known[word], known[mark]) for _, word, mark in both]).ravel()
            ids, lengths = self._gather(at)
            self._append([piece for piece, _, _ in both], ids, lengths.reshape(-1, 2).sum(axis=1))

    def _store(self, pieces: list[str], encode: Callable) -> None:
        parts = [encode(pieces[i:i + JOINED_PIECES]) for i in range(0, len(pieces), JOINED_PIECES)]
        if parts:
            self._append(pieces, *map(np.concatenate, zip(*parts)))

    def _append(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first = len(self._starts) - 1
        self._known.update(zip(pieces, range(first, first + len(pieces))))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, ids])

    def _gather(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the remembered pieces in a row, and the number of each."""
        first = self._starts[which]
        lengths = self._starts[which + 1] - first
        before = np.cumsum(lengths) - lengths
        return self._ids[np.arange(lengths.sum()) + np.repeat(first - before, lengths)], lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        if len(self._ids) > MEMO_IDS or len(self._known) > MEMO_PIECES:
            self._forget()
        whole = [i for i, text in enumerate(texts) if OTHER_SPACE.search(text)]
        cut = list(texts) if self._drops_space else list(map(_mark_cuts, texts))
        for i in whole:
            cut[i] = ""  # a single piece, whose place the text takes below
        cut = pa.array(cut, pa.string())
        cut = pc.ascii_split_whitespace(cut) if self._drops_space else pc.split_pattern(cut, CUT)
        ends = cut.offsets.to_numpy()
        found = cut.values.dictionary_encode()
        pieces = found.dictionary.to_numpy(zero_copy_only=False).tolist() + [texts[i] for i in whole]
        places = np.fromiter(map(self._known.get, pieces, repeat(-1)), np.int64, len(pieces))
        if len(new := np.flatnonzero(places < 0)):
            unknown = [pieces[i] for i in new]
            self._learn(list(dict.fromkeys(unknown)))
            places[new] = [self._known[p] for p in unknown]
        which = places[found.indices.to_numpy()]
        which[ends[whole]] = places[len(found.dictionary):]
        ids, lengths = self._gather(which)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends])


def encoder(definition: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer, made once."""
    return remembered(("encoder", definition), lambda: PieceEncoder(definition))


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Each batch cut into runs of rows with a bounded amount of text, NULL read as empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= SLICE_CHARS or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start:i + 1]
                start, size = i + 1, 0
