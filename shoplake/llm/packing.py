"""Harmonic packing of tokenized documents into training sequences.

A piece of length n belongs to class k if k such pieces fit one sequence and
k + 1 do not, and every sequence of class k takes exactly k pieces. No piece
looks for a best fit, so each task packs its own documents as they stream by,
keeping one unfinished sequence per class, and tasks never talk to each other.

Pieces are cut to suit the classes: whole sequences first, then the longest
``capacity / k`` that fits, until a short rest remains whose class wastes
little. What a task has left in unfinished sequences at its end is chained
into full ones; the last words fill sequences of power-of-two length, which
need no padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 2048
END_ID = 1
# Rests up to this share of a sequence stay whole: at worst 1 / 17 of theirs is padding.
_SHORT = 16
# Distinct words whose token ids one Python worker remembers.
_CACHE_WORDS = 600_000
_TASK_BITS = 40
# Letters that lower-casing and composing leave one to one, then ASCII punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# White space to str.split, but not to tokenizers.
_CONTROL = "\x1c\x1d\x1e\x1f"
# Words on which vocabularies differ if they keep capitals, spaces or accents, or split marks in another way.
_PROBE = "Hello  WORLD's (École), naïve\n1,000 x-ray... don't"

PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")


def _byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: b for b in shown}, **{b: 256 + i for i, b in enumerate(hidden)}}


class WordTokens:
    """Token ids of texts as little-endian 32-bit integers, remembered by word.

    If the tokenizer lower-cases, drops white space and never joins characters
    across it, a text's ids are its words' ids in order and a frequent word is
    encoded once. With any other tokenizer, texts are encoded whole.
    """

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        self._by_word = True
        self._by_word = self.encode(_PROBE) == self._encode_all(_PROBE)

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            shown = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
            ids = self._parts[part] = b"".join(
                [t.id.to_bytes(4, "little") for t in self._model.tokenize(shown)])
        return ids

    def _encode_all(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def _learn(self, words: set[str]) -> None:
        for word in words:
            if plain := _PLAIN.fullmatch(word):
                letters, marks = plain.groups()
                self._known[word] = self._part(letters.lower()) + (self._part(marks) if marks else b"")
            else:
                self._known[word] = self._encode_all(word)

    def encode(self, text: str) -> bytes:
        if not self._by_word or any(c in text for c in _CONTROL):
            return self._encode_all(text)
        words = text.split()
        try:
            return b"".join(map(self._known.__getitem__, words))
        except KeyError:
            if len(self._known) > _CACHE_WORDS:
                self._known.clear()
                self._parts.clear()
            self._learn(set(words).difference(self._known))
            return b"".join(map(self._known.__getitem__, words))


_tokenizers: dict[int, WordTokens] = {}


def _worker_tokens(spec: str) -> WordTokens:
    """One tokenizer per Python worker, kept from task to task."""
    key = hash(spec)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokens(spec)
    return _tokenizers[key]


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """``(length, class)`` of the pieces a document of so many tokens is cut into."""
    while tokens >= capacity:
        yield capacity, 1
        tokens -= capacity
    while tokens * _SHORT > capacity:
        count = -(-capacity // tokens)
        yield capacity // count, count
        tokens -= capacity // count
    if tokens:
        yield tokens, capacity // tokens


class HarmonicPacker:
    """Assigns the pieces of one task's documents to sequences as they arrive."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self._next, self._capacity = first_id, capacity
        self._open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            yield doc_id, start, length, ids, total, self._next, offset
            offset += length
        self._next += 1

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        """The pieces of every sequence that this document completes."""
        start, total = 0, len(ids) // 4
        for length, count in piece_lengths(total, self._capacity):
            waiting = self._open.setdefault(count, [])
            waiting.append((doc_id, start, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(waiting) == count:
                yield from self._close(self._open.pop(count))

    def finish(self) -> Iterator[tuple]:
        """Chain what is left into full sequences, then into powers of two."""
        left = [piece for count in sorted(self._open) for piece in self._open[count]]
        tokens = sum(len(ids) // 4 for _, _, ids, _ in left)
        rest = tokens % self._capacity
        sizes = [self._capacity] * (tokens // self._capacity)
        sizes += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        at = 0
        for size in sizes:
            taken = []
            while size:
                doc_id, start, ids, total = left[at]
                cut = ids[:4 * size]
                taken.append((doc_id, start, cut, total))
                size -= len(cut) // 4
                if len(cut) == len(ids):
                    at += 1
                else:
                    left[at] = (doc_id, start + len(cut) // 4, ids[len(cut):], total)
            yield from self._close(taken)
        self._open = {}


def _frames(rows: Iterator[tuple], columns: list[str], most_bytes: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[3]) + 64
        if size > most_bytes:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut all documents into sequences of at most ``capacity`` tokens.

    A document is its text's ids (none for null or empty text) and ``end_id``.
    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every token is in exactly
    one piece. Repeated rows are packed as often as they occur. Sequence ids
    are unique but not consecutive. Only the driver reads ``tokenizer_file``.
    A text is tokenized whole, so a task holds its longest text's tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    columns = [part.split()[0] for part in PIECES.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _worker_tokens(spec.value)
        packer = HarmonicPacker(TaskContext.get().partitionId() << _TASK_BITS, capacity)
        rows = (packer.add(doc_id, tokens.encode(value) + end)
                for batch in batches for doc_id, value in zip(batch["doc_id"], batch["text"]))
        for frame in _frames(chain(chain.from_iterable(rows), packer.finish()), columns):
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col(key).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(pack, PIECES)
