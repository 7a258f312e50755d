"""Documents packed into training sequences of balanced attention cost.

A piece of n tokens costs a linear part (projections and feed-forward layers) and
a quadratic part (attention). The documents of a block are taken in descending
order of length; each goes to the sequence with the lowest cost so far that has
room for it. Full-length pieces of long documents are sequences of their own. What
remains of a block fills sequences whose lengths are powers of two, which need no
padding either, so every token position of the result is used.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 2048
#: Tokens at which the quadratic part equals the linear one: 6 x the model's width
LINEAR = 6 * 1024
BLOCK_TOKENS = 8_000_000
_TRIES = 16
_TEXTS = 500
_MEMO_WORDS, _LONG_WORD = 500_000, 64
_JOINED = 300
#: No apostrophe: it may open a piece such as 's
_MARKS = string.punctuation.replace("'", "")
_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def cost(length: int) -> int:
    """Attention cost of one piece, whose tokens see only each other."""
    return length * (LINEAR + length)


def assign(lengths: list[int], size: int = SEQUENCE) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill every sequence.

    ``size`` is a power of two. Sequences are numbered from 0; their lengths are
    ``size`` or smaller powers of two. Equal lengths and equal costs go in order of
    their numbers.
    """
    waiting, sequence = [], 0
    for document, length in enumerate(lengths):
        whole = length - length % size
        for start in range(0, whole, size):
            yield document, start, size, sequence, 0
            sequence += 1
        if length > whole:
            waiting.append((whole - length, document, whole))
    heapify(waiting)
    left = -sum(w[0] for w in waiting)
    lightest = [(0, s, 0) for s in range(sequence, sequence + left // size)]
    sequence += len(lightest)
    while lightest:
        length, document, start = heappop(waiting)
        tight = []
        while len(tight) < _TRIES and lightest and lightest[0][2] - length > size:
            tight.append(heappop(lightest))
        tight.extend([heappop(lightest)] if lightest else [])
        fits = tight[-1][2] - length <= size
        spent, target, filled = tight.pop(-1 if fits else 0)
        taken = min(-length, size - filled)
        yield document, start, taken, target, filled
        if filled + taken < size:
            heappush(lightest, (spent + cost(taken), target, filled + taken))
        if taken < -length:
            heappush(waiting, (length + taken, document, start + taken))
        for other in tight:
            heappush(lightest, other)
    room = filled = 0
    while waiting:
        length, document, start = heappop(waiting)
        while length:
            if filled == room:
                left = -length - sum(w[0] for w in waiting)
                room, filled, sequence = 1 << left.bit_length() - 1, 0, sequence + 1
            taken = min(-length, room - filled)
            yield document, start, taken, sequence - 1, filled
            length, start, filled = length + taken, start + taken, filled + taken


class _Encoder:
    """Ids of whole texts by a tokenizer that drops white space and parts words from marks; equal words are encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.memo: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Encode new words; marks that end a word are pieces of their own and are encoded once."""
        stems = {w: s for w in new if (s := w.rstrip(_MARKS)) != w and s[-1:].lower().isalnum() and s[-1] < "\u0180" and len(w) <= _LONG_WORD}
        self._encode_words(list((new - stems.keys()).union(set(stems.values()).difference(self.memo))))
        marks = list({w[len(s):] for w, s in stems.items()})
        ends = {m: ids.tobytes() for m, ids in zip(marks, self._ids(marks))}
        self.memo.update([(w, self.memo[s] + ends[w[len(s):]]) for w, s in stems.items()])

    def _encode_words(self, new: list[str]) -> None:
        """Encode many words of letters as one text; a token that ends a piece ends such a word."""
        plain = [w for w in new if w.isalpha()]
        for at in range(0, len(plain), _JOINED):
            group = plain[at:at + _JOINED]
            ids = self._ids([" ".join(group)])[0]
            ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
            if len(ends) == len(group):
                self.memo.update(zip(group, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
            else:
                self.memo.update((w, e.tobytes()) for w, e in zip(group, self._ids(group)))
        odd = [w for w in new if not w.isalpha()]
        for at in range(0, len(odd), 10_000):
            some = odd[at:at + 10_000]
            self.memo.update((w, e.tobytes()) for w, e in zip(some, self._ids(some)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.memo) > _MEMO_WORDS:
            self.memo.clear()
        new = set().union(*parts).difference(self.memo)
        self._learn(new)
        encoded = [b"".join(map(self.memo.__getitem__, p)) for p in parts]
        for word in [w for w in new if len(w) > _LONG_WORD]:
            self.memo.pop(word, None)
        return encoded


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """One encoder per process: later tasks find the words of earlier ones."""
    return _Encoder(definition)


def pack(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """The tokens of all documents as pieces of sequences with at most ``SEQUENCE`` tokens.

    ``definition`` is the content of a tokenizers JSON file whose tokenizer drops
    white space and parts words from the marks after them; each document's ids are followed by ``end_id``. Takes (doc_id,
    text) and returns per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian unsigned 32-bit integers), doc_tokens (the
    document's ids, ``end_id`` included), sequence_id and offset (its place there).

    Every id lies in exactly one piece, and the pieces of a sequence follow each
    other without gaps. Null and empty texts have only their end id. Repeated rows
    and rows without doc_id are packed like any other. Other columns are ignored.
    An empty table gives no rows. Sequences are made within partitions, from
    blocks of about ``BLOCK_TOKENS`` ids, so no row moves between executors and a
    lost task is packed again by itself. A single text must fit in a task's memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = _encoder(shared.value), TaskContext.get().partitionId() << 33
        doc_ids, data, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                some = batch.slice(at, _TEXTS)
                doc_ids += some["doc_id"].to_pylist()
                new = [ids + end for ids in encoder.encode(some["text"].to_pylist())]
                data += new
                held += sum(map(len, new)) // 4
                if held >= BLOCK_TOKENS:
                    first = yield from _block(doc_ids, data, first)
                    doc_ids, data, held = [], [], 0
        yield from _block(doc_ids, data, first)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _block(doc_ids: list, data: list[bytes], first: int):
    """Pack one block into sequences numbered from ``first``; returns the next number."""
    sizes, rows, following = [len(d) // 4 for d in data], [], first
    for document, start, length, sequence, offset in assign(sizes):
        rows.append((doc_ids[document], start, length, data[document][4 * start:4 * (start + length)], sizes[document],
                     first + sequence, offset))
        following = max(following, first + sequence + 1)
        if len(rows) == 5_000:
            yield _pieces(rows)
            rows = []
    if rows:
        yield _pieces(rows)
    return following


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _PIECE)], schema=_PIECE)


def piece_checksums(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``pack`` with the CRC-32 of each piece's ids in their place."""
    return pack(docs, definition, end_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
