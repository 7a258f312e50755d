"""Token ids stored as wavelet matrices, one per shard.

A wavelet matrix keeps one plane of bits per binary digit of the ids, highest
digit first; after each plane the ids are parted into those with a 0 and those
with a 1, each in order. With counts of 1s at fixed distances it reads any token,
counts a token in any range and finds its occurrences from the stored bits,
without unpacking the rest.

Shards are rows of compressed Parquet files written by Spark, so a lost executor
costs only the rewriting of its own files.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.chunks import chunks
from claimscope.session import work_dir

SHARD_TOKENS = 1 << 21
MEMO_CHUNKS = 1_000_000
#: No apostrophe: it may open a piece such as 's
_MARKS = string.punctuation.replace("'", "")
_BLOCK = 512
_HEADER = np.dtype([("n", "<u8"), ("planes", "<u8")])


class WaveletMatrix:
    """A sequence of unsigned integers as bit planes with rank and select."""

    def __init__(self, n: int, planes: np.ndarray):
        self.n, self.planes = n, planes
        ones = np.bitwise_count(planes.reshape(len(planes), -1, _BLOCK // 8).view("<u8")).sum(axis=2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.zeros = n - self.before[:, -1]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        n, digits = len(tokens), max(1, int(tokens.max(initial=0)).bit_length())
        width = -(-n // _BLOCK) * _BLOCK // 8
        planes = np.zeros((digits, width), np.uint8)
        for k in range(digits):
            one = (tokens >> (digits - 1 - k) & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes[k, :len(packed)] = packed
            tokens = np.concatenate([tokens[~one], tokens[one]])
        return cls(n, planes)

    def to_bytes(self) -> bytes:
        return np.array((self.n, len(self.planes)), _HEADER).tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        head = np.frombuffer(data, _HEADER, 1)[0]
        planes = np.frombuffer(data, np.uint8, offset=_HEADER.itemsize)
        return cls(int(head["n"]), planes.reshape(int(head["planes"]), -1))

    def _ones(self, k: int, i: int) -> int:
        """1s among the first ``i`` bits of plane ``k``."""
        block = i // _BLOCK
        bits = np.unpackbits(self.planes[k, block * _BLOCK // 8:-(-i // 8)], bitorder="little")
        return int(self.before[k, block] + bits[:i - block * _BLOCK].sum())

    def _bits(self, token: int) -> list[int]:
        return [token >> (len(self.planes) - 1 - k) & 1 for k in range(len(self.planes))]

    def __getitem__(self, i: int) -> int:
        token = 0
        for k in range(len(self.planes)):
            ones = self._ones(k, i)
            bit = self._ones(k, i + 1) - ones
            token = token << 1 | bit
            i = int(self.zeros[k]) + ones if bit else i - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences among the first ``end`` ids lie below the last plane."""
        low = 0
        if token >> len(self.planes):
            return 0, 0
        for k, bit in enumerate(self._bits(token)):
            a, b = self._ones(k, low), self._ones(k, end)
            low, end = (int(self.zeros[k]) + a, int(self.zeros[k]) + b) if bit else (low - a, end - b)
        return low, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs among the first ``end`` ids (all by default)."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the token's occurrence number ``k``, from 0."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for plane, bit in reversed(list(enumerate(self._bits(token)))):
            at = self._find(plane, bit, at - int(self.zeros[plane]) * bit)
        return at

    def _find(self, k: int, bit: int, nth: int) -> int:
        """Position of the bit's occurrence number ``nth`` in plane ``k``."""
        counts = self.before[k] if bit else np.arange(len(self.before[k])) * _BLOCK - self.before[k]
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[k, block * _BLOCK // 8:(block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[nth - counts[block]])

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        digits = len(self.planes)
        out = np.zeros(self.n, np.uint16 if digits <= 16 else np.uint32)
        for k in reversed(range(digits)):
            one = np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~one] = out[:self.zeros[k]]
            above[one] = out[self.zeros[k]:] | out.dtype.type(1 << (digits - 1 - k))
            out = above
        return out


class _Encoder:
    """Ids of whole texts from a tokenizers file; equal chunks are encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.memo: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Encode new chunks; marks that end a word are pieces of their own and are encoded once."""
        stems = {c: s for c in new if (s := c.rstrip(_MARKS)) != c and s[-1:].isalnum()}
        self._encode_chunks(list((new - stems.keys()).union(set(stems.values()).difference(self.memo))))
        marks = list({c[len(s):] for c, s in stems.items()})
        ends = {m: ids.tobytes() for m, ids in zip(marks, self._ids(marks))}
        self.memo.update([(c, self.memo[s] + ends[c[len(s):]]) for c, s in stems.items()])

    def _encode_chunks(self, new: list[str]) -> None:
        """Encode many chunks as one text; a token that opens with a space starts the next chunk."""
        plain = [c for c in new if c and " " not in c]
        for i in range(0, len(plain), 1000):
            group = plain[i:i + 1000]
            ids = self._ids([" " + " ".join(group)])[0]
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) != len(group):
                self.memo.update((c, e.tobytes()) for c, e in zip(group, self._ids([" " + c for c in group])))
                continue
            data, edges = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            self.memo.update(zip(group, map(data.__getitem__, map(slice, edges, edges[1:]))))
        odd = [c for c in new if not c or " " in c]
        self.memo.update((c, e.tobytes()) for c, e in zip(odd, self._ids([" " + c for c in odd])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        parts = [chunks(t) for t in texts]
        firsts = self._ids([p.pop(0) for p in parts])
        if len(self.memo) > MEMO_CHUNKS:
            self.memo.clear()
        self._learn(set(chain.from_iterable(parts)).difference(self.memo))
        return [b"".join([first.tobytes(), *map(self.memo.__getitem__, p)]) for first, p in zip(firsts, parts)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """One encoder per process: later tasks find the chunks of earlier ones."""
    return _Encoder(definition)


def write_tokens(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode whole texts and write them to ``path`` in ascending doc_id order.

    ``definition`` is the content of a tokenizers JSON file. Each document's ids
    are followed by ``end_id``. A shard holds whole documents and closes once it
    has ``SHARD_TOKENS`` ids. Null texts count as empty. Null ids come first, and
    documents that share an id are ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.uint32(end_id).tobytes()

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        ids, counts, data = [], [], []

        def shard() -> pd.DataFrame:
            tokens = np.frombuffer(b"".join(data), "<u4")
            packed = WaveletMatrix.of(tokens.astype(np.uint16) if tokens.max() < 1 << 16 else tokens).to_bytes()
            return pd.DataFrame({"part": [part], "before": [before], "n_tokens": [len(tokens)], "doc_ids": [ids],
                                 "counts": [counts], "matrix": [packed]})

        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                for doc_id, encoded in zip(some["doc_id"].astype(object).where(some["doc_id"].notna(), None), encoder.encode(list(some["text"]))):
                    ids.append(None if doc_id is None else int(doc_id))
                    counts.append(len(encoded) // 4 + 1)
                    data += [encoded, end]
                if sum(counts) >= SHARD_TOKENS:
                    yield shard()
                    before += sum(counts)
                    ids, counts, data = [], [], []
        if ids:
            yield shard()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .orderBy("doc_id", "text")
     .mapInPandas(shards, "part int, before long, n_tokens long, doc_ids array<long>, counts array<long>, matrix binary")
     .write.option("compression", "zstd").parquet(path))


def read_documents(spark, path: str) -> DataFrame:
    """Per document of the shards at ``path``: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it; ids_crc32 is over its ids as
    little-endian unsigned 32-bit integers, read back from the bit planes.
    """
    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per written file
    offsets = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                data = WaveletMatrix.from_bytes(shard.matrix).tokens().astype("<u4").tobytes()
                ends = np.cumsum(shard.counts)
                starts = ends - shard.counts
                yield pd.DataFrame({
                    "doc_id": pd.array([None if x is None or x != x else int(x) for x in shard.doc_ids], "Int64"),
                    "start": starts + shard.first, "n_tokens": shard.counts,
                    "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)]})

    return (stored.join(F.broadcast(offsets), "part")
            .select((F.col("before") + F.col("offset")).alias("first"), "doc_ids", "counts", "matrix")
            .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_tokens(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Write all documents as wavelet shards in the session's shared folder and read them back.

    Returns one row per row of ``docs``, as ``read_documents`` does; an empty text
    has only its end id. An empty table gives no rows. Other columns are ignored.
    """
    path = work_dir(docs.sparkSession, "token-shards")
    write_tokens(docs, definition, end_id, path)
    return read_documents(docs.sparkSession, path)
