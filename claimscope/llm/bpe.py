"""Byte-level BPE as a finite-state transducer, built while it reads.

While a piece is read byte by byte, a later token may still start at several
earlier places. The state is the longest start of a token that is still open; it
tells where these places are. Registers hold the tokens that lead to each place.
States and their arcs are made when first met and kept; there are no more of them
than starts of tokens, however many different words the texts have.

Whether a token may follow another is decided by the merges alone: the two stand
side by side exactly when merging their joint bytes gives the two tokens again.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.chunks import Memo, chunks, word_before_marks

#: The split pattern of the rank files' tokenizer family
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_PAIRS = 200_000
START = -1  # where a state keeps the bytes that it stands for
_ROWS = 500
_DECODE_BLOCK = 65_536


def parse_ranks(content: str) -> dict[bytes, int]:
    """Ranks by token bytes from lines of ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, content.splitlines()))}


class Transducer:
    """Encodes pieces of text with the merges that a table of ranks implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.starts = {token[:k] for token in ranks for k in range(1, len(token))}
        self.pairs: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.states: dict[bytes, dict] = {b"": {START: b""}}  # each with its arcs by byte

    def merge(self, piece: bytes, parts_left: int = 1) -> list[int]:
        """Plain BPE: join the neighbours of lowest rank, the leftmost first, until none or ``parts_left`` are left."""
        parts, never, rank_of = [piece[i:i + 1] for i in range(len(piece))], 1 << 60, self.ranks.get
        ranks = [rank_of(a + b, never) for a, b in zip(parts, parts[1:])]
        while len(parts) > parts_left and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], never)
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``: twice itself for a byte, None if merging never gives it."""
        if token not in self.halves:
            piece = self.bytes_of[token]
            parts = self.merge(piece, 2) if len(piece) > 1 else [token, token]
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def _fits(self, before: int, token: int) -> bool:
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        known = self.pairs[before << 32 | token] = self._stand_apart(before, token)
        return known

    def _stand_apart(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives the two again.

        Their merges are undone from the last one back. The tokens stay apart when at no
        time the parts at the border had a joint token of lower rank than the merge that came next.
        """
        if self._halves(right) is None:
            return False
        bytes_of, rank_of, coming = self.bytes_of, self.ranks.get, 1 << 60
        while left >= 0:
            if rank_of(bytes_of[left] + bytes_of[right], coming) < coming:
                return False
            inner_left, inner_right = self._halves(left)[1], self._halves(right)[0]
            if inner_right != right and (right >= left or inner_left == left):
                coming, right = right + 1, inner_right  # of equal ranks the leftmost, at the border, comes first
            elif inner_left != left:
                coming, left = left, inner_left
            else:
                break
        return True

    def _arc(self, state: dict, byte: int) -> tuple[dict, list, list]:
        """The next state, the tokens that end with ``byte``, each with its place, and the places that stay open.

        The places are those from which on the bytes read start a token, and the last place.
        """
        read = state[START] + bytes((byte,))
        parts = [read[at:] for at in range(len(read)) if read[at:-1] in self.starts or at == len(read) - 1]
        ending = [(at, self.ranks[part]) for at, part in enumerate(parts) if part in self.ranks]
        open_ = [at for at, part in enumerate(parts) if part in self.starts]
        start = parts[open_[0]] if open_ else b""
        arc = state[byte] = self.states.setdefault(start, {START: start}), ending, open_
        return arc

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        state, pairs = self.states[b""], self.pairs
        last = (-1, None)  # a place is the token before it and the place before that
        places = [last]
        for byte in piece:
            state, ending, open_ = state.get(byte) or self._arc(state, byte)
            for at, token in ending:
                before = places[at]
                fits = pairs.get(before[0] << 32 | token)
                if fits or fits is None and self._fits(before[0], token):
                    last = (token, before)
                    break
            places = [places[at] for at in open_]
            places.append(last)
        out = []
        while last[1]:
            out.append(last[0])
            last = last[1]
        return out[::-1]


class Codec:
    """Text to token ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.pieces = regex.compile(pattern).findall
        self.splits_marks = pattern == SPLIT_PATTERN
        self.memo = Memo(self._chunk)
        self.known_pieces = Memo(self._piece, limit=1_000_000)
        size = max(ranks.values(), default=-1) + 1
        lengths = np.zeros(size + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        self.lengths, self.begins = lengths, np.concatenate([[0], np.cumsum(lengths)[:-1]])
        self.bytes = np.frombuffer(b"".join(token for token, _ in sorted(ranks.items(), key=lambda x: x[1])), np.uint8)

    def _piece(self, piece: str) -> str:
        return " ".join(map(str, self.transducer.encode_piece(piece.encode())))

    def _chunk(self, chunk: str) -> str:
        """A chunk with its leading space; a plain word is one piece, and so are the marks after it."""
        word = word_before_marks(chunk) if self.splits_marks else ""
        if not word:
            return self._decimal(" " + chunk)
        return self._piece(" " + word) if word == chunk else f"{self.memo[word]} {self.known_pieces[chunk[len(word):]]}"

    def _decimal(self, part: str) -> str:
        return " ".join(map(self.known_pieces.__getitem__, self.pieces(part)))

    def encode_decimal(self, text: str) -> str:
        """The ids in decimal, one space between them."""
        if not text:
            return ""
        first, *rest = chunks(text)
        return " ".join([self._decimal(first), *map(self.memo.__getitem__, rest)])

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.encode_decimal(text).split()]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        return self.bytes[np.arange(ends[-1]) + np.repeat(self.begins[ids] - ends + lengths, lengths)].tobytes()

    def decode_stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Text for blocks of ids; a character cut by a token or block border waits for its last byte."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield utf8.decode(self.decode_bytes(ids))
        yield utf8.decode(b"", final=True)


@lru_cache(maxsize=1)
def _codec(rank_file: str) -> Codec:
    """One codec per process: later tasks find the states and chunks of earlier ones."""
    return Codec(parse_ranks(rank_file))


def round_trip(docs: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    ``rank_file`` is the content of a file of ranks.

    Takes (doc_id, text) and returns doc_id, n_tokens, ids_sha256 (of the decimal
    ids with single spaces between them) and decoded_sha256 (of the decoded text);
    with ``keep_ids`` also the ids.

    A null or empty text has no tokens. Rows are independent: repeated rows give
    repeated results. Other columns are ignored. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, len(whole), _ROWS)):
            rows = []
            for text in batch["text"]:
                decimal = codec.encode_decimal(text.as_py())
                ids = np.fromstring(decimal, np.int64, sep=" ")
                decoded = hashlib.sha256()
                for part in codec.decode_stream(ids[i:i + _DECODE_BLOCK] for i in range(0, len(ids), _DECODE_BLOCK)):
                    decoded.update(part.encode())
                rows.append((len(ids), hashlib.sha256(decimal.encode()).hexdigest(), decoded.hexdigest(), *([ids.astype(np.int32)] if keep_ids else [])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, kind) for column, kind in zip(zip(*rows), columns.values()))], ["doc_id", *columns])

    columns = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), **({"ids": pa.list_(pa.int32())} if keep_ids else {})}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids)
