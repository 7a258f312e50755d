"""Language-model scores from a smoothed n-gram model run as a weighted automaton.

Tokens are words (A-Z lower-cased) and one end per text. A state is the history of
the last two tokens. It has an arc for every token that ever followed it in
training, and a failure arc to the state of the shorter history, which is taken with
weight ``PRIOR`` against the times the history was seen. The state without history
has a discounted probability for every word; the mass that discounting frees belongs
to unknown words. The probabilities after each state add up to one.

No n-gram is left out, so the model grows with the training texts and stays
distributed. Texts are dealt into blocks. A block sends the keys of its n-grams, each
with its count there, to the parts of the key range; a part adds them up and answers
every block that sent the key. With the answers a block has all arcs on its paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.words import hashed_words, mix
from claimscope.session import saved

#: Weight of the shorter history, in occurrences, after one and after two tokens; held-out texts were most probable near these
PRIOR = (100.0, 30.0)
ORDER = 3
BLOCK_ROWS = 4_000
BLOCK_CHARS = 10_000_000
_KEY_BITS = 56
_END = np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the bounds of the texts."""
    words, bounds = hashed_words(texts)
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, since, opens): a row of keys for each size of n-gram, by the token it ends with.

    Each text starts with one more end, at ``opens``; ``since`` counts the tokens from
    there. An n-gram that would begin before it has the key of the longest one that does not.
    """
    tokens, bounds = _tokens(texts)
    tokens, opens = np.insert(tokens, bounds[:-1], _END), bounds[:-1] + np.arange(len(bounds) - 1)
    since = np.arange(len(tokens)) - np.repeat(opens, np.diff(np.append(opens, len(tokens))))
    keys, value = np.empty((ORDER, len(tokens)), np.uint64), tokens.copy()
    for k in range(ORDER):
        if k:
            value[k:] = np.where(since[k:] >= k, mix(value[k:] * _STEP + tokens[:-k] + np.uint64(k)), value[k:])
        keys[k] = mix(value) >> np.uint64(64 - _KEY_BITS)
    return keys, since, opens


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each distinct key starts in it."""
    order = np.argsort(keys)
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), ranked[1:] != ranked[:-1]]))


def _spread(values: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One value for each distinct key, given to all places of the key."""
    out = np.empty(len(order), values.dtype)
    out[order] = np.repeat(values, np.diff(np.append(starts, len(order))))
    return out


def _packed(values: np.ndarray) -> bytes:
    """64-bit values compressed byte by byte, the length first; small values take little room."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, n = np.unique(_tokens(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _ask(parts: int):
    """The distinct n-grams of a block, with their counts in its training texts."""
    limits = np.array([(k << _KEY_BITS) // parts for k in range(1, parts)], np.uint64)

    def ask(block: pa.Table) -> pa.Table:
        keys, since, opens = _ngrams(block["text"])
        learned = np.repeat(block["learned"].to_numpy(), np.diff(np.append(opens, len(since))))
        counts = np.stack([learned & (since >= max(k, 1)) for k in range(ORDER)]).astype(np.int64)
        keys = keys.ravel()
        order, starts = _grouped(keys)
        total, distinct = np.add.reduceat(counts.ravel()[order], starts), keys[order[starts]]
        cuts = [0, *np.searchsorted(distinct, limits), len(distinct)]
        some = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(some), pa.int64()), "part": pa.array([p for p, _, _ in some], pa.int64()),
                         "keys": pa.array([_packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for _, a, b in some], pa.binary()),
                         "counts": pa.array([_packed(total[a:b]) for _, a, b in some], pa.binary())})

    return ask


def _answer(part: pa.Table) -> pa.Table:
    """For each block, the counts in all blocks of the keys that it sent."""
    keys = [np.cumsum(_unpacked(k.as_py())) for k in part["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    order, starts = _grouped(np.concatenate(keys))
    counts = np.concatenate([_unpacked(c.as_py()) for c in part["counts"]])
    totals = np.split(_spread(np.add.reduceat(counts[order], starts), order, starts), cuts)
    return pa.table({"block": part["block"], "part": part["part"], "totals": pa.array([_packed(t) for t in totals], pa.binary())})


def _score(n: int, types: int, discount: float):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, since, opens = _ngrams(block["text"])
        order, starts = _grouped(keys.ravel())
        totals = np.concatenate([_unpacked(t.as_py()) for t in answers.sort_by("part")["totals"]])
        seen = _spread(totals.astype(np.int64), order, starts).reshape(keys.shape)
        own = np.where(seen[0] > 0, seen[0] - discount, discount * types) / n if n else np.ones(seen.shape[1])
        chance = own.copy()
        for k, prior in enumerate(PRIOR, 1):
            fits = np.flatnonzero(since >= k)
            chance[fits] = (seen[k, fits] + prior * chance[fits]) / (seen[k - 1, fits - 1] + prior)
        real = since > 0
        total = lambda x: np.add.reduceat(np.where(real, x, 0), opens)
        return pa.table({"doc_id": block["doc_id"], "n_tokens": total(np.ones(len(own), np.int64)), "n_known": total((seen[0] > 0).astype(np.int64)),
                         "train_tokens": np.full(len(block), n), "base_score": total(np.log10((seen[0] + 1) / (n + types + 1))),
                         "score": total(np.log10(chance))}).filter(block["asked"])

    return score


def score_with(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every text of (doc_id, text) with a model of those texts for which ``learned`` holds; see ``score_texts``."""
    return _scores(docs.select("doc_id", "text", F.lit(True).alias("asked"), F.coalesce(learned, F.lit(False)).alias("learned"),
                               F.xxhash64("doc_id", F.length("text")).alias("place")))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of (doc_id, text) with a model of the texts of ``training``.

    Returns doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability under add-one smoothed single
    tokens) and score (log10 probability under the automaton; an unknown word is
    one event, whatever it is).

    A null text counts as empty and has only its end. Repeated rows are scored
    alike, and count as often as they occur in training. Other columns are ignored.
    An empty ``docs`` gives no rows; without training texts every probability is 1
    over the one unknown event. N-grams are told apart by 56-bit hashes.
    """
    asked = docs.select("doc_id", "text", F.lit(True).alias("asked"), F.lit(False).alias("learned"), F.xxhash64("doc_id", F.length("text")).alias("place"))
    # numbered once and saved, so that equal texts spread over the blocks and stay there
    known = saved(training.select("text", F.monotonically_increasing_id().alias("number")), "training-texts")
    return _scores(asked.unionByName(known.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text", F.lit(False).alias("asked"),
                                                  F.lit(True).alias("learned"), F.xxhash64("number").alias("place"))))


def _scores(texts: DataFrame) -> DataFrame:
    id_type = texts.schema["doc_id"].dataType.simpleString()
    words = texts.where("learned").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types"),
                       F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    discount = min(0.95, max(0.05, totals["once"] / max(1, totals["once"] + 2 * totals["twice"])))
    size = texts.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    blocks = 1 + max(size["rows"] // BLOCK_ROWS, size["chars"] // BLOCK_CHARS)

    dealt = texts.select("doc_id", "text", "asked", "learned", F.pmod("place", F.lit(blocks)).alias("block"))
    answers = (dealt.groupBy("block").applyInArrow(_ask(blocks), "block long, part long, keys binary, counts binary")
               .groupBy("part").applyInArrow(_answer, "block long, part long, totals binary"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(totals["tokens"], totals["types"], discount),
        f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
