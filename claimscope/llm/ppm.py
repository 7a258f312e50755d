"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to three bytes long, with the
counts of the bytes that followed them. A byte is coded in the longest known
context; if it never followed there, an escape is coded and the next shorter
context tried. The language whose frozen counts give a text the shortest code
wins.

All contexts of all languages share one table of code lengths, so coding a text
is a lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.words import text_buffers

UNDETERMINED = "und"
#: At most so many documents of a language are learned from, those of lowest hash
SAMPLE_PER_LANGUAGE = 800
#: Bounds the table of code lengths: contexts x 256 bytes x languages
MAX_CELLS = 8_000_000
ORDER = 3
_ROWS = 2_000


@dataclass
class Model:
    """``bits[context, byte, language]``; a context number comes from the last three bytes."""

    languages: list[str]
    pair_of: np.ndarray  # the bytes three and two back -> row of ``context_of``
    context_of: np.ndarray  # that row and the last byte -> context
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each row's bytes."""
        out = np.zeros((len(rows) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(rows))
        if not len(full):
            return out
        text = data[rows[0]:rows[-1]].astype(np.int64)
        context = np.zeros(len(text), np.int64)
        pairs = self.pair_of[text[:-3] << 8 | text[1:-2]]
        context[3:] = self.context_of[pairs, text[2:-1]]
        starts = (rows[:-1] - rows[0])[full]
        for k in range(ORDER):  # a text starts without context
            context[np.minimum(starts + k, len(text) - 1)] = 0
        out[full] = np.add.reduceat(self.bits[context, text], starts, axis=0, dtype=np.float64)
        return out


def train(labelled: DataFrame) -> Model:
    """Count the contexts of each language in a bounded sample of (doc_id, text, lang).

    The sample has ``SAMPLE_PER_LANGUAGE`` whole documents of each language, those
    whose ids hash lowest; every text is scored with the model, however long. Rows
    without text or lang are not used.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    chosen = usable.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= SAMPLE_PER_LANGUAGE)
    # bounded by the sample's size
    sample = usable.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pa.compute.equal(batch["lang"], lang))
                data, rows = text_buffers(texts)
                grams = [np.zeros(0, np.int64)]
                for a, b in zip(rows, rows[1:]):
                    x = data[a:b].astype(np.int64)
                    grams.append(x[:-3] << 24 | x[1:-2] << 16 | x[2:-1] << 8 | x[3:])
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                                 ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return build(counts.toPandas())


def build(counts: pd.DataFrame) -> Model:
    """The model from (lang, gram, n): how often each run of four bytes occurs."""
    languages = sorted(counts["lang"].unique())
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    of = np.searchsorted(languages, counts["lang"]) if languages else np.zeros(0, np.int64)
    bits = [np.full((1, 256, len(languages)), 8.0)]
    numbers = [np.zeros(1, np.int64)]
    room = max(1, MAX_CELLS // (256 * max(1, len(languages))))
    for order in range(ORDER + 1):
        context = gram >> 8 & (1 << 8 * order) - 1
        known, total = np.unique(context, return_inverse=True)
        if order == ORDER and len(known) > room:  # the most frequent contexts stay
            known = np.sort(known[np.argsort(-np.bincount(total, n), kind="stable")[:room]])
        kept = np.isin(context, known)
        seen = np.zeros((len(known), 256, len(languages)))
        np.add.at(seen, (np.searchsorted(known, context[kept]), gram[kept] & 255, of[kept]), n[kept])
        sums, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        shorter = bits[-1][np.searchsorted(numbers[-1], known & (1 << 8 * max(order - 1, 0)) - 1)]
        with np.errstate(divide="ignore", invalid="ignore"):
            coded = np.where(seen > 0, -np.log2(seen / (sums + kinds)), shorter - np.log2(kinds / (sums + kinds)))
        bits.append(np.where(sums > 0, coded, shorter).astype(np.float32))
        numbers.append(known)
        room -= len(known)
        room = max(room, 1)
    firsts = np.cumsum([0] + [len(b) for b in bits[1:]])
    table = np.concatenate(bits[1:]) if len(gram) else bits[0]
    last = np.arange(256)
    pairs = np.unique(numbers[ORDER + 1] >> 8) if len(gram) else np.zeros(0, np.int64)
    pair_of = np.zeros(1 << 16, np.int64)
    context_of = np.zeros((len(pairs) + 257, 256), np.int64)
    # without a context of three bytes, the middle byte alone leads to one of two, or one, or none
    pair_of[:] = np.tile(last, 256) + 1
    pair_of[pairs] = np.arange(len(pairs)) + 257
    if len(gram):
        middle = np.concatenate([[0], last, pairs & 255])
        two = (middle[:, None] << 8) | last
        for order, value in ((1, np.broadcast_to(last, two.shape)), (2, two), (3, None)):
            rows = slice(1, None)
            if order == 3:
                rows, value = slice(257, None), (pairs[:, None] << 8) | last
            else:
                value = value[1:]
            at = np.minimum(np.searchsorted(numbers[order + 1], value), len(numbers[order + 1]) - 1)
            hit = numbers[order + 1][at] == value
            context_of[rows] = np.where(hit, at + firsts[order], context_of[rows])
    return Model(languages, pair_of, context_of, table.astype(np.float32))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred and score to ``docs`` from the bytes of ``text`` alone.

    score is the language's posterior probability, all languages being equally
    likely beforehand. A text that is null or has no letter is ``und`` with score
    0, and so is every text if the model knows no language; equally short codes go
    to the first language by name. Existing columns lang_pred and score are
    replaced, all others are kept. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for at in range(0, len(whole), _ROWS):
                batch = whole.slice(at, _ROWS)
                texts = batch["_letters"]
                data, rows = text_buffers(texts)
                best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
                cuts = np.searchsorted(rows, np.arange(rows[0], rows[-1] + 1, 2_000_000), side="right") - 1
                cuts = np.unique(np.concatenate([[0], cuts, [len(batch)]]))
                for a, b in zip(cuts, cuts[1:]) if known.languages else ():
                    bits = known.code_lengths(data, rows[a:b + 1])
                    best[a:b] = bits.argmin(1)
                    score[a:b] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                names = np.array([*known.languages, UNDETERMINED], object)
                unknown = texts.is_null().to_numpy(False) | (not known.languages)
                best[unknown], score[unknown] = len(known.languages), 0
                kept = [batch[c] for c in batch.schema.names if c != "_letters"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(names[best], pa.string()), pa.array(score)], schema=out_schema)

    kept = docs.drop("lang_pred", "score")
    rows = kept.withColumn("_letters", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    result = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(result)
    return rows.mapInArrow(predict, result)
