"""Ranked lexical search: every item as a query against every document.

Documents lie in blocks, each with an inverted list per term. The terms are dealt
to successive owners, rare terms first. A bundle is one item on its way through one
block: it carries the item's terms and the scores that documents have so far. At
each owner it meets the lists of that owner's terms and adds their contributions.

Before a bundle moves on it leaves behind the documents that can no longer reach its
``TOP`` best, because all remaining terms together could not lift them there. This
never changes the result, and it keeps bundles small once common terms are left.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.terms import table, terms_of
from claimscope.session import saved

TOP = 10
#: Least weight of the terms of each owner, in the order in which bundles visit them
OWNERS = (4600, 2300, 0)
LARGEST = 1_000_000  # no contribution reaches this, whatever a document holds
BLOCK_POSTINGS = 1_000_000
SLOTS = 1 << 22
NO_ID = -1 << 63
_TERMS = table(string.digits)
_TEXTS = 500
_LIST = pa.schema([("block", pa.int64()), ("term", pa.string()), ("docs", pa.binary()), ("counts", pa.binary()),
                   ("n", pa.int64()), ("total", pa.int64())])
_BUNDLE = pa.schema([("block", pa.int64()), ("item_id", pa.int64()), ("terms", pa.list_(pa.struct(
    [("term", pa.string()), ("weight", pa.int64()), ("owner", pa.int32())]))), ("docs", pa.binary()), ("scores", pa.binary())])
_HIT = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts = Counter(terms_of(text, _TERMS))
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(counts), pa.int64()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], ["item_id", "term", "times"])


def _lists(doc_ids: list[int], lengths: list[int], postings: list[tuple[int, bytes, int]], block: int) -> Iterator[pa.RecordBatch]:
    """The lists of one block by term; the list without a term holds the documents' ids and lengths."""
    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(
        (block, None, np.array(doc_ids, np.int64).tobytes(), np.array(lengths, np.int64).tobytes(), len(doc_ids), sum(lengths)), _LIST)], schema=_LIST)
    if not postings:
        return
    docs, terms, counts = zip(*postings)
    coded = pa.array(terms, pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    docs, counts = np.array(docs, np.uint32)[order], np.array(counts, np.int64)[order]
    ends = np.cumsum(np.bincount(codes))
    starts = np.concatenate([[0], ends[:-1]])
    for at in range(0, len(ends), 1_000):
        some = list(zip(starts[at:at + 1_000], ends[at:at + 1_000]))
        yield pa.RecordBatch.from_arrays([
            pa.array([block] * len(some), pa.int64()), coded.dictionary[at:at + 1_000].cast(pa.string()),
            pa.array([docs[a:b].tobytes() for a, b in some], pa.binary()), pa.array([counts[a:b].tobytes() for a, b in some], pa.binary()),
            pa.array([b - a for a, b in some], pa.int64()), pa.array([int(counts[a:b].sum()) for a, b in some], pa.int64())], schema=_LIST)


def _inverted(docs: DataFrame, item_terms: DataFrame) -> DataFrame:
    """Inverted lists of all documents, for terms whose slot some item's term has too."""
    slots = bytearray(SLOTS)
    for row in item_terms.select((F.crc32("term") % SLOTS).alias("slot")).distinct().toLocalIterator():
        slots[row["slot"]] = 1
    shared = docs.sparkSession.sparkContext.broadcast(bytes(slots))

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        wanted, block = shared.value, TaskContext.get().partitionId() << 32
        doc_ids, lengths, postings = [], [], []
        for whole in batches:
            for at in range(0, len(whole), _TEXTS):
                for doc_id, text in zip(*(c.to_pylist() for c in whole.slice(at, _TEXTS).columns)):
                    counts = Counter(terms_of(text, _TERMS))
                    if not counts:
                        continue
                    postings += [(len(doc_ids), term, n) for term, n in counts.items() if wanted[crc32(term) % SLOTS]]
                    doc_ids.append(NO_ID if doc_id is None else doc_id)
                    lengths.append(counts.total())
                    if len(postings) + len(doc_ids) >= BLOCK_POSTINGS:
                        yield from _lists(doc_ids, lengths, postings, block)
                        doc_ids, lengths, postings, block = [], [], [], block + 1
        if doc_ids:
            yield from _lists(doc_ids, lengths, postings, block)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        invert, "block long, term string, docs binary, counts binary, n long, total long")


def _visit(owner: int, n_docs: int, n_terms: int):
    """What bundles do at one owner; at the last one they turn into their best documents."""
    last = owner == len(OWNERS) - 1

    def add(bundles: pa.Table, lists: pa.Table) -> pa.Table:
        held = {term: (np.frombuffer(docs, np.uint32 if term is not None else np.int64), np.frombuffer(counts, np.int64))
                for term, docs, counts in zip(*(lists[c].to_pylist() for c in ("term", "docs", "counts")))}
        doc_ids, lengths = held.pop(None)
        m = np.array([25 + 75 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)
        gains = {term: 1_000_000_000 * tf // (1000 * tf + 8 * m[docs]) for term, (docs, tf) in held.items()}
        out = []
        for bundle in bundles.to_pylist():
            scores = np.zeros(len(doc_ids), np.int64)
            scores[np.frombuffer(bundle["docs"], np.uint32)] = np.frombuffer(bundle["scores"], np.int64)
            for term in bundle["terms"]:
                if term["owner"] == owner:
                    scores[held[term["term"]][0]] += term["weight"] * gains[term["term"]]
            found = np.flatnonzero(scores)
            to_come = LARGEST * sum(t["weight"] for t in bundle["terms"] if t["owner"] > owner)
            if len(found) > TOP:
                found = found[scores[found] + to_come >= np.partition(scores[found], -TOP)[-TOP]]
            if last:
                best = found[np.lexsort((doc_ids[found], -scores[found]))[:TOP]]
                out += [{"item_id": bundle["item_id"], "doc_id": d, "score": s} for d, s in zip(doc_ids[best].tolist(), scores[best].tolist())]
            else:
                out.append(bundle | {"docs": found.astype(np.uint32).tobytes(), "scores": scores[found].tobytes()})
        return pa.Table.from_pylist(out, schema=_HIT if last else _BUNDLE)

    return add


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``TOP`` documents with the highest scores for each item.

    Takes documents (doc_id, text) and items (item_id, text), and returns item_id,
    rank (from 1), doc_id and score, a sum of integers over the item's terms.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with only
    A-Z lower-cased. Rare terms weigh more, and repeats in a document add less and
    less, less so in a long one. Only scores above 0 count; equal scores go by
    ascending doc_id. An item that matches nothing has no rows. Null and empty texts have
    no terms. Repeated documents are ranked each by itself, as are rows without
    doc_id, which come first among equals. Repeated item rows count once; different
    texts of one item_id are one item. Other columns are ignored. Empty tables give no rows.
    """
    queries = saved(items.select(F.col("item_id").cast("long"), "text").distinct().mapInArrow(_item_terms, "item_id long, term string, times long")
                    .groupBy("item_id", "term").agg(F.sum("times").alias("times")), "item-terms")
    lists = saved(_inverted(docs, queries), "inverted-lists")
    heads = lists.where("term is null")
    n_docs, n_terms = heads.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    owner = F.lit(0)
    for least in OWNERS[:-1]:
        owner += (F.col("weight") < least).cast("int")
    weights = (lists.where("term is not null").groupBy("term").agg(F.sum("n").alias("df"))
               .join(queries.select("term").distinct(), "term").select("term", weight.alias("weight")).withColumn("owner", owner))
    weights = saved(weights, "term-weights")

    asked = queries.join(weights, "term").select("item_id", "term", (F.col("times") * F.col("weight")).alias("weight"), "owner")
    bundles = (lists.select(F.col("block").alias("block"), "term").join(asked, "term").groupBy("block", "item_id")
               .agg(F.collect_list(F.struct("term", "weight", "owner")).alias("terms"))
               .withColumns({"docs": F.lit(b""), "scores": F.lit(b"")}))
    owned = lists.join(weights.select("term", "owner"), "term").select("block", "term", "docs", "counts", "owner")
    for number in range(len(OWNERS)):
        here = owned.where(F.col("owner") == number).drop("owner").unionByName(heads.select("block", "term", "docs", "counts"))
        result = ("item_id long, doc_id long, score long" if number == len(OWNERS) - 1 else
                  "block long, item_id long, terms array<struct<term:string,weight:long,owner:int>>, docs binary, scores binary")
        bundles = bundles.groupBy("block").cogroup(here.groupBy("block")).applyInArrow(_visit(number, n_docs, n_terms), result)

    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (bundles.withColumn("rank", rank).where(F.col("rank") <= TOP)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
