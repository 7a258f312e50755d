"""How far the sources of a language differ from each other in their words.

Each text is split by a translate table and counted on its own; counts are summed
inside a task before the shuffle, so that a large source does not gather in one
task. Only terms that occur in a group have a row. The smoothed shares of all
other terms are one number per group, and pairs of sources are compared in blocks
of terms that hold the groups side by side.

All arithmetic is exact. A share p is in units of one in 1,000,000,000, and two
shares differ by (p - q)^2 / (p + q), rounded down.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.terms import table, terms_of
from claimscope.llm.words import row_slices
from claimscope.session import saved

UNIT = 1_000_000_000
MIN_DOCUMENTS = 10
TOP_TERMS = 10
_LETTERS = table()
_TEXT_BYTES = 32_000_000
_CELLS_TOGETHER = 100_000
_DENSE_CELLS = 1_000_000
_COUNT = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
_SUM = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per group and term; the empty term stands for the group itself."""
    for whole in batches:
        for at, end in row_slices(whole["text"], _TEXT_BYTES):
            occurrences, documents = defaultdict(Counter), defaultdict(Counter)
            for text, *group in zip(*(c.slice(at, end - at).to_pylist() for c in whole.columns)):
                counts = Counter(terms_of(text, _LETTERS))
                occurrences[tuple(group)].update(counts)
                documents[tuple(group)].update([b"", *counts])
            for (lang, source), held in documents.items():
                n, terms = occurrences[lang, source], list(held)
                for first in range(0, len(terms), 10_000):
                    some = terms[first:first + 10_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(some)), pa.array([source] * len(some)), pa.array(some, pa.binary()).cast(pa.string()),
                        pa.array([n[t] for t in some], pa.int64()), pa.array([held[t] for t in some], pa.int64())], schema=_COUNT)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + 2) / (total + 2 * terms)), in decimals that cannot overflow."""
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"),
                           (total + 2 * terms).cast("decimal(20,0)")) + 1


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _compare_groups(block: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of terms.

    A row without a term carries the share that its source gives to absent terms.
    """
    present = block["term"].is_valid().to_numpy()
    sources, shares = np.array(block["source"].to_pylist(), object), block["p"].to_numpy()
    names = np.sort(sources[~present])
    absent = np.zeros(len(names), np.int64)
    absent[np.searchsorted(names, sources[~present])] = shares[~present]
    rows = np.searchsorted(names, sources[present])
    terms = block["term"].filter(block["term"].is_valid()).combine_chunks().dictionary_encode()
    columns = terms.indices.to_numpy(False)
    sums, width = np.zeros((len(names), len(names)), np.int64), max(1, _DENSE_CELLS // len(names))
    for first in range(0, len(terms.dictionary), width):
        here = (columns >= first) & (columns < first + width)
        p = np.repeat(absent[:, None], min(width, len(terms.dictionary) - first), axis=1)
        p[rows[here], columns[here] - first] = shares[present][here]
        for i in range(len(names) - 1):
            sums[i, i + 1:] += _distance(p[i], p[i + 1:]).sum(1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.Table.from_arrays([pa.array([block["lang"][0].as_py()] * len(one), pa.string()), pa.array(names[one], pa.string()),
                                 pa.array(names[other], pa.string()), pa.array((sums + sums.T)[one, other])], schema=_SUM)


def audit_sources(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Takes (text, lang, source) and returns lang, source, part, item, value, rank:

    - part ``pair``: item is another source of the language, value the distance
      summed over all kept terms; every other source is listed.
    - part ``term``: item is a term that the source uses more than its language
      does, value its distance from the language's share; the first ``TOP_TERMS``.

    Ranks start at 1 per group and part, by descending value, then by item. A term
    is kept when at least ``MIN_DOCUMENTS`` documents of its language hold it.
    Nulls count as empty text in every column; a document without terms still
    makes its source a group. Repeated rows count as documents of their own. Other
    columns are ignored. An empty table gives no rows.
    """
    texts = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    group = ["lang", "source"]
    counts = saved(texts.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
                   .groupBy(*group, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = (counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= MIN_DOCUMENTS).drop("docs"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    cells = saved(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    groups = saved(counts.where("term = ''").select(*group)
                   .join(cells.groupBy(*group).agg(F.sum("n").alias("total")), group, "left").join(langs, "lang", "left")
                   .na.fill(0, ["total", "terms", "lang_total"]), "term-groups")

    shares = cells.join(groups, group).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    q = _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    marks = shares.withColumn("q", q).where("p > q").select(
        *group, F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    blocks = 1 + cells.count() // _CELLS_TOGETHER
    absent = groups.select(
        *group, F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1).alias("p"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sums = (shares.select(*group, "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
            .unionByName(absent).groupBy("lang", "block").applyInArrow(_compare_groups, "lang string, source string, item string, value long"))
    pairs = sums.groupBy(*group, "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    rank = F.row_number().over(Window.partitionBy(*group, "part").orderBy(F.desc("value"), "item"))
    columns = [*group, "part", "item", "value", "rank"]
    top = marks.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return top.select(*columns).unionByName(pairs.withColumn("rank", rank).select(*columns))
