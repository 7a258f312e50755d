"""Benchmark decontamination by spaced seeds.

A spaced seed looks at a window of words through a fixed mask and hashes only the
words that the mask keeps, so a passage still matches when the others were
replaced. Every window of every document is hashed through each mask and joined
with the windows of the benchmark items. Each hit names a document, an item and
the offset between them; there the words are compared one by one. Items too short
for the masks are looked up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.columns import let

#: The places of the words that each mask keeps. Together they hit every stretch of 10 words or more that has the least share
MASKS = ((0, 1, 2, 4, 5), (0, 1, 5, 7, 8), (0, 2, 3, 7, 8), (0, 1, 4, 7, 9))
SHORT = 10
WINDOW = 13
MIN_SHARE = 0.75
MAX_BROADCAST_SEEDS = 1_000_000
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of characters other than space and 0x09-0x0D, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _LETTERS, _LETTERS.lower())
    return F.filter(F.split(lowered, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def _seeds(texts: DataFrame, id_col: str, whole: list[int], items: bool = False) -> DataFrame:
    """(id, place, seed): a row for each mask and place of each text, and for each run of as many words as ``whole`` names.

    Of ``items``, only those that are as short as a run have its seed.
    """
    masks = [*MASKS, *(tuple(range(n)) for n in whole)]

    def through_masks(word: Column, start: Column) -> Column:
        def seed(number: int, mask: tuple) -> Column:
            fits = start + mask[-1] < F.size(word)
            if items:
                fits &= (F.size(word) == len(mask)) if number >= len(MASKS) else (F.size(word) >= SHORT)
            return F.when(fits, F.xxhash64(F.lit(number), *[F.get(word, start + k) for k in mask]))

        return F.array(*[seed(number, mask) for number, mask in enumerate(masks)])

    hashed = F.transform(words(F.col("text")), lambda word: F.xxhash64(word))
    seeds = let(hashed, lambda word: F.when(F.size(word) > 0, F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(word) - 1), lambda i: through_masks(word, i)))))
    # posexplode would make the optimiser add a filter that computes the seeds twice more
    return (texts.select(id_col, F.posexplode_outer(seeds).alias("at", "seed")).where("seed is not null")
            .select(id_col, F.floor(F.col("at") / len(masks)).cast("int").alias("place"), "seed"))


def _best_window(item: Column, doc: Column, shift: Column) -> Column:
    """The most equal words in any window of the item laid over the document at ``shift``."""
    length = F.least(F.size(item), F.lit(WINDOW))
    word = lambda doc, i: F.when(i + shift >= 0, F.get(doc, i + shift))
    equal = let(doc, lambda d: F.transform(item, lambda w, i: F.coalesce(word(d, i) == w, F.lit(False)).cast("int")))
    total = lambda part: F.aggregate(part, F.lit(0), lambda n, one: n + one)
    return let(equal, lambda e: F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(item) - length + 1), lambda i: total(F.slice(e, i, length)))))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of benchmark items, replaced words tolerated.

    Takes (doc_id, text) and (item_id, text). Returns one row per document and
    item: doc_id, item_id, n_equal (equal words in the best window of
    ``WINDOW`` words), share (of that window), and doc_word (where the item would
    start in the document, from 0; negative if its beginning is missing). A pair is
    reported when the best window has a share of at least ``MIN_SHARE``.

    Null and empty texts match nothing. An item shorter than the window is compared
    over its whole length; one under ``SHORT`` words must occur word for word.
    Repeated rows give one result. Other columns are ignored. With an empty
    table on either side there are no rows.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").distinct()
    n_words = F.size(words(F.col("text")))
    whole = sorted(r[0] for r in items.select(n_words).where(n_words.between(1, SHORT - 1)).distinct().collect())
    seeds = _seeds(items, "item_id", whole, items=True).withColumnRenamed("place", "item_place")
    if seeds.count() <= MAX_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    hits = (_seeds(docs, "doc_id", whole).join(seeds, "seed")
            .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    item_words = items.select(F.col("item_id").alias("_item"), words(F.col("text")).alias("item"))
    length = F.least(F.size("item"), F.lit(WINDOW))
    return (hits.join(item_words, F.col("item_id").eqNullSafe(F.col("_item")))
            .join(docs.select(F.col("doc_id").alias("_doc"), "text"), F.col("doc_id").eqNullSafe(F.col("_doc")))
            .select("doc_id", "item_id", "shift", length.alias("length"),
                    _best_window(F.col("item"), words(F.col("text")), F.col("shift")).alias("n_equal"))
            .where(F.col("n_equal") >= MIN_SHARE * F.col("length"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("n_equal", (F.col("n_equal") / F.col("length")).alias("share"),
                                F.col("shift").alias("doc_word"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay."""
    found = find_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found.withColumnRenamed("doc_id", "_found"), F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")
