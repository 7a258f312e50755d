"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Documents with equal sets form a class and are
handled as one. Bands of MinHash values put classes that may be similar into
common buckets. A candidate pair is judged on its signature, batch by batch: it
is dropped as soon as the posterior probability of a sufficient similarity falls
below ``MISS``. Survivors are verified on their full sets.

A bucket with n members has n * n / 2 pairs, but one component needs only n - 1
links. So each class is first compared with one other only, the class of lowest hash
that most of its buckets hold. Where a bucket then still has several components, each
member is compared with its most similar partner of another component. Only between
components that stay apart are all pairs compared. This is done in tiles of bounded
size that spread over tasks. A tile holds the full sets, so it verifies its pairs itself
and passes on only the links that join components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.components import connected
from claimscope.llm.words import hashed_words, mix, row_slices, shingled
from claimscope.session import saved

SHINGLE = 5
PERCENT = 75
HASHES, BAND, BATCH = 128, 4, 32
MISS = 1e-3
TILE = 1024
MAX_BROADCAST_IDS = 1_000_000
ALL_HASHES = 512  # where unlike documents crowd a bucket, the first HASHES cannot tell them apart
_FACTORS = mix(np.arange(1, ALL_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def fewest_matches(seen: int) -> int:
    """The fewest equal values among ``seen`` with which a pair is kept.

    With a uniform prior, m matches among n values leave the similarity with a
    beta distribution; its upper tail is a sum of binomial probabilities.
    """
    t, tail = PERCENT / 100, 0.0
    for m in range(seen + 1):
        tail += comb(seen + 1, m) * t ** m * (1 - t) ** (seen + 1 - m)
        if tail >= MISS:
            return m
    return seen


_NEEDED = {seen: fewest_matches(seen) for seen in range(BATCH, ALL_HASHES + 1, BATCH)}


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    values, bounds = shingled(*hashed_words(texts), SHINGLE)
    return [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]


def _min_hashes(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """One row of MinHash values per set; an empty set has zeros."""
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    least = np.zeros((len(sets), hashes), np.uint32)
    if len(full):
        values, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
        for k, factor in enumerate(_FACTORS[:hashes]):
            least[full, k] = np.minimum.reduceat((values * factor >> np.uint64(32)).astype(np.uint32), starts)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, two sums that identify the set, band keys and low bytes of the MinHash values."""
    for whole in batches:
        for at, end in row_slices(whole["text"]):
            batch = whole.slice(at, end - at)
            sets = shingle_sets(batch["text"])
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            least = _min_hashes(sets, HASHES)
            sums = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                values = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                sums[0, full] = np.add.reduceat(values, starts)
                sums[1, full] = np.add.reduceat(mix(values), starts)
            bands = np.zeros((len(sets), HASHES // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands + least[:, k::BAND] + np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
            sketch = least.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())), pa.array([row.tobytes() for row in sketch], pa.binary()),
            ], ["doc_id", "n_shingles", "sum1", "sum2", "bands", "sketch"])


def _survivors(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the aligned sketches stay possible through all batches of the signature."""
    alive, matches = np.arange(len(one)), np.zeros(len(one), np.int64)
    for seen in range(BATCH, one.shape[1] + 1, BATCH):
        part = slice(seen - BATCH, seen)
        matches = matches + (one[alive, part] == other[alive, part]).sum(1)
        keep = matches >= _NEEDED[seen]
        alive, matches = alive[keep], matches[keep]
    return alive


def _sketches(column: pd.Series, hashes: int = HASHES) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, hashes)


def _screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        yield pairs.iloc[_survivors(_sketches(pairs["sketch_a"]), _sketches(pairs["sketch_b"]))][["a", "b"]]


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        similar = []
        for one, other in zip(pairs["set_a"], pairs["set_b"]):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            shared = len(np.intersect1d(one, other, assume_unique=True))
            similar.append(100 * shared >= PERCENT * (len(one) + len(other) - shared))
        yield pairs.loc[similar, ["a", "b"]]


def _similar(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of ``others`` are similar enough to the set ``one``; all are sorted and not empty."""
    sizes, values = np.array([len(o) for o in others]), np.concatenate(others)
    hits = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= PERCENT * (len(one) + sizes - shared)


def _compare_tiles(batches: Iterator[pd.DataFrame], best: bool = False) -> Iterator[pd.DataFrame]:
    """Links that join the components of each tile; rows come sorted by tile.

    ``best`` gives the likely partner of each row instead, which is still to be verified.
    """
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            tile = rows[["key", "left", "right"]].to_numpy()
            cuts = np.flatnonzero((tile[1:] != tile[:-1]).any(1)) + 1
            whole = int(cuts[-1]) if len(cuts) else 0
            yield _tile_pairs(rows.iloc[:whole], np.concatenate([[0], cuts])[:-1] if whole else [], cuts, best)
            rest = rows.iloc[whole:]
    if rest is not None and len(rest):
        yield _tile_pairs(rest, [0], [len(rest)], best)


def _tile_pairs(rows: pd.DataFrame, starts, ends, best: bool) -> pd.DataFrame:
    if not len(rows):
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    ids, component, sizes = (rows[c].to_numpy(copy=True) for c in ("id", "component", "n_shingles"))
    block, left, right = (rows[c].to_numpy() for c in ("block", "left", "right"))
    sketch, found = _sketches(rows["sketch"], ALL_HASHES), []
    score, partner = np.zeros(len(rows), np.int64), np.arange(len(rows))
    sets = [] if best else [np.frombuffer(s, np.uint64) for s in rows["set"]]
    for a, b in zip(starts, ends):
        for i in range(a, b):
            other = np.arange(i + 1, b)
            small, large = np.minimum(sizes[i], sizes[other]), np.maximum(sizes[i], sizes[other])
            wanted = (component[other] != component[i]) & (100 * small >= PERCENT * large)
            if left[i] != right[i]:  # pairs inside one block belong to that block's own tile
                wanted &= block[other] != block[i]
            other = other[wanted]
            if len(other):
                other = other[_survivors(np.broadcast_to(sketch[i], (len(other), ALL_HASHES)), sketch[other])]
            if len(other) and best:
                matches = (sketch[i] == sketch[other]).sum(1)
                closer = matches > score[other]
                score[other[closer]], partner[other[closer]] = matches[closer], i
                if matches.max() > score[i]:
                    score[i], partner[i] = matches.max(), other[matches.argmax()]
            elif len(other):
                other = other[_similar(sets[i], [sets[k] for k in other])]
                joined, first = np.unique(component[other], return_index=True)
                found.append(np.stack([np.full(len(first), ids[i]), ids[other[first]]], 1))
                component[a:b][np.isin(component[a:b], joined)] = component[i]
    if best:
        paired = np.flatnonzero(score)
        found.append(np.stack([ids[paired], ids[partner[paired]]], 1))
    pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0) if found else np.zeros((0, 2), np.int64)
    return pd.DataFrame(pairs, columns=["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate component of every document.

    Takes (doc_id, text) and returns doc_id, n_shingles, component_id (the
    smallest doc_id that links reach, itself included), kept (whether the document
    is that one) and class_id (the smallest doc_id with the same set of shingles).

    Words are runs without white space, A-Z lower-cased. A text of fewer than five
    words is one shingle. A null or empty text has no shingles and is linked with
    nothing. Rows without doc_id are linked with nothing, have no component and
    are kept. Repeated rows get equal results. Other columns are ignored. An empty
    table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, sketch binary"), "signatures")
    same = ["n_shingles", "sum1", "sum2"]
    listed = signed.where("doc_id is not null and n_shingles > 0")
    classes = listed.groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    members = saved(listed.select("doc_id", *same).join(classes, same).select("doc_id", "class_id").distinct(), "classes")
    heads = signed.join(members.where("doc_id = class_id").select("doc_id"), "doc_id").dropDuplicates(["doc_id"])

    links = _links(texts, saved(heads.select(F.col("doc_id").alias("id"), "n_shingles", "bands", "sketch"), "class-signatures"))
    joined = members.join(links.select(F.col("node").alias("class_id"), "component"), "class_id", "left").select(
        F.col("doc_id").alias("_doc"), "class_id", F.coalesce("component", "class_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(joined, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        F.coalesce("class_id", "doc_id").alias("class_id"))


def _links(texts: DataFrame, heads: DataFrame) -> DataFrame:
    """(node, component) over the classes that are linked with a smaller one."""
    in_bands = heads.select("id", F.explode("bands").alias("key"))
    counts = in_bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = saved(in_bands.join(counts, "key"), "buckets")
    ids = crowded.select("id").distinct()
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at, end in row_slices(whole["text"]):
                batch = whole.slice(at, end - at)
                found = shingle_sets(batch["text"])
                yield pa.RecordBatch.from_arrays([
                    batch["id"], pa.array([s.tobytes() for s in found], pa.binary()),
                    pa.array([row.tobytes() for row in _min_hashes(found, ALL_HASHES).astype(np.uint8)], pa.binary())],
                    ["id", "set", "sketch"])

    full = saved(texts.withColumnRenamed("doc_id", "id").join(ids, "id").mapInArrow(sets, "id long, set binary, sketch binary")
                 .dropDuplicates(["id"]), "shingle-sets")
    sketches, sizes = heads.select("id", "n_shingles", "sketch"), heads.select("id", "n_shingles")

    def both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs

    def verified(pairs: DataFrame) -> DataFrame:
        return both(pairs.distinct(), full, "set").mapInPandas(_verify, "a long, b long")

    def named(placed: DataFrame) -> DataFrame:
        sized = both(_one_each(placed), sketches, "sketch", "n_shingles").where(
            100 * F.least("n_shingles_a", "n_shingles_b") >= PERCENT * F.greatest("n_shingles_a", "n_shingles_b"))
        return verified(sized.mapInPandas(_screen, "a long, b long"))

    def tiled(placed: DataFrame, best: bool = False) -> DataFrame:
        blocks = F.ceil(F.col("n") / TILE).cast("int")
        mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        tiles = (placed.withColumn("blocks", blocks).withColumn("block", mine)
                 .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
                 .select("key", "id", "component", "block", F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"))
                 .join(sizes, "id").join(full.drop("set") if best else full, "id").repartition("key", "left", "right").sortWithinPartitions("key", "left", "right"))
        pairs = tiles.mapInPandas(partial(_compare_tiles, best=best), "a long, b long")
        return verified(pairs) if best else pairs

    edges, placed = None, crowded.withColumn("component", F.col("id"))
    for links in (named, partial(tiled, best=True), tiled):
        found = saved(links(placed), "links")
        edges = found if edges is None else edges.unionByName(found)
        components = connected(edges)
        placed = saved(_placed(crowded, components), "open-buckets")
    return components


def _one_each(placed: DataFrame) -> DataFrame:
    """One pair (a, b) per class at most.

    Each bucket names its class of lowest hash. A class takes the one from another
    component that most of its buckets name, which is likely to be similar.
    """
    order = F.xxhash64("id")
    centres = placed.groupBy("key").agg(F.min_by(F.struct("id", "component"), order).alias("centre"))
    named = (placed.join(centres, "key").where("component <> centre.component").groupBy("id", F.col("centre.id").alias("other"))
             .agg(F.count(F.lit(1)).alias("buckets")))
    partner = named.groupBy("id").agg(F.max_by("other", F.struct("buckets", F.xxhash64("other"))).alias("other"))
    return partner.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _placed(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one component, with the component."""
    rows = crowded.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return rows.join(mixed.select("key"), "key")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate component; all columns stay."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
