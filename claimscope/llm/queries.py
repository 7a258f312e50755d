"""Jobs over the text tables: each reads whole tables and returns its operator's full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import (backoff, bpe, chats, divergence, link_trust, merkle, near_duplicates, packing, ppm, search,
                            spaced_seeds, wavelet)
from claimscope.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    """The content of a file in the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprints of all documents, each compared with a spliced edit and its neighbour."""
    return merkle.compare_with_spliced(read_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """An allow or block verdict for every page, by rule or by trust along links."""
    return link_trust.judge_pages(read_table(spark, root, "pages"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and the place."""
    return spaced_seeds.find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """All maximal conversations as chat-formatted text."""
    return chats.render_conversations(read_table(spark, root, "conversations"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids in wavelet shards, read back as places, lengths and checksums."""
    return wavelet.stored_tokens(read_table(spark, root, "documents"), _tokenizer_file("byte_bpe_50k.json"), end_id=2)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """All documents through the byte-level BPE transducer and back."""
    return bpe.round_trip(read_table(spark, root, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, root, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    model = ppm.train(documents.where((remainder != 2) & F.col("lang").isNotNull()))
    held_out = documents.select("doc_id", (remainder == 2).alias("held_out"), "text")
    return ppm.identify(held_out, model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = backoff.score_with(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return divergence.audit_sources(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences, with checksums of their token ids."""
    return packing.piece_checksums(read_table(spark, root, "documents"), _tokenizer_file("word_bpe_49k.json"), end_id=1)


def search_results(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for every benchmark item by the words they share."""
    return search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
