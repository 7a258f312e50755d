"""Source audit, packing and search against plain versions; all texts are made up for the tests."""

import json
import os
import random
import re
from collections import Counter, defaultdict
from math import floor, log
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.llm import divergence, packing, search

SCHEMA = "doc_id long, text string, lang string, source string, term string, block long"
WORDS = ["Ärger", "ONE", "two", "3rd", "it's", "x", "naïve", "the", "The", "a-b", "İx", "end."]


def rows(n=400):
    pick = random.Random(5)
    made = [(i, " ".join(pick.choices(WORDS + [f"w{i % 40}q"], range(13, 0, -1), k=pick.randint(1, 60))),
             pick.choice(["en", "fr", None]), pick.choice(["s1", "s1", "s2", "s3", None]), "t", 1) for i in range(n)]
    odd = [(n, None, "en", "s4", None, None), (n + 1, "", "de", "s1", None, None), (n + 2, "12 \n\t", None, None, None, None),
           (n + 3, "long " * 30_000, "en", "s2", None, None), (None, "one two", "en", "s1", None, None)]
    return [*made, *odd, made[0], made[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_audit(table):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in table:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 10]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(source, part, values):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            return {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order) if part == "pair" or i < 10}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            out |= ranked(s, "pair", [(o, sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept)) for o in groups if o != s])
            out |= ranked(s, "term", [(t, (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]])
    return out


@pytest.mark.parametrize("cells", [100_000, 7])
def test_source_audit_equals_a_plain_one(docs, monkeypatch, cells):
    monkeypatch.setattr(divergence, "_CELLS_TOGETHER", cells)
    found = [tuple(r) for r in divergence.audit_sources(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows())
    assert not divergence.audit_sources(docs.limit(0)).count()


def plain_search(table, items):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    counted = [(i, Counter(terms(text))) for i, text, *_ in table]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, c in counted:
            m = 25 + 75 * c.total() * n_docs // n_terms
            scores.append((-sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in terms(text) if c[t]), -1 if doc is None else doc))
        out += [(item, i + 1, None if d < 0 else d, -s) for i, (s, d) in enumerate(sorted(s for s in scores if s[0] < 0)[:10])]
    return out


@pytest.mark.parametrize("postings", [1_000_000, 300])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, postings):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", postings)
    items = {1: "The ONE naïve naïve w7q", 2: "two", 3: "", 4: None, 5: "unheard words", 6: "w1q w2q, it's 3rd\nlong", 7: " ".join(WORDS)}
    table = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    found = search.search(docs, table)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == plain_search(rows(), items)
    assert not search.search(docs.limit(0), table).count() and not search.search(docs, table.limit(0)).count()


def test_packing_keeps_every_id_once_without_padding(docs):
    from tokenizers import Tokenizer

    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    assert json.loads(definition)["model"]["type"] == "BPE"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    texts = [*rows(), *[(1000 + i, t, None, None, None, None) for i, t in enumerate(
        ["<|endoftext|> a<|startoftext|>b", "é É ́x", "a ́b\n\n c d\te  f", "ᄒ ᅡᆫ ﬁ  ", "don't  can 'll '", "日本語 のテキスト", "\r\nx\x85y z"])]]
    made = docs.sparkSession.createDataFrame(texts, SCHEMA).repartition(3)
    pieces = packing.pack(made, definition, 1).collect()
    expected = Counter()
    for i, text, *_ in texts:
        expected[i, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()] += 1
    by_document, by_sequence = defaultdict(dict), defaultdict(list)
    for p in pieces:
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
        if sum(i == p["doc_id"] for i, *_ in texts) == 1:
            by_document[p["doc_id"]][p["start"]] = bytes(p["ids"])
    assert sum(p["length"] for p in pieces) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    for i, parts in by_document.items():
        assert (i, b"".join(parts[s] for s in sorted(parts))) in expected
    for held in by_sequence.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at and length > 0
            at += length
        assert at <= packing.SEQUENCE and at & (at - 1) == 0
    assert not packing.pack(docs.where(F.lit(False)), definition, 1).count()


def test_packing_encodes_plain_words_together():
    encoder = packing._Encoder((Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8"))
    encode, calls = encoder.tokenizer.encode_batch_fast, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return encode(texts, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"{a}{b}tern{mark}" for a in "abcdefghij" for b in "klmnopqrst") for mark in ("", ",", ").")] + ["İ_ É= ß's. " + "x" * 80 + "!"]
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in encode(texts, add_special_tokens=False)]
    assert len(calls) < 10
