"""Document fingerprints: a Merkle tree over clauses, paragraphs and sections.

Sections are separated by blank lines, paragraphs by line ends, and a paragraph
is cut into clauses after punctuation, so that an edit inside a long paragraph
touches few leaves. A long clause is cut further, after words that their own hash
picks: the cuts depend on nothing but the words, so an edit does not move the others. Each node's hash covers its children's hashes. Equal roots
mean equal texts; where roots differ, comparing a level shows which sections,
paragraphs or clauses were edited.

A fingerprint is text: root, section, paragraph and clause hashes, the levels
parted by ``|`` and the hashes of a level by ``.``. The root is 128 bits wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.columns import let
from claimscope.operators.ranking import global_position
from claimscope.session import saved

SECTIONS = r"\n[ \t\r]*\n"
PARAGRAPHS = r"\n"
CLAUSES = r"(?<=[.,;:!?|])"
#: In a long clause a piece ends after each character that is no ASCII letter, so also within scripts without spaces
PIECES = r"(?<=[^A-Za-z])"
LONG = 60
ONE_IN = 8
_CUT = "\x01"
_LEVELS = {"root": 0, "section": 1, "paragraph": 2, "clause": 3}


def _short(value: Column) -> Column:
    return F.substring(F.md5(value), 1, 8)


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, ".")


def _cut_long(clause: Column) -> Column:
    """The clause as an array of parts, more than one if it is long."""
    marked = F.transform(F.split(clause, PIECES), lambda piece: F.when(
        F.pmod(F.xxhash64(piece), F.lit(ONE_IN)) == 0, F.concat(piece, F.lit(_CUT))).otherwise(piece))
    return F.when(F.length(clause) > LONG, F.split(F.array_join(marked, ""), rf"(?<={_CUT})(?!\z)")).otherwise(F.array(clause))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; null counts as empty text."""
    clauses_of = lambda p: F.transform(F.flatten(F.transform(F.split(p, CLAUSES), _cut_long)), _short)
    tree_of = lambda t: F.transform(F.split(t, SECTIONS), lambda s: F.transform(F.split(s, PARAGRAPHS), clauses_of))
    parents_of = lambda tree: F.transform(tree, lambda s: F.transform(s, lambda p: _short(_joined(p))))
    return let(F.coalesce(text, F.lit("")), lambda t: let(tree_of(t), lambda tree: let(
        parents_of(tree), lambda paragraphs: let(
            _joined(F.transform(paragraphs, lambda s: _short(_joined(s)))), lambda sections: F.concat_ws(
                # the text's own hash joins the root: the 32-bit hashes below it could collide
                "|", F.md5(F.concat(sections, F.lit("|"), F.md5(t))), sections,
                _joined(F.flatten(paragraphs)), _joined(F.flatten(F.flatten(tree))))))))


def branch_hashes(print_: Column, level: str) -> Column:
    """The hashes of one level (root, section, paragraph or clause), in text order."""
    return F.split(F.split(print_, r"\|")[_LEVELS[level]], r"\.")


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct clauses that two fingerprints have in common, 0 to 1 (1 for equal texts)."""
    clauses = lambda x: F.array_distinct(branch_hashes(x, "clause"))
    dice = let(clauses(one), lambda a: let(
        clauses(other), lambda b: 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))))
    return F.when(one == other, F.lit(1.0)).otherwise(dice)


def edited_branches(one: Column, other: Column, level: str = "paragraph") -> Column:
    """Positions (from 0) of the first text's branches that the second one lacks."""
    return let(branch_hashes(other, level), lambda theirs: F.filter(
        F.transform(branch_hashes(one, level), lambda h, i: F.when(~F.array_contains(theirs, h), i)),
        lambda i: i.isNotNull()))


def compare_with_spliced(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a spliced edit of it, and compare them.

    Takes (doc_id, text). The edit replaces the last half of a text's code points
    by the first as many of the next document's, in descending doc_id order and
    from the last document back to the first. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and
    edited_paragraphs (positions of the paragraphs that the edit changed).

    A null text counts as empty. Repeated rows count once; texts that share a
    doc_id follow each other in an arbitrary fixed order, and null ids come last.
    A single document is its own next. Other columns are ignored. An empty table
    gives no rows.
    """
    whole = F.coalesce("text", F.lit(""))
    key = F.md5(F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), whole)).alias("key")
    ids = docs.select("doc_id", key, F.length(whole).cast("long").alias("n_chars")).distinct()
    order = saved(global_position(ids, [F.desc_nulls_last("doc_id"), F.col("key")]), "document-order")
    next_position = (F.col("position") % F.lit(max(order.count(), 1)) + 1).alias("position")
    follows = order.select("doc_id", F.col("key").alias("of_key"), "n_chars", next_position).join(
        order.select("position", "key"), "position")
    # both joins read this one shuffle of the texts
    texts = docs.select(key, whole.alias("text")).groupBy("key").agg(F.first("text").alias("text"))
    heads = follows.join(texts, "key").select(
        F.col("of_key").alias("key"), "doc_id", "n_chars", F.expr("substring(text, 1, cast(n_chars div 2 as int))").alias("head"),
        fingerprint(F.col("text")).alias("next_fingerprint"))
    edited = F.concat(F.expr("substring(text, 1, cast(n_chars - n_chars div 2 as int))"), F.col("head"))
    rows = heads.join(texts, "key").select(
        "doc_id", "n_chars", F.sha2(edited, 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"), "next_fingerprint")
    prints = F.col("fingerprint"), F.col("edited_fingerprint")
    return rows.select("doc_id", "n_chars", "edited_sha256", *prints,
                       likeness(*prints).alias("near_edited"),
                       likeness(prints[0], F.col("next_fingerprint")).alias("near_next"),
                       edited_branches(*prints).alias("edited_paragraphs"))
