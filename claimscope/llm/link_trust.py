"""URL filter: listed rules first, then trust and distrust carried along links.

Rules allow or block a host, its subdomains and a path below it. For the other
pages the host decides: personalised PageRank starts at the hosts of allowed
pages and follows links (good hosts link to good hosts); the same walk over
reversed links starts at the hosts of blocked pages (who links to bad hosts is
suspect). A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.session import checkpoint_root

#: (verdict, host, path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
MAX_ROUNDS = 24
ROUNDS_PER_CHECK = 4
TOLERANCE = 1e-3
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _LETTERS, _LETTERS.lower())


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in longest_first]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, share): links between different hosts; a source's shares add up to 1."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all(F.col("html"), F.lit(_HREF), F.lit(1))))
    links = (pages.where(F.col("html").contains("//")).select(F.col("host").alias("source"), targets.alias("target"))
             .withColumn("target", F.translate("target", _LETTERS, _LETTERS.lower()))
             .where("source <> target and source <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    return links.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of several walks at once.

    ``edges`` is (walk, source, target, share) and ``seeds`` (walk, host, seed).
    Returns (walk, host, score). Stops when the scores of all hosts together
    change by less than ``TOLERANCE`` or after ``MAX_ROUNDS`` rounds.
    """
    checkpoint_root(seeds.sparkSession)
    edges = edges.checkpoint()
    start = seeds.select("walk", "host", ((1 - DAMPING) * F.col("seed")).alias("score"))
    if edges.isEmpty():
        return start
    start = start.checkpoint()
    scores = start
    for round_ in range(1, MAX_ROUNDS + 1):
        carried = (edges.join(scores.withColumnRenamed("host", "source"), ["walk", "source"])
                   .select("walk", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score")))
        following = start.unionByName(carried).groupBy("walk", "host").agg(F.sum("score").alias("score"))
        if round_ % ROUNDS_PER_CHECK:
            scores = following
            continue
        following = following.checkpoint()
        change = (following.join(scores.withColumnRenamed("score", "old"), ["walk", "host"], "left")
                  .agg(F.sum(F.abs(F.col("score") - F.coalesce("old", F.lit(0.0))))).first()[0])
        scores = following
        if (change or 0.0) < TOLERANCE:
            break
    return scores


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every page.

    Takes (page_id, url, html) and returns page_id, host, path, rule, verdict,
    trust and distrust (the host's scores, null where no walk reached it).
    Without a rule, a page is blocked when its host's distrust is above its
    trust, and allowed otherwise.

    A null url, or one without ``://``, has an empty host and path and is
    allowed; null html has no links. Repeated rows are judged one by one. Other columns are
    ignored. An empty table gives no rows.
    """
    seen = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = seen.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    listed = (judged.where("fit is not null and host <> ''").groupBy("host", F.col("fit.verdict").alias("verdict"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = listed.groupBy("verdict").agg(F.sum("n").alias("total"))
    seeds = (listed.join(F.broadcast(totals), "verdict")
             .select(F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("walk"), "host",
                     (F.col("n") / F.col("total")).alias("seed")))
    links = host_links(seen)
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    into = back.groupBy("source").agg(F.sum("share").alias("total"))
    back = back.join(into, "source").select("source", "target", (F.col("share") / F.col("total")).alias("share"))
    edges = links.select(F.lit("trust").alias("walk"), "*").unionByName(back.select(F.lit("distrust").alias("walk"), "*"))
    scores = propagate(edges, seeds)
    hosts = scores.groupBy("host").agg(*[F.sum(F.when(F.col("walk") == w, F.col("score"))).alias(w) for w in ("trust", "distrust")])
    suspect = F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0))
    return judged.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
