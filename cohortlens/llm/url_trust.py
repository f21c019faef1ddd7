"""Allow and block decisions for page URLs: fixed rules first, then trust spread over a host graph.

A rule names a host and the start of a path. It fits the host and all its subdomains, and the longest
fitting rule decides. For other pages, the decision is made per host from two personalised PageRanks:

- trust starts at hosts with allowed pages and follows links forward, since trusted sites rarely link
  to bad ones;
- distrust starts at hosts with blocked pages and follows links backward, since what links to bad
  sites is suspect.

A host is blocked when its distrust is larger than its trust and also has substance: a third rank,
with one seed on every host that has a blocked page, must reach ``LEAST_SHARE`` of what the host would
get if every host had one. A host with a blocked page reaches that by itself. One without gets there by
links to blocked hosts, or when much of its domain is blocked, but not by a few blocked hosts among many
under the same domain. The share doesn't depend on how rare blocked pages are elsewhere.

Nodes are hosts and the domains above them. Edges are absolute links found in the pages, and each host is tied to its parent domain both
ways, so that sites under one owner share what is known of them. Neither is known for a host out of
reach of every seed; it is allowed.

Each round of spreading passes on ``DAMPING`` of what the round before moved, so the number of rounds
follows from ``TOLERANCE``, the share of all seeds that may still be on its way at the end.

A NULL URL, or one without ``://``, has an empty host and path. NULL pages have no links.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.workspace import stored

# (host, start of path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DAMPING = 0.7
TOLERANCE = 1e-6
TIE_WEIGHT = 1.0
LEAST_SHARE = 0.1
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL."""
    found = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _parent(host: Column) -> Column:
    """The domain above a host; NULL for a top-level one."""
    return F.when(host.contains("."), F.regexp_replace(host, r"^[^.]*\.", ""))


def host_edges(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w) between hosts and domains, each source's weights adding up to 1."""
    every_domain = "transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))"
    above = hosts.select(F.explode(F.expr(every_domain)).alias("host")).where("host != ''").distinct()
    ties = above.select(F.col("host").alias("src"), _parent(F.col("host")).alias("dst")).where("dst IS NOT NULL")
    both = ties.unionAll(ties.select("dst", "src")).withColumn("w", F.lit(TIE_WEIGHT))
    edges = links.unionAll(both).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    totals = edges.groupBy("src").agg(F.sum("w").alias("total"))
    return edges.join(totals, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("w"))


def spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank of several kinds at once. ``seeds`` has (kind, host, seed), ``edges``
    (kind, src, dst, w); returns (kind, host, rank)."""
    rank = seeds.select("kind", "host", F.col("seed").alias("rank"))
    rounds = math.ceil(math.log(TOLERANCE) / math.log(DAMPING))
    for k in range(1, rounds + 1):
        passed = (
            rank.join(edges, (rank["kind"] == edges["kind"]) & (rank["host"] == edges["src"]))
            .select(rank["kind"], F.col("dst").alias("host"), (DAMPING * F.col("rank") * F.col("w")).alias("rank"))
        )
        back = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("rank"))
        rank = passed.unionAll(back).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if k % 5 == 0 or k == rounds:
            rank = stored(rank, "host-ranks")
    return rank


def judge_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", rules: tuple = RULES) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict``, and the
    host's ``trust`` and ``distrust``."""
    host, path = url_parts(F.col(url_column))
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    links = F.regexp_extract_all(F.coalesce(html_column, F.lit("")), F.lit(_LINK), F.lit(1))
    judged = stored(
        pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), F.array_distinct(links).alias("links"))
        .withColumn("fit", fit),
        "judged-urls",
    )
    found = judged.where("host != ''").select(F.col("host").alias("src"), F.explode("links").alias("dst"))
    found = found.select("src", F.translate("dst", _UPPER, _UPPER.lower()).alias("dst")).where("src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    known = judged.where("host != ''").groupBy("host").agg(F.count_if(F.col("fit.verdict") == "allow").alias("allow"), F.count_if(F.col("fit.verdict") == "block").alias("block"))
    known = stored(known, "host-verdicts")

    forward = host_edges(known.select("host").unionAll(found.select(F.col("dst").alias("host"))), found)
    backward = forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
    sums = backward.groupBy("src").agg(F.sum("w").alias("total"))
    backward = backward.join(sums, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("w"))
    edges = stored(forward.withColumn("kind", F.lit("trust")).unionAll(backward.withColumn("kind", F.explode(F.array(*map(F.lit, ("distrust", "blocked", "every")))))), "host-edges")

    counts = known.select("host", F.explode(F.create_map(F.lit("trust"), F.col("allow"), F.lit("distrust"), F.col("block"))).alias("kind", "n")).where("n > 0")
    totals = counts.groupBy("kind").agg(F.sum("n").alias("total"))
    even = known.select("host", F.explode(F.when(F.col("block") > 0, F.array(F.lit("blocked"), F.lit("every"))).otherwise(F.array(F.lit("every")))).alias("kind"))
    seeds = counts.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("seed"))
    seeds = stored(seeds.unionAll(even.select("kind", "host", F.lit(1.0).alias("seed"))), "host-seeds")
    rank_of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    ranks = spread(seeds, edges).groupBy("host").agg(*map(rank_of, ("trust", "distrust", "blocked", "every")))
    by_host = F.when((F.col("distrust") > F.col("trust")) & (F.col("blocked") >= LEAST_SHARE * F.col("every")), "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        F.col("id").alias(id_column), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"), "trust", "distrust"
    )
