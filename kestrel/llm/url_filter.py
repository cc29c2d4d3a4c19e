"""Judge pages by url rules and, where no rule fits, by how trust and distrust spread over the host graph.

Rules name a host and a path prefix. Hosts with allowed pages are trusted seeds and hosts with blocked
pages distrusted ones. Personalised PageRank carries trust along the edges and distrust against them (who
links to a blocked host is suspect), and each host is judged by the share of trust in what reached it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import read_table
from kestrel.session import checkpoint_root

# (host, path, verdict): a rule fits its host and every subdomain, for paths that start with its path.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DAMPING = 0.85
ROUNDS = 8
MIN_TRUST = 0.5

HOST_PATTERN = r"(?s)^.*?://([^/?#]*)"
PATH_PATTERN = r"(?s)^.*?://[^/?#]*([^?#]*)"
LINK_PATTERN = r"""(?i)\shref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_PATTERN, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PATH_PATTERN, 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null."""
    found = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges src -> dst with each source's weights adding up to 1.

    ``pages`` has host and html. An absolute link in a page is an edge between the two hosts. A host and
    its parent domain are joined both ways, so that sites of one owner share their standing even where
    pages link only within their host.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK_PATTERN), F.lit(1))).alias("to")).select(
        F.col("host").alias("src"), F.translate("to", UPPER, LOWER).alias("dst")
    )
    labels = F.split("host", r"\.")
    ancestors = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    up = (
        links.select(F.col("dst").alias("host")).union(pages.select("host")).distinct()
        .where(F.size(labels) > 2)
        .select(F.explode(ancestors).alias("src"))
        .distinct()
        .withColumn("dst", F.regexp_replace("src", r"^[^.]*\.", ""))
        .where(F.col("dst").contains("."))
    )
    both = up.union(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    counted = links.union(both).where("src != '' AND dst != '' AND src != dst").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("links")
    )
    return counted


def spread_trust(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust per host: two personalised PageRanks, run side by side as two walks.

    ``edges`` has src, dst and links; ``seeds`` has host, trusted and blocked (seed pages of each kind).
    The trust walk follows the edges from trusted seeds; the distrust walk follows them backwards from
    blocked seeds. Ranks are saved every round, so that neither the plan nor a recovery grows.
    """
    checkpoint_root(edges.sparkSession)
    steps = edges.select(F.lit("trust").alias("walk"), "src", "dst", "links").union(
        edges.select(F.lit("distrust"), F.col("dst"), F.col("src"), "links")
    )
    out = steps.groupBy("walk", "src").agg(F.sum("links").alias("all"))
    steps = steps.join(out, ["walk", "src"]).select("walk", "src", "dst", (F.col("links") / F.col("all")).alias("share")).checkpoint()
    start = seeds.select(F.lit("trust").alias("walk"), "host", F.col("trusted").alias("pages")).union(
        seeds.select(F.lit("distrust"), "host", "blocked")
    ).where("pages > 0")
    total = start.groupBy("walk").agg(F.sum("pages").alias("all"))
    start = start.join(F.broadcast(total), "walk").select("walk", "host", (F.col("pages") / F.col("all")).alias("rank")).checkpoint()
    home = start.withColumn("rank", F.col("rank") * (1 - damping))
    ranks = start
    for _ in range(rounds):
        moved = ranks.withColumnRenamed("host", "src").join(steps, ["walk", "src"]).select(
            "walk", F.col("dst").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")
        )
        ranks = moved.union(home).groupBy("walk", "host").agg(F.sum("rank").alias("rank")).checkpoint()
    of = lambda walk: F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("rank"))), F.lit(0.0)).alias(walk)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules=RULES, min_trust: float = MIN_TRUST) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, and the host's trust share.

    ``pages`` has page_id, url and html. The longest fitting rule decides. Otherwise a host is blocked if
    less than ``min_trust`` of the rank that reached it is trust; a host that neither walk reached, or a
    url without a host, is allowed. Null urls have an empty host and path; null html has no links.
    Repeated pages are judged one by one.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = located.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    count_of = lambda verdict: F.count(F.when(F.col("match.verdict") == verdict, 1))
    seeds = ruled.groupBy("host").agg(count_of("allow").alias("trusted"), count_of("block").alias("blocked"))
    spread = spread_trust(host_edges(located), seeds)
    trust = spread.select("host", (F.col("trust") / (F.col("trust") + F.col("distrust"))).alias("trust_share"))
    fallback = F.when(F.col("trust_share") < min_trust, "block").otherwise("allow")
    return ruled.drop("html").join(trust, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), fallback).alias("verdict"), "trust_share",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page of the crawl."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
