"""Judge page addresses by rules and, where none fits, by trust that spreads over links between hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from coursecat.llm.line_dedup import ascii_lower
from coursecat.operators.pinning import pin


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for pages of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
ROUNDS_PER_PIN = 5


def host_of(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of name and verdict of the longest rule that fits; NULL where none does."""
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                    F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def spread(edges: DataFrame, seeds: DataFrame, rounds: int, damping: float) -> DataFrame:
    """Personalised PageRank: ``host, rank`` after ``rounds`` steps along ``source, target`` edges.

    ``seeds`` (``host, rank``) get what is not passed on, and what hosts without
    links hold is lost. Edges are weighted by their number of pages. Ranks are
    summed before they move, so a host with very many links is no bottleneck.
    """
    total = edges.groupBy("source").agg(F.sum("pages").alias("all"))
    shares = pin(edges.join(total, "source").select("source", "target", (F.col("pages") / F.col("all")).alias("share")))
    ranks = seeds
    if shares.isEmpty():
        return seeds
    for step in range(1, rounds + 1):
        moved = (ranks.join(shares, ranks["host"] == shares["source"])
                 .select(F.col("target").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")))
        ranks = (moved.unionByName(seeds.select("host", (F.col("rank") * (1 - damping)).alias("rank")))
                 .groupBy("host").agg(F.sum("rank").alias("rank")))
        if step % ROUNDS_PER_PIN == 0:
            ranks = pin(ranks)
    return ranks


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               rules=RULES, rounds: int = 20, damping: float = 0.85, tolerance: float = 1.0) -> DataFrame:
    """Return id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest fitting rule decides. Other pages get the verdict of their host.
    Hosts are seeds of trust or distrust by the share of their pages that rules
    allow or block. Trust follows links, since good sites link to good ones;
    distrust goes against them, to those that link to bad sites. A host is blocked
    if it has more distrust than ``tolerance`` times its trust; a host that neither
    reaches is allowed. NULL and malformed addresses have an empty host and path.
    """
    fit = F.col("_fit")
    judged = (pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
              .withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    hosts = pin(judged.groupBy("host").agg(
        *[F.avg(F.when(fit["verdict"] == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block")]))
    link = F.explode(F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1))))
    edges = pin(pages.select(host_of(F.col(url_col)).alias("source"), link.alias("target"))
                .withColumn("target", ascii_lower(F.col("target"))).where("source != target and source != ''")
                .groupBy("source", "target").agg(F.count(F.lit(1)).alias("pages")))
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "pages")
    trust = spread(edges, hosts.where("allow > 0").select("host", F.col("allow").alias("rank")), rounds, damping)
    distrust = spread(back, hosts.where("block > 0").select("host", F.col("block").alias("rank")), rounds, damping)
    blocked = (distrust.withColumnRenamed("rank", "bad").join(trust.withColumnRenamed("rank", "good"), "host", "left")
               .where(F.col("bad") > tolerance * F.coalesce("good", F.lit(0.0))).select("host", F.lit("block").alias("_by_host")))
    return (judged.join(blocked, "host", "left")
            .select(id_col, "host", "path", fit["rule"].alias("rule"),
                    F.coalesce(fit["verdict"], "_by_host", F.lit("allow")).alias("verdict")))
