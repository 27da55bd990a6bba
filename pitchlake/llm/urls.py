"""URL filters: rules on hosts and paths, and trust that spreads along links for the rest.

A rule such as `example.org/es/` fits a host and its subdomains where the path
starts as the rule's; the longest one decides.  Pages without a rule are judged
by their host.  Trust starts at hosts with allowed pages and follows links;
distrust starts at hosts with blocked pages and goes back along links, to those
that point there.  Both are personalised PageRanks over host edges.  A host's
edges are the links of its pages and one with its parent domain either way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.session import materialize

#: (host and path, verdict)
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: Mass is passed on until this share of it is left.
LEFT = 0.01
DAMPING = 0.85
#: A host is blocked when its distrust exceeds its trust so many times.
EXCESS = 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for texts without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null; of equal ones a block wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[1] == "block")):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges (source, target) between hosts, from pages with host and html."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).select(
        "source", F.translate("target", UPPER, LOWER).alias("target"))
    parents = pages.select("host").distinct().select("host", F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("parent"))
    up = parents.select(F.col("host").alias("source"), F.col("parent").alias("target"))
    down = parents.select(F.col("parent").alias("source"), F.col("host").alias("target"))
    return reduce(DataFrame.union, [links, up, down]).filter("source <> '' and target <> '' and source <> target").distinct()


def host_trust(edges: DataFrame, seeds: DataFrame, left: float = LEFT) -> DataFrame:
    """(host, trust, distrust) from seeds (host, kind, weight).

    kind is `allow` or `block`; a weight is a number of pages, so both kinds of mass compare.
    In each round a host keeps a part of the mass that reached it and passes the rest on.  The ranks
    have settled when no more than the share `left` of all mass is on its way.
    """
    ways = edges.select(F.lit("allow").alias("kind"), "source", "target").union(
        edges.select(F.lit("block"), F.col("target"), F.col("source")))
    degrees = ways.groupBy("kind", "source").agg(F.count("*").alias("degree"))
    ways = materialize(ways.join(degrees, ["kind", "source"]), "host-edges")
    moving = materialize(seeds.select("host", "kind", F.col("weight").cast("double").alias("mass")), "ranks")
    ranks, total = moving, moving.agg(F.sum("mass")).first()[0] or 0.0
    while (moving.agg(F.sum("mass")).first()[0] or 0.0) > left * total:
        passed = ways.join(moving.withColumnRenamed("host", "source"), ["kind", "source"]).select(
            F.col("target").alias("host"), "kind", (DAMPING * F.col("mass") / F.col("degree")).alias("mass"))
        moving = materialize(passed.groupBy("host", "kind").agg(F.sum("mass").alias("mass")), "ranks")
        ranks = ranks.union(moving)
    ranks = ranks.withColumn("mass", (1 - DAMPING) * F.col("mass"))
    return ranks.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(name)
                                       for kind, name in (("allow", "trust"), ("block", "distrust"))])


def judged_pages(pages: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """For each row of pages (page_id, url, html): page_id, host, path, rule, verdict, trust and distrust.

    Null urls and html are taken as empty.  An empty host has no rule, no edges
    and no seeds, and is allowed like every host that neither kind of mass reaches.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parts.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules).alias("r"))
    seeds = ruled.filter("r is not null").groupBy("host", F.col("r.verdict").alias("kind")).agg(F.count("*").alias("weight"))
    trust = host_trust(host_edges(parts), seeds)
    by_host = F.when(F.col("distrust") > EXCESS * F.col("trust"), "block").otherwise("allow")
    return ruled.join(trust, "host", "left").select(
        "page_id", "host", "path", "r.rule", F.coalesce("r.verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page with the rule that fits its url and the verdict on it."""
    return judged_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
