"""Allowing and blocking pages by rules, and by the company their hosts keep.

Rules decide the pages they fit. For all others the link graph of hosts does:
trust spreads along links from hosts with allowed pages (who is linked from a
good host is likely good), distrust spreads against them from hosts with
blocked pages (who links to a bad host is likely bad). Both are personalised
PageRanks, computed in one pass per round over the edges between hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"(?i)href\s*=\s*[\"']?(https?://[^\"'\s>]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the beginning of a path, such as ``example.org/en/``;
    it fits the host and all its subdomains.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges between hosts, ``src`` to ``dst`` with a ``weight``.

    These are the absolute links in the pages. Each host is also tied both ways
    to its parent domain, whose owner answers for it.
    """
    links = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("url"))
    linked = links.select(F.col("host").alias("src"), host(F.col("url")).alias("dst"))
    labels = F.split("host", r"\.")
    chains = pages.select("host").distinct().select(
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("src")
    ).distinct()
    parent = F.regexp_extract("src", r"^[^.]*\.(.+\..+)$", 1)
    up = chains.select("src", parent.alias("dst"))
    both = linked.unionByName(up).unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))


#: Rounds between two looks at whether the ranks have settled.
ROUNDS_A_LOOK = 4


def spread(edges: DataFrame, seeds: DataFrame, keep: float, tolerance: float) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``seeds`` has ``host``, ``kind`` (``trust`` or ``distrust``) and ``mass``,
    its share of all judged pages. In each round a host passes on ``keep`` of
    what it has, by the weight of its edges: trust forwards, distrust backwards.
    Rounds end when the ranks of all hosts together change by less than
    ``tolerance``; as ``keep`` is below 1, they always settle.
    """
    steps = edges.select("src", "dst", "weight", F.lit("trust").alias("kind")).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit("distrust").alias("kind"))
    )
    out = steps.groupBy("src", "kind").agg(F.sum("weight").alias("out"))
    steps = stored(steps.join(out, ["src", "kind"]).select("src", "dst", "kind", (F.col("weight") / F.col("out")).alias("share")), "host_steps")
    start = stored(seeds.select("host", "kind", "mass"), "host_seeds")
    kept = start.select("host", "kind", (F.col("mass") * (1 - keep)).alias("mass"))
    rank, change = start, 1.0
    while change > tolerance:
        before = rank
        for _ in range(ROUNDS_A_LOOK):
            passed = steps.join(rank.withColumnRenamed("host", "src"), ["src", "kind"]).select(
                F.col("dst").alias("host"), "kind", (F.col("mass") * F.col("share") * keep).alias("mass")
            )
            rank = passed.unionByName(kept).groupBy("host", "kind").agg(F.sum("mass").alias("mass"))
        rank = stored(rank, "host_ranks")
        both = rank.unionByName(before.select("host", "kind", (-F.col("mass")).alias("mass"))).groupBy("host", "kind")
        change = both.agg(F.abs(F.sum("mass")).alias("change")).agg(F.sum("change")).first()[0] or 0.0
    return rank.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("mass")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("mass")).otherwise(0.0)).alias("distrust"),
    )


def judge_pages(
    pages: DataFrame, allow: list[str], block: list[str], keep: float = 0.85, threshold: float = 0.75, tolerance: float = 0.001
) -> DataFrame:
    """Give every page a verdict, ``allow`` or ``block``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns a row per row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (the longest that fits, or null), ``verdict``, ``trust`` and
    ``distrust`` (null for hosts that neither reaches). Where no rule fits, a
    host is blocked if distrust is more than ``threshold`` of what reaches it,
    and allowed otherwise. A null url, or one without ``://``, has an empty host
    and path and is allowed. Repeated rows repeat in the result.
    """
    url = F.col("url")
    placed = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), "html")
    placed = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), allow + block))
    decided = F.when(F.col("rule").isin(allow), "trust").when(F.col("rule").isin(block), "distrust")
    seeds = placed.select("host", decided.alias("kind")).where("kind is not null").groupBy("host", "kind").agg(F.count("*").alias("n"))
    seeds = stored(seeds, "judged_hosts")
    judged = seeds.agg(F.sum("n")).first()[0] or 1
    masses = seeds.select("host", "kind", (F.col("n") / judged).alias("mass"))
    hosts = spread(host_edges(placed), masses, keep, tolerance)
    distrusted = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    verdict = (
        F.when(F.col("kind") == "trust", "allow")
        .when(F.col("kind") == "distrust", "block")
        .when(distrusted, "block")
        .otherwise("allow")
    )
    return (
        placed.drop("html").withColumn("kind", decided).join(hosts, "host", "left")
        .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
    )
