"""Connected components, used to cluster badges and employee records.

Alternating large-star and small-star steps: every vertex hands its larger,
then its smaller neighbours to the smallest vertex it knows, until each
component is a star around its smallest vertex. The number of rounds grows
with the logarithm of the longest chain, not with its length. Each round ends
in a reliable checkpoint, so the plan stays short and a lost executor costs at
most one round. Joins are merge joins: broadcast tables of many rounds would
add up in the memory of the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from ``a`` to a smaller ``b``."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.join(least.hint("merge"), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least.hint("merge"), "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (treated
    as undirected). Ids may be of any orderable type. Edges with a null end
    are ignored.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    stars = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(stars)
    while seen[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return (
        vertices.select("id")
        .distinct()
        .join(stars.select(F.col("a").alias("id"), "b").hint("merge"), "id", "left")
        .select("id", F.coalesce("b", "id").alias("label"))
    )
