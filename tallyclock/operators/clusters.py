"""Clusters of badges and of employee records, from connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecalc import MICROS_PER_SECOND
from ..workspace import ensure_checkpoint_dir
from .graph import connected_components

# Reads of two badges at one terminal this close together count as together.
BUDDY_SECONDS = 5
# Days a pair must punch together on to be linked.
BUDDY_MIN_DAYS = 5


def buddy_links(clean: DataFrame, seconds: int = BUDDY_SECONDS, min_days: int = BUDDY_MIN_DAYS) -> DataFrame:
    """Badge pairs (``a < b``) punching together at one terminal on ``min_days``+ days.

    Each read looks back over the last ``seconds`` at its terminal, so every
    punch moves once, and pairs only arise between reads close in time. Copies
    of a punch change nothing.
    """
    width = seconds * MICROS_PER_SECOND
    at = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("datetime"))
    reads = clean.where("device_id is not null and datetime is not null").select("employee_id", "device_id", "punch_date", at.alias("at"))
    just_before = Window.partitionBy("device_id", "punch_date").orderBy("at").rangeBetween(-width, Window.currentRow)
    met = reads.withColumn("met", F.collect_set("employee_id").over(just_before))
    pairs = met.select("device_id", "punch_date", "employee_id", F.explode("met").alias("other")).where("employee_id != other")
    pairs = pairs.select("device_id", "punch_date", F.least("employee_id", "other").alias("a"), F.greatest("employee_id", "other").alias("b"))
    days = pairs.distinct().repartition("a", "b").groupBy("a", "b").agg(F.countDistinct("punch_date").alias("days"))
    return days.where(F.col("days") >= min_days)


def buddy_punch_clusters(clean: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(clean.sparkSession)
    # Read several times below; few pairs meet on so many days.
    links = buddy_links(clean).checkpoint()
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    comp = connected_components(vertices, edges)
    degree = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("links")
    )
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    out = comp.join(sizes, "label").join(degree, "id")
    return out.where(F.col("cluster_size") >= 2).select(
        F.col("id").alias("employee_id"),
        F.col("label").alias("cluster_id"),
        "cluster_size",
        "links",
    )


def normalized_name():
    """Name compared for identity: trimmed, inner white space collapsed, lower case."""
    return F.lower(F.trim(F.regexp_replace(F.col("name"), r"\s+", " ")))


def employee_identity_clusters(employees: DataFrame) -> DataFrame:
    """Resolve employee rows into persons.

    Rows sharing a badge, or sharing a normalized name and a department, are
    the same person, transitively. Each group is linked as a star to its
    smallest id, so edges grow with rows, never with pairs.
    """
    e = employees.select(F.col("id").cast("long").alias("id"), "employee_id", "name", "department")
    by_badge = e.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.min("id").alias("_hub"))
    e_badge = e.join(by_badge, "employee_id").select(F.col("id").alias("src"), F.col("_hub").alias("dst"))
    named = e.where(F.col("name").isNotNull() & F.col("department").isNotNull()).withColumn("_nn", normalized_name())
    by_name = named.groupBy("_nn", "department").agg(F.min("id").alias("_hub"))
    e_name = named.join(by_name, ["_nn", "department"]).select(F.col("id").alias("src"), F.col("_hub").alias("dst"))
    edges = e_badge.unionByName(e_name)
    comp = connected_components(e.select("id"), edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("person_size"))
    return (
        e.join(comp, "id")
        .join(sizes, "label")
        .select("id", "employee_id", F.col("label").alias("person_id"), "person_size")
    )
