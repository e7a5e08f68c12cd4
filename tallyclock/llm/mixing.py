"""Mixing sources to target weights, without sorting the corpus.

Every document has a fixed pseudo-random hash. A source whose target is 1.4
times its size takes every document once and those with the smallest hashes
once more, up to a threshold. The threshold comes from a histogram: word
counts summed by source and leading bits of the hash, of which only the
bucket that holds the boundary is split further. The mix is then a filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import WORD, full_text, stored

#: Hash bits by which a histogram splits a bucket, and how often it is refined.
BITS, LEVELS = 10, 4


def source_targets(sizes: DataFrame, weights: list[float], max_repeat: float) -> DataFrame:
    """Words each source gives to a mix as large as the corpus.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    the order of their names, a null one last, get the ``weights`` in turn.
    No target exceeds ``max_repeat`` times the source's size; what a source
    cannot give is shared among the others by weight. The windows run over
    one row per source, never over documents.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    most = F.col("source_size") * F.lit(float(max_repeat))
    # Sources reach their limit in the order of limit / weight. `level` is the
    # share per weight if exactly the sources before this one are at theirs.
    by_limit = W.orderBy("limit_level", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    leveled = (
        weighed.withColumn("most", most)
        .withColumn("limit_level", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / F.sum("weight").over(rest),
        )
    )
    free = F.when(F.col("level") <= F.col("limit_level"), F.struct("limit_level", "level"))
    return leveled.withColumn("share", F.min(free).over(everything)["level"]).select(
        "source",
        "source_size",
        F.coalesce(F.least("most", F.col("share") * F.col("weight")), F.col("most")).alias("target"),
    )


def _split_boundary(sized: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """Split each source's boundary bucket once more.

    ``budgets`` has per source the boundary bucket found so far (``bucket``,
    its leading hash bits) and the words (``budget``) still to take from it.
    """
    bucket = F.shiftrightunsigned("hash", 64 - BITS * level)
    joined = sized.alias("s").join(budgets.alias("b"), F.expr("s.source <=> b.source"))
    if level > 1:
        joined = joined.where(F.shiftrightunsigned("hash", 64 - BITS * (level - 1)) == F.col("b.bucket"))
    summed = joined.groupBy("s.source", bucket.alias("bucket")).agg(
        F.sum("size").alias("words"), F.first("b.budget").alias("budget")
    )
    upto = W.partitionBy("source").orderBy("bucket")
    running = summed.withColumn("upto", F.sum("words").over(upto))
    # The boundary bucket is the first that overshoots the budget; where none
    # does, all is taken and the last bucket stands for the boundary.
    over = F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "upto", "words", "budget"))
    found = running.groupBy("source").agg(
        F.coalesce(F.min(over), F.max(F.struct("bucket", "upto", "words", "budget"))).alias("x")
    )
    return found.select(
        "source",
        F.col("x.bucket").alias("bucket"),
        (F.col("x.budget") - F.col("x.upto") + F.col("x.words")).alias("budget"),
        F.col("x.words").alias("words"),
    )


def document_hash(column: str = "doc_id") -> Column:
    """Decides which documents of a source come first."""
    return F.xxhash64(column)


def copies() -> Column:
    """How often a row with its ``hash`` and the limits of its source enters the mix."""
    again = F.shiftrightunsigned("hash", 64 - BITS * LEVELS) < F.col("end")
    return F.col("whole") + again.cast("int")


def source_limits(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeat: float = 3.0) -> DataFrame:
    """What decides about the documents of each source: one row per ``source``.

    ``sized`` has ``source``, ``size`` and ``hash`` of every document. Give each
    document its source's row and :func:`copies` tells how often it is taken,
    so texts needn't be moved.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(sizes, list(weights), max_repeat).withColumn("whole", whole.cast("int")), "mix_targets"
    )
    budgets = targets.select(
        "source", F.lit(0).cast("long").alias("bucket"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")
    )
    budgets = reduce(
        lambda b, level: stored(_split_boundary(sized, b, level), "mix_thresholds"), range(1, LEVELS + 1), budgets
    )
    # The last bucket is taken as well if that comes nearer to the target.
    end = F.col("bucket") + F.when(F.col("budget") * 2 > F.col("words"), 1).otherwise(0)
    limits = targets.alias("t").join(budgets.alias("b"), F.expr("t.source <=> b.source"))
    return stored(limits.select("t.source", "source_size", "target", "whole", end.alias("end")), "mix_limits")


def with_sizes(docs: DataFrame, hashed: Column) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``hash`` of every document."""
    size = F.regexp_count(full_text(), F.lit(WORD)).cast("long").alias("size")
    return stored(docs.select("doc_id", "source", size, hashed.alias("hash")), "mix_sizes")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeat: float = 3.0
) -> DataFrame:
    """Say how often each document enters a mix with the given source weights.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Returns a row per row of ``docs``: ``doc_id``, its ``size`` in
    words (0 for a null text), ``source_size``, the source's ``target`` and
    ``copies``, from 0 to ``max_repeat`` rounded up. Documents are taken
    whole, so a source's taken words miss the target by half a document at
    most, unless rows repeat an id: these share a hash and go together. An
    empty table gives an empty mix. The choice depends on ids and sizes only,
    so reruns agree.
    """
    sized = with_sizes(docs, document_hash())
    limits = source_limits(sized, weights, max_repeat)
    return (
        sized.alias("s")
        .join(limits.alias("l"), F.expr("s.source <=> l.source"))
        .select("doc_id", "size", "source_size", "target", copies().alias("copies"))
    )
