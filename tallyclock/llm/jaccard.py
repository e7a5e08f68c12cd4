"""Joining documents whose sets of word n-grams overlap, and grouping them.

Each set is put in the order of a hash and cut into position blocks. The index
has one list per block content, so a set only meets sets with which it shares
a whole block, and all other blocks are skipped unread. Two sets above the
threshold differ in so few n-grams that some block stays whole.

Lists of near copies may be long, so their members aren't compared with each
other, only with the first one, the head. The answers for all other pairs follow
from how members differ from the head, corrected by what most of them have in
common. Two members with few differences are linked whatever these are; two with
more can only be linked if they share some. So links among close members need no
further look, and a second index, over differences, finds the pairs that are left
to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import ceil, exp, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import mixed, ngram_hashes, stored, word_hashes

#: Sizes in a class differ by this factor; a class has one way to cut sets.
CLASS_RATIO = 1.6
#: Members at least this similar to their head are described by all differences,
#: those below the second limit by what they have beyond it. Linked members lie on
#: the same side of one of the limits, as these are further apart than linked sets.
NEAR, FAR = 0.4, 0.65
#: The odds that two linked sets share no whole block are below exp(-SURE).
SURE = 20
#: Into how many levels the excesses of a head's members are cut.
LEVELS = 8


@lru_cache(None)
def _cuts(size_class: int, threshold: float) -> tuple[int, int]:
    """Into how many blocks sets of a size class are cut, and in how many ways."""
    least, most = ceil(CLASS_RATIO**size_class), ceil(CLASS_RATIO ** (size_class + 1)) - 1
    differing = floor(most * (1 - threshold) / threshold + 1e-9)
    if not differing:  # only equal sets can be linked
        return 0, 0
    common, best = max(1, floor(least * threshold)), (0, 0)
    for blocks in np.unique(np.geomspace(max(2, differing / 20), max(4, differing * 2), 100).astype(int)).tolist():
        whole = (1 - 1 / blocks) ** differing * (1 - exp(-common / blocks))
        ways = ceil(SURE / (blocks * whole))
        if not best[0] or blocks * ways < best[0] * best[1]:
            best = blocks, ways
    return best


def _size_class(size: int) -> int:
    k = 0
    while ceil(CLASS_RATIO ** (k + 1)) <= size:
        k += 1
    return k


def block_keys(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """Keys of the index lists that a set of n-gram hashes belongs to."""
    size, keys = len(shingles), []
    # The smaller set of a pair decides how both are cut.
    for size_class in range(_size_class(max(1, ceil(size * threshold - 1e-9))), _size_class(size) + 1):
        blocks, ways = _cuts(size_class, threshold)
        for way in range(ways):
            ordered = np.sort(mixed(shingles + np.uint64(way + 1)))
            block = (ordered >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)
            starts = np.flatnonzero(np.diff(block, prepend=block[:1] + np.uint64(1)))
            content = np.add.reduceat(mixed(ordered), starts)
            keys.append(mixed(content + block[starts] * np.uint64(1_000_003) + np.uint64(size_class * 997 + way)))
    return np.concatenate(keys) if keys else shingles[:0]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words; shorter texts count as one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    ordered = np.sort(ngram_hashes(hashes, min(words, len(hashes))))
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]]]


def _index_sets(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                sets = [shingle_set(t.as_py(), words) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([block_keys(s, threshold).view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_id", "blocks"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, blocks array<long>"
    )


def _brought_together(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of all pairs (``id``, ``other``), each ``other`` beside those it is compared with.

    Rows with the same ``other`` and ``part`` are in one task, in order, and begin
    with the text of ``other`` itself, where ``id`` is null. An id with many
    partners is cut into parts of even size, so that it fills no task by itself.
    """
    parts = F.ceil(F.sqrt(F.col("members")) / 2).cast("int").alias("parts")
    sizes = stored(pairs.groupBy("other").agg(F.count("*").alias("members")).select("other", parts), "partners")
    members = pairs.join(sizes, "other").select("id", "other", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), F.col("id").alias("doc_id"))
    heads = sizes.select(
        F.lit(None).cast("long").alias("id"), "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("other").alias("doc_id")
    )
    # Spark knows how small a stored table is. If few texts are compared, only these are moved.
    wanted = stored(members.unionByName(heads), "places_of_texts")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    # Nulls come first.
    return texts.select("id", "other", "part", "text").repartition("other", "part").sortWithinPartitions("other", "part", "id")


def _compared(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare pairs of ids (``id``, ``other``) exactly.

    Returns the ``size`` of the first set, whether they are ``linked``, and how
    the first differs from the second: ``apart`` has all n-grams that only one
    of them has (null if they are far apart), ``beyond`` (null if they are near)
    enough n-grams that the second lacks to share one with every linked set.
    """

    def compare(one: np.ndarray, other: np.ndarray) -> tuple:
        shared = len(np.intersect1d(one, other, assume_unique=True))
        total = len(one) + len(other) - shared
        apart = beyond = None
        if shared >= NEAR * total:
            apart = np.setxor1d(one, other, assume_unique=True).view(np.int64)
        if shared < FAR * total:
            beyond = np.setdiff1d(one, other, assume_unique=True)
            beyond = beyond[: len(one) * (100 - percent) // 100 + 1].view(np.int64)
        return len(one), shared * 100 >= total * percent, apart, beyond

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, heads = None, []  # rows that repeat an id may give it several texts
        for batch in batches:
            rows = []
            for doc_id, other, part, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (other, part) != place:
                    place, heads = (other, part), []
                one = shingle_set(text, words)
                if doc_id is None:
                    heads.append(one)
                else:
                    rows += [(doc_id, other, *compare(one, head)) for head in heads]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "other", "size", "linked", "apart", "beyond"]
            )

    return _brought_together(pairs, docs).mapInArrow(
        run, "id long, other long, size long, linked boolean, apart array<long>, beyond array<long>"
    )


def _centred(members: DataFrame, percent: int) -> DataFrame:
    """Describe near members by their differences from what most members of a head have.

    Adds ``differences`` and ``excess``: two members are linked for sure if their
    excesses add up to 0 or less, and otherwise only if they share differences.
    """
    near = members.where("apart is not null")
    half = near.groupBy("other").agg((F.count("*") / 2).alias("half"))
    usual = (
        near.select("other", F.explode("apart").alias("shingle")).groupBy("other", "shingle").count()
        .join(half, "other").where("count > half").groupBy("other").agg(F.collect_set("shingle").alias("usual"))
    )
    usual_ones = F.coalesce("usual", F.array().cast("array<long>"))
    differences = F.concat(F.array_except("apart", usual_ones), F.array_except(usual_ones, "apart"))
    return (
        near.join(usual, "other", "left")
        .select("id", "other", "size", F.array_sort(differences).alias("differences"))
        .withColumn("excess", F.size("differences") * (100 + percent) - F.col("size") * (100 - percent))
    )


def _rarest_first(centred: DataFrame) -> DataFrame:
    """Put each member's differences in the order of how few members of its head have them."""
    each = centred.select("id", "other", F.explode("differences").alias("shingle"))
    counted = each.join(each.groupBy("other", "shingle").count(), ["other", "shingle"])
    ordered = counted.groupBy("id", "other").agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("ordered"))
    return centred.drop("differences").join(
        ordered.select("id", "other", F.col("ordered.shingle").alias("differences")), ["id", "other"]
    )


def _shared_differences(centred: DataFrame, percent: int) -> DataFrame:
    """Index entries of near members, of which linked ones share one.

    Two linked members share the more differences the higher their excesses
    are. So excesses are cut into levels, each two levels have their own lists,
    and a member enters only so many of its rarest differences that it shares
    one with each linked member of the other level. Members of the lower level
    are ``searched`` in the lists.
    """
    lowest = F.col("centre.excess")
    step = F.floor((F.col("most") - lowest) / LEVELS) + 1
    own = F.floor((F.col("excess") - lowest) / step)
    partners = centred.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    shares = F.ceil((F.col("excess") + lowest + F.col("level") * step) / (2 * (100 + percent)))
    entered = F.size("differences") - F.greatest(shares, F.lit(1)) + 1
    return partners.select(
        "id", "label", "size", "other",
        (F.least("own", "level") * LEVELS + F.greatest("own", "level")).alias("levels"),
        (F.col("own") <= F.col("level")).alias("searched"),
        F.explode(F.slice("differences", F.lit(1), F.greatest(entered, F.lit(0)).cast("int"))).alias("shingle"),
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (``id``, ``label``) that ``links`` (``src``, ``dst``) make of the given ones."""
    known = groups.select(F.col("id").alias("src"), F.col("label").alias("dst"))
    return connected_components(groups, known.unionByName(links))


def _in_open_heads(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of heads whose members are not all in one group, with their ``label``.

    Pairs are looked for among the members of a head, so the others leave none open.
    """
    labelled = members.join(groups, "id")
    split = labelled.groupBy("other").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b")
    return labelled.join(stored(split.select("other"), "open_heads"), "other", "left_semi")


def _traits(compared: DataFrame, groups: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What members that may still have unknown links share with these.

    Returns the groups that all links known so far make, and index entries
    (``list``, ``id``, ``size``, ``searched``, ``label``): of two linked members
    one is searched in a list that the other has too. The differences from any
    head that both are near tell whether they are linked, so entries name the
    head they are about (``head``, null if the member is far from it) and all
    heads that the member is near (``near_to``).
    """
    members = _in_open_heads(compared, groups).drop("label")

    # Whoever is linked to another member for sure is linked to the most usual one.
    centred = stored(_centred(members, percent), "differences")
    centre = centred.groupBy("other").agg(F.min(F.struct("excess", "id")).alias("centre"), F.max("excess").alias("most"))
    centred = centred.join(centre, "other")
    sure = centred.where("excess + centre.excess <= 0 and id != centre.id")
    sure = stored(sure.select(F.col("id").alias("src"), F.col("centre.id").alias("dst")).distinct(), "sure_links")
    if not sure.isEmpty():
        groups = stored(_merged(groups, sure), "groups_around_centres")

    members = _in_open_heads(members, groups)
    centred = centred.join(members.select("id", "other", "label"), ["id", "other"])
    near = _shared_differences(_rarest_first(centred), percent).withColumn("head", F.col("other"))
    far = members.select(
        "id", "label", "size", "other", F.lit(-1).alias("levels"), F.lit(True).alias("searched"), F.explode("beyond").alias("shingle")
    ).withColumn("head", F.lit(None).cast("long"))
    entries = near.unionByName(far).select(
        "id", "label", "size", "searched", "head", F.xxhash64("other", F.col("levels").cast("long"), "shingle").alias("list")
    )
    in_two_groups = entries.groupBy("list").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b")
    entries = entries.join(in_two_groups.select("list"), "list", "left_semi")
    near_heads = compared.where("apart is not null").select("id", "other").unionByName(groups.select("id", F.col("id").alias("other")))
    near_heads = near_heads.groupBy("id").agg(F.collect_set("other").alias("near_to"))
    return groups, stored(entries.join(near_heads, "id"), "open_lists")


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of word n-grams.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when the Jaccard similarity of their sets of distinct
    runs of ``words`` words is at least ``percent`` per cent. A text with fewer
    words is one run; one without words (or a null one) has an empty set and is
    linked with nothing. Returns a row per row of ``docs``: ``doc_id``,
    ``n_shingles`` (the set's size) and ``component_id``, the smallest id
    reachable over links. A null id is never compared with similar sets, but
    shares the component of equal ones. Rows that repeat an id are judged each
    by its own text. An empty table gives an empty result.
    """
    threshold = percent / 100
    sets = stored(_index_sets(docs, words, threshold), "shingle_sets")
    # Equal sets need one index entry.
    first = stored(
        sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")),
        "first_of_equal_sets",
    )
    entries = sets.join(first.withColumnRenamed("first_id", "doc_id"), ["doc_id", "set_id"], "left_semi").select(
        F.col("doc_id").alias("id"), F.explode("blocks").alias("list")
    )
    in_list = W.partitionBy("list").orderBy("id")
    heads = entries.select("id", F.first("id").over(in_list).alias("other")).where("id != other").distinct()
    heads = stored(heads, "list_heads")
    ids = heads.select(F.explode(F.array("id", "other")).alias("id")).distinct()
    compared = stored(_compared(heads, docs, words, percent), "compared_with_heads")
    links = compared.where("linked").select(F.col("id").alias("src"), F.col("other").alias("dst"))
    groups = stored(connected_components(ids, links), "groups_around_heads")
    groups, entries = _traits(compared, groups, percent)

    near_in_size = F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent
    pairs = entries.where("searched").alias("a").join(
        entries.alias("b"),
        F.expr("a.list = b.list and a.label != b.label and (a.id < b.id or not b.searched)")
        & near_in_size
        # A pair is only looked for under the first head that both are near.
        & F.expr("array_min(array_intersect(a.near_to, b.near_to)) <=> a.head"),
    )
    pairs = stored(
        pairs.select(F.least("a.id", "b.id").alias("id"), F.greatest("a.id", "b.id").alias("other")).distinct(), "open_pairs"
    )
    if not pairs.isEmpty():
        more = stored(_compared(pairs, docs, words, percent).where("linked").select("id", "other"), "more_links")
        groups = stored(_merged(groups, more.toDF("src", "dst")), "groups_of_similar_sets")

    labels = first.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "set_id", F.coalesce("label", "first_id").alias("component_id")
    )
    return (
        sets.select("doc_id", "n_shingles", "set_id")
        .join(labels, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
