"""The trie of the turns that conversations begin with, with totals per node.

The trie is cut as in a van Emde Boas layout: at half its height into an upper
trie and the lower forests that hang from the cut, and each of these again at
half its own height, down to single turns. The prefix at a cut is named by the
name of the part's root and the turns between. A lower forest therefore needs
nothing of the upper trie but that name, and all parts are built at once.

Totals go the other way. From the lowest cuts to the topmost, what a lower
forest adds up to is grafted onto the nodes of the upper trie above its root.
Each node is the root of one lower forest, and hands its total to as many
nodes above it as that forest's part is high. A trie of height h takes log h
such steps, and about half of h times log h rows for a branch of h turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

ROOT = b""
#: Before a node's ids are hashed in order, those in one range of 2**16 are joined to a text.
ID_RANGE_BITS = 16


def _name(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def prefix_names(turns: list[bytes], root: bytes, height: int) -> list[bytes]:
    """Names of all prefixes of ``turns``, digests of one size, in a part of the trie.

    ``height`` is a power of two above the number of turns. Names don't depend
    on it, so equal prefixes have equal names in sequences of any length.
    """
    half = height // 2
    if not turns:
        return []
    if len(turns) < half:
        return prefix_names(turns, root, half)
    cut = _name(root, *turns[:half])
    return prefix_names(turns[: half - 1], root, half) + [cut] + prefix_names(turns[half:], cut, half)


def _paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``names`` of its prefixes from the root on, and ``sizes`` of their last texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = [], []
            for turns in batch["turns"].to_pylist():
                both = [(t["role"], t["text"]) for t in turns]
                digests = [_name(b"%d:" % len(role), role, text) for role, text in both]
                names.append([ROOT, *prefix_names(digests, ROOT, 1 << len(digests).bit_length())])
                sizes.append([0, *(len(text.decode("utf-8", "replace")) for _, text in both)])
            columns = [batch["conv_id"], pa.array(names, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["conv_id", "names", "sizes"])

    def full(turn: Column, field: str) -> Column:
        return F.coalesce(turn[field], F.lit("")).cast("binary").alias(field)

    turns = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(full(t, "role"), full(t, "text")))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    paths = conversations.where("conv_id is not null").select("conv_id", turns.alias("turns"))
    paths = paths.mapInArrow(run, f"conv_id {kind}, names array<binary>, sizes array<long>")
    return paths.groupBy("conv_id").agg(F.max(F.struct("names", "sizes")).alias("path")).select("conv_id", "path.*")


def _hashed_ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order.

    A hash needs its input in one piece, so one task reads all ids of a node, but
    as a stream of texts that each hold a limited range of ids.
    """
    ends = paths.select(F.element_at("names", -1).alias("name"), "conv_id")
    part = F.shiftright(F.col("conv_id").cast("long"), ID_RANGE_BITS).alias("part")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = ends.groupBy("name", part).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()))
        for name, group in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(next(group)[1].encode())
            for _, ids in group:
                digest.update(b"," + ids.encode())
            yield pa.record_batch([[name], [digest.hexdigest()]], ["name", "ends_sha256"])

    return texts.repartition("name").sortWithinPartitions("name", "part").select("name", "ids").mapInArrow(run, "name binary, ends_sha256 string")


def _totals(nodes: DataFrame, height: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of all nodes below each node, by its ``name``."""
    values = ["n_leaves", "saved_tokens"]
    grafts: list[DataFrame] = []

    def received() -> DataFrame:
        return reduce(DataFrame.unionByName, grafts).groupBy("name").agg(*(F.sum(v).alias(f"more_{v}") for v in values))

    half = 1
    while half < height:
        roots = nodes.where(F.col("half") == half)
        own = [F.col(v) for v in values]
        if grafts:
            roots = roots.join(received(), "name", "left")
            own = [F.col(v) + F.coalesce(f"more_{v}", F.lit(0)) for v in values]
        above = roots.select(F.explode("above").alias("name"), *(c.alias(v) for c, v in zip(own, values)))
        grafts.append(stored(above.groupBy("name").agg(*(F.sum(v).alias(v) for v in values)), "grafts"))
        half *= 2
    return received() if grafts else nodes.select("name", *(F.lit(0).alias(f"more_{v}") for v in values))


def with_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation, from one row per turn.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, null first, then by role and text.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations, each a distinct sequence of first turns.

    ``conversations`` has ``conv_id``, a whole number, and ``turns``, an array of
    structs with ``role`` and ``text``. A null array counts as empty, a null role
    or text as an empty one. Rows without an id are left out; of several rows
    with one id, one counts.

    Returns per node ``conv_id`` (the smallest id of a conversation that begins
    so), ``depth`` (number of turns), ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that
    needn't be read again if each node's last text is read once: its length times
    ``n_convs`` - 1, summed over the subtree) and ``ends_sha256`` (of the ids of
    conversations that end here, ascending, joined by commas). Without
    conversations there is no node.
    """
    paths = stored(_paths(conversations), "paths")
    height = paths.agg(F.max(F.size("names"))).first()[0] or 0
    steps = paths.select("conv_id", "names", F.posexplode("sizes").alias("depth", "size"))
    steps = steps.select(
        "conv_id", "depth", "size", F.col("names")[F.col("depth")].alias("name"), F.get("names", F.col("depth") - 1).alias("parent")
    )
    found = steps.groupBy("name").agg(
        F.min("conv_id").alias("owner"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("size").alias("size"), F.count("*").alias("n_convs"),
    )
    found = stored(found, "nodes")
    children = found.where("depth > 0").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    half = F.col("depth").bitwiseAND(-F.col("depth"))
    nodes = (
        found.join(children, "name", "left")
        .join(paths.select(F.col("conv_id").alias("owner"), "names"), "owner")
        .select(
            "name", "owner", "depth", "parent", "n_convs", half.alias("half"),
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
            F.when(F.col("depth") > 0, F.slice("names", F.col("depth") - half + 1, half)).alias("above"),
        )
    )
    nodes = stored(nodes, "trie")
    parents = found.select(F.col("name").alias("parent"), F.col("owner").alias("parent_conv_id"))
    return (
        nodes.join(_totals(nodes, height), "name", "left")
        .join(_hashed_ends(paths), "name", "left")
        .join(parents, "parent", "left")
        .select(
            F.col("owner").alias("conv_id"), F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children",
            *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in ("n_leaves", "saved_tokens")),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
