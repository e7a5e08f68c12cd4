"""Exact deduplication through a cuckoo-filter index of live text digests.

The index is split by digest into shards that each fit a task. A shard holds
16-bit fingerprints in a cuckoo filter and, slot by slot beside them, the full
digests. A lookup reads two small buckets of fingerprints; only a hit reads
the stored digests of those buckets and decides. A filter that overflows is
rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import full_text

#: Live digests a shard is planned for; more only make its filter grow.
SHARD = 100_000
#: Partial counts of one digest that may reach its shard, however often it occurs.
SPREAD = 16


class LiveDigests:
    """A cuckoo filter over digests, each with a value, that supports deletion."""

    SLOTS, KICKS = 4, 200

    def __init__(self, capacity: int = 64):
        self.buckets = 1 << max(1, (capacity * 5 // 4 // self.SLOTS).bit_length())
        self.prints = [0] * (self.buckets * self.SLOTS)
        self.entries: list[tuple[bytes, object] | None] = [None] * len(self.prints)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        one = int.from_bytes(digest[2:10], "little") % self.buckets
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)

    def _slot(self, digest: bytes) -> int | None:
        mark, one, two = self._places(digest)
        for bucket in (one, two):
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.prints[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return None

    def get(self, digest: bytes):
        slot = self._slot(digest)
        return None if slot is None else self.entries[slot][1]

    def put(self, digest: bytes, value) -> None:
        """Insert a digest, or give a live one a new value."""
        slot = self._slot(digest)
        if slot is not None:
            self.entries[slot] = (digest, value)
            return
        self.size += 1
        homeless = self._place((digest, value))
        if homeless:
            self._resize(homeless)

    def _place(self, entry):
        """Store ``entry``, moving others on; returns the one left without a place."""
        mark, one, bucket = self._places(entry[0])
        for b in (one, bucket):
            for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.entries[slot] = mark, entry
                    return None
        for kick in range(self.KICKS):
            slot = bucket * self.SLOTS + kick % self.SLOTS
            self.prints[slot], mark = mark, self.prints[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(bucket, mark)
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.entries[slot] = mark, entry
                    return None
        return entry

    def _resize(self, homeless) -> None:
        """Rebuild from the stored digests, twice as large until all have a place."""
        entries = [*self.items(), homeless]
        placed = False
        while not placed:
            self.buckets *= 2
            self.prints = [0] * (self.buckets * self.SLOTS)
            self.entries = [None] * len(self.prints)
            placed = not any(self._place(e) for e in entries)

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot is None:
            return False
        self.prints[slot], self.entries[slot] = 0, None
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (e for e in self.entries if e)


def text_digest(column: str = "text"):
    """SHA-256 of a text in UTF-8, as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(full_text(column).cast("binary"), 256))


def update_index(added: DataFrame, live: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Bring an index of live digests up to date.

    ``live`` is an earlier result of this function, ``removed`` has the
    ``digest`` of texts that are live no longer, and ``added`` has ``doc_id``
    and ``digest`` of new documents. Removal comes first. Returns one row per
    live ``digest`` with ``keep_id``, the largest id seen (null if all are
    null), and ``group_size``, the number of documents.
    """
    counted = added.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("part")).agg(
        F.max("doc_id").cast("long").alias("keep_id"), F.count("*").alias("group_size")
    )
    steps = [counted.select("digest", "keep_id", "group_size", F.lit(2).alias("step"))]
    if removed is not None:
        steps.append(removed.select("digest", F.lit(None).cast("long"), F.lit(0).cast("long"), F.lit(1)).distinct())
    if live is not None:
        steps.append(live.select("digest", "keep_id", "group_size", F.lit(0)))
    changes = steps[0]
    for more in steps[1:]:
        changes = changes.union(more)
    rows = added.count() + (live.count() if live is not None else 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LiveDigests()
        for batch in batches:
            for digest, keep, size, step in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 1:
                    index.delete(digest)
                    continue
                known = index.get(digest)
                if known:
                    keep = max((k for k in (known[0], keep) if k is not None), default=None)
                    size += known[1]
                index.put(digest, (keep, size))
        found = list(index.items())
        for k in range(0, len(found), 10_000):
            part = found[k : k + 10_000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([d for d, _ in part], pa.binary()),
                    pa.array([v[0] for _, v in part], pa.int64()),
                    pa.array([v[1] for _, v in part], pa.int64()),
                ],
                names=["digest", "keep_id", "group_size"],
            )

    shards = changes.repartition(1 + rows // SHARD, "digest")
    if len(steps) > 1:
        shards = shards.sortWithinPartitions("step")
    return shards.mapInArrow(run, "digest binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find documents whose texts are identical.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id with the
    same text), ``group_size``, ``kept`` and ``digest``. Null texts count as
    empty and are equal to empty ones. A null id is kept only where no row
    with the same text has an id. Rows that repeat an id and its text are all
    kept or all dropped. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", text_digest().alias("digest"))
    return rows.join(update_index(rows), "digest").select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest"
    )
