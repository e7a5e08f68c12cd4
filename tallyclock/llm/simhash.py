"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, cut into a ring of four 16-bit segments. If two
fingerprints differ in at most three bits, then from some segment on, the next
one, two, three and four segments differ in at most 0, 1, 2 and 3 bits: were
there no such start, the differences of all segments would add up to more.
The first two budgets are looked up: 32 bits must be equal, but for one bit of
the second half. The other two prune what the lookup finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import full_text, stored

SEED = 42
SEGMENTS, WIDTH = 4, 16
#: Run hashes whose bits are counted at a time.
CHUNK = 1 << 14


def fingerprint(text: bytes, words: int = 3) -> int:
    """The SimHash of UTF-8 ``text`` over its runs of ``words`` words, repeats included.

    A bit is set if it is set in more than half of the runs' XXH64 hashes. Fewer
    words make a single run; without any, the fingerprint is 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    runs = max(1, len(found) - words + 1)
    places = zip(starts[:runs].tolist(), ends[len(found) - runs :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in places), np.uint64, runs)
    counts = np.zeros(64, np.int64)
    for at in range(0, runs, CHUNK):
        part = hashes[at : at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > runs, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed long, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", full_text().cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _turned(value: Column, segments: int) -> Column:
    """``value`` with its segments moved down the ring."""
    bits = WIDTH * segments % 64
    return value if not bits else F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, 64 - bits))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``src``, ``dst`` of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct values in ``fingerprint``. No more than 43,744 others
    lie within three bits of a fingerprint, so pairs grow no faster than the
    fingerprints do, however many documents share one. A pair may be found from
    several starts.
    """
    if not 0 < max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 1 to {SEGMENTS - 1}")
    starts = [F.struct(F.lit(s).alias("start"), _turned(F.col("fingerprint"), s).alias("turned")) for s in range(SEGMENTS)]
    turned = prints.select(F.inline(F.array(*starts)))

    def key(value: Column) -> Column:
        return value.bitwiseAND((1 << 2 * WIDTH) - 1).bitwiseOR(F.shiftleft(F.col("start").cast("long"), 2 * WIDTH))

    # Where one bit of the second segment differs, the fingerprint that lacks it looks for the other.
    lacking = F.array(*(F.lit(1 << bit) for bit in range(WIDTH, 2 * WIDTH)))
    lacking = F.filter(lacking, lambda bit: F.col("turned").bitwiseAND(bit) == 0)
    looked_up = turned.select("start", "turned", F.explode(F.concat(F.array(F.lit(0).cast("long")), lacking)).alias("bit"))
    looked_up = looked_up.select(key(F.col("turned").bitwiseOR(F.col("bit"))).alias("key"), F.col("turned").alias("one"), "bit")
    index = turned.select(key(F.col("turned")).alias("key"), F.col("turned").alias("other"), "start")
    differences = F.col("one").bitwiseXOR(F.col("other"))
    found = looked_up.join(index.hint("merge"), "key").where(
        (F.bit_count(differences.bitwiseAND((1 << 3 * WIDTH) - 1)) <= 2)
        & (F.bit_count(differences) <= max_bits)
        & ((F.col("bit") != 0) | (F.col("one") < F.col("other")))
    )
    src, dst = (
        F.coalesce(*(F.when(F.col("start") == s, _turned(F.col(side), SEGMENTS - s)) for s in range(SEGMENTS)))
        for side in ("one", "other")
    )
    return found.select(src.alias("src"), dst.alias("dst"))


def simhash_groups(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` that links reach, for every row of ``docs``. Null texts
    count as empty; all texts without words share fingerprint 0, which links like
    any other. Rows that repeat an id each get a row. A null id is never a
    ``component_id`` unless its group has no other. No table passes through the
    driver.
    """
    rows = stored(with_fingerprints(docs, words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    linked = connected_components(distinct.select(F.col("fingerprint").alias("id")), close_pairs(distinct, max_bits))
    groups = distinct.join(linked.withColumnRenamed("id", "fingerprint").hint("merge"), "fingerprint")
    ids = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    named = groups.join(ids.hint("merge"), "label").select("fingerprint", "component_id")
    return rows.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
