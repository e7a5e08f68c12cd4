"""Finding passages that repeat across documents with a sparse suffix array.

A full suffix array has an entry per word of the corpus. Here only suffixes
that start at a minimiser are kept: the position whose following words have the
smallest hash in a sliding window. Two copies of a passage have their minimisers
at the same places, so each passage keeps suffixes all along.

The kept suffixes are sorted by the words they begin with, then by the words
around these, and compared with their neighbours. Neighbours with equal
surroundings match to the left and right as far as a passage must reach. Where
only the beginnings match, a passage begins or ends nearby: there the match is
extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import ngram_hashes, range_hashes, stored, word_hashes, word_places

#: Positions of which one is kept, and words that decide which.
WINDOW, KEY_WORDS = 16, 8
#: Where a stretch of words lies: its words and characters, ends exclusive.
PLACE = "first_word int, end_word int, start int, end int"


def minimisers(words: np.ndarray) -> np.ndarray:
    """Positions with the smallest key in some window of ``WINDOW`` positions."""
    keys = ngram_hashes(words, KEY_WORDS)
    if len(keys) < WINDOW:
        return np.array([], np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(keys, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _batch(columns: list[np.ndarray], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(c).cast(types[k]) for c, k in zip(columns, kinds)], names=list(names))


def _suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    """The kept suffixes of all texts.

    ``head`` is a hash of the words a suffix begins with. Every run of
    ``min_words`` words holds the whole head of some suffix. ``around`` is a
    hash of all words that such runs can have, the suffix's surroundings.
    """
    schema = f"doc_id long, head long, around long, {PLACE}"

    def of_text(doc_id: int, text: str) -> list[np.ndarray]:
        words = word_hashes(text)
        heads = ngram_hashes(words, min_words - WINDOW + 1)
        at = minimisers(words) if len(words) >= min_words else np.array([], np.int64)
        at = at[at < len(heads)]
        first, end = np.maximum(at - WINDOW + 1, 0), np.minimum(at + min_words, len(words))
        starts, ends = word_places(text) if len(at) else (at, at)
        around = range_hashes(words, first, end)
        return [np.full(len(at), doc_id), heads[at].view(np.int64), around.view(np.int64), first, end, starts[first], ends[end - 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                found = [of_text(i.as_py(), t.as_py()) for i, t in zip(*(c[k : k + 1000] for c in batch.columns))]
                yield _batch([np.concatenate(c) for c in zip(*found)], schema)

    return texts.mapInArrow(run, schema)


def _compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """Sort the suffixes and compare neighbours.

    Returns stretches whose words another document, ``other_id``, has too, and
    with ``is_open`` those that may share only a part with another document. Of
    equal stretches that several documents have, one is open for all of them.

    The array is cut into even parts, one per task, so copies of one suffix may
    lie in several. A stretch next to a cut is open, as its neighbour is unseen.
    """
    schema = f"doc_id long, other_id long, is_open boolean, {PLACE}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = [b for b in batches if len(b)]
        if not part:
            return
        doc_id, head, around, *place = (c.to_numpy() for c in pa.Table.from_batches(part).columns)
        new_head = np.r_[True, head[1:] != head[:-1]]
        new_stretch = new_head | np.r_[True, around[1:] != around[:-1]]
        # Equal stretches are sorted by document: the first and last tell whether there are several.
        first = np.flatnonzero(new_stretch)
        low, high = doc_id[first], doc_id[np.r_[first[1:], len(head)] - 1]
        begins = np.flatnonzero(new_head[first])
        differ = np.diff(np.r_[begins, len(first)]) > 1
        differ &= np.minimum.reduceat(low, begins) < np.maximum.reduceat(high, begins)
        differ[[0, -1]] = True
        stretch, group = np.cumsum(new_stretch) - 1, np.cumsum(new_head) - 1
        low, high = low[stretch], high[stretch]
        shared = low < high
        is_open = differ[group] & (new_stretch | ~shared)
        kept = shared | is_open
        other = np.where(doc_id == low, high, low)
        yield _batch([c[kept] for c in (doc_id, other, is_open, *place)], schema)

    order = ["head", "around", "doc_id"]
    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)


def _runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Every run of ``min_words`` words in the open ``stretches`` of each text.

    ``last_id`` is the highest known id of a document with the same run.
    """
    schema = f"doc_id long, last_id long, run long, {PLACE}"

    def of_text(doc_id: int, text: str, stretches: pa.ListScalar) -> list[np.ndarray]:
        first_word, end_word, last_id = (stretches.values.field(i).to_numpy() for i in range(3))
        runs = ngram_hashes(word_hashes(text), min_words)
        first = first_word[:, None] + np.arange(WINDOW)
        inside = (first + min_words <= end_word[:, None]) & (first < len(runs))
        last = np.full(len(runs), np.iinfo(np.int64).min)
        np.maximum.at(last, first[inside], np.broadcast_to(last_id[:, None], first.shape)[inside])
        first = np.unique(first[inside])
        starts, ends = word_places(text)
        return [
            np.full(len(first), doc_id), last[first], runs[first].view(np.int64),
            first, first + min_words, starts[first], ends[first + min_words - 1],
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                rows = zip(*(c[k : k + 1000] for c in batch.columns))
                found = [of_text(i.as_py(), t.as_py(), s) for i, t, s in rows]
                yield _batch([np.concatenate(c) for c in zip(*found)], schema)

    return texts.select("doc_id", "text", "stretches").mapInArrow(run, schema)


def _extend(neighbours: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """Extend the matches of open stretches word by word, as far as another document has the same words."""
    last_id = F.greatest("doc_id", "other_id").alias("last_id")
    wanted = neighbours.where("is_open").groupBy("doc_id").agg(
        F.collect_list(F.struct("first_word", "end_word", last_id)).alias("stretches")
    )
    runs = stored(_runs(texts.join(wanted, "doc_id"), min_words), "passage_runs")
    repeated = runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("last_id").alias("high")).where("low < high")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return runs.join(repeated, "run").withColumn("other_id", other)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find passages of at least ``min_words`` words that other documents repeat.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    compared without regard to the case of A-Z. Returns a row per passage and
    document that holds it: ``doc_id``, ``start`` and ``end`` (characters, end
    exclusive), ``n_words`` and ``other_id``, a document with the same passage
    or a part of it. Overlapping passages of a document are merged. Documents
    without such a passage, with a null id or with a null text give no row. A
    passage that only its own document repeats doesn't count, nor do rows that
    repeat an id.
    """
    assert min_words >= WINDOW + 2 * KEY_WORDS
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    neighbours = stored(_compare_neighbours(_suffixes(texts, min_words)), "passage_neighbours")
    columns = ["doc_id", "other_id", "first_word", "end_word", "start", "end"]
    whole = neighbours.where("doc_id != other_id").select(columns)
    found = whole.unionByName(_extend(neighbours, texts, min_words).select(columns))
    # Merge what overlaps within a document.
    in_order = W.partitionBy("doc_id").orderBy("first_word", "end_word")
    reach = F.max("end_word").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    opens = F.coalesce((F.col("first_word") > reach).cast("int"), F.lit(1))
    number = F.sum("opens").over(in_order.rowsBetween(W.unboundedPreceding, 0))
    return (
        found.withColumn("opens", opens)
        .withColumn("number", number)
        .groupBy("doc_id", "number")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            (F.max("end_word") - F.min("first_word")).cast("long").alias("n_words"),
            F.min("other_id").alias("other_id"),
        )
        .drop("number")
    )
