"""Helpers shared by the corpus operators."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import stored

#: One word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weighs the words of a run by their places.
BASE = 0x9E3779B97F4A7C15


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def full_text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of ``text``, in order; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and end character of every word, in the order of ``word_hashes``."""
    data = text.encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    if len(data) != len(text):
        edges = np.r_[0, np.cumsum((codes & 0xC0) != 0x80)][edges]
    return edges[::2], edges[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(8)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def _sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the words weighed by powers of an odd number, and what undoes the powers.

    Each run of words is a difference of two sums, whatever its length.
    """
    room = 1 << len(words).bit_length()
    up, down = _powers(BASE, room), _powers(pow(BASE, -1, 1 << 64), room)
    return np.r_[np.uint64(0), np.cumsum(words * up[: len(words)])], down


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` words; empty when there are fewer."""
    if len(words) < n:
        return words[:0]
    sums, down = _sums(words)
    return mixed((sums[n:] - sums[: len(sums) - n]) * down[: len(sums) - n])


def range_hashes(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the words from each ``first`` up to its ``end``."""
    sums, down = _sums(words)
    return mixed((sums[end] - sums[first]) * down[first])
