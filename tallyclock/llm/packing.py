"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised and packed in the tasks that read them, so the job
shuffles nothing. A task packs its pieces in pools of bounded size; pieces of
the worst-filled sequences of a pool go back into the next pool, so a boundary
between pools costs next to nothing. Within a pool the rule is best two fit:
fill a sequence greedily with the longest pieces that fit, then replace its
shortest piece by the two unpacked pieces that fill its place more tightly.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces a task holds while packing them.
POOL = 16_384
#: Token ids a task holds while packing them.
POOL_IDS = 16_000_000
#: Share of a pool's sequences, the worst filled, whose pieces are packed again with the next pool.
REPACKED = 0.02

PACKED_SCHEMA = (
    "doc_id long, piece int, start long, length long, sequence_id long, offset long, token_ids array<int>"
)
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(tokenizer_path: str):
    """The byte-level BPE of a tokenizer file as a tiktoken encoding, which gives
    the same ids several times faster."""
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level vocabularies write each byte as a printable character: itself
    # where it is printable, else the next free one from 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {
        bytes(byte_of[c] for c in token): i
        for token, i in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` (each from 1 to ``capacity``) grouped into bins."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    # fits[x]: the longest unpacked length of at most x, 0 if none
    fits = np.maximum.accumulate(np.where(counts > 0, np.arange(capacity + 1), 0))

    def take(length: int) -> int:
        counts[length] -= 1
        if not counts[length]:
            fits[length : np.searchsorted(fits, length, "right")] = fits[length - 1]
        return int(order[first[length] + counts[length]])

    bins = []
    for _ in range(len(lengths)):
        if not fits[capacity]:
            break
        gap, content = capacity, []
        while length := int(fits[gap]):
            content.append((length, take(length)))
            gap -= length
        if gap and len(content) > 1:
            smallest, position = content[-1]
            room = gap + smallest
            ones = np.flatnonzero(counts[: room + 1])
            twos = fits[room - ones]
            alone = (twos == ones) & (counts[ones] < 2)
            twos = np.where(alone, fits[np.maximum(ones - 1, 0)], twos)
            sums = np.where(twos > 0, ones + twos, 0)
            if len(sums) and (best := int(sums.argmax())) >= 0 and sums[best] > smallest:
                one, two = int(ones[best]), int(twos[best])
                content[-1:] = [(one, take(one)), (two, take(two))]
                # the replaced piece is unpacked again
                order[first[smallest] + counts[smallest]] = position
                counts[smallest] += 1
                top = np.searchsorted(fits, smallest, "left")
                if smallest > fits[smallest]:
                    fits[smallest:top] = smallest
        bins.append([position for _, position in content])
    return bins


def text_ids(text: str, encoding, tokenizer_path: str) -> list[int]:
    """Token ids of a text by ``encoding``, or by the tokenizer file itself where
    a run of white space is too long for the encoding's pattern."""
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each text
    (a null one counts as empty) becomes its token ids and ``end_id``. Longer
    documents are cut into pieces of ``capacity`` tokens, of which the first
    may be shorter. Returns a row per piece: its place in the document
    (``piece``, ``start``, ``length``), its place in a sequence
    (``sequence_id``, ``offset``; sequences have no gaps) and its
    ``token_ids``. Rows that repeat, or have a null id, are packed like any
    other; no rows give no sequences. ``tokenizer_path`` must exist on every
    worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding = load_encoding(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 36
        pool: list[tuple] = []  # (doc_id, piece, start, ids)
        held = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pool, held, next_id
            lengths = np.array([len(p[3]) for p in pool], np.int64)
            bins = best_two_fit(lengths, capacity)
            back: list[int] = []
            if not last:
                bins.sort(key=lambda b: -lengths[b].sum())
                keep = len(bins) - int(len(bins) * REPACKED) - 1
                back = [i for b in bins[keep:] for i in b if lengths[b].sum() < capacity]
                bins = [b for k, b in enumerate(bins) if k < keep or lengths[b].sum() == capacity]
            for k in range(0, len(bins), 512):
                rows = []
                for content in bins[k : k + 512]:
                    offset = 0
                    for i in content:
                        doc_id, piece, start, ids = pool[i]
                        rows.append((doc_id, piece, start, len(ids), next_id, offset))
                        offset += len(ids)
                    next_id += 1
                chosen = [pool[i][3] for content in bins[k : k + 512] for i in content]
                ends = np.cumsum([0] + [len(c) for c in chosen]).astype(np.int32)
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns[0], pa.int64()),
                        pa.array(columns[1], pa.int32()),
                        *(pa.array(c, pa.int64()) for c in columns[2:]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(chosen))),
                    ],
                    names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "token_ids"],
                )
            pool = [pool[i] for i in back]
            held = sum(len(p[3]) for p in pool)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*text_ids(text.as_py() or "", encoding, tokenizer_path), end_id], np.int32)
                start, piece = 0, 0
                stop = len(ids) % capacity or capacity
                while start < len(ids):
                    pool.append((doc_id.as_py(), piece, start, ids[start:stop]))
                    start, stop, piece = stop, stop + capacity, piece + 1
                held += len(ids)
                if len(pool) >= POOL or held >= POOL_IDS:
                    yield from packed(last=False)
        if pool:
            yield from packed(last=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PACKED_SCHEMA)


def ids_crc32(token_ids: Column) -> Column:
    """CRC-32 of token ids written as little-endian unsigned 32-bit numbers."""

    @F.pandas_udf("long")
    def crc(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))

    return crc(token_ids)
