"""From raw documents to packed training sequences, stage by stage.

``run(spark, folder)`` applies the stages to the ``documents`` of a folder.
Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm import exact, jaccard, mixing, packing, quality
from tallyclock.llm.common import full_text, stored, table

#: Documents with a lower quality score are rejected.
MIN_QUALITY = 0.7


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which names a row even where its ``doc_id`` doesn't.

    It is the ``doc_id`` if no other row has it, and else, or where it is null,
    a hash of the row above all usual ids. Only equal rows share one.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_id"), F.lit(True).alias("_unclear"))
    rows = docs.join(stored(unclear, "unclear_ids"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    hashed = F.xxhash64("doc_id", "source", full_text()).bitwiseAND(2**62 - 1) + 2**62
    return rows.select(*docs.columns, F.when(F.col("_unclear"), hashed).otherwise(F.col("doc_id").cast("long")).alias("_row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier takes for good."""
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_score(model) >= MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    live = exact.update_index(docs.select("doc_id", exact.text_digest().alias("digest")))
    # Text and id together, so the copies of one text are spread over all tasks.
    kept = live.select(F.struct("digest", F.col("keep_id").alias("doc_id")).alias("_row"))
    rows = docs.withColumn("_row", F.struct(exact.text_digest().alias("digest"), F.col("doc_id").cast("long").alias("doc_id")))
    # Several rows may have both the text and the id that stays.
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by similar sets of five-word runs."""
    rows = with_row_ids(docs)
    groups = jaccard.jaccard_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    # Stored ids are known to be few, so the texts needn't be moved to meet them.
    return rows.join(stored(dropped, "near_copies"), "_row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = with_row_ids(docs)
    row_hash = mixing.document_hash("_row")
    limits = mixing.source_limits(mixing.with_sizes(rows, row_hash)).withColumnRenamed("source", "_source")
    # A row per source, however many documents there are, meets the texts where they are.
    taken = rows.withColumn("hash", row_hash).join(limits, F.col("source").eqNullSafe(F.col("_source")))
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(1), mixing.copies())).alias("_copy")).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact deduplication", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus_" + name.replace(" ", "_"))
    return docs
