"""The corpus operators as queries over the tables of one folder.

Each function takes (spark, folder), applies an operator with production
settings to a whole table and returns the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import centroids, exact, jaccard, mixing, packing, passages, pii, quality, secrets, simhash, top_k, urls
from .common import stored, table

ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    packed = packing.pack_documents(table(spark, folder, "documents"), _tokenizer())
    return packed.select(
        "doc_id", "piece", "start", "length",
        packing.ids_crc32(F.col("token_ids")).alias("ids_crc32"), "sequence_id", "offset",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the documents, with their places and probabilities."""
    docs = table(spark, folder, "documents")
    findings = stored(secrets.label_by_format(secrets.candidates(docs)), "secret_candidates")
    judge = secrets.fit_filter(findings)
    return secrets.find_secrets(docs, judge)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt without the held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.fit_quality(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and all places."""
    docs = table(spark, folder, "documents")
    found = pii.personal_data(docs, pii.fit_judge(docs))

    def places(kind, spans):
        return F.transform(spans, lambda s: F.struct(kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        added = F.filter("added", lambda s: s["kind"] == kind)
        both = F.concat(places(lambda s: F.lit(kind), F.col(kind)), added)
        return F.array_sort(both)

    base = F.concat(*(places(lambda s, k=k: F.lit(k), F.col(k)) for k in pii.KINDS))
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in pii.KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.concat(*map(of_kind, pii.KINDS))).alias("spans"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact.exact_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every crawled page."""
    return urls.judge_pages(table(spark, folder, "pages"), ALLOWED, BLOCKED)


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", top_k.quantised(F.col("embedding"), 64).alias("impacts"))
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar sets of four-word runs."""
    return jaccard.jaccard_groups(table(spark, folder, "documents"), words=4, percent=85)


def simhash_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most three bits."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector of 64 finite components, in steps of 1/1024."""
    vectors = table(spark, folder, "embeddings").where(F.size("embedding") == 64)
    clusters = centroids.centroid_clusters(vectors.select("vec_id", top_k.quantised(F.col("embedding"), 1024).alias("components")))
    places = F.array_join(F.transform("centroid", lambda c: c.cast("string")), ",")
    return clusters.withColumn("centroid_sha256", F.sha2(places.cast("binary"), 256)).drop("centroid")
