"""One function per query: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    audit,
    decontaminate,
    jaccard,
    licenses,
    packing,
    passages,
    pii,
    quality,
    repeats,
    shards,
    toxicity,
    urls,
)
from marketlake.llm.tables import read_table


def license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices that documents consist of or carry."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that recur, perhaps with small changes."""
    return passages.find_passages(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 percent."""
    return jaccard.similarity_components(read_table(spark, folder, "documents"), words=3, percent=90)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by URL rules and a character model."""
    return urls.judge_urls(read_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents whose counts differ by one at most."""
    return shards.assign_shards(read_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of 2048 words."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated strings of 400 bytes leaves of documents."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data. Counts and digest cover the
    well-formed spans, ``spans`` also those that the classifier adds."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in pii.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other values."""
    return decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict per document."""
    return quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. One fifth of the documents is held out:
    their labels are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove, in every order, per language."""
    return audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
