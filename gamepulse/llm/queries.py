"""Each operator applied to whole tables: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import alignment, bpe, decontaminate, licenses, packing, quality, scoring, search, sharding, simhash, toxicity
from gamepulse.session import work_dir
from gamepulse.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate component."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    encoded = bpe.encode(read_table(spark, base_dir, "documents"))
    ids = F.col("token_ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, spark), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line-first cleaning keeps it."""
    return quality.quality_report(read_table(spark, base_dir, "documents"))


def _id_remainder(parts: int):
    """CRC-32 of the document id's digits modulo ``parts``; null ids count as held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(1))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, by a classifier that never saw the labels of a held-out third."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _id_remainder(3) == 1
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    report = toxicity.toxicity_report(docs, model)
    return report.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, a few edits allowed, with the item and its edit distance."""
    return decontaminate.benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a language model that a fifth of the documents is held out of."""
    held_out = _id_remainder(5) == 1
    scored = scoring.score_documents(read_table(spark, base_dir, "documents"), ~held_out)
    return scored.withColumnRenamed("trained_on", "held_out").withColumn("held_out", ~F.col("held_out"))


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases of every document, the licenses that rules detect, and how surely one is granted."""
    return licenses.license_report(read_table(spark, base_dir, "documents"))


def resharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document after its table was rewritten as shards of near-equal bytes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    plan = sharding.plan_shards(docs)
    moved = sharding.rewrite_moved(sharding.assign_shards(docs, plan), work_dir(spark, "llm/shards"))
    text = F.col("row.text")
    return moved.select(
        "row.doc_id",
        sharding.row_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def searched_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return search.search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from files of packed ids."""
    path = work_dir(spark, "llm/tokens")
    packing.write_tokens(read_table(spark, base_dir, "documents"), path)
    return packing.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how strong its links are in the whole corpus."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned, _ = alignment.align_documents(read_table(spark, base_dir, "documents"), groups_as=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
