"""Queries that run each operator on a full table with production parameters, reading from `input_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import recipe
from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.fingerprints import fingerprint
from orderloom.llm.html_extraction import extract_pages
from orderloom.llm.jaccard_join import jaccard_components
from orderloom.llm.quality_classifier import MIN_QUALITY_SCORE, quality_score
from orderloom.llm.quality_rules import evaluate_documents
from orderloom.llm.sharding import shard_documents
from orderloom.llm.substring_dedup import deduplicate_substrings
from orderloom.llm.warc import read_warc, write_warc
from orderloom.sources.scratch import create_scratch_folder


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out from training."""
    documents = read_corpus_table(spark, input_dir, "documents")
    score = quality_score(recipe.train_quality_model(documents, input_dir))
    scored_df = documents.select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, Jaccard similarity of at least 0.75)."""
    return jaccard_components(read_corpus_table(spark, input_dir, "documents"))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    return evaluate_documents(read_corpus_table(spark, input_dir, "documents"))


def repeated_passage_cuts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document statistics for 100-byte substring deduplication, with a digest of the remaining bytes."""
    return deduplicate_substrings(
        read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - coalesce(length(kept), 0) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(coalesce(kept, X''), 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_pages(read_corpus_table(spark, input_dir, "pages")).drop("html")


def shard_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 size-balanced shards, with a checksum of its text."""
    return shard_documents(
        read_corpus_table(spark, input_dir, "documents"), recipe.NUM_SHARDS
    ).selectExpr(
        "row.doc_id",
        "size",
        "crc32(coalesce(row.text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fingerprint of each document."""
    return read_corpus_table(spark, input_dir, "documents").select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum of its token ids."""
    return recipe.pack(
        spark, read_corpus_table(spark, input_dir, "documents"), input_dir
    ).drop("ids")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return recipe.build_mixture(
        read_corpus_table(spark, input_dir, "documents")
    ).report()


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, by default in scratch space, and return the records read back from them."""
    archive_dir = archive_dir or f"{create_scratch_folder(spark)}/archives"
    write_warc(read_corpus_table(spark, input_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
