"""Production settings and pipeline stages for corpus preparation.

Each stage takes the Spark session, the documents output by the previous stage, and the input table directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.attention import AttentionNetwork
from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.jaccard_join import drop_near_duplicates
from orderloom.llm.mixing import Mixture, assign_cyclic_weights, mix_sources
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality_classifier import drop_low_quality, fit_quality_model
from orderloom.llm.substring_dedup import drop_repeated_passages

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 24

# Vocabulary file name, relative to TOKENIZER_DIR, and the end-of-document token id.
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(documents: DataFrame, input_dir: str) -> AttentionNetwork:
    labels = read_corpus_table(documents.sparkSession, input_dir, "labels")
    return fit_quality_model(documents, labels.where(~is_held_out()))


def build_mixture(documents: DataFrame) -> Mixture:
    return mix_sources(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def filter_by_quality(
    spark: SparkSession, documents: DataFrame, input_dir: str
) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(documents, train_quality_model(documents, input_dir))


def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, input_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(documents)


def remove_repeated_passages(
    spark: SparkSession, documents: DataFrame, input_dir: str
) -> DataFrame:
    """Keep only the first occurrence of every passage of 100 bytes or more."""
    return drop_repeated_passages(documents).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    return build_mixture(documents).documents()


def pack(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Pack tokenized documents into sequences, returning one row per piece with its token ids and their checksum."""
    return pack_documents(documents, vocabulary_path(), END_OF_DOCUMENT_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )
