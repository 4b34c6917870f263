"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import recipe
from orderloom.llm.corpus import read_corpus_table
from orderloom.sources.scratch import materialize

STAGES = [
    ("quality_classifier", recipe.filter_by_quality),
    ("ngram_jaccard_join", recipe.remove_near_duplicates),
    ("suffix_array_dedup", recipe.remove_repeated_passages),
    ("source_mixing", recipe.mix),
    ("packing", recipe.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        documents = materialize(stage(spark, documents, sf_dir))
    return documents
