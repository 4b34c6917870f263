"""A document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, labeled only at the document level. The network learns which passages to attend
to, so one low-quality section can determine the score of a long text. It is trained on a bounded sample of the labeled
documents, with features extracted on the executors. Scoring reads every passage in a single pass, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import pack_arrays, iter_text_chunks, unpack_arrays
from orderloom.llm.attention import AttentionNetwork, train_network
from orderloom.llm.corpus import word_count
from orderloom.llm.passages import NUM_FEATURES, PASSAGE_WORDS, Bags, describe_passages
from orderloom.sources.scratch import materialize

SAMPLE_DOCUMENTS = 10_000
SAMPLE_PASSAGES = 100_000
MIN_QUALITY_SCORE = 0.5


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_passages: int = SAMPLE_PASSAGES,
    steps: int = 500,
    seed: int = 0,
) -> AttentionNetwork:
    """Train a model to predict `labels` (`doc_id`, `quality`) from the text alone.

    Whole labeled documents are sampled in the order of their hashed ids, up to the `sample_documents` and
    `sample_passages` limits. Labels other than 0 and 1, conflicting labels and null ids are ignored, and duplicate
    rows count once. With no labels, the model scores every text 0.5 and therefore rejects nothing.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(sample_key).limit(sample_documents)
    )
    grouped_texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    passage_count = F.greatest(F.ceil(word_count("text") / PASSAGE_WORDS), F.lit(1))
    sample = (
        materialize(
            grouped_texts.agg(F.max("text").alias("text")).withColumn(
                "passages", passage_count
            )
        )
        .where(F.col("passages") <= sample_passages)
        .withColumn("draw", sample_key)
    )
    running_sums = sample.select(
        "draw", F.sum("passages").over(Window.orderBy("draw")).alias("passages")
    )
    cutoff_key = (
        running_sums.where(F.col("passages") <= sample_passages)
        .agg(F.max("draw"))
        .scalar()
    )
    training_data = sample.where(F.col("draw") <= cutoff_key).select(
        "draw", "label", _extract_features("text").alias("features")
    )
    table = training_data.toArrow().sort_by("draw")
    values, bounds = unpack_arrays(table["features"], np.float16)
    return train_network(
        Bags(values.reshape(-1, NUM_FEATURES), bounds // NUM_FEATURES),
        table["label"].to_numpy(),
        steps,
        seed,
    )


def quality_score(model: AttentionNetwork, text: Column | str = "text") -> Column:
    """Return the predicted probability that the text has label 1. A null text is scored as an empty one."""

    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.forward(describe_passages(chunk)).scores
            for chunk in iter_text_chunks(texts)
        ]
        # Round because floating-point error in the matrix product depends on which texts share a chunk.
        return pa.array(np.concatenate(scores).round(9))

    return F.arrow_udf(score, "double")(text)


def drop_low_quality(
    documents: DataFrame, model: AttentionNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the rows that score at least `min_score`, preserving all columns."""
    return documents.where(quality_score(model) >= min_score)


def _extract_features(text: Column | str) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        chunk_bags = map(describe_passages, iter_text_chunks(texts))
        return pa.concat_arrays(
            [
                pack_arrays(bags.features.ravel(), bags.bounds * NUM_FEATURES)
                for bags in chunk_bags
            ]
        )

    return F.arrow_udf(featurize, "binary")(text)
