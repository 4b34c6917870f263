import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.attention import AttentionNetwork, Weights, train_network
from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.passages import Bags, describe_passages
from orderloom.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from orderloom.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def make_low_quality_text(seed, num_words=320):
    """Generate synthetic prose that differs from high-quality text only by one noisy passage."""
    prefix_len = seed * 37 % num_words
    return f"{prose(seed, prefix_len)} {prose(-seed, 64).upper().replace(' ', '!! ')} {prose(seed + 1, num_words - prefix_len)}"


def make_labelled_texts(count):
    return [
        prose(seed, 384) if seed % 2 else make_low_quality_text(seed)
        for seed in range(count)
    ], np.arange(count) % 2


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.3, param.shape) for param in Weights.initial(4, rng))
    )
    network = AttentionNetwork(np.zeros(4), np.ones(4), weights)
    bags = Bags(rng.normal(size=(9, 4)), np.array([0, 1, 4, 9]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = network.forward(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, gradient in zip(weights, network.gradients(bags, labels)):
        perturbation = rng.normal(0, 1e-7, param.shape)
        baseline_loss = compute_loss()
        param += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_attention_locates_low_quality_passage_from_document_labels():
    texts, labels = make_labelled_texts(200)
    network = train_network(
        describe_passages(pa.array(texts)), labels, steps=300, seed=0
    )
    noisy_passage = prose("junk", 64).upper().replace(" ", "!! ")
    output = network.forward(
        describe_passages(
            pa.array([f"{prose('a', 640)} {noisy_passage}", prose("b", 704)])
        )
    )
    assert output.attention[:11].argmax() == 10
    assert output.scores[0] < 0.5 < output.scores[1]


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(1, 200), "end"]
    batched = describe_passages(pa.array(texts))
    unbatched_features = np.vstack(
        [describe_passages(pa.array([text])).features for text in texts]
    )
    assert np.isfinite(unbatched_features).all() and np.array_equal(
        batched.features, unbatched_features
    )


def test_held_out_accuracy(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).toPandas()
    assert len(scores) == read_corpus_table(spark, sample_dir, "documents").count()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        read_corpus_table(spark, sample_dir, "labels").toPandas()
    )
    recalls = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recalls[0] >= 0.85 and recalls[1] >= 0.98


def test_handles_edge_case_rows_and_labels(spark):
    texts, labels = make_labelled_texts(80)
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[3]),
        (900, prose("long", 100_000)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 100)
    df = with_conflicting_columns(
        documents(spark, rows), "label", "quality", "draw", "score"
    )
    label_rows = [
        *enumerate(labels.tolist()),
        (1, 1),
        (2, 1),
        (None, 0),
        (100, 0),
        (101, None),
        (102, 7),
        (900, 1),
    ]
    model = fit_quality_model(
        df,
        spark.createDataFrame(label_rows, "doc_id long, quality int"),
        sample_passages=400,
    )
    scores = {
        row.doc_id: row.p for row in df.withColumn("p", quality_score(model)).collect()
    }
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[100] == scores[101]
    )
    filtered_df = drop_low_quality(df, model)
    assert filtered_df.columns == df.columns
    assert sorted(
        row.doc_id for row in filtered_df.where("doc_id < 100").collect()
    ) == [1, *range(1, 80, 2)]


def test_model_fitted_without_labels_keeps_all_documents(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert drop_low_quality(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), model
    ).count() == len(EDGE_CASE_TEXTS)
    assert drop_low_quality(documents(spark, []), model).collect() == []
