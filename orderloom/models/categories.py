"""Predict categories from product names for uncategorized SKUs, which are otherwise excluded from category revenue."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import all_non_empty
from orderloom.operators.repairs import most_frequent_category
from orderloom.sources.scratch import materialize


def predict_categories(
    clean_df: DataFrame, test_suffixes: Sequence[str] = ("0", "5")
) -> DataFrame:
    """Predict a category and confidence score for each `unlabelled` and `test` SKU using naive Bayes.

    A SKU's label is its most frequent category by line count. Labelled SKUs whose last character is in `test_suffixes`
    are held out for evaluation. Each SKU is one example, regardless of sales volume. Predictions are null if the
    training set is empty.
    """
    is_test = F.substring("sku", -1, 1).isin(*test_suffixes)
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    skus = materialize(_labelled_skus(clean_df).withColumn("split", split))
    train_df = skus.where("split = 'train'")
    scoring_df = skus.where("split <> 'train'")
    if train_df.isEmpty():
        null_predictions = (
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        )
        return scoring_df.selectExpr("sku", "split", "label", *null_predictions)

    vocab_size = train_df.select(F.explode("words")).distinct().count()
    model = Pipeline(
        stages=[
            StringIndexer(
                inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
            ),
            CountVectorizer(
                inputCol="words",
                outputCol="features",
                binary=True,
                vocabSize=vocab_size,
            ),
            NaiveBayes(labelCol="class", smoothing=0.3),
        ]
    ).fit(train_df)
    indexer, vectorizer, classifier = model.stages
    return classifier.transform(vectorizer.transform(scoring_df)).select(
        "sku",
        "split",
        "label",
        F.get(F.lit(indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted_category"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _labelled_skus(clean_df: DataFrame) -> DataFrame:
    """Return each SKU with its `label`, if any, and the distinct `words` across its product names."""
    name_counts = (
        clean_df.where(all_non_empty("sku"))
        .groupBy("sku", "category", "product_name")
        .agg(F.count("*").alias("lines"))
    )
    words = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    # Explode each product name into one row per word, plus a null-word row used to count its category.
    counts = (
        name_counts.withColumn("word", F.explode(F.array_append(words, None)))
        .groupBy("sku", F.expr("if(word IS NULL, category, NULL) AS category"), "word")
        .agg(F.sum("lines").alias("lines"))
    )
    skus = counts.groupBy("sku").agg(
        most_frequent_category().category.alias("label"),
        F.collect_set("word").alias("words"),
    )
    # Use a placeholder token for SKUs with no words so the vocabulary is never empty.
    return skus.withColumn("words", F.expr("if(size(words) > 0, words, array(''))"))
