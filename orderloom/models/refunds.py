"""Predict refund probability per order line to estimate how much recent revenue is at risk."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import COMPLETED, REFUNDED
from orderloom.sources.scratch import materialize

INPUT_COLUMNS = (
    "order_id",
    "sku",
    "order_ts",
    "status",
    "category",
    "channel",
    "currency",
    "unit_price",
)

_FEATURES = ["category", "channel", "price_level"]
_HASHED_FEATURES = 4096
# Precision of the Gaussian prior on each coefficient. Shrinks estimates for rare values toward the overall rate.
_PRIOR_PRECISION = 4.0


def refund_risk(clean_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Score the refund `risk` of lines ordered on or after `cutoff_date`, training on earlier lines.

    The logistic regression is fitted on counts per feature combination. This gives the same model as fitting on
    individual lines, but the cost per iteration does not grow with the line count. `clean_df` must be materialized.
    """
    lines = clean_df.where(F.col("status").isin(COMPLETED, REFUNDED)).withColumns(
        {
            "refunded": F.col("status") == REFUNDED,
            "price_level": F.expr("concat(currency, ' ', floor(log(4, unit_price)))"),
        }
    )
    is_training = F.to_date("order_ts") < cutoff_date
    counts = materialize(
        lines.where(is_training)
        .groupBy(*_FEATURES, F.expr("double(refunded) AS label"))
        .count()
    )
    train_count, refund_count = counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()

    scoring_df = lines.where(~is_training)
    output_columns = ("order_id", "sku", "order_ts", "refunded")
    if refund_count in (0, train_count):
        # With fewer than two classes in the training data, fall back to the smoothed overall refund rate.
        return scoring_df.select(
            *output_columns, F.lit((refund_count + 1) / (train_count + 2)).alias("risk")
        )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    l2_penalty = _PRIOR_PRECISION / train_count
    regression = LogisticRegression(
        weightCol="count", regParam=l2_penalty, standardization=False, tol=1e-4
    )
    model = regression.fit(hasher.transform(counts))
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(hasher.transform(scoring_df)).select(
        *output_columns, risk.alias("risk")
    )
