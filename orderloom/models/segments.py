"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_eur
from orderloom.operators.totals import spend_lines
from orderloom.sources.scratch import materialize


def segment_customers(
    converted_df: DataFrame, as_of_date: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a zero-based k-means `segment` to each customer with non-null spend.

    Days since the last purchase, line count and spend are log-transformed and standardised so that no single large
    account or feature dominates the clustering.
    """
    rfm_exprs = {
        "recency_days": F.greatest(
            F.datediff(F.lit(as_of_date), F.max(F.to_date("order_ts"))), F.lit(0)
        ),
        "lines": F.count("*"),
        "total_spend_eur": sum_eur(),
    }
    purchases = spend_lines(converted_df).groupBy("customer_id")
    rfm_df = purchases.agg(*(expr.alias(name) for name, expr in rfm_exprs.items()))
    customers = materialize(rfm_df.where("total_spend_eur IS NOT NULL"))
    # k-means needs at least two distinct points.
    if not customers.select(
        F.greatest(*(F.min(name) < F.max(name) for name in rfm_exprs))
    ).first()[0]:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn(
        "point", array_to_vector(F.array(*(F.log1p(name) for name in rfm_exprs)))
    )
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01),
        ]
    )
    return (
        pipeline.fit(features_df)
        .transform(features_df)
        .select(*customers.columns, F.col("prediction").alias("segment"))
    )
