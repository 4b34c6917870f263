"""Identity resolution: customer ids that share an e-mail address, directly or transitively, belong to one buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import COMPLETED
from orderloom.functions.keys import normalize_email
from orderloom.functions.money import sum_eur, round_to_cents
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize


def identity_clusters(converted: DataFrame) -> DataFrame:
    """Return each customer id with its cluster's id (the smallest member id), size and EUR spend."""
    accounts = materialize(
        converted.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "customer_email")
        .agg(
            F.expr(
                f"sum(amount_eur) FILTER (WHERE status = '{COMPLETED}') AS amount_eur"
            )
        )
        .select(
            "customer_id",
            normalize_email("customer_email").alias("address"),
            "amount_eur",
        )
    )
    # Link each id to the smallest id sharing its address, which takes one edge per id instead of one per pair.
    emails = accounts.where("address IS NOT NULL").select("address", "customer_id")
    id_bounds = emails.groupBy("address").agg(
        F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
    )
    edges = lookup_join(
        emails,
        materialize(id_bounds.where("least < greatest").drop("greatest")),
        ["address"],
        "inner",
    )
    members = connected_components(edges.select("customer_id", "least")).toDF(
        "customer_id", "cluster_id"
    )

    spend = accounts.groupBy("customer_id").agg(F.sum("amount_eur").alias("amount_eur"))
    customers = spend.join(members, "customer_id", "left")
    linked = customers.where("cluster_id IS NOT NULL")
    clusters = linked.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), sum_eur().alias("cluster_spend_eur")
    )
    singletons = customers.where("cluster_id IS NULL").select(
        "customer_id",
        F.col("customer_id").alias("cluster_id"),
        F.lit(1).cast("bigint").alias("cluster_size"),
        round_to_cents("amount_eur").alias("cluster_spend_eur"),
    )
    return singletons.unionByName(
        lookup_join(members, materialize(clusters), ["cluster_id"], "inner")
    )
