"""Mix sources to target weights using only DataFrame functions.

A source's target is first filled with full epochs. The remainder is a weighted sample without replacement, following
Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir" (2006): each document draws an exponential key
divided by its quality weight, and documents are selected in key order until their word count reaches the budget.

Only sizes and keys are sorted, and a large source is spread over many tasks. The result is one cutoff key per source,
so applying it shuffles no text as long as the per-source table can be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import row_struct, word_count
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import ordered_groups
from orderloom.sources.scratch import materialize

MAX_EPOCHS = 3

_MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class Mixture:
    """The result of `mix_sources`. `quotas` holds each source's `source_size`, `target`, `epochs` and `cutoff` key."""

    quotas: DataFrame
    keyed_rows: DataFrame
    stored_keys: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (sampled words) and `copies` for each input row."""
        with_copies = self._with_copies(self.stored_keys)
        return with_copies.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per sampled copy, preserving all columns."""
        with_copies = self._with_copies(self.keyed_rows)
        return with_copies.selectExpr("row", "explode(array_repeat(0, copies))").select(
            "row.*"
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = F.expr("if(size = 0, 0, int(epochs) + if(key <= cutoff, 1, 0))")
        return lookup_join(df, self.quotas, ["origin"]).withColumn("copies", copies)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    quality: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample `share` times the corpus's word count, with sources in proportion to `weights` (`source`, `weight`).

    Each target is capped at `max_epochs` times its source's word count, and the excess is redistributed to the other
    sources by weight. Documents are never split, so a source ends within half a document of its target. `quality` is
    a document's sampling weight and defaults to `prose_ratio`. The result is deterministic given the rows and `seed`.

    A null source is treated as its own source. Sources without a positive weight are excluded, and a source with
    several weights uses the largest. Null texts and texts with no words are never sampled. Documents with a null or
    non-positive quality are sampled last. Duplicate rows get the same key and are selected or skipped together.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    weight = F.greatest(
        prose_ratio("text") if quality is None else quality, F.lit(_MIN_QUALITY)
    )
    key = (-F.log(uniform) / weight).alias("key")
    keyed_rows = documents.select(
        "doc_id",
        _null_safe_source_key(),
        word_count("text").alias("size"),
        key,
        row_struct(),
    )
    keys = materialize(keyed_rows.drop("row"))
    targets = materialize(_compute_targets(keys, weights, share, max_epochs))
    quotas = targets.join(_compute_cutoffs(keys, targets), "origin", "left").drop(
        "budget"
    )
    return Mixture(materialize(quotas), keyed_rows, keys)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = ordered_groups(
        documents.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.array(*(F.lit(float(weight)) for weight in cycle))[
        F.col("place") % len(cycle)
    ]
    return sources.with_sums_before(place=F.lit(1)).rows.select(
        "source", weight.alias("weight")
    )


def prose_ratio(text: Column | str) -> Column:
    """Return the fraction of characters that are letters or whitespace, or null for an empty text."""
    return 1 - F.try_divide(
        F.length(F.regexp_replace(text, r"[a-z \p{L}\s]+", "")), F.length(text)
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct("source").alias("origin")


def _compute_targets(
    keys: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and a `budget` of remaining words.

    Uses water-filling: sources saturate in order of capacity per unit of weight. Assuming that all sources before a
    given one are saturated yields a candidate level, in words per unit of weight, for the rest. The highest candidate
    is the actual level.
    """
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    source_sizes = keys.groupBy("origin").agg(F.sum("size").alias("source_size"))
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").fillna(0, "weight")
    )
    ordered_sources = ordered_groups(
        sources.where(weight > 0), [], [capacity / weight, "origin"]
    )
    running_sums = (
        ordered_sources.with_sums_before(filled=capacity)
        .with_sums_after(later_weight=weight)
        .rows
    )
    total_target = sources.agg(F.sum("source_size") * share).scalar()
    level = (
        running_sums.agg(
            F.max((total_target - F.col("filled")) / (weight + F.col("later_weight")))
        ).first()[0]
        or 0.0
    )
    return (
        sources.select(
            "origin", "source_size", F.least(capacity, weight * level).alias("target")
        )
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("budget", F.expr("target - epochs * source_size"))
    )


def _compute_cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's largest sampling key for which more than half of the document fits in the budget."""
    key_sizes = (
        keys.where("size > 0").groupBy("origin", "key").agg(F.sum("size").alias("size"))
    )
    running_sums = (
        ordered_groups(key_sizes, ["origin"], ["key"])
        .with_sums_before(before=F.col("size"))
        .rows
    )
    within_budget = lookup_join(
        running_sums, targets.select("origin", "budget"), ["origin"]
    ).where("before + size / 2 < budget")
    return within_budget.groupBy("origin").agg(F.max("key").alias("cutoff"))
