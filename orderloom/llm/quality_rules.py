"""Quality rules whose thresholds adapt to each language and source.

Typical values vary by origin: German has long words, and code forums have many symbols. Each signal is therefore
summarized in a quantile sketch per language and source, and a document is kept if all its signals fall within its
group's interquartile range (IQR) fences. Texts are scanned once; later steps use only a few counts per document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    flag_run_starts,
    bounds_to_row_indices,
    row_sums,
    iter_text_chunks,
    unpack_arrays,
)
from orderloom.llm.corpus import row_struct
from orderloom.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from orderloom.llm.words import (
    flag_repeated_ngrams,
    split_words,
    flag_consecutive_duplicates,
)
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize, ensure_materialized

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)


class Signal(NamedTuple):
    """A ratio of two counts. `least_spread` is a floor on the IQR, for groups where most documents score alike."""

    count: str
    per: str
    least_spread: float
    bounded_below: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.2, bounded_below=True),
    "symbols": Signal("n_symbols", "n_words", 0.01),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.05),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "stutters": Signal("n_stutters", "n_words", 0.02),
}

# Sketch scopes in fallback order: the group itself, then its language, then the whole corpus.
_SCOPES_EXPR = """explode(array(
    named_struct('level', 0, 'lang', origin.lang, 'source', origin.source),
    named_struct('level', 1, 'lang', origin.lang, 'source', NULL),
    named_struct('level', 2, 'lang', NULL, 'source', NULL))) AS scope"""


def evaluate_documents(
    documents: DataFrame,
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return `doc_id`, the `text_counts` fields, `base_failed`, `kept` and `outside` for each input row.

    A text fails the base rules if it has fewer than 10 words or more than 20% of them are in repeated n-grams. Such
    texts are excluded when computing the fences. Any other text is kept unless `outside` lists a signal beyond the
    fences from `compute_adaptive_fences`.

    A null text is treated as empty, and a null language or source forms its own group. Duplicate rows are each
    counted and get the same result. Fences are inclusive, and other columns are ignored.
    """
    metrics = materialize(_measure_documents(documents).drop("row"))
    evaluated = _apply_fences(
        metrics, build_signal_sketches(metrics), iqr_multiplier, min_group_size
    )
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outside")


def drop_outliers(
    documents: DataFrame,
    sketches: DataFrame,
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Keep the rows that pass the rules of `evaluate_documents`, preserving all columns.

    `sketches` is the result of `sketch_documents`, or a union of several, so a new batch can be evaluated together
    with all earlier batches without rereading them. Only the base rules apply to a group that has no sketch.
    """
    return (
        _apply_fences(
            _measure_documents(documents), sketches, iqr_multiplier, min_group_size
        )
        .where("kept")
        .select("row.*")
    )


def sketch_documents(documents: DataFrame) -> DataFrame:
    return build_signal_sketches(_measure_documents(documents))


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the whole text, all 0 for a null text.

    In order, the fields count: words; code points in words; `SYMBOLS`; non-blank lines that duplicate an earlier line;
    words in a repeated 5-gram; non-blank lines; uppercase letters A-Z; and words equal to the previous word.
    """

    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(
                np.hstack(
                    [_compute_text_counts(chunk) for chunk in iter_text_chunks(texts)]
                )
            ),
            COUNT_COLUMNS,
        )

    return F.arrow_udf(
        compute_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )(text)


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per `origin` and `signal`, including word count, from texts that pass the base rules."""
    values = {name: _signal_value(name) for name in SIGNALS} | {
        "words": F.col("n_words").cast("double")
    }
    signals = (
        metrics.where("NOT base_failed")
        .withColumns(values)
        .unpivot("origin", list(values), "signal", "value")
    )
    return build_sketches(signals, ["origin", "signal"], "value")


def compute_adaptive_fences(
    sketches: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    """Compute the median word count (`usual_words`) and each signal's fences per `origin`.

    Fences are given as the quartiles `low` and `high` and a `margin` of `iqr_multiplier` times the IQR. A group with
    fewer than `min_group_size` documents falls back to the merged sketches of its language, then of the corpus.
    """
    scoped_sketches = sketches.selectExpr("*", _SCOPES_EXPR)
    keys = ["scope", "signal"]
    quartiles = sketch_quantiles(
        merge_sketches(scoped_sketches, keys),
        keys,
        {"low": 0.25, "median": 0.5, "high": 0.75},
    )

    def pivot_signal(signal: str, value: Column) -> Column:
        return F.max(F.when(F.col("signal") == signal, value))

    def build_fence(name: str) -> Column:
        margin = iqr_multiplier * F.greatest(
            F.col("high") - F.col("low"), F.lit(SIGNALS[name].least_spread)
        )
        return pivot_signal(
            name, F.struct("low", "high", margin.alias("margin"))
        ).alias(name)

    eligible_scopes = quartiles.where(
        f"count >= {min_group_size} OR scope.level = 2"
    ).groupBy("scope")
    scope_fences = eligible_scopes.agg(
        F.struct(
            pivot_signal("words", F.col("median")).alias("usual_words"),
            *map(build_fence, SIGNALS),
        ).alias("f")
    )
    origins = sketches.select("origin").distinct().selectExpr("origin", _SCOPES_EXPR)
    candidates = lookup_join(origins, materialize(scope_fences), ["scope"], "inner")
    return (
        candidates.groupBy("origin")
        .agg(F.min_by("f", "scope.level").alias("f"))
        .select("origin", "f.*")
    )


def _measure_documents(documents: DataFrame) -> DataFrame:
    origin = F.struct("lang", "source").alias("origin")
    with_counts = documents.select(
        "doc_id", origin, text_counts("text").alias("n"), row_struct()
    )
    base_failed_expr = f"n.n_words < {MIN_WORDS} OR 100 * n.n_repeat_words > {MAX_REPEAT_PERCENT} * n.n_words"
    return with_counts.selectExpr(
        "doc_id", "origin", "n.*", f"{base_failed_expr} AS base_failed", "row"
    )


def _apply_fences(
    metrics: DataFrame, sketches: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    fences = materialize(
        compute_adaptive_fences(
            ensure_materialized(sketches), iqr_multiplier, min_group_size
        )
    )
    outlier_signals = F.array_compact(
        F.array(*(F.when(_is_outlier(name), name) for name in SIGNALS))
    )
    evaluated = lookup_join(metrics, fences, ["origin"]).withColumn(
        "outside", outlier_signals
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outside") == 0)
    )


def _signal_value(name: str) -> Column:
    return F.try_divide(SIGNALS[name].count, SIGNALS[name].per)


def _is_outlier(name: str) -> Column:
    """Check whether a signal falls outside its fences.

    Ratios are noisier for texts shorter than the median, so the margin scales with their standard error.
    """
    fence, value = F.col(name), _signal_value(name)
    margin = fence["margin"] * F.sqrt(
        F.greatest(F.try_divide("usual_words", "n_words"), F.lit(1.0))
    )
    is_above = value > fence["high"] + margin
    return (
        is_above | (value < fence["low"] - margin)
        if SIGNALS[name].bounded_below
        else is_above
    )


def _compute_text_counts(texts: pa.Array) -> np.ndarray:
    words, (data, bounds) = split_words(texts), unpack_arrays(texts)
    line_counts, distinct_line_counts = _count_lines(texts)
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
        ),
        "n_symbols": row_sums(np.isin(np.arange(256), list(SYMBOLS))[data], bounds),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": row_sums(
            flag_repeated_ngrams(words, REPEAT_WINDOW), words.bounds
        ),
        "n_lines": line_counts,
        "n_capitals": row_sums(data - ord("A") <= ord("Z") - ord("A"), bounds),
        "n_stutters": row_sums(flag_consecutive_duplicates(words), words.bounds),
    }
    return np.array([counts[name] for name in COUNT_COLUMNS])


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten().dictionary_encode()
    bounds = split_texts.offsets.to_numpy()
    line_ids = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )[line_ids]
    keys = np.sort((bounds_to_row_indices(bounds) << 32 | line_ids)[has_word])
    return row_sums(has_word, bounds), np.bincount(
        keys[flag_run_starts(keys)] >> 32, minlength=len(texts)
    )
