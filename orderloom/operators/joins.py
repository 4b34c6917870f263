"""A lookup join that tolerates skewed join keys.

Adaptive query execution (AQE) splits a skewed join only when both inputs come straight from a shuffle and nothing
downstream relies on their partitioning, which is rare for a join against an aggregate. This join does not need AQE.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from orderloom.sources.scratch import materialize, ensure_materialized

BROADCAST_SETTING = "spark.orderloom.broadcastBytes"
BYTES_PER_VALUE = 16

_ALWAYS_BROADCAST_BYTES = 2 * 1024 * 1024
_KEY_SAMPLE_FRACTION = 0.02
_SHARES_PER_TASK = 4
# A Bloom filter of this many 64-bit words has a false positive rate of about 1% at 25 million keys.
_MAX_BLOOM_FILTER_WORDS = 1 << 22


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key; `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    The lookup is broadcast only if its measured size is within `broadcast_limit`. Otherwise a salted join is used
    and, except in a left join, a Bloom filter keeps most unmatched rows out of the shuffle. `df` is evaluated once.
    Measuring evaluates the lookup an extra time, so pass a materialized DataFrame, or give a guaranteed upper bound
    as `lookup_bytes`.
    """
    size = measure_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if size <= broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), list(on), how)
    lookup = ensure_materialized(lookup)
    if how == "left":
        return _salted_join(ensure_materialized(df), lookup, on, how, size)
    flagged = _with_bloom_filter_flag(
        ensure_materialized(df) if how == "left_anti" else df, lookup, on, size
    )
    joined = _salted_join(
        materialize(flagged.where("_may_match").drop("_may_match")),
        lookup,
        on,
        how,
        size,
    )
    return (
        joined.unionByName(flagged.where("NOT _may_match").drop("_may_match"))
        if how == "left_anti"
        else joined
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], also: Column
) -> DataFrame:
    """Keep the rows that have a key in the materialized `lookup` or satisfy `also`, without shuffling `df`.

    The result may include a few Bloom filter false positives.
    """
    flagged = _with_bloom_filter_flag(df, lookup, on, measure_size_bytes(lookup))
    return flagged.where(F.col("_may_match") | also).select(*df.columns)


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df`. File sizes are unreliable because Parquet may compress the data 50x."""
    variable_length_types = (StringType, ArrayType, MapType, StructType)
    length_exprs = [
        f"coalesce(octet_length(cast(`{field.name}` AS STRING)), 0)"
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    row_bytes = " + ".join([f"{BYTES_PER_VALUE * len(df.schema)}L", *length_exprs])
    return df.selectExpr(f"sum({row_bytes})").first()[0] or 0


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes: `BROADCAST_SETTING` if set, otherwise Spark's own threshold.

    Spark's threshold is often disabled to guard against bad size estimates, so a floor is applied to it. This avoids
    shuffling all orders to join a table that has been measured to be tiny.
    """
    if configured_limit := spark.conf.get(BROADCAST_SETTING, None):
        return int(configured_limit)
    spark_threshold = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", spark_threshold).groups()
    return max(
        int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit),
        _ALWAYS_BROADCAST_BYTES,
    )


def _with_bloom_filter_flag(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Add `_may_match` using a size-capped Bloom filter in which each key sets four bits of one word."""
    num_words = min(
        lookup_bytes // (BYTES_PER_VALUE * len(lookup.columns)) // 2 + 1,
        _MAX_BLOOM_FILTER_WORDS,
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_key, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    key_hash = _join_key_hash(df, lookup, on)

    def with_bloom_bits(side: DataFrame) -> DataFrame:
        keyed = side.withColumn("_key", key_hash)
        return keyed.withColumns(
            {"_word": F.pmod("_key", F.lit(num_words)), "_bits": F.expr(bitmask)}
        ).drop("_key")

    bloom_filter = (
        with_bloom_bits(lookup).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    probed = with_bloom_bits(df).join(F.broadcast(bloom_filter), "_word", "left")
    return probed.withColumn("_may_match", F.expr("(_bits & _set) <=> _bits")).drop(
        "_word", "_bits", "_set"
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, lookup_bytes: int
) -> DataFrame:
    """Shuffle-join two materialized DataFrames, salting each hot key of `df` in proportion to its frequency.

    Only the lookup rows of hot keys are replicated. The salt is derived from the input partition id, which also
    spreads identical rows and is stable across task retries. A shuffle hash join avoids sorting as long as each
    lookup partition is small enough for a hash table.
    """
    spark = df.sparkSession
    key_hash = _join_key_hash(df, lookup, on)
    hot_keys = F.broadcast(_compute_hot_key_salts(df, key_hash))

    def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        keyed = side.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return keyed.withColumn("_salt", F.expr(salt_expr)).drop("_key", "_salts")

    salted = with_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_lookup = with_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    join_hint = (
        "shuffle_hash"
        if lookup_bytes <= broadcast_limit(spark) * _get_shuffle_partitions(spark)
        else "merge"
    )
    return salted.join(replicated_lookup.hint(join_hint), [*on, "_salt"], how).drop(
        "_salt"
    )


def _join_key_hash(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key after casting it to the types the join compares, so both sides produce the same hash."""
    common_schema = df.select(*on).union(lookup.select(*on)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _compute_hot_key_salts(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt count of each hot key.

    A key is hot if it holds more than 1 / `num_buckets` of the rows, so there are fewer than `num_buckets` of them.
    Sampling only affects how rows are partitioned, not the join result.
    """
    num_buckets = _SHARES_PER_TASK * _get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(key_hash.alias("_key"))
        .sample(_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )
    num_salts = F.ceil(
        F.col("count") * num_buckets / key_counts.agg(F.sum("count")).scalar()
    ).cast("int")
    return materialize(
        key_counts.select("_key", num_salts.alias("_salts")).where("_salts > 1")
    )
