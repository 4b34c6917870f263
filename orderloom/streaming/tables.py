"""Append-only tables for streaming jobs, keeping write volume proportional to the micro-batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.operators.tallies import add_up
from orderloom.sources.scratch import ensure_materialized
from orderloom.sources.warehouse import Release, Snapshot

_HASH_COLUMN = "key_hash"
# Parquet stores min/max statistics per page, so a filter on a sorted column skips all but a few pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "100"}
_RANGE_BITS = 9


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table whose `fold` function reduces the appended rows to the current state.

    If `key` is set, files are sorted by the key's hash, so looking up a few keys does not require a full scan.
    """

    name: str
    key: Sequence[str] = ()
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self.fold(snapshot.read(self.name).drop(_HASH_COLUMN))

    def read_keys(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the materialized `keys_df`, pruning the scan with at most 512 hash ranges."""
        key_hash = F.xxhash64(*self.key)
        hash_ranges = (
            keys_df.groupBy(F.shiftright(key_hash, 64 - _RANGE_BITS))
            .agg(F.min(key_hash), F.max(key_hash))
            .collect()
        )
        candidates = snapshot.read(self.name).where(
            _any_of(
                [
                    f"{_HASH_COLUMN} >= {low}L AND {_HASH_COLUMN} <= {high}L"
                    for _, low, high in hash_ranges
                ]
            )
        )
        return self.fold(
            lookup_join(
                candidates.drop(_HASH_COLUMN),
                keys_df.select(*self.key),
                self.key,
                "left_semi",
            )
        )

    def append(self, release: Release, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored."""
        return self._write(release.append, df)

    def compact(self, release: Release) -> None:
        """Overwrite the table with its merged current state."""
        self._write(release.replace, self.read(release))

    def _write(self, write_fn: Callable[..., DataFrame], df: DataFrame) -> DataFrame:
        if not self.key:
            return write_fn(self.name, df)
        hashed_df = ensure_materialized(df).withColumn(
            _HASH_COLUMN, F.xxhash64(*self.key)
        )
        return write_fn(
            self.name, hashed_df.orderBy(_HASH_COLUMN), **_SMALL_PAGE_OPTIONS
        ).drop(_HASH_COLUMN)


def tally_table(name: str, keys: Sequence[str]) -> StreamTable:
    """Define an aggregate table in which micro-batches append deltas that are summed by `keys` on read."""
    return StreamTable(name, fold=partial(add_up, keys=keys))


def upserted_table(name: str, key: str) -> StreamTable:
    """Define a table with upsert semantics: reads return the row with the highest `release` number per key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.max_by(F.struct(*df.columns), "release").alias("row"))
            .select("row.*")
        )

    return StreamTable(name, fold=get_latest_records)


def _any_of(conditions: Sequence[str]) -> str:
    """Combine conditions with OR as a balanced tree, since a long chain causes deep recursion in the planner."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_any_of(conditions[:mid])}) OR ({_any_of(conditions[mid:])})"
