"""Incremental table updates that read and rewrite only the affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.sources.warehouse import Release, collect_partition_values


def next_id(release: Release, table: str, id_column: str) -> int:
    """Return the maximum id plus one, or 1 if there is none. If two writers race to publish it, one release fails."""
    max_id = (
        release.read(table).agg(F.max(id_column)).first()[0]
        if release.has(table)
        else None
    )
    return (max_id or 0) + 1


def upsert(
    release: Release,
    table: str,
    updates: DataFrame,
    keys: DataFrame,
    partition_by: Column,
) -> None:
    """Replace the rows matching `keys` with `updates`. `keys` must be materialized and determine their partition."""
    if not release.has(table):
        release.replace(table, updates, partition_by)
    elif partitions := collect_partition_values(keys, partition_by):
        unchanged = lookup_join(
            release.read(table, partitions), keys, keys.columns, "left_anti"
        )
        release.replace_parts(
            table, updates.unionByName(unchanged), partition_by, partitions
        )
