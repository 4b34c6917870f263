"""Window functions for groups that are too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned by the group and sort keys into
partitions (slices) of about equal size, so a large group spans many of them. Each window runs within a partition and
is then combined with partial aggregates from the group's other partitions. Only groups that cross a partition
boundary need a partial aggregate, so there are at most two per partition, regardless of the data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

_SLICE = "_slice"
_PLACE = "_place"
_GROUP = "_group"

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, in a fixed order. Create instances with `ordered_groups`.

    `split_groups` holds the hashes of the groups that cross a partition boundary.
    """

    sliced: DataFrame
    keys: Sequence[str]
    split_groups: Sequence[int]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _PLACE)

    def where(self, condition: Column | str) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, **values: Column) -> "OrderedGroups":
        """Add the nearest non-null value among the group's preceding rows."""
        return self._with_nearest(values, F.asc, F.max_by)

    def with_next(self, **values: Column) -> "OrderedGroups":
        """Add the nearest non-null value among the group's following rows."""
        return self._with_nearest(values, F.desc, F.min_by)

    def with_sums_before(self, **values: Column) -> "OrderedGroups":
        """Add running sums over the group's preceding rows, ignoring nulls and defaulting to 0."""
        return self._with_scan(values, F.asc, F.sum, F.sum, _null_safe_add)

    def with_sums_after(self, **values: Column) -> "OrderedGroups":
        """Add running sums over the group's following rows, ignoring nulls and defaulting to 0."""
        return self._with_scan(values, F.desc, F.sum, F.sum, _null_safe_add)

    def _with_nearest(
        self, values: Mapping[str, Column], direction: Callable, select_by: Callable
    ) -> "OrderedGroups":
        def get_boundary_value(value: Column) -> Column:
            return select_by(value, F.when(value.isNotNull(), F.col(_PLACE)))

        return self._with_scan(
            values,
            direction,
            partial(F.last, ignorenulls=True),
            get_boundary_value,
            F.coalesce,
        )

    def _with_scan(
        self,
        values: Mapping[str, Column],
        direction: Callable[[str], Column],
        window_agg: Aggregate,
        partition_agg: Aggregate,
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Add an exclusive prefix scan: `window_agg` within each partition, combined with the carry from prior ones."""
        frame_bounds = (Window.unboundedPreceding, -1)
        df, carries = self.sliced, dict.fromkeys(values, F.lit(None))
        if self.split_groups:
            carry_window = (
                Window.partitionBy(_GROUP)
                .orderBy(direction(_SLICE))
                .rowsBetween(*frame_bounds)
            )
            carry = F.struct(
                *(
                    window_agg(F.col(name)).over(carry_window).alias(name)
                    for name in values
                )
            )
            df = df.withColumn(_GROUP, _group_key(self.keys))
            carry_lookup = (
                df.where(
                    f"xxhash64({_GROUP}) IN ({', '.join(map(str, self.split_groups))})"
                )
                .groupBy(_GROUP, _SLICE)
                .agg(
                    *(
                        partition_agg(value).alias(name)
                        for name, value in values.items()
                    )
                )
                .select(_GROUP, _SLICE, carry.alias("_carried"))
            )
            df = df.join(F.broadcast(carry_lookup), [_GROUP, _SLICE], "left")
            carries = {name: F.col("_carried")[name] for name in values}
        local_window = (
            Window.partitionBy(_SLICE, *self.keys)
            .orderBy(direction(_PLACE))
            .rowsBetween(*frame_bounds)
        )
        columns = {
            name: combine(window_agg(value).over(local_window), carries[name])
            for name, value in values.items()
        }
        return replace(self, sliced=df.withColumns(columns).drop(_GROUP, "_carried"))


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Range-partition `df` for windows over `keys` (empty for a global order); null is treated as a regular key.

    `order_by` must be unique within a group, since ties stay in one partition. The result is materialized, so every
    downstream step and every retried task sees the same partition boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}
        )
    )
    group_hash = F.xxhash64(_group_key(keys))
    boundaries = (
        partitioned.groupBy(_SLICE)
        .agg(F.min_by(group_hash, _PLACE), F.max_by(group_hash, _PLACE))
        .collect()
    )
    boundaries.sort()
    split_groups = {
        last
        for (_, _, last), (_, first, _) in zip(boundaries, boundaries[1:])
        if last == first
    }
    return OrderedGroups(partitioned, tuple(keys), sorted(split_groups))


def _group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a single column in which nulls compare as equal."""
    return F.struct(*keys) if keys else F.lit(True)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
