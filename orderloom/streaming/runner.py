"""Exactly-once delivery of a stream to warehouse tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.errors import PipelineError
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.tables import empty_table
from orderloom.sources.warehouse import Release, Warehouse
from orderloom.streaming.tables import StreamTable

COMPACTION_SETTING = "spark.orderloom.compactEvery"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the warehouse.

    Each micro-batch is committed as one release, which also records the batch ID. A batch replayed after a restart
    was either never committed or is detected and skipped, so no row is lost or counted twice.

    The `tables` that the job appends to are compacted periodically. Batches of a `stateful` stream are
    materialized first, since every action would otherwise load and commit the state again.
    """

    name: str
    stream: DataFrame
    apply_batch: Callable[[Release, DataFrame], None]
    tables: Sequence[StreamTable] = ()
    stateful: bool = False
    output_mode: str = "append"

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as '1 minute', or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_id: self._publish(warehouse, batch_df, batch_id)
            )
            .trigger(**trigger)
            .start()
        )

    def run(self, warehouse: Warehouse, every: str | None = None) -> None:
        """Start the query and await termination. The job's tables are created even if there is no input."""
        query = self.start(warehouse, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self._marker not in warehouse.latest().notes:
            self._publish(
                warehouse, empty_table(warehouse.spark, self.stream.schema), -1
            )

    @property
    def _marker(self) -> str:
        return f"last_batch_of_{self.name}"

    def _publish(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        last_batch_id = warehouse.latest().notes.get(self._marker)
        if last_batch_id is not None and batch_id < last_batch_id:
            raise PipelineError(
                f"the checkpoint of {self.name} is at batch {batch_id}, but its tables at {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # Consume the replayed batch: Spark commits streaming state only after the batch has been read.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), warehouse.release() as release:
            self.apply_batch(
                release, materialize(batch_df) if self.stateful else batch_df
            )
            if (
                batch_id > 0
                and batch_id % int(warehouse.spark.conf.get(COMPACTION_SETTING, "500"))
                == 0
            ):
                for table in self.tables:
                    table.compact(release)
            release.notes[self._marker] = batch_id
