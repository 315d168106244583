"""Streaming sinks that write each micro-batch to warehouse tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import temporary_scratch
from tillhouse.sources.warehouse import STAGING, Table, Warehouse, with_load_time


class CheckpointMismatchError(RuntimeError):
    """The job already wrote to the table under a different checkpoint, so continuing would duplicate rows."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a streaming job. On restart, Spark replays an uncommitted batch with the same rows and ID."""

    rows: DataFrame
    job: str
    stream_id: str
    number: int

    @property
    def notes(self) -> dict:
        """Commit metadata (stream ID and batch ID) to include with every write from this batch."""
        return {f"stream {self.job}": [self.stream_id, self.number]}

    def is_stored_in(self, table: Table) -> bool:
        commit_metadata = table.version().notes if table.exists() else {}
        stream_id, last_batch_id = commit_metadata.get(
            f"stream {self.job}", (self.stream_id, -1)
        )
        if stream_id != self.stream_id:
            raise CheckpointMismatchError(
                f"{table.qualified_name} has rows from another checkpoint of {self.job}"
            )
        return last_batch_id >= self.number

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` unless this batch is already committed, adding a load timestamp for non-staging tables."""
        if not self.is_stored_in(table):
            table.append(
                df if table.layer == STAGING else with_load_time(df), self.notes
            )


def create_empty_table(
    table: Table, df: DataFrame, partition_by: Sequence[str] = ()
) -> Table:
    """Create the table if absent, with ``df``'s schema plus a load timestamp, to allow reads before the first batch."""
    table.create_if_absent(with_load_time(df).schema, partition_by)
    return table


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with checkpoints stored in ``warehouse``.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until stopped. Otherwise, they process the
    available files and terminate. In both modes, a restart resumes from the checkpoint.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self, job: str, stream_df: DataFrame, write_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        def process_batch(df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(spark := df.sparkSession):
                write_batch(
                    MicroBatch(
                        df,
                        job,
                        spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                        batch_id,
                    )
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(
            checkpointLocation=f"{self.warehouse.location}/_streams/{job}"
        )
