"""Helpers for running checkpointed, restartable streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.folders import read_text
from wickline.session import override_shuffle_partitions


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming job.

    Without ``every_s``, the job processes all available data and then stops. Each state store
    partition costs one commit per batch. The partition count is fixed on the first run by
    ``state_partitions``, which defaults to the session's shuffle partition count.
    """

    checkpoint: str
    every_s: int | None = None
    state_partitions: int | None = None

    def branch(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch, tag)`` for every micro-batch.

        A batch replayed after a restart has the same tag, which makes table writes idempotent.
        The tag includes the query ID because batch IDs restart from 0 with a new checkpoint.
        """
        sc = stream.sparkSession.sparkContext

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(batch, f"{sc.getLocalProperty('sql.streaming.queryId')}.{batch_id}")

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.every_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_s} seconds")
        with override_shuffle_partitions(stream.sparkSession, self.state_partitions):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def dropping_watermark_ms(self, batch: DataFrame, tag: str) -> int:
        """Return the watermark (epoch ms) at or before which the tagged batch drops late rows.

        This is the previous batch's watermark, which Spark records in the checkpoint's offset log.
        """
        prev_batch_id = int(tag.rpartition(".")[2]) - 1
        if prev_batch_id < 0:
            return 0
        offset_log = read_text(
            batch.sparkSession, f"{self.checkpoint}/offsets/{prev_batch_id}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
