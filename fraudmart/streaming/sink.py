"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudmart.scratch import scratch_scope
from fraudmart.warehouse.store import Update, Warehouse


@dataclass(frozen=True)
class WarehouseSink:
    """The target warehouse and trigger interval of a streaming job.

    If ``every`` is set, e.g. to ``"1 minute"``, the job runs until stopped. Otherwise it processes
    the available data and terminates. In both cases the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    every: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        apply_batch: Callable[[Update, DataFrame], None],
        after_commit: Callable[[DataFrame], None] | None = None,
    ) -> StreamingQuery:
        """Run ``apply_batch`` on each micro-batch and commit it atomically with the batch id.

        Spark replays a batch if the query stopped before checkpointing it, and the committed id
        prevents it from being applied twice. ``after_commit`` does run again on a replay. The
        checkpoint is stored inside the warehouse, so the two are moved and restored together.
        """
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                update = self.warehouse.begin()
                last_batch_ids = update.progress.setdefault("stream_batches", {})
                if batch_id > last_batch_ids.get(name, -1) and not batch_df.isEmpty():
                    apply_batch(update, batch_df)
                    last_batch_ids[name] = batch_id
                    update.commit()
                if after_commit:
                    after_commit(batch_df)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", str(self.warehouse.root / "_streams" / name))
            .trigger(**trigger)
            .start()
        )


def on_every_trigger(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even without new data. No rows are added.

    The query is never idle, so ``processAllAvailable`` would block forever.
    """
    rate_reader = stream_df.sparkSession.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", 1
    )
    return stream_df.unionByName(
        rate_reader.load().select().filter("false"), allowMissingColumns=True
    )
