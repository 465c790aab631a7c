"""Apply each micro-batch to a table store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from corate.scale.scratch import scratch_path, scratch_scope
from corate.sources.store import TableStore

_LABEL = "stream"


def write_to_store(
    stream: DataFrame, root: str, apply_batch: Callable[[TableStore, DataFrame], object]
) -> DataStreamWriter:
    """Call ``apply_batch(store, batch_df)`` in one store transaction per micro-batch.

    The transaction records the batch id. If the job fails after that commit but before Spark's
    own, the replayed batch is skipped. Spark's checkpoint is kept inside the store, so that
    the two cannot be moved or restored separately.
    """
    spark = stream.sparkSession
    store = TableStore(spark, root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Stateful operators must consume the whole batch once, even if it is then skipped.
            # Reading it back outside the stream's session also restores adaptive query execution.
            staging_dir = scratch_path(spark, "batch")
            batch_df.write.parquet(staging_dir)
            if not store.has_applied(_LABEL, batch_id):
                with store.change(_LABEL, batch_id):
                    apply_batch(
                        store, spark.read.schema(batch_df.schema).parquet(staging_dir)
                    )

    checkpoint = f"{store.root}/_checkpoint"
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
