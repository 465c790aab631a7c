"""Replay stored tables through a streaming job, as in a backfill."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corate.scale.scratch import scratch_path
from corate.sources.store import TableStore
from corate.sources.text_files import escape_leading_bom, stream_lines

DELIVERIES = 3


@dataclass(frozen=True)
class ReplaySource:
    """Rows to replay in numeric ``arrival`` order, as Parquet or as text files of ``line``."""

    rows: DataFrame
    arrival: Column
    as_text: bool = False

    def deliveries(self, num_batches: int) -> list[DataFrame]:
        """Split the rows into equal-width ``arrival`` ranges. Each row is in exactly one batch."""
        start, end = self.rows.agg(F.min(self.arrival), F.max(self.arrival)).first()
        start, span = start or 0, (end or 0) - (start or 0) + 1
        bounds = [start + span * i // num_batches for i in range(num_batches + 1)]
        arrival = F.coalesce(self.arrival, F.lit(start))
        return [
            self.rows.filter(arrival.between(lo, hi - 1)) for lo, hi in pairwise(bounds)
        ]

    def deliver(self, df: DataFrame, input_dir: str) -> DataFrame:
        """Append rows to a directory and return a stream over all its files."""
        spark = df.sparkSession
        if self.as_text:
            df.select(escape_leading_bom()).write.mode("append").text(input_dir)
            return stream_lines(spark, input_dir)
        df.write.mode("append").parquet(input_dir)
        return spark.readStream.schema(df.schema).parquet(input_dir)


def replay(
    job: Callable[..., DataStreamWriter],
    *sources: ReplaySource,
    root: str | None = None,
    deliveries: int = DELIVERIES,
) -> TableStore:
    """Run ``job(*streams, root)`` over the sources and return its store.

    After each input batch is written, the job resumes from its checkpoint, processes the available
    data and stops, like a streaming job that runs on a schedule.
    """
    spark = sources[0].rows.sparkSession
    root = TableStore.create(spark, root).root
    input_dirs = [scratch_path(spark, "inbox") for _ in sources]
    for batches in zip(*(source.deliveries(deliveries) for source in sources)):
        streams = [
            source.deliver(df, path)
            for source, df, path in zip(sources, batches, input_dirs)
        ]
        job(*streams, root).trigger(availableNow=True).start().awaitTermination()
    return TableStore(spark, root)
