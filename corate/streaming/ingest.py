"""Ingest rating files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corate.sources import layouts
from corate.sources.store import Table, TableStore
from corate.streaming.sink import write_to_store

RATINGS = Table("ratings")
QUARANTINE = Table("quarantine")
MOVIE_TOTALS = Table.of_sums("movie_totals", "item_id")


def ingest_rating_lines(lines: DataFrame, root: str) -> DataStreamWriter:
    """Route each line to ``RATINGS`` or ``QUARANTINE`` and keep ``MOVIE_TOTALS`` in sync."""

    def apply_batch(store: TableStore, parsed: DataFrame) -> None:
        ratings = layouts.accepted(parsed).select("user_id", "item_id", "rating")
        totals = ratings.groupBy("item_id").agg(
            F.count("*").alias("rating_rows"), F.sum("rating").alias("rating_sum")
        )
        store.merge(RATINGS, ratings)
        store.merge(QUARANTINE, layouts.rejected(parsed))
        store.merge(MOVIE_TOTALS, totals)

    return write_to_store(
        layouts.parse_rating_lines(lines).drop("rating_text"), root, apply_batch
    )


def movie_means(store: TableStore) -> DataFrame:
    """Return ``(item_id, rating_rows, mean_rating)`` over all ratings ingested so far."""
    mean = F.col("rating_sum") / F.col("rating_rows")
    return store.read(MOVIE_TOTALS).select(
        "item_id", "rating_rows", mean.alias("mean_rating")
    )
