"""Rank the most-rated movies over a one-week sliding window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corate.functions.calendar import to_micros, utc_date
from corate.operators.ranking import top_k_per_group
from corate.operators.ratings import filter_timestamped_ratings
from corate.scale.scratch import materialize
from corate.sources.store import Table, TableStore
from corate.streaming.sink import write_to_store

DAILY_TOTALS = Table.of_sums("daily_totals", "day", "item_id")
LATE_RATINGS = Table("late_ratings")
CHARTS = Table("charts", key="window_start")


def track_trending(
    ratings: DataFrame,
    root: str,
    days: int = 7,
    size: int = 10,
    max_delay: timedelta = timedelta(hours=48),
) -> DataStreamWriter:
    """Maintain the top movies in ``CHARTS`` for the window starting at each UTC midnight.

    Lateness depends on the delay between ``rated_at`` and ``received_at``, not on stream order.
    Late events go to ``LATE_RATINGS``. The rest are aggregated per day, and only the windows
    affected by a batch are re-ranked from those totals.
    """
    is_late = F.unix_micros("received_at") - F.unix_micros("rated_at") > to_micros(
        max_delay
    )

    def explode_dates(date_col: str, direction: int) -> Column:
        return F.explode(
            F.array(*(F.date_add(date_col, direction * step) for step in range(days)))
        )

    def apply_batch(store: TableStore, events: DataFrame) -> None:
        on_time = events.filter(~is_late).withColumn("day", utc_date("rated_at"))
        totals = on_time.groupBy("day", "item_id").agg(
            F.count("*").alias("events"), F.sum("rating").alias("rating_sum")
        )
        store.merge(LATE_RATINGS, events.filter(is_late))
        totals = store.merge(DAILY_TOTALS, totals)
        window_starts = (
            totals.select("day")
            .distinct()
            .select(explode_dates("day", -1).alias("window_start"))
        )
        affected_windows = materialize(window_starts.distinct())
        window_totals = (
            store.read(
                DAILY_TOTALS,
                among=affected_windows.select(
                    explode_dates("window_start", 1).alias("day")
                ),
            )
            .withColumn("window_start", explode_dates("day", -1))
            .join(affected_windows, "window_start", "left_semi")
            .groupBy("window_start", "item_id")
            .agg(
                F.sum("events").alias("events"),
                (F.sum("rating_sum") / F.sum("events")).alias("mean_rating"),
            )
        )
        top_movies = top_k_per_group(
            window_totals, ["window_start"], ["events"], "item_id", size
        ).select("window_start", "rank", "item_id", "events", "mean_rating")
        store.replace(CHARTS, top_movies, among=affected_windows)

    return write_to_store(
        filter_timestamped_ratings(ratings).dropDuplicates(["rating_id"]),
        root,
        apply_batch,
    )
