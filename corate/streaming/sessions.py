"""Sessionize each user's ratings by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corate.functions.calendar import to_micros, time_bucket
from corate.operators.ratings import filter_timestamped_ratings
from corate.sources.store import Table, TableStore
from corate.streaming.sink import write_to_store

SESSION_GAP = timedelta(minutes=30)


def join_sessions(fragments: DataFrame) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(max_prior_end)
    return (
        fragments.withColumn("opens", gap_micros > to_micros(SESSION_GAP))
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("movies")))).alias(
                "movies"
            ),
        )
        .drop("session")
    )


def sessions(events: DataFrame) -> DataFrame:
    """Sessionize a batch of events into ``(user_id, started_at, ended_at, events, movies)``.

    Events in one ``SESSION_GAP``-wide time bucket always share a session, so they are first
    aggregated map-side. However many events a user sends, at most 48 rows a day are left to sort.
    """
    buckets = events.groupBy("user_id", time_bucket("rated_at", SESSION_GAP)).agg(
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
        F.count("*").alias("events"),
        F.collect_set("item_id").alias("movies"),
    )
    return join_sessions(buckets)


SESSIONS = Table("sessions", join_sessions)


def maintain_sessions(ratings: DataFrame, root: str) -> DataStreamWriter:
    """Merge each batch's sessions into ``SESSIONS``; a late event may combine two stored ones."""

    def apply_batch(store: TableStore, events: DataFrame) -> None:
        store.merge(SESSIONS, sessions(events))

    return write_to_store(
        filter_timestamped_ratings(ratings).dropDuplicates(["rating_id"]),
        root,
        apply_batch,
    )


def current_sessions(store: TableStore) -> DataFrame:
    """Return the stored sessions, with their movies as a comma-separated ``item_ids`` string."""
    item_ids = F.array_join(F.col("movies").cast("array<string>"), ",")
    return store.read(SESSIONS).withColumn("item_ids", item_ids).drop("movies")
