"""Backfills that replay stored tables through each streaming job in micro-batches with restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.plans.recommender import recommend
from corate.plans.upkeep import COOCCURRENCE, RECOMMENDATIONS
from corate.sources.store import TableStore
from corate.sources.tables import read_table
from corate.streaming import (
    factors,
    followups,
    ingest,
    recommending,
    sessions,
    trending,
)
from corate.streaming.replay import ReplaySource, replay


def stream_ingest_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new rating files, quarantine invalid rows and maintain running totals per movie."""
    source = ReplaySource(
        read_table(spark, data_dir, "rating_lines"), F.col("line_id"), as_text=True
    )
    return ingest.movie_means(replay(ingest.ingest_rating_lines, source, root=output))


def stream_user_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update user histories, deduplicating redelivered events."""
    store = replay(
        recommending.maintain_histories, _ratings_feed(spark, data_dir), root=output
    )
    return recommending.current_histories(store)


def stream_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the co-occurrence matrix."""
    store = replay(
        recommending.maintain_cooccurrence, _ratings_feed(spark, data_dir), root=output
    )
    return store.read(COOCCURRENCE)


def stream_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the published recommendations as ratings arrive."""
    return replay(
        recommending.maintain_lists, _ratings_feed(spark, data_dir), root=output
    ).read(RECOMMENDATIONS)


def stream_serve_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Precompute and store recommendations, then use them to serve a stream of requests."""
    serving_store = TableStore.create(spark)
    with serving_store.change("publish lists"):
        serving_store.replace(
            RECOMMENDATIONS, recommend(read_table(spark, data_dir, "ratings"))
        )
    serve = partial(recommending.serve_requests, lists_root=serving_store.root)
    return replay(serve, _requests_feed(spark, data_dir), root=output).read(
        recommending.ANSWERS
    )


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the ten most rated movies per seven-day sliding window, excluding very late ratings."""
    store = replay(trending.track_trending, _ratings_feed(spark, data_dir), root=output)
    return store.read(trending.CHARTS)


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each user's ratings into sessions."""
    store = replay(
        sessions.maintain_sessions, _ratings_feed(spark, data_dir), root=output
    )
    return sessions.current_sessions(store)


def stream_request_followups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the count and mean of the user's ratings in the hour after each request."""
    sources = _requests_feed(spark, data_dir), _ratings_feed(spark, data_dir)
    return followups.current_followups(
        replay(followups.match_followups, *sources, root=output)
    )


def stream_update_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a factor model on the first batch and update its vectors from subsequent batches."""
    store = replay(
        factors.maintain_factors, _ratings_feed(spark, data_dir), root=output
    )
    return factors.current_factors(store)


def _ratings_feed(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(
        read_table(spark, data_dir, "ratings"), F.unix_micros("received_at")
    )


def _requests_feed(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(
        read_table(spark, data_dir, "list_requests"), F.unix_micros("requested_at")
    )
