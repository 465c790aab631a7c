"""Tests for streaming across micro-batches: crash recovery, late duplicates, and state."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from corate import TableStore
from corate.jobs.inputs import TRAINING_END
from corate.models.rating_factors import RatingFactors
from corate.operators.ratings import is_on_scale, materialize_rating_matrix
from corate.sources import store as store_module
from corate.sources.tables import SCHEMAS, read_table
from corate.streaming import (
    factors,
    followups,
    ingest,
    recommending,
    sessions,
    trending,
)
from corate.streaming.replay import ReplaySource, replay
from tests.building import at, make_df
from tests.comparing import assert_rows_equal


def make_replay_source(spark, table, *batches):
    rows = [(*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch]
    return ReplaySource(
        make_df(spark, rows, f"{SCHEMAS[table]}, batch int"), F.col("batch")
    )


def rating(event_id, user_id=1, movie=1, stars=4.0, minute=0, delay=0):
    return (
        event_id,
        user_id,
        movie,
        stars,
        at(minutes=minute),
        at(minutes=minute + delay),
    )


@pytest.mark.parametrize("commit_lands", [False, True])
def test_events_are_processed_exactly_once_after_commit_crash(
    spark, tmp_path, monkeypatch, commit_lands
):
    input_dir = f"{tmp_path}/inbox"
    store_root = f"{tmp_path}/store"
    original_publish = store_module.publish_small_file

    def append_and_process(*events):
        make_df(spark, events, SCHEMAS["ratings"]).write.mode("append").parquet(
            input_dir
        )
        stream = spark.readStream.schema(SCHEMAS["ratings"]).parquet(input_dir)
        writer = recommending.maintain_histories(stream, store_root)
        writer.trigger(availableNow=True).start().awaitTermination()

    def failing_publish(*args):
        if commit_lands:
            original_publish(*args)
        raise InterruptedError

    append_and_process(rating(1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store_module, "publish_small_file", failing_publish)
        append_and_process(rating(1), rating(2))
    append_and_process(rating(1), rating(2), rating(3))
    assert_rows_equal(
        recommending.current_histories(TableStore(spark, store_root)).drop("history"),
        [(1, 3)],
    )


def test_every_line_is_stored_or_quarantined(spark):
    # The malformed lines are synthetic test data.
    lines = ["1,A,4", "1,A,4", "", "1,A", "2,A,1", "1,A"]
    source = ReplaySource(
        make_df(spark, enumerate(lines), "n int, line string"), F.col("n"), as_text=True
    )
    store = replay(ingest.ingest_rating_lines, source, deliveries=2)
    assert_rows_equal(
        store.read(ingest.RATINGS), [("1", "A", 4.0), ("1", "A", 4.0), ("2", "A", 1.0)]
    )
    assert_rows_equal(
        store.read(ingest.QUARANTINE).select("line"), [("",), ("1,A",), ("1,A",)]
    )


def test_late_rating_merges_two_sessions(spark):
    first_batch = [
        rating(1, movie=10),
        rating(2, movie=9, minute=60),
        rating(3, minute=91),
    ]
    ratings = make_replay_source(
        spark, "ratings", first_batch, [rating(4, movie=9, minute=30), first_batch[0]]
    )
    assert_rows_equal(
        sessions.current_sessions(
            replay(sessions.maintain_sessions, ratings, deliveries=2)
        ),
        [
            (1, at(), at(minutes=60), 3, "9,10"),
            (1, at(minutes=91), at(minutes=91), 1, "1"),
        ],
    )


def test_lateness_depends_on_the_event_not_on_its_batch(spark):
    on_time = rating(2, movie=2, delay=2880)
    late = rating(3, movie=3, delay=2881)
    ratings = make_replay_source(
        spark, "ratings", [rating(1, minute=99_000), late], [on_time, late]
    )
    store = replay(trending.track_trending, ratings, deliveries=2)
    assert_rows_equal(store.read(trending.LATE_RATINGS).drop("batch"), [late])
    assert_rows_equal(
        store.read(trending.CHARTS).groupBy("item_id").count(), [(1, 7), (2, 7)]
    )


def test_requests_and_ratings_join_in_either_arrival_order(spark):
    first_request = (1, 1, None, at(minutes=10))
    second_request = (2, 1, None, at(minutes=70))
    requests = make_replay_source(
        spark, "list_requests", [first_request], [second_request, first_request]
    )
    second_batch = [
        rating(2, stars=2.0, minute=10),
        rating(3, minute=9),
        rating(4, minute=131),
    ]
    ratings = make_replay_source(spark, "ratings", [rating(1, minute=70)], second_batch)
    store = replay(followups.match_followups, requests, ratings, deliveries=2)
    assert_rows_equal(
        followups.current_followups(store), [(1, 1, 2, 3.0), (2, 1, 1, 4.0)]
    )


def test_factor_stream_fits_new_entities_and_preserves_inactive_ones(spark):
    initial_ratings = [
        (user, movie, 2.0 + movie % 3) for user in range(20) for movie in range(9)
    ]
    new_user_ratings = [(99, movie, 1.0 + movie % 3) for movie in range(6)]
    new_movie_ratings = [(user, 77, 5.0) for user in range(10)]
    batches = (
        [rating(0, *row) for row in rows]
        for rows in (initial_ratings, new_user_ratings + new_movie_ratings)
    )
    store = replay(
        factors.maintain_factors,
        make_replay_source(spark, "ratings", *batches),
        deliveries=2,
    )

    unchanged_df = (
        factors.current_factors(store).filter("version = 1").select("kind", "entity_id")
    )
    inactive_users = [("user", user) for user in range(10, 20)]
    assert_rows_equal(
        unchanged_df, [*inactive_users, ("movie", 6), ("movie", 7), ("movie", 8)]
    )
    unseen_df = make_df(
        spark, [(99, 8), (15, 8), (15, 77)], "user_id bigint, item_id bigint"
    )
    prediction_rows = RatingFactors.load(store).predict(unseen_df).collect()
    predictions = {row[:2]: row.predicted for row in prediction_rows}
    assert predictions == pytest.approx(
        {(99, 8): 3.0, (15, 8): 4.0, (15, 77): 5.0}, abs=0.5
    )


def test_factor_stream_rmse_is_comparable_to_full_retraining(spark, medium_dir):
    ratings_df = read_table(spark, medium_dir, "ratings").filter(is_on_scale())
    is_training = F.col("received_at") < F.lit(TRAINING_END)
    train_df = ratings_df.filter(is_training)
    test_df = materialize_rating_matrix(ratings_df.filter(~is_training))
    store = replay(
        factors.maintain_factors, ReplaySource(train_df, F.unix_micros("received_at"))
    )
    streaming_metrics, batch_metrics = (
        model.predict(test_df)
        .selectExpr("count(*)", "sqrt(avg(pow(predicted - rating, 2)))")
        .first()
        for model in (
            RatingFactors.load(store),
            RatingFactors.fit(materialize_rating_matrix(train_df)),
        )
    )
    assert (
        streaming_metrics[0] == batch_metrics[0] > 100
        and streaming_metrics[1] < 1.03 * batch_metrics[1]
    )
