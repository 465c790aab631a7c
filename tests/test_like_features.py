"""Tests for broadcast behaviour in the like model's feature joins."""

from corate.models.likes import LikeModel
from corate.scale import sizing
from corate.scale.scratch import materialize
from tests.comparing import assert_rows_equal, collect_rows
from tests.traffic import get_plan_node_names


def test_feature_tables_are_not_broadcast_when_combined_size_exceeds_limit(
    spark, monkeypatch
):
    def make_table(num_rows: int, *columns: str):
        return materialize(spark.range(num_rows).coalesce(1).selectExpr(*columns))

    user_key = "id AS user_id"
    movie_key = "id AS item_id"
    biases = (
        make_table(50, key, "3L AS cells", "id / 50 AS bias")
        for key in (user_key, movie_key)
    )
    viewers = make_table(
        50, user_key, "30 AS age", "'F' AS gender", "'baker' AS occupation"
    )
    movies = make_table(50, movie_key, "array('drama') AS genres")
    model = LikeModel(*biases, None)
    cells = make_table(60, user_key, "59 - id AS item_id")

    def build_features():
        df = model._with_features(cells, viewers, movies)
        return df.selectExpr(
            "user_id", "item_id", "user_bias", "movie_bias", "string(traits)"
        )

    expected = collect_rows(build_features())
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 12_000)
    shuffled_df = build_features()
    assert "BroadcastExchange" not in get_plan_node_names(shuffled_df)
    assert_rows_equal(shuffled_df, expected)
