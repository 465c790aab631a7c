"""Tests for the large-data and skew-handling code paths, triggered by lowering their thresholds."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corate import Recommender
from corate.graph import components
from corate.jobs import lists, lists_sql, matrices, matrices_sql
from corate.operators import (
    block_product,
    cooccurrence,
    grid,
    grid_shape,
    scoring,
    similarity,
)
from corate.operators.cooccurrence import build_cooccurrence_matrix, build_corated_pairs
from corate.operators.ranking import top_k
from corate.plans import loading, serving
from corate.scale import lookup, sizing, tiling
from corate.scale.numbering import number_rows, with_exclusive_prefix_sum
from tests import brute_force
from tests.building import make_df, make_matrix_df, make_ratings_df
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows

RATINGS = brute_force.generate_skewed_ratings(3, users=60, movies=50, events=500)


@pytest.fixture(autouse=True)
def nothing_is_small(settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "SMALLEST_TASK", 1e-9)
    monkeypatch.setattr(tiling, "TILE_SIDE", 8)
    monkeypatch.setattr(cooccurrence, "MANY_PAIRS", 1)


@pytest.fixture
def hubs_are_hot(settings, monkeypatch):
    """Use many shuffle partitions, disable AQE skew joins and lower the hot-key threshold."""
    settings(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    monkeypatch.setattr(lookup, "ROWS_PER_PIECE", 20)


@pytest.fixture(scope="module")
def model(spark):
    return Recommender.fit(make_ratings_df(spark, RATINGS))


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("long_history", "cell_terms"), [(10**6, 10**6), (1, 10**6), (1, 100)]
)
def test_all_cooccurrence_strategies_produce_same_matrix(
    model, monkeypatch, long_history, cell_terms
):
    monkeypatch.setattr(cooccurrence, "LONG_HISTORY", long_history)
    monkeypatch.setattr(grid_shape, "CELL_TERMS", cell_terms)
    expected = [
        (*cell, count) for cell, count in brute_force.cooccurrence(RATINGS).items()
    ]
    assert_rows_equal(build_cooccurrence_matrix(model.matrix), expected)


def test_counts_beyond_double_precision_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "LONG_HISTORY", 1)
    matrix = make_df(
        spark, [(1, 1, 2**30 + 1)], "user_id int, item_id int, rating_rows bigint"
    )
    assert_rows_equal(build_cooccurrence_matrix(matrix), [(1, 1, (2**30 + 1) ** 2)])


def test_long_history_pairs_are_spread_across_partitions(spark):
    pairs = build_corated_pairs(
        make_matrix_df(spark, [(1, movie, 3.0) for movie in range(120)])
    )
    assert pairs.count() == 120 * 119 / 2
    assert largest_task_share(pairs) < 0.25


def test_tiled_join_matches_plain_join(spark):
    left = make_df(
        spark,
        [(n % 3 and n or 0, n) for n in range(90)] + [(None, 1)],
        "key int, x int",
    )
    right = make_df(
        spark, [(n % 2, n) for n in range(50)] + [(None, 1), (7, 7)], "key int, y int"
    )
    tiled = tiling.tiled_join(left, right, ["key"], ("x", "y"))
    assert_rows_equal(tiled, collect_rows(left.join(right, "key")))


def test_popular_movie_contributions_are_spread_across_partitions(spark):
    ratings = [(user, movie, 4.0) for user in range(1, 300) for movie in (0, user)]
    model = Recommender.fit(make_ratings_df(spark, ratings))
    assert (
        largest_task_share(
            scoring.compute_unseen_contributions(model.cooccurrence, model.matrix)
        )
        < 0.25
    )


@pytest.mark.parametrize(
    ("cell_terms", "max_array"), [(10**6, 7), (400, 100), (200, 20)]
)
def test_grid_shape_does_not_change_scores(model, monkeypatch, cell_terms, max_array):
    monkeypatch.setattr(grid_shape, "CELL_TERMS", cell_terms)
    monkeypatch.setattr(grid_shape, "MAX_ARRAY", max_array)
    monkeypatch.setattr(block_product, "CHUNK_TERMS", 50)
    monkeypatch.setattr(block_product, "MAX_TABLE", 30)
    layout = grid.Grid.lay_out(model.cooccurrence, model.matrix)
    assert (layout.heavy is not None) == (cell_terms < 1000)

    expected_scores = brute_force.scores(RATINGS)
    assert_rows_equal(model.lists(3), brute_force.lists(expected_scores, 3))
    contributions = scoring.compute_unseen_contributions(
        model.cooccurrence, model.matrix
    )
    assert_rows_equal(
        scoring.round_scores(scoring.compute_weighted_scores(contributions)).drop(
            "weight"
        ),
        [
            (user, *cell)
            for user, user_scores in expected_scores.items()
            for cell in user_scores.items()
        ],
    )
    assert_rows_equal(
        scoring.candidate_counts(model.cooccurrence, model.matrix),
        [
            (user, len(user_scores))
            for user, user_scores in expected_scores.items()
            if user_scores
        ],
    )


def test_one_long_matrix_column_does_not_replicate_all_ratings(spark, monkeypatch):
    monkeypatch.setattr(grid_shape, "CELL_TERMS", 100)
    ratings = [(0, 0, 4.0), *((user, 1, 3.0) for user in range(400))]
    cells = {(movie, 0): 1 for movie in range(300)} | {(2, 1): 1}
    rows = [(*cell, count) for cell, count in cells.items()]
    weights = make_df(spark, rows, "item_a bigint, item_b bigint, cooc bigint")
    model = Recommender(make_matrix_df(spark, ratings), weights)
    layout = grid.Grid.lay_out(weights, model.matrix)
    assert (layout.ratings.count(), layout.heavy.count()) == (399, 2)
    assert_rows_equal(
        model.lists(), brute_force.lists(brute_force.scores(ratings, cells))
    )


def test_columns_of_rarely_rated_movies_are_replicated_only_where_needed(
    spark, monkeypatch
):
    monkeypatch.setattr(grid_shape, "CELL_TERMS", 100)
    ratings = [
        (user, user + offset, 3.0 + offset)
        for user in range(150)
        for offset in range(2)
    ]
    model = Recommender.fit(make_ratings_df(spark, ratings))
    assert grid.Grid.lay_out(model.cooccurrence, model.matrix).columns.count() <= len(
        ratings
    )
    assert_rows_equal(model.lists(), brute_force.lists(brute_force.scores(ratings)))


def test_recommendations_avoid_broadcast_and_apply_top_k_before_shuffle(model):
    plan = get_final_plan(model.lists())
    assert not re.search("Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_contributions_are_not_shuffled(model):
    plan = get_final_plan(
        scoring.compute_unseen_contributions(model.cooccurrence, model.matrix)
    )
    assert "Exchange" not in plan[: plan.index("Generate posexplode")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_and_null_keys_without_aqe_skew_handling(
    spark, hubs_are_hot, how
):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    skewed_df = spark.range(3000).withColumn("key", join_key)
    lookup_df = make_df(
        spark, [(0, -1), *((n, n) for n in range(0, 3000, 2))], "key int, value int"
    )
    joined = lookup.lookup_join(skewed_df, lookup_df, "key", how=how)
    assert_rows_equal(
        joined,
        collect_rows(skewed_df.join(lookup_df, "key", how).select(joined.columns)),
    )
    assert largest_task_share(joined) < 0.2


def test_hub_movie_audit_is_spread_across_partitions(spark, hubs_are_hot):
    cells = [(movie, 5000, 1) for movie in range(2000)]
    violations = loading.audit_matrix(
        make_df(spark, cells, "item_a bigint, item_b bigint, cooc bigint")
    )
    assert violations.count() == 2000 and largest_task_share(violations) < 0.2


def test_hub_movie_component_is_spread_across_partitions(
    spark, hubs_are_hot, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 300)
    edges = make_df(
        spark, [(0, movie) for movie in range(1, 2000)], "a bigint, b bigint"
    )
    result = components.connected_components(edges.repartition(7), spark.range(2000))
    assert_rows_equal(result, [(movie, 0, 2000) for movie in range(2000)])
    assert largest_task_share(result) < 0.2


def test_tiled_self_join_keeps_values_aligned_with_members(spark):
    df = make_df(
        spark, [(n // 30, n, -n) for n in range(33)], "key int, member int, value int"
    )
    pairs = [(a, b) for a in range(33) for b in range(a + 1, 33) if a // 30 == b // 30]
    expected = [(a // 30, a, -a, b, -b) for a, b in pairs]
    assert_rows_equal(tiling.tiled_self_join(df, ["key"], "member"), expected)


def test_prefix_sum_is_global_across_partitions(spark):
    totals = with_exclusive_prefix_sum(spark.range(500), ["id"], "id", "before")
    assert_rows_equal(totals, [(n, n * (n - 1) // 2) for n in range(500)])


def test_two_stage_top_k_above_window_group_limit_threshold(model, settings):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert_rows_equal(
        top_k(model.predictions(), 7), brute_force.lists(brute_force.scores(RATINGS), 7)
    )


def test_row_numbers_are_global_across_partitions(spark):
    numbered = number_rows(spark.range(500), [F.desc("id")], "place")
    assert_rows_equal(
        numbered, [(500 - row_number, row_number) for row_number in range(1, 501)]
    )


def test_transitions_match_sql_for_long_histories(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_SORTED_HISTORY", 6)
    result = matrices.next_movie_transitions(spark, odd_dir)
    assert_matches_sql(result, matrices_sql.NEXT_MOVIE_TRANSITIONS, odd_dir)


def test_fallback_matches_sql_for_long_histories(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(serving, "TILE_SIDE", 2)
    result = lists.recommend_with_fallback(spark, odd_dir)
    assert_matches_sql(result, lists_sql.RECOMMEND_WITH_FALLBACK, odd_dir)


def test_slope_one_matches_sql_for_heavy_users(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(grid_shape, "CELL_TERMS", 120)
    result = lists.recommend_by_rating_differences(spark, odd_dir)
    assert_matches_sql(result, lists_sql.RECOMMEND_BY_RATING_DIFFERENCES, odd_dir)


def test_cold_start_audiences_match_sql_for_heavy_genres(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(grid_shape, "CELL_TERMS", 25)
    result = lists.find_cold_start_audiences(spark, odd_dir)
    assert_matches_sql(result, lists_sql.FIND_COLD_START_AUDIENCES, odd_dir)
