"""Test per-iteration shuffle volume and that results are independent of the join strategy."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corate.models.implicit_factors import fit_implicit_factors
from corate.models.rating_factors import FactorSettings
from corate.scale import iteration, sizing
from tests import brute_force
from tests.building import make_df, make_matrix_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.traffic import shuffled, get_plan_node_names

EDGES = [(source, target) for source in range(30) for target in range(source, 300)]


@pytest.fixture
def links(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return make_df(spark, EDGES, "source bigint, target bigint")


def test_shuffles_only_values_once_per_block(spark, links, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    values = spark.range(30).selectExpr("id AS source", "id AS value")
    expected_sums = Counter()
    for source, target in EDGES:
        expected_sums[target] += source
    with iteration.carrier(
        links, "source", "target", sizing.measure_size(values)
    ) as join_to_edges:
        sums = iteration.aggregate_by_target(
            join_to_edges(values), "target", F.sum("value")
        )
        assert sum(shuffled(sums, "Records")) <= 30 * (
            1 + spark.sparkContext.defaultParallelism
        )
        assert_rows_equal(sums, expected_sums.items())


def test_factors_match_broadcast_when_shuffling_and_splitting_hot_key(
    spark, monkeypatch
):
    ratings = brute_force.generate_skewed_ratings(3, users=40, movies=30, events=150)
    matrix = make_matrix_df(spark, [*ratings, *((user, 0, 4.0) for user in range(60))])
    broadcast_factors = dict(
        collect_rows(fit_implicit_factors(matrix, rank=2, iterations=1)[1])
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(iteration, "MAX_LINKS_PER_PIECE", 4)
    shuffle_factors = collect_rows(
        fit_implicit_factors(matrix, rank=2, iterations=1)[1]
    )
    assert len(shuffle_factors) == len(broadcast_factors)
    assert all(
        vector == pytest.approx(broadcast_factors[movie], rel=1e-9)
        for movie, vector in shuffle_factors
    )


def test_rating_factor_refit_does_not_shuffle_linear_systems(spark, links, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    vectors = spark.range(30).selectExpr("id AS source", "array(0D, id / 30) AS vector")
    ratings = links.withColumn("rating", F.lit(4.0))
    with iteration.carrier(
        ratings, "source", "target", sizing.measure_size(vectors)
    ) as join_to_edges:
        fitted = FactorSettings(3.0, rank=1).refit(join_to_edges(vectors), "target")
        assert sum(shuffled(fitted, "Records")) < fitted.count() == 300


def test_values_that_fit_one_broadcast_are_not_rebroadcast_every_iteration(
    spark, links
):
    values = spark.range(30).selectExpr("id AS source", "id AS value")
    size = sizing.DataFrameSize(30, sizing.BROADCAST_BYTES // 4)
    with iteration.carrier(links, "source", "target", size) as join_to_edges:
        assert "BroadcastExchange" not in get_plan_node_names(join_to_edges(values))
        assert join_to_edges(values).count() == len(EDGES)
