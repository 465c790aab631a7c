"""Tests that text stages keep storage and shuffle sizes low without losing data."""

import gzip
from pathlib import Path

from pyspark.sql import functions as F
from corate.operators import grid_shape
from corate.operators.grid import Grid
from corate.operators.ranking import prefilter_top_k, top_k
from corate.operators.scoring import compute_weighted_scores
from tests.comparing import assert_rows_equal, collect_rows
from tests.traffic import shuffled


def read_decompressed_lines(directory: Path) -> list[str]:
    contents = (
        gzip.decompress(part.read_bytes()).decode() for part in directory.glob("part-*")
    )
    return sorted(line for text in contents for line in text.splitlines())


def test_clustering_users_reduces_column_replication(spark, monkeypatch):
    monkeypatch.setattr(grid_shape, "CELL_TERMS", 4000)
    weights_df = spark.range(3000).selectExpr(
        "id + 300 AS item_a", "id % 300 AS item_b", "2L AS cooc"
    )
    ratings_df = spark.range(3000).selectExpr(
        "id AS user_id", "id % 300 AS item_id", "4D AS rating"
    )
    hashed, clustered = (
        Grid.lay_out(weights_df, ratings_df, clustered=enabled)
        for enabled in (False, True)
    )
    assert clustered.columns.count() == 300 < hashed.columns.count() / 4
    expected_terms = [
        (u, a + 300, u % 300, 2, 4.0)
        for u in range(3000)
        for a in range(u % 300, 3000, 300)
    ]
    assert_rows_equal(clustered.unseen_terms(by_candidate=True), expected_terms)


def test_clustering_spreads_users_of_hot_item_across_blocks(spark):
    weights_df = spark.range(100).selectExpr("id AS item_a", "0L AS item_b")
    ratings_df = spark.range(2000).selectExpr(
        "nullif(id, 0) AS user_id", "0L AS item_b"
    )
    block_sizes = dict(
        collect_rows(
            grid_shape.assign_clustered_blocks(ratings_df, weights_df, 8)
            .groupBy("block")
            .count()
        )
    )
    assert set(block_sizes) == set(range(8))
    assert max(block_sizes.values()) < sum(block_sizes.values()) / 4 == 500


def test_packing_runs_with_string_ids_halves_shuffle_bytes(spark):
    contributions_df = spark.range(60_000, numPartitions=2).selectExpr(
        "concat('u', id DIV 300) AS user_id",
        "concat('m', id % 100 * 37) AS item_id",
        "pmod(hash(id), 50) / 2 AS weighted",
        "pmod(hash(id), 7) + 1L AS cooc",
    )
    baseline_df, packed_df = (
        compute_weighted_scores(contributions_df, in_runs=enabled)
        for enabled in (False, True)
    )
    assert sum(shuffled(packed_df)) < sum(shuffled(baseline_df)) / 2
    for input_df in (contributions_df, contributions_df.repartition(7)):
        assert_rows_equal(
            compute_weighted_scores(input_df, in_runs=True), collect_rows(baseline_df)
        )


def test_prefilter_preserves_top_k_and_ties_in_any_row_order(spark):
    scores_df = spark.range(3000, numPartitions=4).selectExpr(
        "string(id DIV 100) AS user_id",
        "string(id % 100) AS item_id",
        "id % 7 / 2 AS score",
    )
    assert prefilter_top_k(scores_df, 3).count() <= 3 * (30 + 3)
    for input_df in (scores_df, scores_df.orderBy(F.hash("user_id", "item_id"))):
        assert_rows_equal(
            top_k(prefilter_top_k(input_df, 3), 3), collect_rows(top_k(scores_df, 3))
        )
