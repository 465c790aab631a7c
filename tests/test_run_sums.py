"""Tests for the storage size of score contributions and the shuffle size of aggregating them."""

from pathlib import Path

from corate.operators import run_sums
from corate.operators.scoring import compute_weighted_scores
from corate.plans.staged_run import CONTRIBUTIONS
from corate.scale.scratch import materialize
from corate.sources.store import TableStore
from tests.comparing import assert_rows_equal, collect_rows
from tests.traffic import shuffled


def contributions(spark, num_users: int):
    """Generate each user's contributions from 3 of 20 matrix columns of 100 candidates each."""
    cooc = "pmod(xxhash64(pmod(hash(id DIV 100), 20), id % 100), 500) + 1"
    return spark.range(300 * num_users, numPartitions=2).selectExpr(
        "id DIV 300 AS user_id",
        "id % 100 * 37 AS item_id",
        f"({cooc}) * 3.5D AS weighted",
        f"{cooc} AS cooc",
    )


def test_run_aggregation_matches_plain_aggregation_in_any_row_order(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(run_sums, "ROWS_PER_GROUP", 50)
    df = contributions(spark, 5)
    for input_df in (df, df.repartition(7), df.limit(0)):
        assert_rows_equal(
            compute_weighted_scores(input_df, in_runs=True),
            collect_rows(compute_weighted_scores(input_df)),
        )


def test_run_aggregation_halves_shuffle_size(spark):
    df = contributions(spark, 300)
    plain_bytes, packed_bytes = (
        sum(shuffled(compute_weighted_scores(df, in_runs=in_runs)))
        for in_runs in (False, True)
    )
    assert packed_bytes < plain_bytes / 2


def test_repeated_matrix_columns_compress_to_under_half_size(spark, tmp_path):
    df = contributions(spark, 1000)
    store = TableStore(spark, str(tmp_path / "run"))
    materialize(df, str(tmp_path / "plain"))
    with store.change("contributions"):
        store.replace(CONTRIBUTIONS, df)

    def get_parquet_bytes(folder: Path) -> int:
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    assert (
        get_parquet_bytes(tmp_path / "run") < get_parquet_bytes(tmp_path / "plain") / 2
    )
    assert store.read(CONTRIBUTIONS).count() == 300_000
