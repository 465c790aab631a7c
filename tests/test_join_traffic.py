"""Tests that large joins avoid unnecessary shuffles and sorts."""

from corate.operators.scoring import exclude_seen
from corate.plans import shortlist, upkeep
from corate.scale import lookup, sizing
from corate.sources.store import TableStore
from tests.comparing import assert_rows_equal, collect_rows
from tests.traffic import shuffled, get_plan_node_names


def test_sketching_shuffles_each_cell_once(spark):
    cells = spark.range(4000).selectExpr(
        "id DIV 100 AS item_a", "id % 100 AS item_b", "2 AS cooc"
    )
    sketches = shortlist.build_column_sketches(cells)
    assert shuffled(sketches, "Records") == [4000]
    assert [sum(row[2]) for row in collect_rows(sketches)] == [2 * 40 * 2] * 100


def test_exclude_seen_does_not_sort_candidates(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    candidates = spark.range(900).selectExpr(
        "id % 7 AS user_id", "nullif(id % 9, 0) AS item_id"
    )
    seen = spark.range(50).selectExpr(
        "id % 5 AS user_id", "nullif(id % 4, 0) AS item_id"
    )
    expected = collect_rows(candidates.join(seen, seen.columns, "left_anti"))
    for keys_per_task in (1000, 5):
        monkeypatch.setattr(lookup, "KEYS_PER_TASK", keys_per_task)
        unseen = exclude_seen(candidates, seen)
        assert "Sort" not in get_plan_node_names(unseen)
        assert_rows_equal(unseen, expected)


def test_get_changed_cells_shuffles_only_affected_matrix_columns(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 500)
    cells = spark.range(5000).selectExpr(
        "id DIV 100 AS item_a", "id % 100 AS item_b", "2L AS cooc"
    )
    decrements = cells.filter("item_b = 7").selectExpr(
        "item_a", "item_b", "-1 - item_a % 2 AS cooc"
    )
    store = TableStore.create(spark)
    for batch_id, batch in enumerate((cells, decrements)):
        with store.change("count", batch_id):
            deltas = store.merge(upkeep.COOCCURRENCE, batch)
    changed = upkeep.get_changed_cells(store, deltas)
    assert sum(shuffled(changed, "Records")) < 500
    assert_rows_equal(changed, [(a, 7, 2, 1 - a % 2) for a in range(50)])


def test_hot_key_detection_shuffles_bounded_number_of_counts(spark, monkeypatch):
    shuffle_records = []
    original_materialize = lookup.materialize
    monkeypatch.setattr(lookup, "KEY_SLOTS", 16)
    monkeypatch.setattr(lookup, "ROWS_PER_PIECE", 400)
    monkeypatch.setattr(
        lookup,
        "materialize",
        lambda df: shuffle_records.extend(shuffled(df, "Records"))
        or original_materialize(df),
    )
    skewed_df = spark.range(4000, numPartitions=2).selectExpr(
        "id * (id % 2) AS key", "id"
    )
    lookup_df = spark.range(0, 4000, 3).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        lookup.salted_join(skewed_df, lookup_df, ["key"]),
        collect_rows(skewed_df.join(lookup_df, "key")),
    )
    assert shuffle_records == [2 * 16]
