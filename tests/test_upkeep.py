"""Tests that resumed runs and incremental updates produce the same tables as a full rebuild."""

import pytest

from corate import StagedRun, TableStore
from corate.plans import staged_run, upkeep
from corate.sources import layers
from corate.sources.tables import SCHEMAS
from tests import brute_force
from tests.building import at, make_df
from tests.comparing import assert_rows_equal

RATINGS = brute_force.generate_skewed_ratings(5, users=15, movies=12, events=90)
EVENTS = [(n, *rating, None, at(days=n)) for n, rating in enumerate(RATINGS)]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def events(spark, rows):
    return make_df(spark, rows, SCHEMAS["ratings"])


def assert_stored_matrix(store, ratings):
    expected = [
        (*cell, count) for cell, count in brute_force.cooccurrence(ratings).items()
    ]
    assert_rows_equal(
        TableStore(store.spark, store.root).read(upkeep.COOCCURRENCE), expected
    )


def test_restart_reuses_committed_stages_and_ignores_uncommitted_output(spark, store):
    StagedRun(store).run(events(spark, EVENTS), until=staged_run.COOCCURRENCE)
    with pytest.raises(InterruptedError), store.change("crash"):
        partial_df = (
            StagedRun(store).plan(staged_run.CONTRIBUTIONS, None).filter("user_id = 1")
        )
        store.replace(staged_run.CONTRIBUTIONS, partial_df)
        raise InterruptedError

    restarted = StagedRun(TableStore(spark, store.root))
    assert restarted.run(events(spark, [])) == [
        "contributions",
        "predictions",
        "recommendations",
    ]
    assert restarted.run(events(spark, [])) == []
    for committed_stage in (staged_run.HISTORIES, staged_run.COOCCURRENCE):
        assert restarted.store.folders(committed_stage) == store.folders(
            committed_stage
        )
    recommendations_df = restarted.store.read(staged_run.RECOMMENDATIONS)
    assert_rows_equal(
        recommendations_df, brute_force.lists(brute_force.scores(RATINGS))
    )
    with pytest.raises(ValueError, match="k=3"):
        StagedRun(restarted.store, k=3).run(events(spark, []))


def test_control_totals_account_for_every_stage(spark, store):
    ratings = [
        (1, 1, 5.0),
        (1, 1, 4.0),
        (1, 2, 2.0),
        (2, 2, 3.0),
        (2, 3, 1.0),
        (3, 1, 4.0),
    ]
    run = StagedRun(store)
    run.run(events(spark, [(0, *rating, None, at()) for rating in ratings]))
    expected = [
        ("histories", 3, 19.0),
        ("cooccurrence", 7, 14.0),
        ("contributions", 3, 16.0),
    ]
    expected += [("predictions", 2, 7.0), ("recommendations", 2, 7.0)]
    assert_rows_equal(run.control_totals(), expected)


def test_single_user_updates_scan_and_rewrite_few_files(spark, store, monkeypatch):
    monkeypatch.setattr(layers, "BUCKET_BYTES", 2500)
    initial_events = [(n, n // 2, n // 2 + n % 2, 4.0, None, at()) for n in range(8000)]
    upkeep.enable_event_retention(store, like=events(spark, []))
    upkeep.add_batch(store, "all", events(spark, initial_events))
    tables = upkeep.EVENTS, upkeep.HISTORIES, upkeep.COOCCURRENCE
    original_scan, scanned_files = store._scan, set()

    def get_table_files() -> set[str]:
        return {file for table in tables for file in store.read(table).inputFiles()}

    def record_scan(*args):
        scanned_files.update(original_scan(*args).inputFiles())
        return original_scan(*args)

    initial_files = get_table_files()
    new_event = (-1, 7, 99, 5.0, None, at())
    with monkeypatch.context() as patch:
        patch.setattr(store, "_scan", record_scan)
        upkeep.add_batch(store, "one", events(spark, [new_event]))
        upkeep.retract(
            store, make_df(spark, [(1, 8, None, at())], SCHEMAS["retractions"])
        )
    assert len(initial_files & scanned_files) < 0.15 * len(initial_files) and len(
        initial_files - get_table_files()
    ) < 0.1 * len(initial_files)
    remaining_events = [row for row in [*initial_events, new_event] if row[1] != 8]
    assert_rows_equal(
        spark.read.parquet(f"{store.root}/ratings", recursiveFileLookup=True),
        remaining_events,
    )
    assert_stored_matrix(store, [row[1:4] for row in remaining_events])


def test_upsert_keeps_latest_rating_regardless_of_batch_order(spark, store):
    old_batch = [(1, 1, 1, 5.0, None, at(days=1))]
    new_batch = [(2, 1, 1, 2.0, None, at(days=2))]
    tied_batch = [(0, 1, 1, 4.0, None, at(days=2))]
    for batch in (old_batch, new_batch, tied_batch, old_batch, old_batch):
        upkeep.upsert_ratings(store, events(spark, batch))
    assert_rows_equal(store.read(upkeep.LATEST_RATINGS), [(1, 1, 2.0, 2, at(days=2))])


def test_add_batch_is_idempotent(spark, store):
    upkeep.add_batch(store, "first", events(spark, EVENTS[:60]))
    assert upkeep.add_batch(store, "second", events(spark, EVENTS[60:])).count() > 0
    assert upkeep.add_batch(store, "second", events(spark, EVENTS[60:])).count() == 0
    assert_stored_matrix(store, RATINGS)
    with pytest.raises(ValueError, match="already"):
        upkeep.enable_event_retention(store, like=events(spark, []))


def test_retractions_delete_events_and_matrix_cells_idempotently(spark, store):
    upkeep.enable_event_retention(store, like=events(spark, []))
    upkeep.add_batch(store, "first", events(spark, EVENTS[:50]))
    upkeep.add_batch(store, "second", events(spark, EVENTS[50:]))
    retraction_rows = [
        (1, 0, None, at(days=70)),
        (2, 0, 0, at(days=80)),
        (3, 99, None, at(days=99)),
    ]
    retractions_df = make_df(spark, retraction_rows, SCHEMAS["retractions"])
    remaining_events = [
        row for row in EVENTS if row[1] != 0 or row[0] > (80 if row[2] == 0 else 70)
    ]

    changes_df = upkeep.get_changed_cells(store, upkeep.retract(store, retractions_df))
    old_cooc, new_cooc = (
        brute_force.cooccurrence([row[1:4] for row in rows])
        for rows in (EVENTS, remaining_events)
    )
    assert_rows_equal(
        changes_df,
        [
            (*cell, old_cooc[cell], new_cooc[cell])
            for cell in old_cooc
            if old_cooc[cell] != new_cooc[cell]
        ],
    )
    assert changes_df.filter("new_cooc = 0").count() > 0
    assert_rows_equal(
        spark.read.parquet(f"{store.root}/ratings", recursiveFileLookup=True),
        remaining_events,
    )
    assert upkeep.retract(store, retractions_df).count() == 0
    assert_rows_equal(store.read(upkeep.EVENTS), remaining_events)
    assert_stored_matrix(store, [row[1:4] for row in remaining_events])


def test_publish_recommendations_applies_inserts_updates_and_deletes(spark, store):
    schema = "user_id bigint, rank bigint, item_id bigint, score double"
    old_rows = [(1, 1, 7, 4.0), (1, 2, 8, 3.0), (2, 1, 7, 5.0)]
    new_rows = [(1, 1, 7, 4.5), (2, 1, 7, 5.0), (3, 1, 9, 3.0)]
    upkeep.publish_recommendations(store, make_df(spark, old_rows, schema))
    changes_df = upkeep.publish_recommendations(store, make_df(spark, new_rows, schema))
    change_kinds_df = changes_df.select("user_id", "rank", "change_kind")
    assert_rows_equal(
        change_kinds_df, [(1, 1, "update"), (1, 2, "delete"), (3, 1, "insert")]
    )
    assert_rows_equal(
        TableStore(spark, store.root).read(upkeep.RECOMMENDATIONS), new_rows
    )
