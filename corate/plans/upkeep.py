"""Incremental maintenance of stored tables as ratings are added and retracted.

These functions write to a :class:`~corate.sources.store.TableStore`. Each update becomes visible
to readers atomically.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.cooccurrence import (
    compute_cooccurrence_delta,
    build_cooccurrence_matrix,
    sum_counts,
)
from corate.operators.long_histories import unpaired_users
from corate.operators.ratings import (
    combine_matrices,
    build_rating_matrix,
    materialize_rating_matrix,
    filter_valid_ratings,
)
from corate.scale.lookup import lookup_join, filter_by_keys
from corate.scale.scratch import materialize, materialize_if_expensive
from corate.sources.store import Table, TableStore

log = logging.getLogger(__name__)


def latest_ratings(events: DataFrame) -> DataFrame:
    """Return the last received event per user and movie, breaking ties by higher ``rating_id``."""
    latest = F.max(F.struct("received_at", "rating_id", "rating"))
    return events.groupBy("user_id", "item_id").agg(
        *(latest[name].alias(name) for name in ("rating", "rating_id", "received_at"))
    )


EVENTS = Table("ratings", key="user_id")
LATEST_RATINGS = Table("latest_ratings", latest_ratings, key="user_id")
HISTORIES = Table("histories", combine_matrices, key="user_id")
# A copy of HISTORIES keyed by movie, for streams that also need lookups by item_id.
AUDIENCES = Table("audiences", combine_matrices, key="item_id")
COOCCURRENCE = Table("cooccurrence", sum_counts, key="item_b")
# Users whose very long histories are excluded from COOCCURRENCE in a recommendations-only store.
UNPAIRED = Table("unpaired_users")
RECOMMENDATIONS = Table("lists", key="user_id")
RECOMMENDATION_CHANGES = Table("list_changes")


def upsert_ratings(store: TableStore, batch: DataFrame) -> None:
    """Upsert events into ``LATEST_RATINGS``. Batches may arrive out of order or be replayed."""
    with store.change("upsert ratings", store.version):
        store.merge(LATEST_RATINGS, latest_ratings(filter_valid_ratings(batch)))


def extend_histories(
    store: TableStore, batch: DataFrame, by_movie: bool = False
) -> DataFrame:
    """Merge events into ``HISTORIES`` within an open transaction and return their rating matrix.

    Set ``by_movie`` from the first batch onwards to maintain ``AUDIENCES`` as well.
    """
    batch_matrix = store.merge(
        HISTORIES, build_rating_matrix(batch).drop("conflicting")
    )
    if by_movie or store.has(AUDIENCES):
        store.merge(AUDIENCES, batch_matrix)
    return batch_matrix


def absorb_ratings(
    store: TableStore, batch: DataFrame, by_movie: bool = False, for_lists: bool = False
) -> DataFrame:
    """Merge events into ``HISTORIES`` and ``COOCCURRENCE`` within an open transaction.

    Returns the co-occurrence delta. Events are also written to ``EVENTS`` if that table exists.
    ``for_lists`` implies ``by_movie`` and allows very long histories to be left ``UNPAIRED``.
    """
    if store.has(EVENTS):
        store.merge(EVENTS, filter_valid_ratings(batch))
    users = batch.select("user_id")
    if store.has(UNPAIRED):
        users = users.union(store.read(UNPAIRED))
        for_lists = True
    existing = store.read(HISTORIES, among=users) if store.has(HISTORIES) else None
    updates = extend_histories(store, batch, by_movie or for_lists)
    if for_lists:
        existing, updates = _refresh_unpaired_users(store, existing, updates)
    delta = (
        build_cooccurrence_matrix(updates)
        if existing is None
        else compute_cooccurrence_delta(existing, updates)
    )
    return store.merge(COOCCURRENCE, delta)


def _refresh_unpaired_users(
    store: TableStore, existing: DataFrame | None, updates: DataFrame
) -> tuple[DataFrame | None, DataFrame]:
    """Recompute ``UNPAIRED`` and return the previously paired history rows and their delta."""
    existing = None if existing is None else materialize_if_expensive(existing)
    histories = updates if existing is None else existing.unionByName(updates)
    new_unpaired = unpaired_users(
        histories, lambda movies: store.read(AUDIENCES, among=movies)
    )
    if new_unpaired is None and not store.has(UNPAIRED):
        return existing, updates
    old_unpaired = store.read(UNPAIRED, like=new_unpaired)
    new_unpaired = (
        old_unpaired.filter(F.lit(False)) if new_unpaired is None else new_unpaired
    )
    store.replace(UNPAIRED, new_unpaired)
    if existing is None:
        return None, filter_by_keys(updates, new_unpaired, "left_anti")
    paired = filter_by_keys(existing, old_unpaired, "left_anti")
    additions = filter_by_keys(
        updates.unionByName(filter_by_keys(existing, old_unpaired)),
        new_unpaired,
        "left_anti",
    )
    removals = filter_by_keys(paired, new_unpaired).withColumn(
        "rating_rows", -F.col("rating_rows")
    )
    return paired, additions.unionByName(removals)


def _exclude_unpaired_users(store: TableStore, df: DataFrame) -> DataFrame:
    return (
        filter_by_keys(df, store.read(UNPAIRED), "left_anti")
        if store.has(UNPAIRED)
        else df
    )


def enable_event_retention(store: TableStore, like: DataFrame) -> None:
    """Configure a new store to retain all ingested events, as required by :func:`retract`."""
    if store.has(HISTORIES):
        raise ValueError(f"{store.root} has absorbed ratings already")
    with store.change("keep events"):
        store.replace(EVENTS, like.filter(F.lit(False)))


def add_batch(store: TableStore, batch_name: str, batch: DataFrame) -> DataFrame:
    """Ingest a named batch of events idempotently and return the co-occurrence delta."""
    label = f"batch {batch_name}"
    if store.has_applied(label):
        return _empty_delta(store)
    with store.change(label):
        return absorb_ratings(store, batch)


def retract(store: TableStore, retractions: DataFrame) -> DataFrame:
    """Delete retracted events, subtract them from the matrix, and return the co-occurrence delta.

    A retraction covers a user's events received up to ``requested_at``, for one movie or, if
    ``item_id`` is null, for all. Only the affected users' files are read and rewritten, and only
    their pairs are recounted. Files that held the deleted events are then purged if this store
    instance wrote them; those from earlier runs are logged instead. See :meth:`TableStore.purge`.
    """
    events = store.read(EVENTS, among=retractions.select("user_id"))
    retracted, retained = _split_retracted(events, retractions)
    removals = materialize_rating_matrix(retracted).withColumn(
        "rating_rows", -F.col("rating_rows")
    )
    if removals.isEmpty():
        return _empty_delta(store)
    affected_users = materialize(removals.select("user_id").distinct())
    remaining_events = materialize(
        lookup_join(retained, affected_users, "user_id", how="left_semi")
    )
    remaining_matrix = build_rating_matrix(remaining_events).drop("conflicting")
    with store.change("retract", store.version):
        histories = store.read(HISTORIES, among=affected_users)
        delta = compute_cooccurrence_delta(
            _exclude_unpaired_users(store, histories),
            _exclude_unpaired_users(store, removals),
        )
        applied_delta = store.merge(COOCCURRENCE, delta)
        store.replace(EVENTS, remaining_events, among=affected_users)
        store.replace(HISTORIES, remaining_matrix, among=affected_users)
        if store.has(AUDIENCES):
            store.replace(
                AUDIENCES,
                remaining_matrix,
                among=histories.select("user_id", "item_id"),
            )
    unpurged = [
        folder
        for table in (EVENTS, HISTORIES, AUDIENCES)
        for folder in store.purge(table)
    ]
    if unpurged:
        log.warning(
            "Obsolete folders of earlier runs may hold erased ratings: %s", unpurged
        )
    return applied_delta


def get_changed_cells(store: TableStore, delta: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, old_cooc, new_cooc)`` for the cells in the last commit's delta."""
    join_keys = ["item_a", "item_b"]
    cells = delta.select(*join_keys)
    changed_columns = materialize(delta.select("item_b").distinct())
    for snapshot, count_col in ((store.previous(), "old_cooc"), (store, "new_cooc")):
        counts = snapshot.read(COOCCURRENCE, like=delta, among=changed_columns)
        cells = cells.join(
            counts.withColumnRenamed("cooc", count_col), join_keys, "left"
        )
    return cells.fillna(0, ["old_cooc", "new_cooc"])


def _empty_delta(store: TableStore) -> DataFrame:
    return store.read(COOCCURRENCE).filter(F.lit(False))


def _split_retracted(
    events: DataFrame, retractions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    cutoffs = retractions.groupBy("user_id", "item_id").agg(
        F.max("requested_at").alias("until")
    )
    user_cutoffs = (
        cutoffs.filter(F.col("item_id").isNull())
        .drop("item_id")
        .toDF("user_id", "all_until")
    )
    joined = lookup_join(events, cutoffs, "user_id", "item_id", how="left")
    joined = lookup_join(joined, user_cutoffs, "user_id", how="left")
    is_retracted = F.coalesce(
        F.col("received_at") <= F.greatest("until", "all_until"), F.lit(False)
    )
    retracted, retained = (
        joined.filter(condition).select(*events.columns)
        for condition in (is_retracted, ~is_retracted)
    )
    return retracted, retained


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff old and new recommendations into inserts, updates and deletes by user and rank."""
    old, new = (
        df.select("user_id", "rank", F.struct("item_id", "score").alias(side))
        for side, df in (("old", old), ("new", new))
    )
    change_kind = F.when(F.col("old").isNull(), "insert").when(
        F.col("new").isNull(), "delete"
    )
    return (
        old.join(new, ["user_id", "rank"], "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "user_id",
            "rank",
            change_kind.otherwise("update").alias("change_kind"),
            *(
                F.col(side)[name].alias(f"{side}_{name}")
                for side in ("old", "new")
                for name in ("item_id", "score")
            ),
        )
    )


def publish_recommendations(store: TableStore, recommendations: DataFrame) -> DataFrame:
    """Update ``RECOMMENDATIONS`` to match a new run's output and return the changes.

    The same commit writes the changes to ``RECOMMENDATION_CHANGES`` for downstream caches.
    """
    published = store.read(RECOMMENDATIONS, like=recommendations)
    with store.change("publish lists", store.version):
        store.replace(RECOMMENDATION_CHANGES, list_changes(published, recommendations))
        changes = store.read(RECOMMENDATION_CHANGES)
        upserts = changes.filter(F.col("change_kind") != "delete").selectExpr(
            "user_id", "rank", "new_item_id AS item_id", "new_score AS score"
        )
        store.replace(RECOMMENDATIONS, upserts, among=changes.select("user_id", "rank"))
    return changes
