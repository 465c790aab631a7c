"""Maintain histories, the co-occurrence matrix and recommendations from a rating stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corate.operators.histories import assemble_histories, count_entries
from corate.operators.long_histories import with_unpaired
from corate.operators.ranking import LIST_SIZE
from corate.operators.ratings import filter_valid_ratings
from corate.plans.recommender import Recommender
from corate.plans.upkeep import (
    AUDIENCES,
    COOCCURRENCE,
    HISTORIES,
    RECOMMENDATIONS,
    UNPAIRED,
    absorb_ratings,
)
from corate.scale.lookup import lookup_join, filter_by_keys
from corate.scale.scratch import materialize
from corate.sources.store import Table, TableStore
from corate.streaming.sink import write_to_store

HISTORY_ENTRIES = Table.of_sums("history_entries", "user_id", "item_id", "rating")
ANSWERS = Table("answers")


def maintain_histories(ratings: DataFrame, root: str) -> DataStreamWriter:
    """Add each event to its user's history exactly once, however late a duplicate arrives."""

    def apply_batch(store: TableStore, events: DataFrame) -> None:
        store.merge(HISTORY_ENTRIES, count_entries(events))

    return write_to_store(
        filter_valid_ratings(ratings).dropDuplicates(["rating_id"]), root, apply_batch
    )


def current_histories(store: TableStore) -> DataFrame:
    """Return ``(user_id, entries, history)`` as stored by :func:`maintain_histories`."""
    histories = assemble_histories(store.read(HISTORY_ENTRIES))
    return histories.select(
        "user_id", F.size("history").cast("bigint").alias("entries"), "history"
    )


def maintain_cooccurrence(ratings: DataFrame, root: str) -> DataStreamWriter:
    """Update the matrix with item pairs within each batch and with its users' stored histories."""
    return write_to_store(filter_valid_ratings(ratings), root, absorb_ratings)


def maintain_lists(
    ratings: DataFrame, root: str, k: int = LIST_SIZE
) -> DataStreamWriter:
    """Incrementally update ``RECOMMENDATIONS`` to match a full recompute over all events so far.

    A user's scores depend only on the matrix columns of the movies they rated. So only users who
    rated a movie whose column changed are rescored, and their recommendations are overwritten.
    A change to an ``UNPAIRED`` history counts as changing the columns of all its movies.
    """

    def apply_batch(store: TableStore, events: DataFrame) -> None:
        changed_items = absorb_ratings(store, events, for_lists=True).selectExpr(
            "item_b AS item_id"
        )
        unpaired = None
        if store.has(UNPAIRED):
            unpaired = materialize(store.read(HISTORIES, among=store.read(UNPAIRED)))
            changed_items = changed_items.union(
                filter_by_keys(unpaired, events.select("user_id")).select("item_id")
            )
            changed_items = materialize(changed_items.distinct())
        stale_users = materialize(
            store.read(AUDIENCES, among=changed_items).select("user_id").distinct()
        )
        histories = materialize(store.read(HISTORIES, among=stale_users))
        rated_items = histories.select(F.col("item_id").alias("item_b"))
        weights = materialize(store.read(COOCCURRENCE, among=rated_items))
        recommendations = Recommender(
            *with_unpaired(histories, weights, unpaired)
        ).lists(k)
        store.replace(RECOMMENDATIONS, recommendations, among=stale_users)

    return write_to_store(filter_valid_ratings(ratings), root, apply_batch)


def serve_requests(requests: DataFrame, root: str, lists_root: str) -> DataStreamWriter:
    """Append the user's top recommendations to ``ANSWERS``, once per request.

    Each batch looks up its users in the latest ``RECOMMENDATIONS`` of the store at ``lists_root``.
    """
    ranked = F.sort_array(F.collect_list(F.struct("rank", "item_id")))

    def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
        recommendations = TableStore(store.spark, lists_root).read(
            RECOMMENDATIONS, among=batch_df.select("user_id")
        )
        items_by_user = recommendations.groupBy("user_id").agg(
            ranked["item_id"].cast("array<string>").alias("menu")
        )
        requested_size = F.greatest(F.coalesce("list_size", F.lit(LIST_SIZE)), F.lit(0))
        served_items = F.slice(F.coalesce("menu", F.array()), 1, requested_size)
        responses = lookup_join(batch_df, items_by_user, "user_id", how="left").select(
            "request_id",
            "user_id",
            F.size(served_items).cast("bigint").alias("served"),
            F.array_join(served_items, ",").alias("answer"),
        )
        store.merge(ANSWERS, responses)

    return write_to_store(requests.dropDuplicates(["request_id"]), root, apply_batch)
