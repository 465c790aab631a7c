"""Incrementally update a matrix factorization model without full retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corate.models.least_squares import init_factor_vector
from corate.models.rating_factors import (
    MOVIE_VECTORS,
    SETTINGS,
    USER_VECTORS,
    FactorSettings,
    RatingFactors,
)
from corate.operators.ratings import is_on_scale, filter_valid_ratings
from corate.plans.upkeep import AUDIENCES, HISTORIES, extend_histories
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize
from corate.sources.store import TableStore
from corate.streaming.sink import write_to_store

_RATING_TABLES = {"user_id": HISTORIES, "item_id": AUDIENCES}
_VECTOR_TABLES = {"user_id": USER_VECTORS, "item_id": MOVIE_VECTORS}


def maintain_factors(ratings: DataFrame, root: str) -> DataStreamWriter:
    """Refit the vectors of each batch's users, then of its movies, on all their ratings.

    All other vectors are unchanged. A new user or movie gets a vector with its first rating.
    If the store has no model yet, the first batch trains one.
    """
    events = (
        filter_valid_ratings(ratings)
        .filter(is_on_scale())
        .select("user_id", "item_id", "rating")
    )
    return write_to_store(events, root, _apply_batch)


def current_factors(store: TableStore) -> DataFrame:
    """Return ``(kind, entity_id, bias, factors, version)`` for every user and movie.

    ``version`` is the store version of the last refit.
    """
    model = RatingFactors.load(store)
    vectors = model.users.select(F.lit("user"), "*").union(
        model.movies.select(F.lit("movie"), "*")
    )
    return vectors.toDF("kind", "entity_id", "vector", "version").select(
        "kind",
        "entity_id",
        F.col("vector")[0].alias("bias"),
        F.slice("vector", 2, model.settings.rank).alias("factors"),
        F.col("version").cast("bigint"),
    )


def _apply_batch(store: TableStore, events: DataFrame) -> None:
    extend_histories(store, events, by_movie=True)
    if not store.has(SETTINGS):
        RatingFactors.fit(store.read(HISTORIES), iterations=3).save(store)
        return
    settings = FactorSettings.load(store)
    for key, fixed_key in (("user_id", "item_id"), ("item_id", "user_id")):
        ratings = materialize(store.read(_RATING_TABLES[key], among=events.select(key)))
        fixed_vectors = store.read(
            _VECTOR_TABLES[fixed_key], among=ratings.select(fixed_key)
        )
        training_df = lookup_join(
            ratings, fixed_vectors, fixed_key, how="left"
        ).withColumn(
            "vector",
            F.coalesce("vector", init_factor_vector(fixed_key, settings.length)),
        )
        vectors = settings.refit(training_df, key).withColumn(
            "version", F.lit(store.version + 1)
        )
        store.merge(_VECTOR_TABLES[key], vectors)
