"""Jobs that initialize a table store and then apply updates to it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.calendar import utc_quarter
from corate.plans import upkeep
from corate.plans.recommender import recommend
from corate.sources.store import TableStore
from corate.sources.tables import read_table

# Incremental load cutoff: ratings received at or after this time are not yet in the stored tables.
LAST_RUN = datetime(2024, 12, 1, tzinfo=UTC)


def upsert_rating_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert ratings in quarterly batches, keeping the latest rating per user and item.

    The first quarter is replayed at the end to simulate a redelivery, which must be a no-op.
    """
    ratings = read_table(spark, data_dir, "ratings")
    store = TableStore.create(spark, output)
    quarter = utc_quarter("received_at")
    quarters = sorted(ratings.agg(F.collect_set(quarter)).first()[0]) or [None]
    for quarter_start in [*quarters, quarters[0]]:
        upkeep.upsert_ratings(store, ratings.filter(quarter == quarter_start))
    return store.read(upkeep.LATEST_RATINGS)


def update_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Store the matrix as of the last run, merge newer ratings and return the changed cells."""
    ratings = read_table(spark, data_dir, "ratings")
    store = TableStore.create(spark, output)
    is_new = F.col("received_at") >= F.lit(last_run)
    upkeep.add_batch(store, f"before {last_run.isoformat()}", ratings.filter(~is_new))
    deltas = upkeep.add_batch(
        store, f"since {last_run.isoformat()}", ratings.filter(is_new)
    )
    return upkeep.get_changed_cells(store, deltas)


def apply_retractions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the ratings and their matrix, delete retracted ratings and return the changed cells."""
    ratings = read_table(spark, data_dir, "ratings")
    store = TableStore.create(spark, output)
    upkeep.enable_event_retention(store, like=ratings)
    upkeep.add_batch(store, "all", ratings)
    deltas = upkeep.retract(store, read_table(spark, data_dir, "retractions"))
    return upkeep.get_changed_cells(store, deltas)


def refresh_recommendation_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Publish recommendations as of the last run, refresh them and return the changes."""
    ratings = read_table(spark, data_dir, "ratings")
    store = TableStore.create(spark, output)
    upkeep.publish_recommendations(
        store, recommend(ratings.filter(F.col("received_at") < F.lit(last_run)))
    )
    return upkeep.publish_recommendations(store, recommend(ratings))
