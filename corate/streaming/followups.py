"""Track the ratings that users submit within an hour after a recommendation request."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corate.functions.calendar import to_micros, time_bucket
from corate.operators.ratings import filter_timestamped_ratings
from corate.sources.store import Table, TableStore
from corate.streaming.sink import write_to_store

FOLLOWUP_SPAN = timedelta(hours=1)

# A batch spans only a few time buckets, so these tables are keyed by bucket (``slot``).
REQUESTS = Table("requests", key="slot")
RATING_MOMENTS = Table.of_sums("rating_moments", "slot", "user_id", "offset")
FOLLOWUPS = Table.of_sums("followups", "request_id", "user_id")


def match_followups(
    requests: DataFrame, ratings: DataFrame, root: str
) -> DataStreamWriter:
    """Maintain the count and sum of each request's follow-up ratings in ``FOLLOWUPS``.

    Spark's stream-stream outer join needs a watermark and emits every matching pair. Here both
    sides are stored, so either may arrive arbitrarily late. Each batch matches its new requests
    against all ratings, and earlier requests against its new ratings.
    """
    request_events = requests.select(
        "request_id", "user_id", F.col("requested_at").alias("time")
    )
    rating_events = filter_timestamped_ratings(ratings).select(
        "rating_id", "user_id", "rating", F.col("rated_at").alias("time")
    )
    events = request_events.unionByName(
        rating_events, allowMissingColumns=True
    ).withColumns(
        {
            "slot": time_bucket("time", FOLLOWUP_SPAN),
            "offset": F.pmod(F.unix_micros("time"), F.lit(to_micros(FOLLOWUP_SPAN))),
        }
    )
    return write_to_store(
        events.dropDuplicates(["request_id", "rating_id"]), root, _apply_batch
    )


def current_followups(store: TableStore) -> DataFrame:
    """Return ``(request_id, user_id, followups, mean_rating)`` for every request so far."""
    mean = F.try_divide("rating_sum", "followups").alias("mean_rating")
    return store.read(FOLLOWUPS).select("request_id", "user_id", "followups", mean)


def _apply_batch(store: TableStore, events: DataFrame) -> None:
    is_request = F.col("request_id").isNotNull()
    requests = events.filter(is_request).select(
        "request_id", "user_id", "slot", "offset"
    )
    rating_totals = (
        events.filter(~is_request)
        .groupBy("user_id", "slot", "offset")
        .agg(F.count("*").alias("followups"), F.sum("rating").alias("rating_sum"))
    )
    prior_requests = store.read(
        REQUESTS, like=requests, among=_expand_to_adjacent_slots(rating_totals, -1)
    )
    store.merge(REQUESTS, requests)
    store.merge(RATING_MOMENTS, rating_totals)
    candidate_totals = store.read(
        RATING_MOMENTS, among=_expand_to_adjacent_slots(requests, 1)
    )
    followup_deltas = (
        _compute_followup_totals(requests, candidate_totals)
        .union(_compute_followup_totals(prior_requests, rating_totals))
        .union(requests.select("request_id", "user_id", F.lit(0), F.lit(0.0)))
    )
    store.merge(FOLLOWUPS, FOLLOWUPS.fold(followup_deltas))


def _expand_to_adjacent_slots(df: DataFrame, step: int) -> DataFrame:
    return df.select(
        "user_id", F.explode(F.array("slot", F.col("slot") + step)).alias("slot")
    )


def _compute_followup_totals(
    requests: DataFrame, rating_totals: DataFrame
) -> DataFrame:
    """Compute two partial totals per request, using running sums instead of a range join.

    Slots are ``FOLLOWUP_SPAN`` long, so a request covers the rest of its own slot and the next slot
    up to the same offset. The first is a running sum backwards in time, the second one forwards.
    """

    def explode_directions(df: DataFrame, forward_slot: Column) -> DataFrame:
        directions = F.array(
            F.struct(
                F.lit(-1).alias("way"), "slot", (-F.col("offset")).alias("offset")
            ),
            F.struct(F.lit(1).alias("way"), forward_slot.alias("slot"), "offset"),
        )
        return df.select(*df.drop("slot", "offset").columns, F.inline(directions))

    probes = explode_directions(
        requests.filter(F.col("user_id").isNotNull()), F.col("slot") + 1
    )
    timeline = probes.unionByName(
        explode_directions(rating_totals, F.col("slot")), allowMissingColumns=True
    )
    running_window = Window.partitionBy("user_id", "slot", "way").orderBy("offset")
    totals = (
        F.sum(name).over(running_window).alias(name)
        for name in ("followups", "rating_sum")
    )
    return timeline.select("request_id", "user_id", *totals).filter(
        F.col("request_id").isNotNull()
    )
