"""Summary statistics of the ratings by month, movie, user and audience segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.calendar import utc_month
from corate.operators.ranking import LIST_SIZE, top_k_per_group
from corate.operators.ratings import (
    LIKE_THRESHOLD,
    is_on_scale,
    is_valid_event,
    explode_movie_genres,
    filter_valid_ratings,
)
from corate.operators.scoring import candidate_counts
from corate.plans.recommender import Recommender
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize

# 2**14 registers give a sketch a standard error below 1%.
SKETCH_PRECISION = 14


def monthly_profile(ratings: DataFrame) -> DataFrame:
    """Profile volume, data quality and density per UTC ingestion month and overall (``all``)."""
    is_valid = is_valid_event()
    metric_inputs = [
        F.when(is_valid, F.col("user_id")).alias("user"),
        F.when(is_valid, F.col("item_id")).alias("movie"),
        (is_valid & ~is_on_scale()).alias("off_scale"),
    ]
    period = F.explode(F.array(utc_month("received_at"), F.lit("all"))).alias("period")
    events = ratings.select(
        period, F.lit(True).alias("is_row"), "rating_id", *metric_inputs
    )
    # A placeholder ensures that the "all" row exists even for empty input.
    null_cols = [F.lit(None)] * (len(events.columns) - 1)
    placeholder = ratings.sparkSession.range(1, numPartitions=1).select(
        F.lit("all"), *null_cols
    )
    metrics = [
        F.count("is_row").alias("row_count"),
        F.count_distinct("rating_id").alias("events"),
        F.count_if(F.col("is_row") & F.col("user").isNull()).alias("invalid"),
        F.count_if("off_scale").alias("out_of_range"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("movie").alias("movies"),
        F.count_distinct("user", "movie").alias("cells"),
    ]
    period_stats = events.union(placeholder).groupBy("period").agg(*metrics)
    possible_cells = F.col("users").cast("double") * F.col("movies")
    return period_stats.withColumn("density", F.try_divide("cells", possible_cells))


def movie_summary(
    matrix: DataFrame, movies: DataFrame, damping: float = 10.0
) -> DataFrame:
    """Compute the rater count, mean, exact median and damped mean per rated or catalogued movie.

    The damped mean adds ``damping`` pseudo-ratings at the global mean. The median is computed from
    a histogram, so even a popular movie needs only one row per rating value, not one per rater.
    """
    rating, votes = F.col("rating"), F.col("votes")
    histogram = materialize(
        matrix.groupBy("item_id", "rating").agg(F.count("*").alias("votes"))
    )
    global_mean = histogram.agg(F.sum(rating * votes) / F.sum(votes)).scalar()
    window = Window.partitionBy("item_id")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum(votes).over(window.orderBy(rating)),
            "half": F.sum(votes).over(window) / 2,
        }
    )
    is_median_bin = F.col("half").between(F.col("up_to") - votes, F.col("up_to"))
    movie_stats = cumulative_counts.groupBy("item_id").agg(
        F.sum(votes).alias("raters"),
        F.sum(rating * votes).alias("total"),
        F.avg(F.when(is_median_bin, rating)).alias("median_rating"),
    )
    catalogue = movies.select("item_id", F.lit(True).alias("in_catalogue"))
    raters = F.coalesce("raters", F.lit(0))
    total = F.coalesce("total", F.lit(0))
    return movie_stats.join(catalogue, "item_id", "full").select(
        "item_id",
        F.col("in_catalogue").isNotNull().alias("in_catalogue"),
        raters.alias("raters"),
        F.try_divide(total, raters).alias("mean_rating"),
        "median_rating",
        F.try_divide(total + damping * global_mean, raters + damping).alias(
            "damped_mean"
        ),
    )


def user_summary(ratings: DataFrame) -> DataFrame:
    """Compute each user's history size, mean rating, co-occurrence share and candidate count."""
    model = Recommender.fit(ratings)
    user_means = (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(F.avg("rating").alias("mean_rating"))
    )
    history_sizes = model.matrix.groupBy("user_id").agg(
        F.sum("rating_rows").alias("entries"), F.count("*").alias("movies")
    )
    candidates_per_user = candidate_counts(model.cooccurrence, model.matrix)
    pair_count = F.pow("entries", 2)
    return (
        history_sizes.join(user_means, "user_id")
        .join(candidates_per_user, "user_id", "left")
        .select(
            *history_sizes.columns,
            "mean_rating",
            (pair_count / history_sizes.agg(F.sum(pair_count)).scalar()).alias(
                "matrix_share"
            ),
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
        )
    )


def viewer_facets() -> dict[str, Column]:
    """Return a segment expression per facet, with ``unknown`` for missing or invalid values."""

    def normalize(name: str) -> Column:
        return F.nullif(F.lower(F.trim(name)), F.lit(""))

    age = F.col("age")
    segments = {
        "age": F.when(age.between(1, 119), (age - age % 10).cast("string")),
        "gender": normalize("gender"),
        "occupation": normalize("occupation"),
    }
    return {
        facet: F.coalesce(value, F.lit("unknown")) for facet, value in segments.items()
    }


def segment_favourites(
    matrix: DataFrame, viewers: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Return the ``k`` most-liked movies for each age band, gender and occupation."""
    facets = viewer_facets()
    user_segments = viewers.select(
        "user_id", *(value.alias(name) for name, value in facets.items())
    )
    like_counts = (
        lookup_join(
            matrix.filter(F.col("rating") >= LIKE_THRESHOLD), user_segments, "user_id"
        )
        .unpivot("item_id", list(facets), "facet", "segment")
        .groupBy("facet", "segment", "item_id")
        .agg(F.count("*").alias("fans"))
    )
    top_movies = top_k_per_group(
        like_counts, ["facet", "segment"], ["fans"], "item_id", k
    )
    return top_movies.select("facet", "segment", "rank", "item_id", "fans")


def audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(genre, period, sketch)``: HyperLogLog rater sketches per genre and UTC month."""
    month = utc_month("received_at").alias("period")
    events = filter_valid_ratings(ratings).select("item_id", "user_id", month)
    return (
        lookup_join(events, explode_movie_genres(movies), "item_id")
        .groupBy("genre", "period")
        .agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))
    )


def audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate ``(genre, period, raters)`` from the sketches, per month and overall (``all``)."""
    return (
        sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("genre", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("raters"))
    )
