"""Select audiences for cold-start movies, which have too few ratings for collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.ranking import top_k_per_group
from corate.operators.ratings import explode_movie_genres, count_movie_raters
from corate.operators.scoring import (
    SCORE_THRESHOLD,
    exclude_seen,
    filter_scores,
    round_scores,
    score_unseen_items,
)
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize


def cold_start_audiences(
    matrix: DataFrame,
    movies: DataFrame,
    audience_size: int = 20,
    warm_threshold: int = 5,
) -> DataFrame:
    """Select an audience for each movie with fewer than ``warm_threshold`` raters.

    A user's preference for a genre is the sum of ``rating - 2.5`` over the movies they rated in it.
    Their affinity for a movie is the sum of their preferences for its genres. The audience is the
    top ``audience_size`` users by rounded affinity, among those with affinity above 0 who have not
    rated the movie. Ties are broken by ascending ``user_id``.

    Movies with the same genres share one ranking, padded to allow for excluding existing raters.

    Returns ``(item_id, rank, user_id, affinity, raters)``.
    """
    genres = F.sort_array(F.array_distinct(F.array_compact("genres")))
    cold_movies = materialize(
        movies.join(count_movie_raters(matrix), "item_id", "left")
        .select(
            "item_id",
            genres.alias("genres"),
            F.coalesce("raters", F.lit(0)).alias("raters"),
        )
        .filter((F.col("raters") < warm_threshold) & (F.size("genres") > 0))
    )
    mixes = materialize(
        cold_movies.groupBy("genres").agg(F.min("item_id").alias("mix"))
    )
    top_users = _top_users_per_genre_mix(
        matrix, movies, mixes, audience_size + warm_threshold - 1
    )
    candidates = exclude_seen(
        lookup_join(
            lookup_join(cold_movies, mixes, "genres").drop("genres"), top_users, "mix"
        ),
        matrix,
    )
    return top_k_per_group(
        candidates, ["item_id"], ["affinity"], "user_id", audience_size
    ).select("item_id", "rank", "user_id", "affinity", "raters")


def _top_users_per_genre_mix(
    matrix: DataFrame, movies: DataFrame, mixes: DataFrame, k: int
) -> DataFrame:
    """Return ``(mix, user_id, affinity)`` for the top ``k`` users of each genre combination.

    Reuses the matrix product that scores movies, with mixes as users, genres as rated movies, users
    as candidates and preferences as weights. This avoids sending all of a genre's users to one task.
    """
    genre_preferences = materialize(
        lookup_join(matrix, explode_movie_genres(movies), "item_id")
        .groupBy("user_id", "genre")
        .agg(F.sum(F.col("rating") - SCORE_THRESHOLD))
        .toDF("item_a", "item_b", "cooc")
    )
    mix_genres = mixes.selectExpr(
        "mix AS user_id", "explode(genres) AS item_id", "1D AS rating"
    )
    scores = score_unseen_items(
        genre_preferences, mix_genres, k, average=False, skip_rated=False
    )
    affinities = filter_scores(round_scores(scores), 0.0).drop("weight")
    affinities = affinities.toDF("mix", "user_id", "affinity")
    return top_k_per_group(affinities, ["mix"], ["affinity"], "user_id", k).drop("rank")
