"""Offline evaluation of the recommender on held-out ratings."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import sum_or_zero
from corate.operators.cooccurrence import build_cooccurrence_matrix, build_corated_pairs
from corate.operators.ranking import LIST_SIZE
from corate.operators.ratings import LIKE_THRESHOLD, filter_timestamped_ratings
from corate.operators.scoring import score_cells
from corate.plans.recommender import Recommender
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize


@dataclass(frozen=True)
class Holdout:
    """A temporal train/test split into two disjoint rating matrices.

    ``train`` aggregates the events before the cutoff and includes their ``rating_rows`` and
    ``rating_sum``. ``test`` holds the cells first rated at or after the cutoff.
    """

    train: DataFrame
    test: DataFrame

    @classmethod
    def split(cls, ratings: DataFrame, training_end: datetime) -> "Holdout":
        """Split the valid events by ``rated_at`` in a single pass."""
        train_rating = F.when(F.col("rated_at") < F.lit(training_end), F.col("rating"))
        cells = materialize(
            filter_timestamped_ratings(ratings)
            .groupBy("user_id", "item_id")
            .agg(
                F.coalesce(F.max(train_rating), F.max("rating")).alias("rating"),
                F.count(train_rating).alias("rating_rows"),
                F.sum(train_rating).alias("rating_sum"),
            )
        )
        is_train = F.col("rating_rows") > 0
        test = cells.filter(~is_train).select(
            "user_id", "item_id", F.col("rating").alias("actual")
        )
        return cls(cells.filter(is_train), test)

    def recommender(self) -> Recommender:
        """Fit a co-occurrence model on the training set."""
        return Recommender(
            self.train, materialize(build_cooccurrence_matrix(self.train))
        )

    def scored_test_cells(self) -> DataFrame:
        """Return the test cells with their exact ``score``, or null. Only test cells are scored."""
        cells = self.test.select("user_id", "item_id")
        scores = score_cells(cells, build_cooccurrence_matrix(self.train), self.train)
        return self.test.join(scores, ["user_id", "item_id"], "left")


def rating_error(holdout: Holdout) -> DataFrame:
    """Compute test coverage, MAE and RMSE, grouped by the size of the user's training history."""
    history_sizes = holdout.train.groupBy("user_id").agg(F.count("*").alias("movies"))
    movies = F.col("movies")
    error = F.col("score") - F.col("actual")
    band = (
        F.when(movies >= 20, "20+").when(movies >= 5, "5-19").when(movies >= 1, "1-4")
    )
    return (
        lookup_join(holdout.scored_test_cells(), history_sizes, "user_id", how="left")
        .groupBy(band.otherwise("0").alias("band"))
        .agg(
            F.count("*").alias("test_cells"),
            F.count("score").alias("scored"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def ranking_quality(holdout: Holdout, k: int = LIST_SIZE) -> DataFrame:
    """Compute hits and NDCG at ``k`` for each user with a relevant movie in the test set."""
    relevant = holdout.test.filter(F.col("actual") >= LIKE_THRESHOLD)
    recommendations = holdout.recommender().for_users(relevant).lists(k)
    hit_rank = F.when(F.col("actual").isNotNull(), F.col("rank"))
    ideal_dcg = F.aggregate(
        F.sequence(F.lit(1), F.least(F.lit(max(k, 1)), F.count("actual"))),
        F.lit(0.0),
        lambda acc, rank: acc + 1 / F.log2(rank + 1),
    )
    return (
        relevant.join(recommendations, ["user_id", "item_id"], "full")
        .groupBy("user_id")
        .agg(
            F.count("actual").alias("relevant"),
            F.count("rank").alias("listed"),
            F.count(hit_rank).alias("hits"),
            (sum_or_zero(1 / F.log2(hit_rank + 1)) / ideal_dcg).alias("ndcg"),
        )
    )


def blend_with_movie_means(holdout: Holdout) -> DataFrame:
    """Regress the test ratings on the score and the movie's mean training rating.

    With two features, the least-squares fit has a closed form that needs only one aggregation of
    covariances. The fit is null if it is not unique, that is, if a feature is constant or the two
    are collinear.
    """
    movie_means = holdout.train.groupBy("item_id").agg(
        (F.sum("rating_sum") / F.sum("rating_rows")).alias("mean")
    )
    cells = lookup_join(
        holdout.scored_test_cells().dropna(subset="score"), movie_means, "item_id"
    )
    score_var = F.var_pop("score")
    mean_var = F.var_pop("mean")
    feature_cov = F.covar_pop("score", "mean")
    score_label_cov = F.covar_pop("score", "actual")
    mean_label_cov = F.covar_pop("mean", "actual")
    determinant = score_var * mean_var - feature_cov * feature_cov
    has_variance = F.least(score_var, mean_var) > 1e-20
    is_full_rank = has_variance & (determinant > 1e-12 * score_var * mean_var)
    divisor = F.when(is_full_rank, determinant)
    score_weight = (score_label_cov * mean_var - mean_label_cov * feature_cov) / divisor
    mean_weight = (mean_label_cov * score_var - score_label_cov * feature_cov) / divisor
    intercept = (
        F.avg("actual") - score_weight * F.avg("score") - mean_weight * F.avg("mean")
    )
    residual_var = (
        F.var_pop("actual")
        - score_weight * score_label_cov
        - mean_weight * mean_label_cov
    )
    return cells.agg(
        F.count("*").alias("cells"),
        intercept.alias("intercept"),
        score_weight.alias("score_weight"),
        mean_weight.alias("mean_weight"),
        F.sqrt(F.abs(residual_var)).alias("rmse"),
    )


def cross_validate(
    matrix: DataFrame, thresholds: Sequence[int] = (0, 2, 5), folds: int = 5
) -> DataFrame:
    """Compute coverage and RMSE per fold and pruning threshold. Ids must be integers.

    A cell's fold is the sum of its ids modulo ``folds``. Instead of fitting a model per fold and
    threshold, one pass counts co-occurrences for all folds and a second pass scores every cell.
    """
    fold = (F.pmod("user_id", folds) + F.pmod("item_id", folds)) % folds
    cells = matrix.withColumn("fold", fold.cast("int"))
    metrics = (
        _held_out_errors(cells, thresholds, folds)
        .groupBy("fold", "step")
        .agg(
            F.count("error").alias("scored"),
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
        )
    )
    param_grid = matrix.sparkSession.range(folds, numPartitions=1).select(
        F.col("id").alias("fold"),
        F.posexplode(F.lit(list(thresholds))).alias("step", "threshold"),
    )
    return (
        param_grid.join(
            cells.groupBy("fold").agg(F.count("*").alias("test_cells")), "fold", "left"
        )
        .join(metrics, ["fold", "step"], "left")
        .select(
            "fold", F.col("threshold").cast("bigint"), "test_cells", "scored", "rmse"
        )
        .fillna(0, ["test_cells", "scored"])
    )


def _held_out_errors(
    cells: DataFrame, thresholds: Sequence[int], folds: int
) -> DataFrame:
    """Return ``(fold, step, error)`` for each cell and threshold.

    ``step`` is the index into ``thresholds``. ``error`` is null if the cell cannot be scored.
    """
    fold_a, fold_b = F.col("fold_a"), F.col("fold_b")
    pairs = build_corated_pairs(cells, "fold", "rating", "rating_rows")
    pair_count = F.col("rating_rows_a") * F.col("rating_rows_b")
    train_counts = (
        F.sum(F.when((fold_a != fold) & (fold_b != fold), pair_count))
        for fold in range(folds)
    )
    counts = pairs.groupBy("item_a", "item_b").agg(
        F.array(*train_counts).alias("cooc_without")
    )

    def build_contribution(test_side: str, train_side: str) -> Column:
        return F.struct(
            F.col(f"item_{test_side}").alias("item_id"),
            F.col(f"fold_{test_side}").alias("fold"),
            F.get("cooc_without", f"fold_{test_side}").alias("cooc"),
            (F.col(f"rating_{train_side}") - F.col(f"rating_{test_side}")).alias("gap"),
        )

    weights = [
        F.when(F.col("cooc") > t, F.col("cooc").cast("double")) for t in thresholds
    ]
    return (
        lookup_join(
            pairs.filter(fold_a != fold_b), materialize(counts), "item_a", "item_b"
        )
        .select(
            "user_id",
            F.inline(
                F.array(build_contribution("a", "b"), build_contribution("b", "a"))
            ),
        )
        .groupBy("user_id", "item_id", "fold")
        .agg(
            F.array(*(F.sum(w * F.col("gap")) / F.sum(w) for w in weights)).alias(
                "errors"
            )
        )
        .select("fold", F.posexplode("errors").alias("step", "error"))
    )
