"""Predict ratings as the average of a user's own ratings, weighted by co-occurrence counts.

    score(u, a) = sum of C(a, b) * rating(u, b)  /  sum of C(a, b)

Both sums run over the movies b that u has rated (Sarwar et al., WWW 2001). A movie that does not
co-occur with any of the user's movies gets no score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import round_to_thousandths
from corate.operators.block_product import OVERLAP
from corate.operators.grid import Grid
from corate.operators.run_sums import sum_runs
from corate.scale.lookup import hash_anti_join
from corate.scale.tiling import tiled_join

# Only movies scoring strictly above this threshold are recommended.
SCORE_THRESHOLD = 2.5

_KEY_COLUMNS = ["user_id", "item_id"]


def join_candidates(cooccurrence: DataFrame, matrix: DataFrame) -> DataFrame:
    """Join ratings to co-occurrence cells on the rated movie, ``item_b``.

    Returns ``(user_id, item_id, item_b, cooc, rating)``, where ``item_id`` is the candidate.
    """
    cells = cooccurrence.withColumnRenamed("item_a", "item_id")
    joined = tiled_join(
        _prepare_ratings_for_join(matrix), cells, ["item_b"], ("user_id", "item_id")
    )
    return joined.select("user_id", *cells.columns, *_rating_fields(matrix))


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop candidates that the user has already seen. Duplicates are preserved."""
    return hash_anti_join(candidates, seen.select(*_KEY_COLUMNS))


def weigh_candidates(candidates: DataFrame) -> DataFrame:
    """Return each row's numerator and denominator terms as ``(user_id, item_id, weighted, cooc)``.

    An ``offset`` column, if present, is added to the weighted rating. The offset and the output
    ``cooc`` are multiplied by ``OVERLAP`` where it is set.
    """
    has_overlap = OVERLAP in candidates.columns

    def scale_by_overlap(name: str) -> Column:
        return (
            F.col(name) * F.coalesce(OVERLAP, F.lit(1.0))
            if has_overlap
            else F.col(name)
        )

    weighted = F.col("cooc") * F.col("rating")
    if "offset" in candidates.columns:
        weighted += scale_by_overlap("offset")
    return candidates.select(
        *_KEY_COLUMNS,
        weighted.alias("weighted"),
        scale_by_overlap("cooc").alias("cooc")
    )


def compute_weighted_scores(
    contributions: DataFrame,
    average: bool = True,
    in_runs: bool = False,
    about_rows: int | None = None,
) -> DataFrame:
    """Sum contributions into ``(user_id, item_id, score, weight)``.

    ``weight`` is the score's denominator, applied only if ``average`` is true. ``in_runs`` reduces
    the shuffle for materialized :func:`compute_unseen_contributions` output, which is clustered by
    user and has no nulls. It counts the rows first, unless an estimate is given in ``about_rows``.
    """
    if in_runs and dict(contributions.dtypes)["item_id"] in ("int", "bigint", "string"):
        sums = sum_runs(contributions, about_rows)
    else:
        # As a double, the denominator is exact up to 2**53 and cannot overflow.
        total = F.sum("weighted")
        weight = F.sum(F.col("cooc").cast("double"))
        sums = contributions.groupBy(*_KEY_COLUMNS).agg(
            total.alias("total"), weight.alias("weight")
        )
    score = F.col("total") / F.col("weight") if average else F.col("total")
    return sums.select(*_KEY_COLUMNS, score.alias("score"), "weight")


def round_scores(predictions: DataFrame) -> DataFrame:
    """Round scores to three decimals, the precision used for thresholding and ranking."""
    return predictions.withColumn("score", round_to_thousandths(F.col("score")))


def filter_scores(
    predictions: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Keep scores strictly above the threshold. Drop NaN, which Spark ranks above all numbers."""
    return predictions.filter((F.col("score") > threshold) & ~F.isnan("score"))


def compute_unseen_contributions(
    cooccurrence: DataFrame, matrix: DataFrame, clustered: bool = False
) -> DataFrame:
    """Join candidates, exclude seen movies and apply weights without shuffling the contributions.

    Both inputs should be materialized with one row per key. A null rating in ``matrix`` excludes
    its movie but contributes nothing. ``clustered`` co-locates users who rated the same movies,
    and each user's rows for the same candidate, which gives the best compression for text output.
    """
    grid = Grid.lay_out(
        cooccurrence, matrix.select(*_KEY_COLUMNS, "rating"), clustered=clustered
    )
    candidates = grid.unseen_terms(by_candidate=clustered)
    if grid.heavy is not None:
        candidates = candidates.unionByName(
            _join_unseen_candidates(cooccurrence, grid.heavy)
        )
    return weigh_candidates(candidates)


def score_unseen_items(
    cooccurrence: DataFrame,
    matrix: DataFrame,
    contenders_for: int | Column | None = None,
    average: bool = True,
    skip_rated: bool = True,
) -> DataFrame:
    """Score unseen movies without producing intermediate contribution rows.

    Equivalent to :func:`compute_weighted_scores` over :func:`compute_unseen_contributions`.
    ``cooc`` may be any weight, but must be positive if scores are averaged. ``contenders_for`` is
    a top-k size, either a constant or a per-user column of ``matrix``; if given, scores that cannot
    reach the top k may be pruned. If ``skip_rated`` is false, candidates need not be movies.
    """
    k_cols = [] if contenders_for is None else [F.lit(contenders_for).alias("keep")]
    grid = Grid.lay_out(
        cooccurrence, matrix.select(*_KEY_COLUMNS, *_rating_fields(matrix), *k_cols)
    )
    return add_heavy_user_scores(
        grid.sums(average, skip_rated), grid, cooccurrence, average, skip_rated
    )


def add_heavy_user_scores(
    scores: DataFrame,
    grid: Grid,
    cooccurrence: DataFrame,
    average: bool = True,
    skip_rated: bool = True,
) -> DataFrame:
    """Append all scores for the heavy users that were excluded from the grid."""
    if grid.heavy is None:
        return scores
    candidates = (_join_unseen_candidates if skip_rated else join_candidates)(
        cooccurrence, grid.heavy
    )
    return scores.unionByName(
        compute_weighted_scores(weigh_candidates(candidates), average)
    )


def candidate_counts(cooccurrence: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return ``(user_id, candidates)`` for the users that :func:`score_unseen_items` would score.

    Candidates are counted in the tasks that generate them.
    """
    grid = Grid.lay_out(cooccurrence, matrix.select(*_KEY_COLUMNS, "rating"))
    counts = grid.candidate_counts()
    if grid.heavy is not None:
        heavy_candidates = (
            _join_unseen_candidates(cooccurrence, grid.heavy)
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        counts = counts.union(heavy_candidates.groupBy("user_id").count())
    return counts.groupBy("user_id").agg(F.sum("candidates").alias("candidates"))


def join_candidates_for_cells(
    cells: DataFrame, cooccurrence: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Return the :func:`join_candidates` rows for the given ``(user_id, item_id)`` cells only.

    Cheaper than joining all candidates when each user has few cells. Columns of ``cells`` are kept.
    """
    pairs = tiled_join(
        cells, _prepare_ratings_for_join(matrix), ["user_id"], ("item_id", "item_b")
    )
    return pairs.join(
        cooccurrence.withColumnRenamed("item_a", "item_id"), ["item_id", "item_b"]
    )


def score_cells(
    cells: DataFrame, cooccurrence: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Compute exact scores for the given cells, omitting those that cannot be scored."""
    return compute_weighted_scores(
        weigh_candidates(join_candidates_for_cells(cells, cooccurrence, matrix))
    )


def _rating_fields(matrix: DataFrame) -> list[str]:
    return ["rating", OVERLAP] if OVERLAP in matrix.columns else ["rating"]


def _prepare_ratings_for_join(matrix: DataFrame) -> DataFrame:
    rated = matrix.filter(F.col("rating").isNotNull())
    return rated.select(
        "user_id", F.col("item_id").alias("item_b"), *_rating_fields(matrix)
    )


def _join_unseen_candidates(cooccurrence: DataFrame, matrix: DataFrame) -> DataFrame:
    return exclude_seen(join_candidates(cooccurrence, matrix), matrix)
