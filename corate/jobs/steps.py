"""Jobs that run individual recommender steps on stored inputs so their output can be inspected."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from corate.jobs.inputs import (
    unpack_rating_dumps,
    load_rating_matrix,
    unpack_text_files,
)
from corate.operators import cooccurrence, histories, ranking, ratings, scoring
from corate.plans import recommender, staged_run
from corate.plans.text_stages import model_from_lines
from corate.scale.scratch import resolve_output_folder
from corate.sources import layouts, text_files
from corate.sources.store import TableStore
from corate.sources.tables import read_table


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating files as typed rows."""
    return text_files.read_ratings(
        spark, unpack_text_files(spark, data_dir, "rating_lines")
    )


def import_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import rating dumps in both layouts as typed rows."""
    folders = unpack_rating_dumps(spark, data_dir)
    dump_dfs = (
        text_files.import_ratings(spark, folders[layout], separator)
        for layout, separator in layouts.DUMP_SEPARATORS.items()
    )
    return reduce(DataFrame.union, dump_dfs)


def read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history files as one typed array per user."""
    return text_files.read_histories(
        spark, unpack_text_files(spark, data_dir, "history_lines")
    )


def read_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the co-occurrence matrix files as typed rows."""
    return text_files.read_cooccurrence(
        spark, unpack_text_files(spark, data_dir, "matrix_lines")
    )


def read_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contribution files as typed rows."""
    return text_files.read_contributions(
        spark, unpack_text_files(spark, data_dir, "contribution_lines")
    )


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction files as typed rows."""
    return text_files.read_predictions(
        spark, unpack_text_files(spark, data_dir, "prediction_lines")
    )


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``rating_lines`` table and return the valid rows."""
    return text_files.parse_ratings(read_table(spark, data_dir, "rating_lines"))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's valid ratings into a sorted array."""
    return histories.user_histories(
        ratings.filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    )


def explode_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of :func:`read_histories` directly from the text files, one per row."""
    return text_files.read_history_entries(
        spark, unpack_text_files(spark, data_dir, "history_lines")
    )


def seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies each user has rated, which must be excluded from their recommendations."""
    return ratings.get_seen_items(
        ratings.filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    )


def count_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full co-occurrence matrix from the ratings."""
    return cooccurrence.count_cooccurrence(
        cooccurrence.build_item_pairs(load_rating_matrix(spark, data_dir))
    )


def prune_cooccurrence(
    spark: SparkSession, data_dir: str, threshold: int = 1
) -> DataFrame:
    """Return the stored co-occurrence rows whose count exceeds ``threshold``."""
    return cooccurrence.prune_cooccurrence(
        read_cooccurrence(spark, data_dir), threshold
    )


def join_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates by joining the stored co-occurrence matrix with the stored ratings."""
    model = _stored_model(spark, data_dir)
    return scoring.join_candidates(model.cooccurrence, model.matrix)


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates from :func:`join_candidates` that the user has not rated."""
    model = _stored_model(spark, data_dir)
    candidates = scoring.join_candidates(model.cooccurrence, model.matrix)
    return scoring.exclude_seen(candidates, model.matrix)


def weigh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score contributions for the candidates from :func:`exclude_seen`."""
    model = _stored_model(spark, data_dir)
    return scoring.compute_unseen_contributions(model.cooccurrence, model.matrix)


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the contribution files into unrounded scores and their total weights."""
    return scoring.compute_weighted_scores(read_contributions(spark, data_dir))


def round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the scores from :func:`weighted_scores` to three decimal places."""
    return scoring.round_scores(weighted_scores(spark, data_dir)).drop("weight")


def filter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores from :func:`round_scores` that exceed the recommendation threshold."""
    return scoring.filter_scores(round_scores(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str, k: int = ranking.LIST_SIZE) -> DataFrame:
    """Return each user's ``k`` highest-scoring rows from the prediction files."""
    return ranking.top_k(read_predictions(spark, data_dir), k)


def order_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the recommendations from :func:`top_k` in the order used by top-k files."""
    return ranking.order_recommendations(top_k(spark, data_dir))


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations directly from the rating files.

    Contributions are not materialized, and IDs may be arbitrary strings.
    """
    return recommender.recommend(read_ratings(spark, data_dir))


def run_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate recommendations through five materialized tables.

    Resumes an interrupted run if ``output`` contains one.
    """
    store = TableStore(spark, output or resolve_output_folder(spark))
    staged_run.StagedRun(store).run(read_table(spark, data_dir, "ratings"))
    return store.read(staged_run.RECOMMENDATIONS)


def write_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export :func:`user_histories` as text and return the lines."""
    return _export(text_files.write_histories, user_histories(spark, data_dir), output)


def write_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export :func:`count_cooccurrence` as text and return the lines."""
    return _export(
        text_files.write_cooccurrence, count_cooccurrence(spark, data_dir), output
    )


def write_contributions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export :func:`weigh_candidates` as text and return the lines."""
    return _export(
        text_files.write_contributions, weigh_candidates(spark, data_dir), output
    )


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export :func:`filter_scores` as text and return the lines."""
    return _export(text_files.write_predictions, filter_scores(spark, data_dir), output)


def write_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export :func:`top_k` as text and return the lines."""
    return _export(text_files.write_recommendations, top_k(spark, data_dir), output)


def _stored_model(spark: SparkSession, data_dir: str) -> recommender.Recommender:
    matrix_lines = read_table(spark, data_dir, "matrix_lines")
    return model_from_lines(matrix_lines, read_table(spark, data_dir, "rating_lines"))


def _export(
    write_fn: Callable[[DataFrame, str], None], df: DataFrame, output: str | None
) -> DataFrame:
    output = resolve_output_folder(df.sparkSession, output)
    write_fn(df, output)
    return text_files.read_lines(df.sparkSession, output).select("line")
