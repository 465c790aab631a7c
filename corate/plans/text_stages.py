"""The five pipeline stages as jobs that read and write folders of text files.

Each stage can run independently on the output of any earlier run. It drops malformed lines,
rejects an existing output folder, and raises on failure.

The three middle stages write far more data than the input ratings and accept a ``compression``
codec. ``in_order`` hints that the input is laid out as the upstream stage writes it, with related
lines adjacent and no duplicate cells. This reduces shuffling and does not affect the result.
"""

from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.operators.cooccurrence import build_cooccurrence_matrix, deduplicate_cells
from corate.operators.histories import history_lines
from corate.operators.ranking import LIST_SIZE, prefilter_top_k, top_k
from corate.operators.ratings import materialize_rating_matrix
from corate.operators.scoring import (
    SCORE_THRESHOLD,
    filter_scores,
    round_scores,
    compute_unseen_contributions,
    compute_weighted_scores,
)
from corate.plans.recommender import Recommender
from corate.scale.filesystem import validate_output_folders
from corate.scale.scratch import materialize, scratch_scope
from corate.scale.sizing import estimate_task_count
from corate.sources import layouts, text_files

# Matrix cells per task, small enough to group and sort without spilling.
CELLS_PER_TASK = 1_000_000

_COLUMN_MAJOR_ORDER = ("item_b", "item_a")


@dataclass(frozen=True)
class StageFolders:
    """The output folder of each stage."""

    histories: str
    cooccurrence: str
    contributions: str
    predictions: str
    recommendations: str

    @classmethod
    def under(cls, root: str) -> "StageFolders":
        """Return a ``<root>/<stage name>`` folder path for each stage."""
        return cls(*(f"{root}/{stage.name}" for stage in fields(cls)))


def parse_storable_ratings(rating_lines: DataFrame) -> DataFrame:
    """Parse rating lines, keeping valid records whose ids contain no stage file delimiters."""
    return layouts.filter_storable_ids(
        layouts.accepted(layouts.parse_rating_lines(rating_lines))
    )


def model_from_lines(matrix_lines: DataFrame, rating_lines: DataFrame) -> Recommender:
    """Build a model from a stored matrix and raw ratings. The matrix is not symmetrized."""
    cells = deduplicate_cells(layouts.COOCCURRENCE.rows(matrix_lines))
    return Recommender(
        materialize_rating_matrix(parse_storable_ratings(rating_lines)),
        materialize(cells),
    )


def build_histories(spark: SparkSession, ratings_dir: str, output_dir: str) -> None:
    """Stage one: group raw rating lines into one history line per user."""
    validate_output_folders(spark, output_dir)
    ratings = parse_storable_ratings(text_files.read_lines(spark, ratings_dir))
    text_files.write_lines(history_lines(ratings), output_dir)


def build_cooccurrence(
    spark: SparkSession,
    histories_dir: str,
    output_dir: str,
    cooc_threshold: int = 0,
    compression: str | None = None,
) -> None:
    """Stage two: count how often each pair of movies co-occurs in a history line.

    Each line is treated as a separate history, even if a user has multiple lines.
    """
    validate_output_folders(spark, output_dir)
    lines = text_files.read_lines(spark, histories_dir)
    # Assign ids directly after the scan so they are deterministic across task retries.
    lines_with_ids = lines.withColumn("line_id", F.monotonically_increasing_id())
    entries = layouts.parse_history_lines(lines_with_ids)
    cells = entries.groupBy(F.col("line_id").alias("user_id"), "item_id").agg(
        F.count("*").alias("rating_rows")
    )
    with scratch_scope(spark):
        counts = build_cooccurrence_matrix(materialize(cells), cooc_threshold)
        counts = (
            counts.sortWithinPartitions(*_COLUMN_MAJOR_ORDER) if compression else counts
        )
        text_files.write_cooccurrence(
            counts, output_dir, check_ids=False, compression=compression
        )


def build_contributions(
    spark: SparkSession,
    matrix_dir: str,
    ratings_dir: str,
    output_dir: str,
    histories_dir: str,
    compression: str | None = None,
    in_order: bool = False,
) -> None:
    """Stage three: multiply a stored matrix by raw ratings.

    Movies that a user has rated, or that appear in any of their history lines, are excluded.
    """
    validate_output_folders(spark, output_dir)
    ratings = parse_storable_ratings(text_files.read_lines(spark, ratings_dir))
    history_entries = layouts.parse_history_lines(
        text_files.read_lines(spark, histories_dir)
    )
    matrix = (
        ratings.unionByName(
            history_entries.select("user_id", "item_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "item_id")
        .agg(F.max("rating").alias("rating"))
    )
    cells = text_files.read_cooccurrence(spark, matrix_dir)
    if in_order:
        # Range partitioning clusters each column's cells for compression but still splits long columns.
        num_partitions = estimate_task_count(
            spark, text_files.read_lines(spark, matrix_dir).count(), CELLS_PER_TASK
        )
        cells = deduplicate_cells(
            cells.repartitionByRange(num_partitions, *_COLUMN_MAJOR_ORDER)
        )
        cells = cells.sortWithinPartitions(*_COLUMN_MAJOR_ORDER)
    else:
        cells = deduplicate_cells(cells)
    with scratch_scope(spark):
        contributions = compute_unseen_contributions(
            materialize(cells), materialize(matrix), clustered=True
        )
        text_files.write_contributions(
            contributions, output_dir, check_ids=False, compression=compression
        )


def build_predictions(
    spark: SparkSession,
    contributions_dir: str,
    output_dir: str,
    score_threshold: float = SCORE_THRESHOLD,
    compression: str | None = None,
    in_order: bool = False,
) -> None:
    """Stage four: sum contributions into rounded scores and keep those above the threshold."""
    validate_output_folders(spark, output_dir)
    contributions = text_files.read_contributions(spark, contributions_dir)
    line_count = (
        text_files.read_lines(spark, contributions_dir).count() if in_order else None
    )
    scores = round_scores(
        compute_weighted_scores(contributions, in_runs=in_order, about_rows=line_count)
    )
    predictions = filter_scores(scores, score_threshold)
    text_files.write_predictions(
        predictions, output_dir, check_ids=False, compression=compression
    )


def build_recommendations(
    spark: SparkSession,
    predictions_dir: str,
    output_dir: str,
    k: int = LIST_SIZE,
    in_order: bool = False,
) -> None:
    """Stage five: write each user's top ``k`` predictions, sorted by ascending user and score."""
    validate_output_folders(spark, output_dir)
    predictions = text_files.read_predictions(spark, predictions_dir)
    with scratch_scope(spark):
        # Materialize because a global sort reads its input twice, first to sample range bounds.
        recommendations = materialize(
            top_k(prefilter_top_k(predictions, k) if in_order else predictions, k)
        )
        text_files.write_recommendations(recommendations, output_dir, check_ids=False)


def run_text_stages(
    spark: SparkSession,
    ratings_dir: str,
    folders: StageFolders,
    k: int = LIST_SIZE,
    cooc_threshold: int = 0,
    score_threshold: float = SCORE_THRESHOLD,
    compression: str | None = None,
) -> None:
    """Run all five stages in order, each reading the output of its upstream stages."""
    validate_output_folders(spark, *astuple(folders))
    histories_dir, matrix_dir, contributions_dir, predictions_dir, output_dir = astuple(
        folders
    )
    build_histories(spark, ratings_dir, histories_dir)
    build_cooccurrence(spark, histories_dir, matrix_dir, cooc_threshold, compression)
    build_contributions(
        spark,
        matrix_dir,
        ratings_dir,
        contributions_dir,
        histories_dir,
        compression,
        in_order=True,
    )
    build_predictions(
        spark,
        contributions_dir,
        predictions_dir,
        score_threshold,
        compression,
        in_order=True,
    )
    build_recommendations(spark, predictions_dir, output_dir, k, in_order=True)


def read_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Load top-k files as ``(user_id, rank, item_id, score, line_no)``.

    Rank is not stored, so it is derived from line order: a user's last line has rank 1.
    """
    lines = layouts.PREDICTIONS.rows(
        text_files.read_numbered_lines(spark, folder), "line_no"
    )
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("line_no")))
    return lines.select(
        "user_id", rank.cast("bigint").alias("rank"), "item_id", "score", "line_no"
    )
