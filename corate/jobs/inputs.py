"""Input loaders shared across jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators.ratings import materialize_rating_matrix
from corate.plans.recommender import Recommender
from corate.sources.layouts import DUMP_SEPARATORS
from corate.sources.tables import read_table
from corate.sources.text_files import write_lines

# Train/test cutoff: earlier ratings are used for training and later ones for testing.
TRAINING_END = datetime(2024, 11, 1, tzinfo=UTC)


def load_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the rating matrix from the ``ratings`` table."""
    return materialize_rating_matrix(read_table(spark, data_dir, "ratings"))


def load_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    """Fit the co-occurrence model on the ``ratings`` table."""
    return Recommender.fit(read_table(spark, data_dir, "ratings"))


def unpack_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table of archived lines, unchanged, to a directory of text files."""
    return write_lines(read_table(spark, data_dir, table))


def unpack_rating_dumps(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Unpack ``rating_dumps`` into one directory per known layout and one for all others."""
    dumps = read_table(spark, data_dir, "rating_dumps")
    layout = F.col("layout")
    paths = {
        name: write_lines(dumps.filter(layout == name)) for name in DUMP_SEPARATORS
    }
    return {**paths, "other": write_lines(dumps.filter(~layout.isin(*DUMP_SEPARATORS)))}
