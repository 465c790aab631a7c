"""A resumable pipeline that persists each of the five stages as a typed table."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import sum_or_zero
from corate.operators.cooccurrence import build_cooccurrence_matrix
from corate.operators.histories import count_entries
from corate.operators.ranking import LIST_SIZE, top_k
from corate.operators.ratings import combine_matrices, filter_valid_ratings
from corate.operators.scoring import (
    SCORE_THRESHOLD,
    filter_scores,
    round_scores,
    compute_unseen_contributions,
    compute_weighted_scores,
)
from corate.scale.scratch import materialize, scratch_scope
from corate.sources.store import Table, TableStore

# Contributions repeat a movie's matrix column for each of its raters. Large plain-encoded pages
# let the codec compress that repetition, whereas bit-packed dictionary encoding hides it.
_REPETITIVE_DATA_WRITE_OPTIONS = (
    ("compression", "zstd"),
    ("parquet.enable.dictionary", "false"),
    ("parquet.page.size", str(2**23)),
    ("parquet.page.row.count.limit", str(2**20)),
    ("parquet.block.size", str(2**25)),
)

# Histories are stored one distinct entry per row, so a full history never has to fit in one row.
HISTORIES = Table("histories")
COOCCURRENCE = Table("cooccurrence")
CONTRIBUTIONS = Table("contributions", options=_REPETITIVE_DATA_WRITE_OPTIONS)
PREDICTIONS = Table("predictions", options=(("compression", "zstd"),))
RECOMMENDATIONS = Table("recommendations")
STAGES = (HISTORIES, COOCCURRENCE, CONTRIBUTIONS, PREDICTIONS, RECOMMENDATIONS)


@dataclass(frozen=True)
class StagedRun:
    """A pipeline run from ratings to recommendations, with every stage persisted in ``store``.

    A stage is complete only once it is committed, regardless of any files it has written.
    """

    store: TableStore
    k: int = LIST_SIZE
    cooc_threshold: int = 0
    score_threshold: float = SCORE_THRESHOLD

    def run(self, ratings: DataFrame, until: Table = RECOMMENDATIONS) -> list[str]:
        """Build the incomplete stages up to and including ``until`` and return their names.

        Only the first stage reads ``ratings``. A run cannot be resumed with different settings.
        """
        label = (
            f"k={self.k} cooc>{self.cooc_threshold} score>{float(self.score_threshold)}"
        )
        if self.store.version and not self.store.has_applied(label):
            raise ValueError(
                f"The run in {self.store.root} was not started with {label}"
            )
        built_stages = []
        for index, stage in enumerate(STAGES[: STAGES.index(until) + 1]):
            if not self.store.has_applied(label, index):
                with scratch_scope(self.store.spark), self.store.change(label, index):
                    self.store.replace(stage, self.plan(stage, ratings))
                built_stages.append(stage.name)
        return built_stages

    def plan(self, stage: Table, ratings: DataFrame) -> DataFrame:
        """Build a stage's DataFrame from the persisted upstream stages."""
        read = self.store.read
        if stage == HISTORIES:
            return count_entries(filter_valid_ratings(ratings))
        if stage == COOCCURRENCE:
            return build_cooccurrence_matrix(self._rating_matrix(), self.cooc_threshold)
        if stage == CONTRIBUTIONS:
            return compute_unseen_contributions(
                read(COOCCURRENCE), self._rating_matrix()
            )
        if stage == PREDICTIONS:
            scores = round_scores(
                compute_weighted_scores(read(CONTRIBUTIONS), in_runs=True)
            )
            return filter_scores(scores, self.score_threshold).drop("weight")
        return top_k(read(PREDICTIONS), self.k)

    def control_totals(self) -> DataFrame:
        """Return ``(stage, row_count, total)`` for a completed run. Histories count distinct users."""
        row_count = F.count("*")
        measures = {
            HISTORIES: (F.count_distinct("user_id"), F.col("rating") * F.col("copies")),
            COOCCURRENCE: (row_count, F.col("cooc").cast("double")),
            CONTRIBUTIONS: (row_count, F.col("weighted")),
            PREDICTIONS: (row_count, F.col("score")),
            RECOMMENDATIONS: (row_count, F.col("score")),
        }
        totals = (
            self.store.read(stage).agg(
                F.lit(stage.name).alias("stage"),
                count.alias("row_count"),
                sum_or_zero(amount).alias("total"),
            )
            for stage, (count, amount) in measures.items()
        )
        return reduce(DataFrame.union, totals)

    def _rating_matrix(self) -> DataFrame:
        entries = self.store.read(HISTORIES).withColumnRenamed("copies", "rating_rows")
        return materialize(combine_matrices(entries))
