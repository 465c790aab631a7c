"""Predict the probability that a user likes a movie, including cold-start users and movies."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.analytics.profiles import viewer_facets
from corate.models.biases import Biases
from corate.operators.ratings import LIKE_THRESHOLD
from corate.scale.filesystem import exists, validate_output_folders
from corate.scale.lookup import prepare_lookup_join
from corate.scale.scratch import materialize

_DAMPING = 2.0
_FEATURE_SLOTS = 1024
_ENTITY_KEYS = {"user": "user_id", "movie": "item_id"}
# Fit and predict each join user and movie biases and attributes; all share one broadcast budget.
_NUM_LOOKUPS = 8


@dataclass(frozen=True)
class LikeModel:
    """A logistic regression on rating biases, demographics and genres.

    New users and movies have a bias of zero and are scored on attributes alone. ``classifier``
    is ``None`` if the training data was empty; every probability is then 0.5.
    """

    user_biases: DataFrame
    movie_biases: DataFrame
    classifier: PipelineModel | None

    @classmethod
    def fit(
        cls, ratings: DataFrame, viewers: DataFrame, movies: DataFrame
    ) -> "LikeModel":
        """Train on a rating matrix.

        The biases already include the rating being predicted. To avoid target leakage, each
        training row uses leave-one-out biases, matching what an unseen row gets at inference.
        """
        biases = Biases.fit(ratings, iterations=3, damping=_DAMPING)
        untrained = cls(biases.users, biases.movies, None)
        if ratings.isEmpty():
            return untrained
        features = untrained._with_features(ratings, viewers, movies)
        residual = (
            F.col("rating") - biases.mean - F.col("user_bias") - F.col("movie_bias")
        )

        def row_contribution(rating_count: Column) -> Column:
            return residual / (rating_count - 1 + _DAMPING)

        leave_one_out_biases = {
            f"{entity}_bias": F.col(f"{entity}_bias")
            - row_contribution(F.col(f"{entity}_cells"))
            for entity in _ENTITY_KEYS
        }
        label = (F.col("rating") >= LIKE_THRESHOLD).cast("double").alias("label")
        examples = materialize(
            features.withColumns(leave_one_out_biases).select(
                *leave_one_out_biases, "traits", label
            )
        )
        stages = [
            HashingTF(
                inputCol="traits",
                outputCol="slots",
                numFeatures=_FEATURE_SLOTS,
                binary=True,
            ),
            VectorAssembler(
                inputCols=[*leave_one_out_biases, "slots"], outputCol="features"
            ),
            LogisticRegression(
                maxIter=25, regParam=0.002, standardization=False, tol=1e-4
            ),
        ]
        return cls(biases.users, biases.movies, Pipeline(stages=stages).fit(examples))

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        validate_output_folders(self.user_biases.sparkSession, folder)
        if self.classifier:
            self.classifier.save(f"{folder}/classifier")
        self.user_biases.write.parquet(f"{folder}/user_biases")
        self.movie_biases.write.parquet(f"{folder}/movie_biases")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LikeModel":
        """Load a model written by :meth:`save`."""
        path = f"{folder}/classifier"
        return cls(
            spark.read.parquet(f"{folder}/user_biases"),
            spark.read.parquet(f"{folder}/movie_biases"),
            PipelineModel.load(path) if exists(spark, path) else None,
        )

    def predict(
        self, pairs: DataFrame, viewers: DataFrame, movies: DataFrame
    ) -> DataFrame:
        """Add ``probability`` to every ``(user_id, item_id)`` row."""
        if not self.classifier:
            return pairs.withColumn("probability", F.lit(0.5))
        scored = self.classifier.transform(self._with_features(pairs, viewers, movies))
        return scored.select(
            *pairs.columns, vector_to_array("probability")[1].alias("probability")
        )

    def _with_features(
        self, pairs: DataFrame, viewers: DataFrame, movies: DataFrame
    ) -> DataFrame:
        for (entity, key), biases in zip(
            _ENTITY_KEYS.items(), (self.user_biases, self.movie_biases)
        ):
            renamed = biases.toDF(key, f"{entity}_cells", f"{entity}_bias")
            pairs = _join_attributes(pairs, renamed, key)
        segments = (
            F.concat(F.lit(f"{name}="), value)
            for name, value in viewer_facets().items()
        )
        user_segments = viewers.select("user_id", F.array(*segments).alias("segments"))
        user_features, movie_features = (
            F.coalesce(F.array_compact(name), F.array(F.lit(f"no {name}")))
            for name in ("segments", "genres")
        )
        pairs = _join_attributes(pairs, user_segments, "user_id")
        pairs = _join_attributes(pairs, movies.select("item_id", "genres"), "item_id")
        features = F.concat(user_features, movie_features)
        return pairs.fillna(0.0, ["user_bias", "movie_bias"]).withColumn(
            "traits", features
        )


def _join_attributes(
    pairs: DataFrame, attributes: DataFrame, join_key: str
) -> DataFrame:
    return prepare_lookup_join(attributes, one_of=_NUM_LOOKUPS)(
        pairs, join_key, how="left"
    )
