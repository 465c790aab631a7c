"""Block partitioning for multiplying a movie-by-movie matrix with the rating matrix.

The product has one term per rating and neighbour of the rated movie, often hundreds of times
more than both inputs together. A plain join on the movie would shuffle all those terms to sum
them, and would send all of a popular movie's terms to one task.

Instead, users are hashed into *blocks* and candidate movies into *slices*. The grid cell of a
block and a slice receives the block's ratings and, once per movie rated there, that movie's
neighbours in the slice as one packed list. All terms of a (user, candidate) pair are thus computed
and summed within one cell. A popular movie is spread over all blocks, and neither input is
broadcast.

The grid is sized from input statistics, so that a cell's work stays bounded at any scale. The rare
skewed user who would exceed a cell's capacity alone is excluded and handled by a tiled join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from corate.functions.numeric import hash_bucket
from corate.operators import block_product
from corate.operators.grid_shape import GridShape, choose_shape, assign_clustered_blocks
from corate.scale import packed_lists
from corate.scale.lookup import lookup_join, prepare_lookup_join
from corate.scale.packed_lists import PackedTable
from corate.scale.tiling import Tiling

# Pickle the kernel modules by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(block_product)
cloudpickle.register_pickle_by_value(packed_lists)

Kernel = Callable[[pa.Table, PackedTable], pa.Table]

_PACKABLE_TYPES = {
    "array<int>": pa.int32(),
    "array<bigint>": pa.int64(),
    "array<float>": pa.float32(),
    "array<double>": pa.float64(),
    "array<string>": pa.string(),
}
# Number of multiplication tasks per upstream task that packs and shuffles the columns.
_TASKS_PER_SENDER = 4


@dataclass(frozen=True)
class Grid:
    """Both inputs of the product, with a partition key ``cell`` that maps to one of ``tasks``.

    ``ratings`` has one row per rating and slice, with the rated movie as ``item_b``. ``columns``
    has the neighbours of ``item_b`` as parallel lists. Numeric and string lists are encoded
    according to ``packing``; ``types`` has the unpacked type of every field. ``heavy`` holds the
    ratings of the skewed users excluded from the grid, if any.
    """

    ratings: DataFrame
    columns: DataFrame
    heavy: DataFrame | None
    tasks: int
    types: dict[str, DataType]
    packing: dict[str, tuple]

    @classmethod
    def lay_out(
        cls,
        weights: DataFrame,
        matrix: DataFrame,
        column_metadata: DataFrame | None = None,
        clustered: bool = False,
    ) -> "Grid":
        """Partition ``(item_a, item_b, cooc, ...)`` and ``(user_id, item_id, rating, ...)`` rows.

        ``column_metadata`` has one row per ``item_b``, joined to every slice of that column.
        ``clustered`` takes two more passes over the ratings to replicate sparse columns less.
        """
        ratings = matrix.withColumnRenamed("item_id", "item_b")
        skewed_ratings = None
        shape = choose_shape(ratings, weights)
        if shape.heavy_users is not None:
            join_skewed_users = prepare_lookup_join(shape.heavy_users)
            skewed_ratings = join_skewed_users(matrix, "user_id", how="left_semi")
            ratings = join_skewed_users(ratings, "user_id", how="left_anti")
        if shape.needed_share < 0.5:
            rated_movies = ratings.select("item_b").distinct()
            weights = lookup_join(weights, rated_movies, "item_b", how="left_semi")

        # With one task per core, columns have too few replicas to justify the cost of clustering.
        if (
            clustered
            and shape.tasks > matrix.sparkSession.sparkContext.defaultParallelism
        ):
            shape = replace(shape, is_routed=True)
            ratings = assign_clustered_blocks(ratings, weights, shape.blocks)
        else:
            ratings = ratings.withColumn("block", hash_bucket(shape.blocks, "user_id"))
        columns = _collect_column_slices(weights, shape)
        if column_metadata is not None:
            columns = columns.join(column_metadata.hint("merge"), "item_b")
        types = {field.name: field.dataType for field in columns.schema}
        packing = {
            name: (_PACKABLE_TYPES[dtype], name == "item_id")
            for name, dtype in columns.dtypes
            if dtype in _PACKABLE_TYPES
        }
        packed = {
            name: _pack_column(name, delta_encode)
            for name, (_, delta_encode) in packing.items()
        }
        columns = _replicate_to_blocks(columns.withColumns(packed), ratings, shape)
        ratings = ratings.withColumn("slice", _explode_range(shape.slices))
        ratings, columns = _with_cell(ratings, shape), _with_cell(columns, shape)
        return cls(ratings, columns, skewed_ratings, shape.tasks, types, packing)

    def unseen_terms(self, by_candidate: bool = False) -> DataFrame:
        """Return ``(user_id, item_id, item_b, cooc, rating)`` for every term of an unrated movie.

        Each user's terms are contiguous, so downstream readers can aggregate them map-side.
        They are ordered by matrix column, unless ``by_candidate`` is set.
        """
        rating_cols = self.ratings.columns
        packing = self.packing
        kernel = (
            block_product.unseen_rows if by_candidate else block_product.unseen_lists
        )

        def generate_cell_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            is_rating = pc.field("item_id").is_null()
            ratings = table.filter(is_rating).select(rating_cols)
            table = table.filter(~is_rating)
            yield from kernel(ratings, PackedTable(table, packing))

        combined = self.ratings.unionByName(self.columns, allowMissingColumns=True)
        types = dict(combined.dtypes)
        for name in ("item_id", "cooc"):
            array_type = self.types[name]
            types[name] = (
                array_type.elementType if by_candidate else array_type
            ).simpleString()
        terms = (
            combined.repartitionById(self.tasks, "cell")
            .groupBy("cell")
            .applyInArrow(
                generate_cell_terms,
                ", ".join(f"{n} {types[n]}" for n in block_product.LISTED),
            )
        )
        if not by_candidate:
            terms = (
                terms.withColumnRenamed("item_id", "candidates")
                .select("*", F.posexplode("candidates").alias("position", "item_id"))
                .withColumn("cooc", F.get("cooc", "position"))
            )
        return terms.select("user_id", "item_id", "item_b", "cooc", "rating")

    def sums(
        self, average: bool = True, skip_rated: bool = True, at_least: float = -math.inf
    ) -> DataFrame:
        """Sum the terms within each cell into ``(user_id, item_id, score, weight)``."""

        def sum_cell_terms(ratings: pa.Table, columns: PackedTable) -> pa.Table:
            return block_product.sum_terms(
                ratings, columns, average, skip_rated, at_least
            )

        return self.scores_by(sum_cell_terms)

    def candidate_counts(self) -> DataFrame:
        """Count the rows of :meth:`sums` per user and cell, as ``(user_id, candidates)``."""

        def count_cell_candidates(ratings: pa.Table, columns: PackedTable) -> pa.Table:
            scores = block_product.sum_terms(ratings, columns, False, True, -math.inf)
            counts = scores["user_id"].value_counts().flatten()
            return pa.table(counts, names=["user_id", "candidates"])

        return self._per_cell(count_cell_candidates, "candidates bigint")

    def scores_by(self, kernel: Kernel) -> DataFrame:
        """Run ``kernel(ratings, columns)`` per cell for ``(user_id, item_id, score, weight)``."""
        item_type = self.types["item_id"].elementType.simpleString()
        return self._per_cell(
            kernel, f"item_id {item_type}, score double, weight double"
        )

    def _per_cell(self, kernel: Kernel, fields_ddl: str) -> DataFrame:
        schema = f"user_id {self.ratings.schema['user_id'].dataType.simpleString()}, {fields_ddl}"
        packing = self.packing

        def run_kernel(ratings: pa.Table, columns: pa.Table) -> pa.Table:
            return kernel(ratings, PackedTable(columns, packing))

        # Both sides share lineage with the ratings; fresh aliases avoid ambiguous columns.
        left, right = (
            side.repartitionById(self.tasks, "cell").toDF(*side.columns)
            for side in (self.ratings, self.columns)
        )
        return (
            left.groupBy("cell")
            .cogroup(right.groupBy("cell"))
            .applyInArrow(run_kernel, schema)
        )


def _collect_column_slices(weights: DataFrame, shape: GridShape) -> DataFrame:
    """Group by rated movie and slice, collecting the other columns as arrays in candidate order."""
    entries = weights.withColumnRenamed("item_a", "item_id")
    names = ["item_id", *entries.drop("item_id", "item_b").columns]
    if shape.busy_columns is None:
        # Spark would size these tasks by their input, causing their larger shuffle output to spill.
        cores = weights.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(min(cores, shape.tasks), shape.tasks // _TASKS_PER_SENDER)
        entries = entries.repartition(num_partitions, "item_b")
    return (
        entries.withColumn("slice", hash_bucket(shape.slices, "item_id"))
        .groupBy("item_b", "slice")
        .agg(F.sort_array(F.collect_list(F.struct(*names))).alias("cells"))
        .select(
            "item_b", "slice", *(F.col("cells")[name].alias(name) for name in names)
        )
    )


def _pack_column(name: str, delta_encode: bool) -> Column:
    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        return packed_lists.pack(lists, delta_encode)

    return pack(name)


def _replicate_to_blocks(
    columns: DataFrame, ratings: DataFrame, shape: GridShape
) -> DataFrame:
    routes = ratings.select("item_b", "block").distinct()
    if shape.busy_columns is not None:
        tiling = Tiling(["item_b"], shape.busy_columns, shape.tasks)
        return tiling.join(routes, columns, ("block", "slice"))
    if shape.is_routed:
        return columns.join(routes.hint("merge"), "item_b")
    return columns.withColumn("block", _explode_range(shape.blocks))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _with_cell(df: DataFrame, shape: GridShape) -> DataFrame:
    keyed_df = df.withColumn("cell", F.col("block") * shape.slices + F.col("slice"))
    return keyed_df.drop("block", "slice")
