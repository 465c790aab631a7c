"""Approximate top-k recommendations using :mod:`~corate.operators.block_shortlist` candidates."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket
from corate.operators import block_shortlist
from corate.operators.grid import Grid
from corate.operators.ranking import LIST_SIZE, top_k
from corate.operators.scoring import (
    SCORE_THRESHOLD,
    filter_scores,
    round_scores,
    add_heavy_user_scores,
)
from corate.plans.recommender import Recommender
from corate.scale.packed_lists import PackedTable

cloudpickle.register_pickle_by_value(block_shortlist)


def recommend_with_shortlist(model: Recommender, k: int = LIST_SIZE) -> DataFrame:
    """Return approximate top-k lists. Lengths and scores are exact, but top movies may be missed."""

    def score_cell(ratings: pa.Table, columns: PackedTable) -> pa.Table:
        return block_shortlist.score_with_shortlist(
            ratings, columns, k, SCORE_THRESHOLD
        )

    ratings = model.matrix.select(
        "user_id", "item_id", "rating", F.lit(k).alias("keep")
    )
    grid = Grid.lay_out(
        model.cooccurrence, ratings, build_column_sketches(model.cooccurrence)
    )
    scores = add_heavy_user_scores(grid.scores_by(score_cell), grid, model.cooccurrence)
    return top_k(filter_scores(round_scores(scores)), k)


def build_column_sketches(cooccurrence: DataFrame) -> DataFrame:
    """Build count-min sketches of full matrix columns as ``(item_b, own_slots, sketch_sums)``.

    Sums are stored as a dense array, since a packed zero takes no more space than a slot index.
    """
    slots = F.sequence(
        F.lit(0), F.lit(block_shortlist.SKETCHES * block_shortlist.SKETCH_WIDTH - 1)
    )
    zero = F.lit(0).cast("float")
    sums = F.transform(
        slots, lambda slot: F.coalesce(F.try_element_at("filled", slot), zero)
    )
    return (
        cooccurrence.repartition("item_b")
        .select("item_b", "cooc", F.explode(_sketch_slots("item_a")).alias("slot"))
        .groupBy("item_b", "slot")
        .agg(F.sum(F.col("cooc").cast("double")).cast("float").alias("total"))
        .groupBy("item_b")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "total"))).alias(
                "filled"
            )
        )
        .select(
            "item_b",
            _sketch_slots("item_b").alias("own_slots"),
            sums.alias("sketch_sums"),
        )
    )


def _sketch_slots(item_col: str) -> Column:
    """Return a movie's slot in each sketch, as indices into the concatenated sketches."""
    width = block_shortlist.SKETCH_WIDTH
    seeds = range(block_shortlist.SKETCHES)
    return F.array(
        *(seed * width + hash_bucket(width, F.lit(seed), item_col) for seed in seeds)
    )
