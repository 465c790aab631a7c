"""Near-duplicate embedding detection using sorted passes over random projections.

Each pass hashes every vector to the signs of 64 random projections, sorts the vectors by that key,
and compares each with a sliding window of its successors (Charikar, STOC 2002). Verified pairs
from all passes are merged into connected components. Unrelated embeddings often share a narrow
cone and can sort between the two vectors of a pair, so the density of the components is measured
and more passes are run if needed.

A dense topic can still overflow its windows. Regardless of the data distribution, though, a linked
pair shares a key prefix of a known length in some pass with high probability. Prefix buckets
larger than a window are therefore searched exhaustively across components, in tiles.

A window covers only part of a large cluster. A vector that narrowly misses those members is
therefore compared with the whole cluster, and exact link counts are computed afterwards within
each component. Core vectors, those within half the threshold angle of the centroid, are all linked
to each other and need no comparison. Only pairs with a non-core (``rim``) vector are compared, in
tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import is_finite
from corate.graph.components import component_representatives
from corate.graph.union_find import lowest_reachable
from corate.llm.batches import run_bounds
from corate.llm.tiles import map_tiles, with_tile_splits
from corate.scale.lookup import lookup_join
from corate.scale.numbering import number_rows
from corate.scale.scratch import materialize, materialize_scoped

# Number of passes per sort, which is also the number of copies of each vector in one shuffle.
PASSES_PER_SORT = 16
# Length, in windows, of the segment of sorted vectors that one task compares.
WINDOWS_PER_SEGMENT = 16
# A vector is a near miss for a cluster if within this multiple of the threshold angle of a member.
NEAR_MISS_FACTOR = 1.25

_KEY_BITS = 64


@dataclass(frozen=True)
class ProjectionSearch:
    """Cosine similarity threshold and recall settings for the random projection search."""

    threshold: float = 0.93
    window: int = 256
    miss_probability: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.miss_probability < 1 and self.window > 0
        ):
            raise ValueError(
                "Threshold and miss probability lie in (0, 1); the window is positive"
            )

    def passes(self, n_vectors: int, mean_cosine: float = 0.0) -> int:
        """Return the number of passes needed to find a pair at the threshold among ``n_vectors``.

        A pair is found if it shares a key prefix long enough that only about half a window of
        unrelated vectors shares it too. ``mean_cosine`` is their mean pairwise similarity. If more
        of them share even the full key, finding the pair depends on random tie-breaking.
        """
        p_near, p_far = (
            1 - math.acos(c) / math.pi for c in (self.threshold, mean_cosine)
        )
        target_fraction = self.window / (2 * max(n_vectors, 1))
        bits = min(max(1.0, math.log(target_fraction, p_far)), _KEY_BITS)
        pass_recall = p_near**bits * min(1.0, target_fraction / p_far**bits)
        return math.ceil(math.log(self.miss_probability) / math.log1p(-pass_recall))

    def shared_bits(self, passes: int) -> int:
        """Return the prefix length a linked pair shares in some pass, within the miss budget."""
        p_near = 1 - math.acos(self.threshold) / math.pi
        pass_recall = -math.expm1(math.log(self.miss_probability) / passes)
        return min(max(1, math.floor(math.log(pass_recall, p_near))), _KEY_BITS)


def embedding_duplicate_groups(
    embeddings: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Rows with the same label are linked if their double-precision cosine similarity meets the
    threshold. ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    if it equals the row's id. Other input columns are ignored.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different dimensions are not compared. Duplicate rows are
    linked to each other. Null ids are ignored when choosing ``component_id``; if all ids in a
    component are null, its id is null and all its rows are kept.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.coalesce(is_finite(value), F.lit(False)))
        & F.exists(vector, lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(part), "label", vector).alias(part) for part in ("high", "low")
    )
    space = F.xxhash64("label", F.size(vector)).alias("space")
    df = embeddings.select(
        "vec_id", F.when(is_valid, F.struct(*hashes)).alias("digest"), space, vector
    )
    groups = materialize_scoped(
        embeddings.sparkSession, lambda: _find_duplicate_groups(df, search)
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        df.select("vec_id", "digest"), groups, "digest", how="left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_duplicate_groups(df: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return ``(digest, n_links, component_id)``. Identical vectors form one weighted node."""
    deduplicated = (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "space")
        .agg(
            F.first("embedding").alias("vector"),
            F.count("*").alias("weight"),
            F.min("vec_id"),
        )
        .toDF("digest", "space", "vector", "weight", "first_id")
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(
        lookup_join(
            nodes, _find_representatives(nodes, search).toDF("node", "group"), "node"
        )
    )
    min_ids = materialize(
        members.groupBy("group").agg(F.min("first_id").alias("lowest"))
    )
    neighbour_counts = lookup_join(
        _count_neighbours(members, search.threshold), min_ids, "group"
    )
    return nodes.join(neighbour_counts, "node", "left").select(
        "digest",
        (F.coalesce("neighbours", "weight") - 1).alias("n_links"),
        F.coalesce("lowest", "first_id").alias("component_id"),
    )


def _find_representatives(nodes: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return ``(node, leader)``, mapping each linked node to its component's representative.

    Density is measured on one vector per component so that near duplicates do not inflate it.
    """

    def find_pairs(start: int, end: int) -> list[DataFrame]:
        return [
            materialize_scoped(
                nodes.sparkSession, partial(_run_sorted_passes, nodes, passes, search)
            )
            for passes in batched(range(start, end), PASSES_PER_SORT)
        ]

    def filter_pairs(pair_dfs: list[DataFrame], condition: str) -> DataFrame:
        return reduce(DataFrame.union, pair_dfs).filter(condition).drop("is_link")

    initial_passes = search.passes(
        nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    pairs = find_pairs(0, initial_passes)
    leaders = component_representatives(filter_pairs(pairs, "is_link"))
    duplicates = leaders.filter("node != leader").select("node")
    deduplicated = lookup_join(nodes, duplicates, "node", how="left_anti")
    n_passes = max(
        initial_passes, search.passes(*_densest_space_stats(deduplicated, search))
    )
    if extra_pairs := find_pairs(initial_passes, n_passes):
        leaders = component_representatives(
            filter_pairs(pairs + extra_pairs, "is_link")
        )
    links = _link_near_misses(
        filter_pairs(pairs + extra_pairs, "NOT is_link"),
        nodes,
        leaders,
        search.threshold,
    )
    for passes in batched(range(n_passes), PASSES_PER_SORT):
        search_buckets = partial(
            _search_oversized_buckets,
            nodes,
            leaders,
            passes,
            search.shared_bits(n_passes),
            search,
        )
        links = links.union(materialize_scoped(nodes.sparkSession, search_buckets))
    return (
        leaders if links.isEmpty() else component_representatives(leaders.union(links))
    )


def _search_oversized_buckets(
    nodes: DataFrame,
    leaders: DataFrame,
    passes: tuple,
    bits: int,
    search: ProjectionSearch,
) -> DataFrame:
    """Return ``(a, b)`` links between components in each prefix bucket larger than a window.

    The largest component in a bucket is its core, which avoids comparing its members again.
    """
    prefix = F.xxhash64("pass", "space", F.shiftrightunsigned("key", _KEY_BITS - bits))
    keyed = materialize(
        _compute_projection_keys(nodes, passes).select("node", prefix.alias("group"))
    )
    bucketed = lookup_join(keyed, leaders, "node", how="left")
    bucketed = bucketed.withColumn("leader", F.coalesce("leader", "node"))
    oversized = materialize(
        bucketed.groupBy("group", "leader")
        .count()
        .groupBy("group")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "leader")).alias("core"),
        )
        .filter(F.col("size") > F.greatest("core.count", F.lit(search.window)))
        .select("group", F.col("core.leader").alias("core"))
    )
    if oversized.isEmpty():
        return oversized.toDF("a", "b")
    is_core = (F.col("leader") == F.col("core")).alias("is_core")
    members = materialize(
        lookup_join(bucketed, oversized, "group").select(*bucketed.columns, is_core)
    )
    tiled = with_tile_splits(members, F.lit(1)).join(
        nodes.select("node", "vector"), "node"
    )
    return map_tiles(
        tiled, partial(_link_components, search.threshold), "a BIGINT, b BIGINT"
    )


def _link_components(
    threshold: float, rim: pa.Table, others: pa.Table
) -> dict[str, np.ndarray]:
    """Link each component to the lowest-id component reachable through this tile's pairs."""
    left = rim["leader"].to_numpy()
    right = others["leader"].to_numpy()
    rows, columns = np.nonzero(
        (_cosine_similarities(rim, others) >= threshold) & (left[:, None] != right)
    )
    leaders, indices = np.unique(
        np.concatenate([left[rows], right[columns]]), return_inverse=True
    )
    roots = leaders[lowest_reachable(len(leaders), *np.split(indices, 2))]
    return {"a": roots[roots != leaders], "b": leaders[roots != leaders]}


def _link_near_misses(
    near_misses: DataFrame, nodes: DataFrame, leaders: DataFrame, threshold: float
) -> DataFrame:
    """Compare each near miss with the whole component it missed and materialize the links."""
    missed = lookup_join(
        near_misses.toDF("member", "node"), leaders.toDF("member", "group"), "member"
    )
    non_members = lookup_join(missed, leaders, "node", how="left").filter(
        "NOT leader <=> group"
    )
    candidates = materialize(non_members.select("node", "group").distinct())
    if candidates.isEmpty():
        return candidates
    members = candidates.withColumn("is_core", F.lit(False)).union(
        leaders.select("*", F.lit(True))
    )
    tiled = with_tile_splits(members, F.lit(1)).join(
        nodes.select("node", "vector"), "node"
    )
    return materialize(
        map_tiles(tiled, partial(_link_to_core, threshold), "a BIGINT, b BIGINT")
    )


def _link_to_core(
    threshold: float, rim: pa.Table, others: pa.Table
) -> dict[str, np.ndarray]:
    """Return one link for each non-core vector that matches a core vector in this tile."""
    is_link = (_cosine_similarities(rim, others) >= threshold) & others[
        "is_core"
    ].to_numpy()
    has_match = is_link.any(1)
    matched_nodes = others["node"].to_numpy()[is_link.argmax(1)]
    return {"a": rim["node"].to_numpy()[has_match], "b": matched_nodes[has_match]}


def _densest_space_stats(
    nodes: DataFrame, search: ProjectionSearch
) -> tuple[int, float]:
    """Return the size and mean cosine of the space whose vectors need the most bits to separate.

    The sum of all pairwise cosines equals the squared norm of the sum of the unit vectors.
    """

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _split_by_dimension(batch):
                unit_vectors = pa.array(list(_normalize_vectors(rows["vector"])))
                yield pa.record_batch({"space": rows["space"], "unit": unit_vectors})

    size = F.col("size")
    space_stats = (
        nodes.select("space", "vector")
        .mapInArrow(normalize, "space BIGINT, unit ARRAY<DOUBLE>")
        .select("space", F.posexplode("unit").alias("axis", "value"))
        .groupBy("space", "axis")
        .agg(F.sum("value").alias("total"), F.count("*").alias("size"))
        .groupBy("space", size)
        .agg(F.sum(F.col("total") ** 2).alias("cosines"))
    )
    mean_cosine = F.try_divide(F.col("cosines") / size - 1, size - 1)
    mean_cosine = F.least(F.greatest(mean_cosine, F.lit(0.0)), F.lit(search.threshold))
    bits = F.log(search.window / (2 * size)) / F.log(1 - F.acos(mean_cosine) / math.pi)
    return space_stats.agg(F.max_by(F.struct(size, mean_cosine), bits)).first()[0] or (
        0,
        0.0,
    )


def _compute_projection_keys(nodes: DataFrame, passes: tuple) -> DataFrame:
    """Return ``(node, space, high, key, pass)``, where ``key`` packs the projection sign bits."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _split_by_dimension(batch):
                unit_vectors = _normalize_vectors(rows["vector"])
                for pass_id in passes:
                    planes = np.random.default_rng(pass_id).normal(
                        size=(unit_vectors.shape[1], _KEY_BITS)
                    )
                    bits = (
                        np.packbits(unit_vectors @ planes > 0, axis=1)
                        .view(">i8")
                        .ravel()
                    )
                    keyed = rows.drop_columns("vector")
                    keyed = keyed.append_column("key", pa.array(bits.astype(np.int64)))
                    yield keyed.append_column(
                        "pass", pa.array(np.full(len(rows), pass_id))
                    )

    return nodes.select("node", "space", "digest.high", "vector").mapInArrow(
        compute_keys, "node BIGINT, space BIGINT, high BIGINT, key BIGINT, pass BIGINT"
    )


def _run_sorted_passes(
    nodes: DataFrame, passes: tuple, search: ProjectionSearch
) -> DataFrame:
    """Return ``(a, b, is_link)`` for the spanning links and near misses found in these passes.

    Only the keys are sorted. The sorted rows are then split into equal-length segments that
    overlap by one window, so dense clusters do not cause skew. Each pass breaks ties differently.
    """

    def compare_segment(segment: pa.Table) -> pa.Table:
        return _link_windows(segment.sort_by("rank"), search)

    keyed = (
        _compute_projection_keys(nodes, passes)
        .withColumn("tie", F.xxhash64("high", "pass"))
        .drop("high")
    )
    ranked = number_rows(keyed, ["pass", "space", "key", "tie"], "rank")
    segment_size = WINDOWS_PER_SEGMENT * search.window
    segment_ids = (
        F.expr(f"(rank + {offset}) div {segment_size}") for offset in (0, search.window)
    )
    return (
        ranked.select("node", "space", "rank")
        .join(nodes.select("node", "vector"), "node")
        .withColumn("stretch", F.explode(F.array_distinct(F.array(*segment_ids))))
        .groupBy("stretch")
        .applyInArrow(compare_segment, "a BIGINT, b BIGINT, is_link BOOLEAN")
    )


def _link_windows(segment: pa.Table, search: ProjectionSearch) -> pa.Table:
    """Link each vector ``b`` to the lowest node reachable through this segment's verified pairs.

    Also emit one near miss per vector for each nearby cluster larger than half a window.
    """
    nodes, node_indices = np.unique(segment["node"].to_numpy(), return_inverse=True)
    row_indices, cosines = _find_close_pairs(segment, search)
    pairs = node_indices[row_indices]
    is_link = cosines >= search.threshold
    roots = lowest_reachable(len(nodes), *pairs[:, is_link])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))

    src, dst = np.hstack([pairs[:, ~is_link], pairs[::-1, ~is_link]])
    in_large_cluster = np.bincount(roots)[roots] > search.window / 2
    is_near_miss = in_large_cluster[src] & (roots[src] != roots[dst])
    keys = np.unique(roots[src[is_near_miss]] * len(nodes) + dst[is_near_miss])
    a, b = nodes[
        np.hstack([[roots[non_roots], non_roots], np.divmod(keys, len(nodes))])
    ]
    return pa.table({"a": a, "b": b, "is_link": np.arange(len(a)) < len(non_roots)})


def _find_close_pairs(
    segment: pa.Table, search: ProjectionSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and cosine similarity of each link or near miss within a window."""
    window = search.window
    min_cosine = math.cos(NEAR_MISS_FACTOR * math.acos(search.threshold))
    pairs = [np.zeros((2, 0), np.int64)]
    similarities = [np.zeros(0)]
    for space_start, space_end in pairwise(run_bounds(segment["space"].to_numpy())):
        vectors = _normalize_vectors(
            segment["vector"][space_start:space_end].combine_chunks()
        )
        for start in range(0, len(vectors) - 1, window):
            cosines = (
                vectors[start : start + window] @ vectors[start : start + 2 * window].T
            )
            is_close = np.tril(np.triu(cosines >= min_cosine, 1), window)
            pairs.append(np.array(np.nonzero(is_close)) + space_start + start)
            similarities.append(cosines[is_close])
    return np.concatenate(pairs, axis=1), np.concatenate(similarities)


def _count_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, group, neighbours)``, counting matches in the component, self included."""
    flagged = materialize(_mark_cores(members, threshold))
    tile_counts = map_tiles(
        with_tile_splits(flagged, F.lit(1)),
        partial(_count_in_tile, threshold),
        "node BIGINT, group BIGINT, neighbours BIGINT",
    )
    core_nodes = flagged.filter("is_core")
    core_weights = core_nodes.groupBy("group").sum("weight")
    core_counts = lookup_join(core_nodes.select("node", "group"), core_weights, "group")
    counts = tile_counts.union(core_counts).groupBy("node", "group")
    return counts.agg(F.sum("neighbours").alias("neighbours"))


def _mark_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_core``, true within half the threshold angle of the component's centroid."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def add_core_flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _split_by_dimension(batch):
                cosines = (
                    _normalize_vectors(rows["vector"])
                    * _normalize_vectors(rows["centre"])
                ).sum(1)
                is_core = pa.array(cosines > min_cosine)
                yield rows.drop_columns("centre").append_column("is_core", is_core)

    means = (
        members.select("group", F.posexplode("vector").alias("axis", "value"))
        .groupBy("group", "axis")
        .agg(F.avg("value").alias("mean"))
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
        "centre"
    )
    df = members.select("node", "group", "weight", "vector")
    with_centroids = lookup_join(
        df, materialize(means.groupBy("group").agg(centroid)), "group"
    )
    return with_centroids.mapInArrow(
        add_core_flag, df.withColumn("is_core", F.lit(True)).schema
    )


def _count_in_tile(
    threshold: float, rim: pa.Table, others: pa.Table
) -> dict[str, np.ndarray]:
    """Sum match weights in a tile: all matches per non-core vector, non-core ones per core vector."""
    is_link = _cosine_similarities(rim, others) >= threshold
    is_core = others["is_core"].to_numpy()
    counts = (
        is_link @ others["weight"].to_numpy(),
        rim["weight"].to_numpy() @ is_link[:, is_core],
    )
    counted_nodes = pa.concat_tables([rim, others.filter(is_core)])
    key_columns = {name: counted_nodes[name].to_numpy() for name in ("node", "group")}
    return key_columns | {"neighbours": np.concatenate(counts)}


def _cosine_similarities(rim: pa.Table, others: pa.Table) -> np.ndarray:
    left, right = (
        _normalize_vectors(side["vector"].combine_chunks()) for side in (rim, others)
    )
    return left @ right.T


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = pc.list_value_length(batch["vector"])
    return (batch.filter(pc.equal(lengths, length)) for length in lengths.unique())


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension without overflow. A zero vector produces NaN."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    with np.errstate(invalid="ignore"):
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
