"""Near-duplicate detection using banded MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are
candidate pairs. They are pruned by :mod:`~corate.llm.bayes_lsh` and get an edge only if their full
shingle sets pass an exact similarity check. A bucket is never expanded into all of its pairs:

1. Every member is compared with the bucket's first member. This resolves buckets of size two and
   connects most of a large near-duplicate group in linear time.
2. A bucket that still spans multiple components is searched exhaustively, but only across
   components. Members that share too few shingles with other components to form an edge are
   pruned first, which empties the buckets where boilerplate makes unrelated documents collide.
   Buckets with the same largest component are then merged, since all bands yield similar buckets.

Texts are compared in tiles of bounded size, and a tile emits no more edges than it has members.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.graph.components import component_representatives
from corate.llm.batches import split_batches, use_small_batches
from corate.llm.bayes_lsh import (
    SKETCH_FIELDS,
    ExactShingleSets,
    MinHashTest,
    signature_matrix,
)
from corate.llm.columns import document_key, pack_row
from corate.llm.tiles import map_tiles, with_tile_splits
from corate.llm.words import encode_utf8
from corate.scale.lookup import lookup_join, salted_join
from corate.scale.scratch import materialize, materialize_scoped

_EDGE_SCHEMA = "a BIGINT, b BIGINT"
# When sizing tiles, this many shingles count as the same load as one additional text.
_SHINGLES_PER_LOAD_UNIT = 128


def find_near_duplicate_groups(
    docs: DataFrame, test: MinHashTest = MinHashTest()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    it equals the row's own id. Other input columns are ignored.

    A text that is null or has no words matches nothing. Duplicate rows and rows that share an id
    each get the result for their own text. Rows with a null id are matched normally, but non-null
    ids take precedence as ``component_id``; if a component has only null ids, its id is null and
    its rows are kept. Texts are never truncated.
    """
    component_id = F.col("first.key.doc_id")
    return _group_documents(docs, test).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, test: MinHashTest = MinHashTest()
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by a hash of the row.
    """
    representatives = _group_documents(docs, test).filter(
        F.col("key") == F.col("first.key")
    )
    key_counts = materialize(representatives.groupBy("key").count())
    keyed_rows = docs.select(document_key().alias("key"), pack_row())
    unique_rows, tied_rows = (
        lookup_join(
            keyed_rows,
            key_counts.filter(condition).select("key"),
            "key",
            how="left_semi",
        )
        for condition in (F.col("count") == 1, F.col("count") > 1)
    )
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated = (
        tied_rows.withColumn("place", row_num).filter(F.col("place") == 1).drop("place")
    )
    return unique_rows.union(deduplicated).select("row.*")


def _group_documents(docs: DataFrame, test: MinHashTest) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and component representative (``first``)."""
    use_small_batches(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), "text")
    members = materialize_scoped(
        docs.sparkSession, lambda: _compute_components(texts, test)
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("has_no_id"), "key")
    representatives = materialize(
        members.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    representative = F.when(F.col("component").isNull(), sort_key).otherwise(
        F.col("first")
    )
    return lookup_join(members, representatives, "component", how="left").withColumn(
        "first", representative
    )


def _compute_components(texts: DataFrame, test: MinHashTest) -> DataFrame:
    """Return ``(key, n_shingles, component)``, with a null component for rows without shingles."""
    key_type = texts.schema["key"].dataType.simpleString()
    raw_sketches = texts.mapInArrow(test.sketch, f"key {key_type}, {SKETCH_FIELDS}")
    sketches = materialize(
        raw_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    digest_nodes = materialize(
        non_empty.groupBy("digest").agg(F.min("node").alias("node"))
    )
    nodes = lookup_join(sketches, digest_nodes.select("node"), "node", how="left_semi")

    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = memberships.groupBy("bucket").agg(
        F.min("node").alias("a"), F.count("*").alias("n")
    )
    collisions = materialize(
        lookup_join(memberships, buckets.filter("n > 1"), "bucket")
    )
    candidates = lookup_join(
        sketches, collisions.select("node").distinct(), "node", how="left_semi"
    )
    candidates = candidates.select("node", "key", "n_shingles", "signature")

    representatives = component_representatives(
        _find_similarity_edges(
            _build_star_groups(collisions, candidates, test), candidates, texts, test
        )
    )
    large_buckets = _with_component(
        collisions.filter("n > 2").select("bucket", "node"), representatives
    )
    unresolved = materialize(
        _filter_multi_component_buckets(large_buckets).drop("group")
    )
    if not unresolved.isEmpty():
        cross_edges = _find_similarity_edges(
            _build_cross_component_groups(unresolved, candidates, texts, test),
            candidates,
            texts,
            test,
        )
        representatives = (
            representatives
            if cross_edges.isEmpty()
            else component_representatives(representatives.union(cross_edges))
        )

    doc_digests = sketches.select("key", "n_shingles", "digest")
    return _with_component(
        lookup_join(doc_digests, digest_nodes, "digest", how="left"), representatives
    ).drop("digest", "node")


def _with_component(df: DataFrame, representatives: DataFrame) -> DataFrame:
    joined = lookup_join(df, representatives, "node", how="left")
    return joined.select(*df.columns, F.coalesce("leader", "node").alias("component"))


def _lookup_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one ``(key, text)`` per key of a materialized ``df``, shuffling only those texts."""
    return lookup_join(texts, df.select("key"), "key", how="left_semi").dropDuplicates(
        ["key"]
    )


def _build_star_groups(
    collisions: DataFrame, candidates: DataFrame, test: MinHashTest
) -> DataFrame:
    """Group each bucket's first member with the other members that pass the signature test."""

    def prune_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = signature_matrix(batch["signature_a"], batch["signature_b"])
            left, right = np.arange(len(signatures)).reshape(2, -1)
            yield batch.select(["a", "b"]).filter(
                test.survivors(signatures, left, right)
            )

    pairs = materialize(
        collisions.filter("node != a").select("a", F.col("node").alias("b")).distinct()
    )
    signatures = candidates.select("node", "signature")
    with_signature_a = salted_join(pairs, signatures.toDF("a", "signature_a"), ["a"])
    passing_pairs = with_signature_a.join(
        signatures.toDF("b", "signature_b"), "b"
    ).mapInArrow(prune_pairs, _EDGE_SCHEMA)
    members = passing_pairs.selectExpr("a AS group", "explode(array(a, b)) AS node")
    is_core = F.col("node") != F.col("group")
    return members.distinct().withColumns(
        {"component": F.col("node"), "is_core": is_core}
    )


def _build_cross_component_groups(
    unresolved: DataFrame, candidates: DataFrame, texts: DataFrame, test: MinHashTest
) -> DataFrame:
    """Group the nodes that could match across components by their bucket's largest component."""
    nodes = unresolved.select("node", "component").distinct()
    nodes = materialize(nodes.join(candidates.select("node", "key"), "node"))
    eligible_nodes = _filter_by_min_overlap(
        nodes.join(_lookup_texts(nodes, texts), "key").drop("key"), test
    )
    members = _filter_multi_component_buckets(
        lookup_join(unresolved, eligible_nodes, "node", how="left_semi")
    ).drop("bucket")
    return members.distinct().withColumn(
        "is_core", F.col("component") == F.col("group")
    )


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of multi-component buckets, adding the largest component as ``group``."""
    largest = F.max(F.struct("count", "component"))["component"]
    sizes = members.groupBy("bucket", "component").count()
    bucket_groups = (
        sizes.groupBy("bucket")
        .agg(F.when(_has_multiple_components(), largest).alias("group"))
        .dropna()
    )
    return lookup_join(members, bucket_groups, "bucket")


def _filter_by_min_overlap(nodes: DataFrame, test: MinHashTest) -> DataFrame:
    """Keep the nodes that share enough shingles with the union of all other components.

    At threshold ``t``, an edge requires an overlap of ``t / (1 + t)`` times the sum of both set
    sizes. Any matching set contains one of the node's shingles, so the smallest set that does
    gives a lower bound on its size.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles = [
                hashes.view(np.int64)
                for hashes in test.shingle_sets(encode_utf8(batch["text"]))
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingles)
            )

    shingle_sets = materialize(
        nodes.mapInArrow(
            compute_shingles, "node BIGINT, component BIGINT, shingles ARRAY<BIGINT>"
        )
    )
    node_shingles = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = node_shingles.groupBy("shingle").agg(
        F.when(_has_multiple_components(), F.min("size")).alias("smallest")
    )
    overlaps = (
        lookup_join(node_shingles, shared_shingles.dropna(), "shingle")
        .groupBy("node", F.col("size").cast("bigint").alias("size"))
        .agg(F.count("*").alias("overlap"), F.min("smallest").alias("smallest"))
    )
    numerator, denominator = test.ratio.as_integer_ratio()
    min_total_size = F.col("size") + F.greatest("smallest", "overlap")
    return overlaps.filter(
        F.col("overlap") * (numerator + denominator) >= min_total_size * numerator
    ).select("node")


def _find_similarity_edges(
    members: DataFrame, candidates: DataFrame, texts: DataFrame, test: MinHashTest
) -> DataFrame:
    """Materialize edges that connect non-core members to similar members of the same group."""
    members = materialize(members.join(candidates, "node"))
    splits = with_tile_splits(
        members, 1 + F.col("n_shingles") / _SHINGLES_PER_LOAD_UNIT
    )
    tile_rows = splits.join(_lookup_texts(members, texts), "key").drop(
        "key", "n_shingles"
    )
    return materialize(
        map_tiles(tile_rows, partial(_find_tile_edges, test), _EDGE_SCHEMA)
    )


def _find_tile_edges(
    test: MinHashTest, rim: pa.Table, others: pa.Table
) -> dict[str, np.ndarray]:
    """Prune cross-component pairs by signature, then verify those that are not yet connected."""
    tile = pa.concat_tables([rim, others])
    nodes, components, is_core = (
        tile[n].to_numpy() for n in ("node", "component", "is_core")
    )
    left = np.arange(len(rim))[:, None]
    right = np.arange(len(rim), len(tile))
    is_cross_component = components[left] != components[right]
    should_compare = is_cross_component & (
        is_core[right] | (nodes[left] < nodes[right])
    )
    left, right = np.array(np.nonzero(should_compare)) + [[0], [len(rim)]]
    passes_test = test.survivors(signature_matrix(tile["signature"]), left, right)

    shingle_sets = ExactShingleSets(test, encode_utf8(tile["text"]))
    edges = []
    for a, b in zip(left[passes_test].tolist(), right[passes_test].tolist()):
        if components[a] != components[b] and shingle_sets.are_similar(a, b):
            components = np.where(
                components == components[b], components[a], components
            )
            edges.append((a, b))
    return dict(zip("ab", nodes[np.array(edges, np.int64).reshape(-1, 2).T]))
