"""In-memory union-find over a bounded set of edges within one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lowest_reachable(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest reachable node for each node in ``0 .. num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parent


def local_leaders(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to a representative within each chunk of roughly ``limit`` edges.

    The representative is the reachable node with the lowest random priority value (``lot``).
    Reads ``(a, b, lot_a, lot_b)`` and yields ``(node, leader, lot)``.
    """
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= limit:
            yield _find_batch_representatives(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _find_batch_representatives(pa.Table.from_batches(buffer))


def _find_batch_representatives(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(nodes), np.int64)
    priorities[codes] = np.concatenate([edges["lot_a"], edges["lot_b"]])
    order = np.argsort(priorities)
    left, right = np.argsort(order)[codes].reshape(2, -1)
    roots = order[lowest_reachable(len(nodes), left, right)]
    columns = {
        "node": nodes.take(order),
        "leader": nodes.take(roots),
        "lot": priorities[roots],
    }
    return pa.record_batch(columns)
