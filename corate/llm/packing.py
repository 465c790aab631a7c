"""Pack tokenized documents into training sequences while preserving document order.

Documents are concatenated in id order, and dynamic programming selects the cut points that
minimize padding plus truncation penalty. For parallelism, the stream is first split into shards
of a few megabytes of consecutive documents. Sequences never cross shards, which costs about one
padding token in 1,500. Shard boundaries depend only on the data, not on its partitioning.
"""

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corate.functions.numeric import sum_or_zero
from corate.llm.batches import bounded_groups, concat_ranges, use_small_batches
from corate.llm.columns import document_key, text_or_empty
from corate.llm.wordwise import WordwiseTokenizer
from corate.scale.lookup import lookup_join
from corate.scale.numbering import with_exclusive_prefix_sum
from corate.scale.scratch import materialize
from corate.scale.sizing import estimate_task_count

SHARD_BYTES = 2**22
# Larger tasks amortize the cost of tokenizing each word for the first time.
BYTES_PER_TASK = 2**28

_PIECE_FIELDS = "start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
# Stride, in tokens, between candidate cut points within a long sentence.
_INNER_STEP = 8


@dataclass(frozen=True)
class PackingCosts:
    """The sequence length and the penalty for each type of cut, measured in padding tokens.

    A cut between documents has no penalty.
    """

    length: int = 2048
    between_sentences: int = 16
    inside_sentence: int = 48

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 <= self.between_sentences < self.inside_sentence:
            raise ValueError(
                "The length must be positive, and cuts inside sentences the dearest"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    costs: PackingCosts = PackingCosts(),
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` and return one row per document segment in a sequence.

    Each document is encoded with the ``tokenizers`` file and followed by ``separator_id``, for a
    total of ``doc_tokens`` tokens. A segment covers ``length`` tokens from ``start``, stored in
    ``ids`` as little-endian unsigned 32-bit integers, and is placed at ``offset`` in sequence
    ``sequence_id``. Sequence ids increase with ``doc_id`` but are not consecutive. Other input
    columns are ignored.

    A null or empty text yields only the separator, and a long text spans as many sequences as
    needed. Null ids sort first. Rows that share an id are ordered by a hash of their text, and
    duplicate rows are packed once per occurrence.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    sizes = materialize(
        texts.groupBy("key").agg(F.sum(F.octet_length("text") + 1).alias("size"))
    )
    shards = with_exclusive_prefix_sum(sizes, ["key"], "size", "before").select(
        "key", F.expr(f"before div {SHARD_BYTES}").alias("shard")
    )
    total_bytes = sizes.agg(sum_or_zero("size")).first()[0]
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / SHARD_BYTES)
    )
    n_tasks = max(min_tasks, estimate_task_count(spark, total_bytes, BYTES_PER_TASK))
    max_group_bytes = 2 * SHARD_BYTES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_sequence_id = None, 0
        for rows in bounded_groups(batches, "shard", "text", max_group_bytes):
            packer = packer or _Packer(tokenizer_json.value, separator_id, costs)
            segments = packer.pack(
                rows, max(next_sequence_id, rows["shard"][0].as_py() << 32)
            )
            next_sequence_id = segments["sequence_id"][-1].as_py() + 1
            yield segments
            pa.default_memory_pool().release_unused()

    return (
        lookup_join(texts, materialize(shards), "key")
        .repartitionById(n_tasks, (F.col("shard") % n_tasks).cast("int"))
        .sortWithinPartitions("shard", "key")
        .select("shard", "key.doc_id", "text")
        .mapInArrow(
            pack_partition, f"doc_id {dict(docs.dtypes)['doc_id']}, {_PIECE_FIELDS}"
        )
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the cut positions, including the first and last, that minimize padding plus penalty.

    Consecutive cuts are at most ``length`` apart. A sequence from ``i`` to ``j`` has cumulative
    cost ``cost[i] + length - (positions[j] - positions[i]) + penalties[j]``. The best ``i`` thus
    minimizes ``cost[i] + positions[i]`` over a sliding window, and a monotonic queue finds it in
    amortized constant time.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        value, _, predecessors[index] = queue[0]
        value += length + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


class _Packer:
    def __init__(
        self, tokenizer_json: str, separator_id: int, costs: PackingCosts
    ) -> None:
        self.encoder = WordwiseTokenizer(tokenizer_json)
        self.ends_sentence = _build_sentence_end_mask(self.encoder.tokenizer)
        self.separator_id = separator_id
        self.costs = costs

    def pack(self, rows: pa.Table, first_sequence_id: int) -> pa.RecordBatch:
        token_ids, offsets = self.encoder.encode(
            rows["text"].combine_chunks().cast(pa.string())
        )
        stream = np.insert(token_ids, offsets[1:], self.separator_id).astype(
            "<u4", copy=False
        )
        doc_bounds = offsets + np.arange(len(offsets))
        sentence_ends = (
            np.flatnonzero(np.insert(self.ends_sentence[token_ids], offsets[1:], False))
            + 1
        )
        cuts = np.array(
            find_optimal_cuts(
                *self._candidates(doc_bounds, sentence_ends), self.costs.length
            )
        )

        segment_bounds = np.union1d(cuts, doc_bounds)
        starts = segment_bounds[:-1]
        doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
        sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"].combine_chunks().take(doc_indices),
                "start": starts - doc_bounds[doc_indices],
                "length": np.diff(segment_bounds),
                "ids": [
                    stream[start:end].tobytes()
                    for start, end in pairwise(segment_bounds.tolist())
                ],
                "doc_tokens": np.diff(doc_bounds)[doc_indices],
                "sequence_id": first_sequence_id + sequence_indices,
                "offset": starts - cuts[sequence_indices],
            }
        )

    def _candidates(
        self, documents: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[list, list]:
        """Return the candidate cut positions and their penalties.

        Shortly after a boundary, padding is cheaper than a mid-sentence cut, so mid-sentence
        candidates start only at the break-even distance.
        """
        costs = self.costs
        penalties = np.full(documents[-1] + 1, -1, np.int32)
        penalties[sentence_ends], penalties[documents] = costs.between_sentences, 0
        boundaries = np.flatnonzero(penalties >= 0)
        min_offset = min(costs.inside_sentence - costs.between_sentences, costs.length)
        step = min(_INNER_STEP, costs.length)
        n_inner_cuts = (
            np.maximum(np.diff(boundaries) - min_offset + step - 1, 0) // step
        )
        inner_cuts = np.repeat(
            boundaries[:-1] + min_offset, n_inner_cuts
        ) + step * concat_ranges(0, n_inner_cuts)
        penalties[inner_cuts] = costs.inside_sentence
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()


def _build_sentence_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask of sentence-ending tokens, indexed by token id."""
    vocab = tokenizer.get_vocab()
    mask = np.zeros(max(vocab.values()) + 1, bool)
    mask[
        [token_id for token, token_id in vocab.items() if _SENTENCE_END.search(token)]
    ] = True
    return mask
