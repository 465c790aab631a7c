"""Substring deduplication across a corpus, with a count-min sketch as a prefilter.

The corpus is split into blocks of a few megabytes, which are processed in three passes:

1. Each block builds a sketch of its windows of consecutive words. The sketches are merged (Cormode
   and Muthukrishnan, 2005), and windows with an estimated count of two or more become duplicate
   candidates. The sketch never underestimates, so there are no false negatives.
2. Only the candidates are grouped by a 128-bit fingerprint, first within each block and then
   across blocks. Even a passage found in a third of all documents costs one record per block.
3. Each block removes the words covered by any occurrence other than the first.

The required sketch size grows with the corpus, so the sketch is neither collected nor broadcast.
It is split into fixed-size shards. Each block's sketch is shuffled as a sparse list of occupied
addresses, and each shard returns its results to the blocks that contributed to it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from corate.functions.numeric import sum_or_zero
from corate.llm import parcels
from corate.llm.batches import split_batches, run_bounds, use_small_batches
from corate.llm.columns import unpack_with_text, pack_row
from corate.llm.words import Words, encode_utf8
from corate.scale.scratch import materialize

WINDOW_WORDS = 20
# Blocks are stored as compressed pages. A task holds one block or shard in memory at a time.
PAGE_BYTES = 2**18
BLOCK_BYTES = 2**22
WINDOWS_PER_SHARD = 2**19

# Blocked sketch layout: each window hashes to one line, and to one counter in each of its rows.
# With two windows per line, the false positive rate is about 2%.
SKETCH_DEPTH = 2
COLUMN_BITS = 4
WINDOWS_PER_LINE = 2

_RESULT = (
    "text STRING, n_words BIGINT, n_removed BIGINT,"
    " removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
_NO_ID = np.iinfo(np.int64).max


def find_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed, removed)`` for each row of ``(doc_id, text)``.

    Words are delimited by ASCII whitespace. A word is removed if it is part of ``window``
    consecutive words that also occur in a document with a smaller id, or start earlier in the same
    document. ``text`` is the remaining text with its original whitespace, and ``removed`` holds
    the half-open ranges of removed word indices. Other input columns are ignored.

    Null text has no words and stays null. Null ids sort last. Rows with the same id are ordered
    by a hash of their text, and identical rows count as one document and get identical results.
    Each text is processed in full by a single task, regardless of its length.
    """
    return _cut(
        docs.select(F.struct("doc_id").alias("row"), "doc_id", "text"), window
    ).select("row.doc_id", "text", "n_words", "n_removed", "removed")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, preserving all input columns.

    Documents that lose all of their words are dropped; those that had no words are kept.
    """
    metadata = pack_row().withField("text", F.lit("")).alias("row")
    deduped = _cut(docs.select(metadata, "doc_id", "text"), window)
    is_changed = F.col("n_removed") > 0
    retained = deduped.filter(~is_changed | (F.col("n_removed") < F.col("n_words")))
    restored = retained.withColumn("row", F.col("row").withField("text", F.col("text")))
    return unpack_with_text(restored, F.col("text"), is_changed)


def _cut(df: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    use_small_batches(df.sparkSession)
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("rank")
    ranked = df.select(
        "row", "text", rank, F.crc32(F.coalesce("text", F.lit(""))).alias("tie")
    )
    pages = materialize(
        ranked.mapInArrow(
            _paginate, "block BIGINT, page INT, n_words BIGINT, data BINARY"
        )
    )
    total_words = pages.agg(sum_or_zero("n_words")).first()[0]
    config = _DedupConfig(window, max(1, math.ceil(total_words / WINDOWS_PER_SHARD)))

    def build_sketch(block: pa.Table) -> pa.Table:
        return _build_block_sketch(config, block)

    blocks = pages.drop("n_words").groupBy("block")
    sketches = blocks.applyInArrow(build_sketch, parcels.schema("address"))
    estimates = sketches.groupBy("recipient").applyInArrow(
        _merge, parcels.schema("address")
    )
    candidates = blocks.cogroup(estimates.groupBy("recipient")).applyInArrow(
        partial(_fingerprint_candidates, config),
        parcels.schema("high", "low", "rank", "tie", "place"),
    )
    duplicates = candidates.groupBy("recipient").applyInArrow(
        _find_duplicate_windows, parcels.schema("place")
    )
    schema = StructType([df.schema["row"], *StructType.fromDDL(_RESULT)]).toNullable()
    return blocks.cogroup(duplicates.groupBy("recipient")).applyInArrow(
        partial(_rewrite_block, config, to_arrow_type(schema["row"].dataType)), schema
    )


@dataclass(frozen=True)
class _DedupConfig:
    """Settings shared by all deduplication passes."""

    window: int
    shards: int


def _addresses_per_shard() -> int:
    return WINDOWS_PER_SHARD // WINDOWS_PER_LINE << SKETCH_DEPTH * COLUMN_BITS


def _paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield compressed pages, assigned to blocks in input order to avoid skew from hot keys."""
    first_block_id = TaskContext.get().partitionId() << 32
    byte_offset = 0
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for page_index, batch in enumerate(split_batches(batches, "text", PAGE_BYTES)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {
                "block": [first_block_id + byte_offset // BLOCK_BYTES],
                "page": pa.array([page_index], pa.int32()),
                "n_words": [len(Words.of(encode_utf8(batch["text"])).starts)],
                "data": [sink.getvalue().to_pybytes()],
            }
        )
        byte_offset += batch.nbytes


class _Block:
    """A block's distinct documents in corpus order. The ``place`` column indexes its words."""

    def __init__(self, pages: pa.Table) -> None:
        self.id = pages["block"][0].as_py()
        payloads = pages.sort_by("page")["data"]
        self.rows = pa.concat_tables(
            pa.ipc.open_stream(p.as_buffer()).read_all() for p in payloads
        )
        ranks, tiebreakers = (self.rows[name].to_pylist() for name in ("rank", "tie"))
        keys = list(zip(ranks, tiebreakers, encode_utf8(self.rows["text"])))
        doc_index_by_key = {key: i for i, key in enumerate(sorted(set(keys)))}
        self.document_of_row = [doc_index_by_key[key] for key in keys]
        self.ranks, self.ties, self.texts = map(list, zip(*doc_index_by_key))
        self.words = Words.of(self.texts)


def _compute_sketch_addresses(steps: _DedupConfig, hashes: np.ndarray) -> np.ndarray:
    """Map window hashes to addresses that encode the shard, the line and a column per row."""
    return (hashes % np.uint64(steps.shards * _addresses_per_shard())).view(np.int64)


def _build_block_sketch(steps: _DedupConfig, pages: pa.Table) -> pa.Table:
    """Build a block's sketch. Counts saturate at two, so each address appears at most twice."""
    block = _Block(pages)
    hashes = block.words.window_hashes(steps.window)[block.words.windows(steps.window)]
    addresses = np.sort(_compute_sketch_addresses(steps, hashes))
    keep_mask = np.ones(len(addresses), bool)
    keep_mask[2:] = addresses[2:] != addresses[:-2]
    addresses = addresses[keep_mask]
    return parcels.pack(
        block.id, addresses // _addresses_per_shard(), address=addresses
    )


def _merge(sketches: pa.Table) -> pa.Table:
    """Merge all sketches for one shard and return addresses with an estimated count above one."""
    records = parcels.unpack(sketches)
    addresses = records["address"]
    lines = addresses % _addresses_per_shard() >> SKETCH_DEPTH * COLUMN_BITS
    estimates = np.full(len(addresses), len(addresses))
    for row in range(SKETCH_DEPTH):
        buckets = (
            lines << COLUMN_BITS | addresses >> row * COLUMN_BITS & 2**COLUMN_BITS - 1
        )
        estimates = np.minimum(estimates, np.bincount(buckets)[buckets])
    shard = sketches["recipient"][0].as_py()
    is_candidate = estimates > 1
    return parcels.pack(
        shard, records["sender"][is_candidate], address=addresses[is_candidate]
    )


def _fingerprint_candidates(
    steps: _DedupConfig, pages: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Route each candidate's first occurrence in the block to the shard for its fingerprint.

    Later occurrences are known duplicates, so only their positions are sent, in a separate record.
    """
    block = _Block(pages)
    positions = block.words.windows(steps.window)
    high = block.words.window_hashes(steps.window)[positions]
    addresses = _compute_sketch_addresses(steps, high)
    candidate_addresses = np.append(
        np.sort(parcels.unpack(estimates)["address"]), _NO_ID
    )
    is_candidate = (
        candidate_addresses[np.searchsorted(candidate_addresses, addresses)]
        == addresses
    )
    positions = positions[is_candidate]
    high = high[is_candidate]
    low = block.words.window_hashes(steps.window, seed=1)[positions]

    is_dup = _has_earlier_occurrence(high, low, positions)
    dup_positions = positions[is_dup]
    duplicates = parcels.pack(
        block.id, np.full(len(dup_positions), ~block.id), place=dup_positions
    )
    positions = positions[~is_dup]
    high = high[~is_dup]
    low = low[~is_dup]
    doc_indices = np.searchsorted(block.words.bounds, positions, side="right") - 1
    low, shards = np.divmod(low, np.uint64(steps.shards))
    order = {
        "rank": np.array(block.ranks)[doc_indices],
        "tie": np.array(block.ties)[doc_indices],
    }
    candidates = parcels.pack(
        block.id, shards, high=high, low=low, **order, place=positions
    )
    return pa.concat_tables([candidates, duplicates], promote_options="default")


def _find_duplicate_windows(suspects: pa.Table) -> pa.Table:
    """Return the positions of windows with an earlier occurrence, keyed by their source block."""
    shard = suspects["recipient"][0].as_py()
    if shard < 0:
        return suspects.select(["recipient", "sender", "place"]).rename_columns(
            ["sender", "recipient", "place"]
        )
    records = parcels.unpack(suspects)
    is_dup = _has_earlier_occurrence(
        *(records[name] for name in ("high", "low", "rank", "tie"))
    )
    return parcels.pack(
        shard, records["sender"][is_dup], place=records["place"][is_dup]
    )


def _has_earlier_occurrence(
    high: np.ndarray, low: np.ndarray, *order: np.ndarray
) -> np.ndarray:
    """Flag records whose fingerprint also appears in a record strictly earlier in ``order``."""
    sort_indices = np.lexsort([*reversed(order), low, high])
    bounds = np.union1d(run_bounds(high[sort_indices]), run_bounds(low[sort_indices]))
    first_indices = np.empty_like(sort_indices)
    first_indices[sort_indices] = np.repeat(sort_indices[bounds[:-1]], np.diff(bounds))
    return np.any([column != column[first_indices] for column in order], axis=0)


def _rewrite_block(
    steps: _DedupConfig, row: pa.DataType, pages: pa.Table, repeats: pa.Table
) -> pa.Table:
    block = _Block(pages)
    words = block.words
    positions = np.sort(parcels.unpack(repeats)["place"])
    texts, removed = [], []
    for doc_index, (lo, hi) in enumerate(
        pairwise(np.searchsorted(positions, words.bounds))
    ):
        spans = _merge_window_spans(
            positions[lo:hi] - words.bounds[doc_index], steps.window
        )
        texts.append(
            _remove_spans(words, doc_index, spans) if spans else block.texts[doc_index]
        )
        removed.append(spans)
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    results = {
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            [sum(end - start for start, end in spans) for spans in removed]
        ),
        "removed": pa.array(removed, pa.list_(span_type)),
    }
    indices = pa.array(
        block.document_of_row, pa.int64(), block.rows["text"].is_null().to_numpy()
    )
    return pa.table(
        {
            "row": block.rows["row"].cast(row),
            "text": pa.array(texts, pa.string()).take(indices),
        }
        | {name: column.take(block.document_of_row) for name, column in results.items()}
    )


def _merge_window_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word ranges. ``starts`` must be sorted."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > window)
    first_starts = starts[np.append(0, gaps + 1)]
    last_starts = starts[np.append(gaps, -1)]
    return list(zip(first_starts.tolist(), (last_starts + window).tolist()))


def _remove_spans(words: Words, doc_index: int, spans: list[tuple[int, int]]) -> bytes:
    """Remove ``spans`` and join the rest with a newline where the gap had one, else a space."""
    doc_start, doc_end = words.bounds[doc_index : doc_index + 2]
    edges = [doc_start, *(doc_start + edge for span in spans for edge in span), doc_end]
    runs = [
        (words.starts[a], words.ends[b - 1])
        for a, b in zip(edges[::2], edges[1::2])
        if a < b
    ]
    separators = [
        b"\n" if b"\n" in words.data[a:b] else b" " for (_, a), (b, _) in pairwise(runs)
    ]
    return b"".join(
        words.data[a:b] + sep for (a, b), sep in zip(runs, [*separators, b""])
    )
