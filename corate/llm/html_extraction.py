"""Extract the main text of web pages, detecting boilerplate by repetition within each host.

Pages are parsed into blocks and grouped by host. Their token streams are concatenated, and a
suffix array counts the distinct pages that share the substrings covering each block. The region
with the most unique text is selected as the article. Blocks that belong to the host's template
are removed from it, and adjacent runs of unique blocks are added.

Large hosts use one suffix array per shard. The per-shard counts are summed by substring hash and
sent back to the shards, so every page is compared with the whole host regardless of sharding.
The shards first agree on which substrings can affect the output, and shuffle only those counts.

Repetition cannot detect page-specific boilerplate, such as reader comments, or any boilerplate on
a single-page host. Markup is therefore used as well: elements marked as menus, footers, ads and
so on are always dropped, and a declared article (marked as ``article`` or ``main``) is preferred.
"""

import hashlib
import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from corate.functions.numeric import hash_bucket
from corate.llm import parcels
from corate.llm.batches import (
    bounded_groups,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
)
from corate.llm.columns import text_or_empty
from corate.llm.html_blocks import Block, read_blocks
from corate.llm.suffix_array import (
    hash_all_windows,
    count_windows,
    sharing_by_counts,
    sharing_streams,
)
from corate.llm.words import Words
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize

# Target bytes of HTML per shard. Larger hosts are hash-partitioned into multiple shards.
SHARD_BYTES = 2**21

_HOST = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Weights for declared article text and template text when scoring candidate regions.
_DECLARED_WEIGHT = 20
_TEMPLATE_WEIGHT = 0.05
# A host's counts are aggregated in groups, each sized to hold the output of this many shards.
_SHARDS_PER_SUM = 2
# Sentinel window counted once per non-empty page, so its sum is the host's page count.
_ANY_TEXT = 0
_COUNTS = parcels.schema("window", "pages")
# Windows are requested by slot (hash modulo this), which bounds the list sent to every shard.
_SLOTS = 2**18
_SHARDS_PER_VOTE = 8
_VOTES = parcels.schema("slot", "votes") + ", shards BIGINT, needed BIGINT"


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for classifying a repeated block as boilerplate.

    A block's repeat count is the number of pages that share substrings of ``min_tokens`` tokens
    covering half of its words. Outside the article, two pages make it boilerplate. Articles quote
    and copy each other, so a block inside one must appear on ``template_share`` of the host's
    pages and on at least ``template_pages``. Declared articles use higher thresholds. If at least
    ``copy_share`` of an article's length is repeated, it is treated as a duplicate rather than a
    template and is kept in full.
    """

    min_tokens: int = 8
    template_share: float = 0.5
    template_pages: int = 3
    declared_share: float = 0.95
    declared_pages: int = 8
    copy_share: float = 0.8


def extract_main_text(
    pages: DataFrame, repetition: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` input row.

    The text contains the retained blocks in page order, one per line, with character references
    decoded and whitespace collapsed. Other input columns are ignored.

    Null or empty HTML, or a page without an article, produces an empty string. Malformed markup
    is parsed on a best-effort basis, and long pages are never truncated. Pages whose URL has no
    host are grouped as one host. IDs may be null or duplicated. Pages with identical blocks are
    counted once when measuring repetition.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST, 1)).alias("host")
    pages_with_host = pages.select(
        "page_id", "url", host, text_or_empty("html").alias("html")
    )
    num_shards = F.ceil(F.sum(F.octet_length("html") + 64) / SHARD_BYTES).alias(
        "shards"
    )
    large_hosts = materialize(
        pages_with_host.groupBy("host").agg(num_shards).filter(F.col("shards") > 1)
    )

    joined = lookup_join(pages_with_host, large_hosts, "host", how="left")
    parsed_schema = StructType(list(joined.drop("html").schema)).add(
        "blocks", BinaryType()
    )
    small_host_pages, large_host_pages = (
        joined.filter(predicate).mapInArrow(_parse_pages, parsed_schema)
        for predicate in ("shards IS NULL", "shards IS NOT NULL")
    )

    def extract_hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host_pages in bounded_groups(batches, "shard", "blocks", 2 * SHARD_BYTES):
            yield from _with_texts(
                host_pages, partial(main_texts, repetition=repetition)
            ).to_batches()

    def extract_shard(shard: pa.Table, sums: pa.Table) -> pa.Table:
        texts = _with_texts(
            shard, partial(_extract_shard_texts, sums=sums, repetition=repetition)
        )
        return texts.append_column("count", shard["count"])

    output_schema = StructType(pages_with_host.schema.fields[:2]).add(
        "text", StringType()
    )
    sharded = _partition_by_shard(large_host_pages)
    metadata = _build_shard_metadata(sharded)
    metadata = metadata.unionByName(
        _find_required_slots(sharded, metadata, repetition), allowMissingColumns=True
    )
    sums = _count_host_repeats(sharded, metadata, repetition.min_tokens)
    texts = _apply_per_shard(
        sharded,
        sums,
        extract_shard,
        StructType([*output_schema]).add("count", LongType()),
    )
    explode_duplicates = F.explode(F.sequence(F.lit(1), "count"))
    return (
        small_host_pages.select(
            F.xxhash64("host").alias("shard"), "page_id", "url", "blocks"
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "page_id", "url")
        .mapInArrow(extract_hosts, output_schema)
        .union(texts.withColumn("count", explode_duplicates).drop("count"))
    )


def main_texts(pages: list[list[Block]], repetition: RepetitionThresholds) -> list[str]:
    """Return the main text of each page, given the distinct pages of one host."""
    return _texts(pages, sharing_streams, sum(map(bool, pages)), repetition)


def _partition_by_shard(parsed_pages: DataFrame) -> DataFrame:
    """Repartition by ``shard`` and collapse duplicate rows into one row with a ``count``.

    Pages with identical content but different IDs or URLs are still spread across shards.
    This is the only shuffle of the blocks; every pass over the shards reuses its output.
    """
    shard_number = hash_bucket(F.col("shards"), "page_id", "url", "blocks")
    keyed_pages = parsed_pages.withColumn("host", F.xxhash64("host")).withColumn(
        "shard", _shard_id(shard_number)
    )
    return keyed_pages.repartition("shard").groupBy(*keyed_pages.columns).count()


def _shard_id(number: Column) -> Column:
    return F.xxhash64("host", number.cast("bigint"))


def _all_shard_ids() -> Column:
    return F.transform(F.sequence(F.lit(0), F.col("shards") - 1), _shard_id)


def _group_by_shard(sharded: DataFrame) -> GroupedData:
    """Group by shard, re-aliasing columns to avoid ambiguity when cogrouping with derived data."""
    return sharded.toDF(*sharded.columns).groupBy("shard")


def _apply_per_shard(
    sharded: DataFrame, messages: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``func(shard, rows)`` to each non-empty shard and its messages, by ``recipient``."""

    def apply(shard: pa.Table, rows: pa.Table) -> pa.Table:
        return func(shard, rows) if len(shard) else pa.table({})

    return (
        _group_by_shard(sharded)
        .cogroup(messages.groupBy("recipient"))
        .applyInArrow(apply, schema)
    )


def _build_shard_metadata(sharded: DataFrame) -> DataFrame:
    """Build per-shard metadata: the duplicate pages to skip and the host's page count.

    ``copy`` is the digest of a page that another shard already counts. The largest ``count`` a
    shard receives is the host's number of distinct non-empty pages.
    """

    def list_page_digests(shard: pa.Table) -> pa.Table:
        distinct_pages = pc.unique(shard["blocks"]).to_pylist()
        digests = pa.array(map(_digest, filter(_has_text, distinct_pages)), pa.binary())
        shard_columns = shard.select(["shard", "host", "shards"]).slice(0, len(digests))
        return shard_columns.append_column("digest", digests)

    schema = "shard BIGINT, host BIGINT, shards BIGINT, digest BINARY"
    is_duplicate = F.col("shard") > F.min("shard").over(
        Window.partitionBy("host", "digest")
    )
    recipients = F.when(F.col("copy").isNull(), _all_shard_ids()).otherwise(
        F.array("copy.shard")
    )
    return (
        _group_by_shard(sharded)
        .applyInArrow(list_page_digests, schema)
        .withColumn("copy", F.when(is_duplicate, F.struct("shard", "digest")))
        .groupBy("host", "shards", "copy")
        .count()
        .select(F.explode(recipients), "copy.digest", "count")
        .toDF("recipient", "copy", "count")
    )


def _find_required_slots(
    sharded: DataFrame, metadata: DataFrame, repetition: RepetitionThresholds
) -> DataFrame:
    """Return per-shard messages listing the slots of windows whose totals can affect the output.

    These are the windows that overlap a block that may be adjacent to an article, and those that
    may be frequent enough to be template text. A shard votes with its local count if that exceeds
    half of its share of the template threshold. The omitted counts sum to at most half of the
    threshold, so a window that reaches it gets at least the other half in votes, regardless of
    skew across shards.
    """
    window_size = repetition.min_tokens

    def compute_votes(shard: pa.Table, shard_metadata: pa.Table) -> pa.Table:
        pages, is_counted = _distinct_pages(shard, shard_metadata)
        num_host_pages = pc.max(shard_metadata["count"]).as_py() or 1
        threshold = max(
            1, min(_template_thresholds(num_host_pages, repetition).values())
        )
        tokens, offsets, words, word_positions = _token_streams(pages, window_size)
        starts, windows = hash_all_windows(tokens, offsets, window_size)
        slots = windows & (_SLOTS - 1)
        votes = np.bincount(
            slots[np.repeat(is_counted, np.diff(offsets))[starts]], minlength=_SLOTS
        )
        votes[votes <= threshold * is_counted.sum() // (2 * num_host_pages)] = 0

        candidate_flags = [
            flag for blocks in pages for flag in _flag_extension_candidates(blocks)
        ]
        is_candidate = np.zeros(len(tokens), bool)
        is_candidate[word_positions] = np.repeat(candidate_flags, words.counts)
        candidate_cumsum = lengths_to_offsets(is_candidate)
        votes[
            slots[candidate_cumsum[starts + window_size] > candidate_cumsum[starts]]
        ] = threshold

        voted_slots = np.flatnonzero(votes)
        voted_slots = voted_slots[np.argsort(votes[voted_slots], kind="stable")]
        host, num_shards = (shard[name][0].as_py() for name in ("host", "shards"))
        buckets = voted_slots * math.ceil(num_shards / _SHARDS_PER_VOTE) // _SLOTS
        messages = parcels.pack(
            host, buckets ^ host, slot=voted_slots, votes=votes[voted_slots]
        )
        for name, value in (
            ("shards", num_shards),
            ("needed", math.ceil(threshold / 2)),
        ):
            messages = messages.append_column(name, pa.repeat(value, len(messages)))
        return messages

    def aggregate_votes(messages: pa.Table) -> pa.Table:
        host, num_shards, min_votes = (
            messages[n][0].as_py() for n in ("sender", "shards", "needed")
        )
        payload = parcels.unpack(messages.drop_columns(["shards", "needed"]))
        required_slots = np.flatnonzero(
            np.bincount(payload["slot"], payload["votes"]) >= min_votes
        )
        packed = parcels.pack(host, np.zeros_like(required_slots), slot=required_slots)
        shard_counts = pa.repeat(num_shards, len(packed))
        return pa.table(
            {"host": packed["sender"], "shards": shard_counts, "slot": packed["slot"]}
        )

    return (
        _apply_per_shard(sharded, metadata, compute_votes, _VOTES)
        .groupBy("sender", "recipient")
        .applyInArrow(aggregate_votes, "host BIGINT, shards BIGINT, slot BINARY")
        .select("host", F.explode(_all_shard_ids()), "slot")
        .toDF("sender", "recipient", "slot")
    )


def _count_host_repeats(
    sharded: DataFrame, metadata: DataFrame, min_tokens: int
) -> DataFrame:
    """Return per-shard messages with host-wide page counts for required windows that repeat."""

    def count_shard_windows(shard: pa.Table, shard_metadata: pa.Table) -> pa.Table:
        pages, is_counted = _distinct_pages(shard, shard_metadata)
        tokens, offsets, *_ = _token_streams(pages, min_tokens)
        windows, counts = count_windows(tokens, offsets, min_tokens, is_counted)
        required_slots = parcels.unpack(
            shard_metadata.select(["sender", "recipient", "slot"]).drop_null()
        )["slot"]
        is_required = np.isin(windows & (_SLOTS - 1), required_slots, kind="table")
        windows = np.append(windows[is_required], _ANY_TEXT).view(np.uint64)
        counts = np.append(counts[is_required], is_counted.sum())
        order = np.lexsort((windows, counts))
        sender, host, num_shards = (
            shard[name][0].as_py() for name in ("shard", "host", "shards")
        )
        buckets = (windows[order] >> 32) * math.ceil(num_shards / _SHARDS_PER_SUM) >> 32
        recipients = buckets.view(np.int64) ^ host
        return parcels.pack(
            sender, recipients, window=windows[order], pages=counts[order]
        )

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        payload = parcels.unpack(messages)
        windows, inverse = np.unique(payload["window"], return_inverse=True)
        sums = np.bincount(inverse, payload["pages"]).astype(np.int64)[inverse]
        repeated = np.flatnonzero(sums > 1)
        order = repeated[np.lexsort((inverse[repeated], sums[repeated]))]
        reducer_id = messages["recipient"][0].as_py()
        shard_ids = payload["sender"][order]
        return parcels.pack(
            reducer_id, shard_ids, window=windows[inverse[order]], pages=sums[order]
        )

    partial_counts = _apply_per_shard(sharded, metadata, count_shard_windows, _COUNTS)
    return partial_counts.groupBy("recipient").applyInArrow(aggregate_counts, _COUNTS)


def _distinct_pages(
    shard: pa.Table, metadata: pa.Table
) -> tuple[list[list[Block]], np.ndarray]:
    """Return a shard's distinct pages and a mask of the ones it should count.

    The mask excludes empty pages and the duplicates listed by :func:`_build_shard_metadata`.
    """
    distinct_pages = pc.unique(shard["blocks"]).to_pylist()
    duplicate_digests = set(metadata["copy"].to_pylist())
    is_counted = [
        _has_text(blocks) and _digest(blocks) not in duplicate_digests
        for blocks in distinct_pages
    ]
    return list(map(_deserialize_blocks, distinct_pages)), np.array(is_counted)


def _with_texts(
    table: pa.Table, extract_texts: Callable[[list[list[Block]]], list[str]]
) -> pa.Table:
    encoded = table["blocks"].combine_chunks().dictionary_encode()
    distinct_pages = [
        _deserialize_blocks(blocks) for blocks in encoded.dictionary.to_pylist()
    ]
    texts = pa.array(extract_texts(distinct_pages), pa.string()).take(encoded.indices)
    return table.select(["page_id", "url"]).append_column("text", texts)


def _extract_shard_texts(
    pages: list[list[Block]], sums: pa.Table, repetition: RepetitionThresholds
) -> list[str]:
    """Like :func:`main_texts`, but for one shard, using totals from :func:`_count_host_repeats`."""
    payload = parcels.unpack(sums)
    windows = payload["window"]
    counts = payload["pages"]
    count_sharing_pages = partial(sharing_by_counts, windows=windows, counts=counts)
    return _texts(
        pages,
        count_sharing_pages,
        counts[windows == _ANY_TEXT].max(initial=1),
        repetition,
    )


def _template_thresholds(
    num_host_pages: int, repetition: RepetitionThresholds
) -> dict[bool, int]:
    """Return the minimum page count that makes a block template text, keyed by ``is_declared``."""
    return {
        False: max(
            repetition.template_pages,
            math.ceil(repetition.template_share * num_host_pages),
        ),
        True: max(
            repetition.declared_pages,
            math.ceil(repetition.declared_share * num_host_pages),
        ),
    }


def _texts(
    pages: list[list[Block]],
    count_sharing_pages: Callable,
    num_host_pages: int,
    repetition: RepetitionThresholds,
) -> list[str]:
    counts = iter(
        _count_repeating_pages(pages, count_sharing_pages, repetition.min_tokens)
    )
    thresholds = _template_thresholds(num_host_pages, repetition)
    texts = []
    for blocks in pages:
        repeat_counts = list(islice(counts, len(blocks)))
        in_template = [
            n >= thresholds[b.is_declared] for b, n in zip(blocks, repeat_counts)
        ]
        article_indices = _select_article_blocks(
            blocks, in_template, repetition.copy_share
        )
        texts.append(
            "\n".join(
                blocks[i].text
                for i in _extend_article(article_indices, blocks, repeat_counts)
            )
        )
    return texts


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse HTML into blocks, compressed for the shuffle to less than half the size of the HTML."""
    compress = zstandard.ZstdCompressor().compress
    for batch in split_batches(batches, "html"):
        parsed_pages = map(read_blocks, batch["html"].to_pylist())
        serialized_pages = (
            json.dumps(page, ensure_ascii=False) for page in parsed_pages
        )
        blocks = pa.array([compress(page.encode()) for page in serialized_pages])
        yield batch.drop_columns("html").append_column("blocks", blocks)


def _deserialize_blocks(blocks: bytes) -> list[Block]:
    return list(map(Block._make, json.loads(zstandard.decompress(blocks))))


def _has_text(blocks: bytes) -> bool:
    return zstandard.frame_content_size(blocks) > len("[]")


def _digest(blocks: bytes) -> bytes:
    return hashlib.blake2b(blocks, digest_size=16).digest()


def _count_repeating_pages(
    pages: list[list[Block]], count_sharing_pages: Callable, min_tokens: int
) -> list[int]:
    """For each block, count the pages sharing substrings that cover at least half of its words."""
    if not any(pages):
        return []
    tokens, offsets, words, word_positions = _token_streams(pages, min_tokens)
    page_counts = count_sharing_pages(tokens, offsets, min_tokens)[word_positions]
    sorted_by_block = np.sort(
        np.repeat(np.arange(len(words.counts)) << 32, words.counts) | page_counts
    )
    return (
        sorted_by_block[words.bounds[:-1] + words.counts // 2] & 0xFFFFFFFF
    ).tolist()


def _token_streams(
    pages: list[list[Block]], min_tokens: int
) -> tuple[np.ndarray, np.ndarray, Words, np.ndarray]:
    """Return the concatenated tokens, page offsets, block words and each word's token position.

    A block's tokens are its context hash followed by its words. Short blocks are padded to
    ``min_tokens`` by repeating the context, so they still match on their own when they recur at
    the same position in the template.
    """
    blocks = [block for page in pages for block in page]
    words = Words.of([block.text.encode() for block in blocks])
    lengths = np.maximum(words.counts + 1, min_tokens)
    block_offsets = lengths_to_offsets(lengths)
    tokens = np.repeat(
        ~np.array([block.context for block in blocks], np.uint64), lengths
    )
    word_positions = concat_ranges(block_offsets[1:] - words.counts, words.counts)
    tokens[word_positions] = words.hashes()
    return (
        tokens,
        block_offsets[lengths_to_offsets(list(map(len, pages)))],
        words,
        word_positions,
    )


def _is_content_block(block: Block) -> bool:
    return not block.is_furniture and (block.is_declared or not block.is_links)


def _select_article_blocks(
    blocks: list[Block], in_template: list[bool], copy_share: float
) -> list[int]:
    """Return the indices of the blocks to keep from the region with the most unique text."""
    content_indices = [i for i, block in enumerate(blocks) if _is_content_block(block)]
    region_scores = Counter()
    for i in content_indices:
        block = blocks[i]
        weight = _TEMPLATE_WEIGHT if in_template[i] or block.is_links else 1
        region_scores[block.region] += (
            len(block.text) * weight * _DECLARED_WEIGHT**block.is_declared
        )
    if not region_scores:
        return []
    best_region = max(region_scores, key=region_scores.get)
    region_indices = [i for i in content_indices if blocks[i].region == best_region]
    span_indices = [
        i for i in content_indices if region_indices[0] <= i <= region_indices[-1]
    ]
    unique_indices = [i for i in span_indices if not in_template[i]]
    total_chars, unique_chars = (
        sum(len(blocks[i].text) for i in indices)
        for indices in (span_indices, unique_indices)
    )
    return (
        span_indices
        if total_chars - unique_chars >= copy_share * total_chars
        else unique_indices
    )


def _extend_article(
    kept: list[int], blocks: list[Block], repeat_counts: list[int]
) -> list[int]:
    """Add the unique blocks before and after the article, stopping at the first boilerplate."""
    if not kept:
        return []

    def is_unique_content(index: int) -> bool:
        block = blocks[index]
        same_declaration = block.is_declared == blocks[kept[0]].is_declared
        return (
            same_declaration
            and repeat_counts[index] < 2
            and not block.is_furniture
            and not block.is_links
        )

    preceding = takewhile(is_unique_content, range(kept[0] - 1, -1, -1))
    return sorted(
        [
            *preceding,
            *kept,
            *takewhile(is_unique_content, range(kept[-1] + 1, len(blocks))),
        ]
    )


def _flag_extension_candidates(blocks: list[Block]) -> Iterator[bool]:
    """Yield whether :func:`_extend_article` could add each block, for any choice of article region.

    Extension only adds blocks from other regions, and stays within a run of consecutive content
    blocks that have the same ``is_declared`` value.
    """
    for (is_content, _), run in groupby(
        blocks, lambda b: (_is_content_block(b), b.is_declared)
    ):
        regions = [block.region for block in run]
        yield from [is_content and len(set(regions)) > 1] * len(regions)
