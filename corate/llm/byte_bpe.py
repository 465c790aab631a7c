"""Byte-level BPE encoding and decoding by tree reduction; see :mod:`~corate.llm.bpe_monoid`.

A typical document is encoded within one task, without a shuffle. A very long one would cause a
straggler, so it is split into spans that are encoded in parallel and merged by grouped
aggregations. Merging is associative, so the shape of the tree does not affect the token ids.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from corate.llm.batches import split_batches
from corate.llm.bpe_monoid import Decoder, Encoder, read_ranks
from corate.llm.columns import document_key, text_or_empty

# Maximum characters per span, about 0.1 seconds of work. Longer texts are split across tasks.
SPAN_CHARS = 2**18
# Number of spans merged per group, before a final step merges all groups of the document.
FAN_IN = 64


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each ``(doc_id, text)`` row as ``(doc_id, ids)`` using a ``.tiktoken`` ranks file.

    ``ids`` holds little-endian unsigned 32-bit integers that match tiktoken's ``encode_ordinary``
    with the GPT-2 split pattern. Null or empty text produces no tokens. ``doc_id`` may be null or
    duplicated, and other input columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    is_long = F.octet_length("text") > SPAN_CHARS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in split_batches(batches, "text"):
            ids = [b"".join(encoder.encode(text)) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    schema = StructType([docs.schema["doc_id"]]).add("ids", BinaryType())
    encoded_short_docs = texts.filter(~is_long).mapInArrow(encode, schema)
    return encoded_short_docs.union(_encode_in_spans(texts.filter(is_long), ranks))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    The output is binary because a partial encoding may end inside a multi-byte character. Null
    ``ids`` are treated as empty, and out-of-vocabulary ids, such as separators, are skipped.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ranks.value)
        for batch in split_batches(batches, "ids"):
            decoded = [decoder.decode(ids or b"") for ids in batch["ids"].to_pylist()]
            yield batch.append_column("decoded", pa.array(decoded))

    return encoded.mapInArrow(
        decode, StructType([*encoded.schema]).add("decoded", BinaryType())
    )


def _encode_in_spans(texts: DataFrame, ranks: Broadcast) -> DataFrame:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks.value)
        for spans in batches:
            yield _to_arrow_array(encoder.encode(span.as_py()) for span in spans)

    def merge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks.value)
        for groups in batches:
            yield _to_arrow_array(encoder.reduce(group.as_py()) for group in groups)

    encode_udf, merge_udf = (
        F.arrow_udf(func, "ARRAY<BINARY>") for func in (encode, merge)
    )
    spans = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{SPAN_CHARS}}}"), 0)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = (
        texts.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(spans).alias("place", "span"))
        .groupBy("key", "place", "span")
        .agg(F.count("*").alias("copies"))
        .repartition(n_partitions, "key", "place")
        .select("key", "copies", "place", encode_udf("span").alias("pieces"))
    )
    ordered_pieces = F.sort_array(F.collect_list(F.struct("place", "pieces")))["pieces"]
    for parent in (F.expr(f"place div {FAN_IN}"), F.lit(0)):
        nodes = (
            nodes.groupBy("key", "copies", parent.cast("bigint").alias("parent"))
            .agg(ordered_pieces.alias("children"))
            .select("key", "copies", "parent", merge_udf("children"))
            .toDF("key", "copies", "place", "pieces")
        )
    concat_udf = F.arrow_udf(_concatenate, BinaryType())
    documents = nodes.select("key.doc_id", concat_udf("pieces").alias("ids"), "copies")
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return documents.withColumn("copy", copy_index).select("doc_id", "ids")


def _to_arrow_array(encodings: Iterator[list[bytes]]) -> pa.Array:
    return pa.array(encodings, pa.list_(pa.binary()))


def _concatenate(pieces: pa.Array) -> pa.Array:
    return pa.array(
        (b"".join(doc_pieces.as_py()) for doc_pieces in pieces), pa.binary()
    )
