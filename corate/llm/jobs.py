"""Job entry points that take ``(spark, data_dir)`` and run a corpus operator on a full table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import (
    byte_bpe,
    embedding_duplicates,
    html_extraction,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality,
    substrings,
)
from corate.llm.bayes_lsh import MinHashTest
from corate.llm.columns import text_or_empty
from corate.llm.tables import read_table, get_tokenizer_path
from corate.llm.toxicity import ToxicityModel

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SEPARATOR_ID = 1
TOXICITY_THRESHOLD = 0.3
# Spark redacts config values from its listings when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.corate.pseudonym.secret"
INSECURE_DEFAULT_KEY = "public key for trial runs"


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (four-word shingles, Jaccard >= 0.8)."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        docs, MinHashTest(shingle_words=4)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows; report each document's removals and remaining-text digest."""
    deduplicated = substrings.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "removed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language profile and keep/drop decision."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and a list of the replacements."""
    return pii.find_pseudonyms(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Read ``PSEUDONYM_KEY_CONF`` from the session config.

    If it is unset, fall back to a publicly known key, which lets anyone reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set; using a public key", PSEUDONYM_KEY_CONF
        )
    return key or INSECURE_DEFAULT_KEY


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group within its label (cosine >= 0.93)."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_duplicates.embedding_duplicate_groups(embeddings)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; report the token count and digests of the IDs and text."""
    ranks_path = get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    encoded = byte_bpe.encode_documents(
        read_table(spark, data_dir, "documents"), ranks_path
    )
    return byte_bpe.decode_documents(encoded, ranks_path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels, then score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = ToxicityModel.fit(docs, labels.filter(~_is_held_out())).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(docs, tokenizer_path, SEPARATOR_ID)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
