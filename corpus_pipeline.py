"""Transform raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. See the operator that each stage calls for how it handles
nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from corate.llm import jobs, near_duplicates, packing, pii, quality, substrings
from corate.llm.tables import read_table, get_tokenizer_path
from corate.scale.scratch import RollingCheckpoint, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or unlike prose in their language."""
    return quality.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of twenty or more words, keeping the first occurrence."""
    return substrings.drop_repeated_passages(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with pseudonyms, using the session's key."""
    return pii.pseudonymise(docs, jobs.get_pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences; return segments with their ids."""
    return packing.pack_documents(
        docs, get_tokenizer_path(jobs.PACKING_TOKENIZER_FILE), jobs.SEPARATOR_ID
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Each stage's output is checkpointed as Parquet in the shared directory and read back. The
    previous checkpoint and the stage's own scratch tables are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
