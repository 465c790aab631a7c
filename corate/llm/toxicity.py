"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Labelled data mention some groups mostly in abusive text, so a plain classifier learns to flag
their names. Here every labelled sentence with an identity term is paired with copies in which the
term is swapped, and the score difference between them is part of the loss.

A text's features are its lower-case words, their byte prefixes, which approximate stems, and
whether each occurs more than once. Spark counts them, selects the predictive ones and builds the
design matrix and swaps. Only that bounded matrix is collected and fitted. Scoring is one pass
without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from corate.functions.numeric import sum_or_zero
from corate.llm.batches import split_batches, run_bounds
from corate.llm.columns import text_or_empty
from corate.llm.counterfactuals import (
    IDENTITY_GROUPS,
    IdentityGroups,
    generate_counterfactuals,
)
from corate.llm.paired_logistic import (
    Penalties,
    CounterfactualSwap,
    fit_weights,
    sigmoid,
)
from corate.llm.words import Words, encode_utf8
from corate.scale.scratch import materialize, scratch_scope

STEM_BYTES = (4, 5, 6, 7)
# Log-likelihood gain a feature must exceed to be selected; rarely reached by chance.
MIN_G_STATISTIC = 7.0

_WORD_BYTES = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))
_BITMAP_SIZE = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model: the hashes of positively weighted features, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_features: int = 4096,
        penalties: Penalties = Penalties(),
        groups: IdentityGroups = IDENTITY_GROUPS,
    ) -> "ToxicityModel":
        """Train on ``(doc_id, text)`` and ``(doc_id, toxic)``; other columns are ignored.

        At most ``max_examples`` labelled documents are sampled by a hash of their id. They are
        collected to the driver as one bit for each of at most ``max_features`` features.

        Labels with a null id or value are ignored. Examples are deduplicated by id and by text;
        conflicting labels resolve to toxic. Without any labels, all scores are 0.1.
        """
        with scratch_scope(docs.sparkSession):
            examples = materialize(
                _sample_training_examples(docs, labels, max_examples)
            )
            features = _select_toxic_features(examples, max_features)
            rows_by_feature, targets = _build_design_matrix(examples, features)
            swaps = _build_counterfactual_swaps(examples, features, groups)
        weights, bias = fit_weights(rows_by_feature, targets, swaps, penalties)
        return cls(features[weights > 0], weights[weights > 0], bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)``, the toxicity probability, for each ``(doc_id, text)`` row.

        The score is computed from the full text and depends on nothing else. A null or empty text
        gets the minimum score.
        """
        features = self.features
        weights = self.weights
        bias = self.bias

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = _FeatureIndex(features)
            for batch in split_batches(batches, "text"):
                text_indices, feature_indices = index.find(batch["text"])
                logits = (
                    np.bincount(text_indices, weights[feature_indices], len(batch))
                    + bias
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(logits)}
                )

        schema = StructType([docs.schema["doc_id"]]).add("score", DoubleType())
        return docs.select("doc_id", "text").mapInArrow(score_batches, schema)


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and an even-valued hash for each occurrence of a word or stem."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    words = Words.of(encode_utf8(normalized), _WORD_BYTES)
    text_indices = [np.repeat(np.arange(len(texts)), words.counts)]
    hashes = [words.hashes()]
    for size in STEM_BYTES:
        has_stem = np.flatnonzero(words.ends - words.starts >= size)
        words = words._replace(starts=words.starts[has_stem], ends=words.ends[has_stem])
        text_indices.append(text_indices[-1][has_stem])
        hashes.append(words.hashes(seed=size, prefix=size))
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64) << 1


def _features(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature) pairs. An odd-valued feature marks a repeated term."""
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(text_indices << 32 | hash_indices)
    bounds = run_bounds(pairs)
    text_indices = pairs[bounds[:-1]] >> 32
    features = unique_hashes[pairs[bounds[:-1]] & 0xFFFFFFFF]
    is_repeated = np.diff(bounds) > 1
    return np.append(text_indices, text_indices[is_repeated]), np.append(
        features, features[is_repeated] + 1
    )


class _FeatureIndex:
    """Looks up the selected features in texts, using a bitmap to prefilter most other hashes."""

    def __init__(self, features: np.ndarray) -> None:
        self._features = pa.array(features)
        self._may_hold = np.zeros(_BITMAP_SIZE, bool)
        self._may_hold[features >> 1 & _BITMAP_SIZE - 1] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, feature index) pairs for the features in each text."""
        text_indices, hashes = _extract_hashed_features(texts)
        candidates = np.flatnonzero(self._may_hold[hashes >> 1 & _BITMAP_SIZE - 1])
        text_indices, features = _features(text_indices[candidates], hashes[candidates])
        feature_indices = pc.index_in(features, self._features).fill_null(-1).to_numpy()
        return text_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    any_toxic = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    valid_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(any_toxic)
    )


def _select_toxic_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select features that occur mostly in toxic texts, ordered by descending G statistic."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            text_indices, text_features = _features(
                *_extract_hashed_features(batch["text"])
            )
            features, feature_indices = np.unique(text_features, return_inverse=True)
            is_toxic = batch["toxic"].to_numpy()[text_indices] == 1
            by_label = {
                "toxic": feature_indices[is_toxic],
                "clean": feature_indices[~is_toxic],
            }
            counts = {
                label: np.bincount(by_label[label], minlength=len(features))
                for label in by_label
            }
            yield pa.record_batch({"feature": features} | counts)

    total, total_toxic = examples.agg(F.count("*"), sum_or_zero("toxic")).first()
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(*counts: Column) -> Column:
        terms = [
            F.when(n > 0, n * F.log(n)).otherwise(0.0) for n in (*counts, sum(counts))
        ]
        return sum(terms[:-1]) - terms[-1]

    total_toxic, total_clean = F.lit(total_toxic), F.lit(total - total_toxic)
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    gain = split_log_likelihood - log_likelihood(total_toxic, total_clean)
    selected = (
        examples.mapInArrow(
            count_features, "feature BIGINT, toxic BIGINT, clean BIGINT"
        )
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic > clean)
            & (toxic * total_clean > clean * total_toxic)
            & (gain > MIN_G_STATISTIC)
        )
        .orderBy(gain.desc(), "feature")
        .limit(limit)
    )
    return np.array([row["feature"] for row in selected.collect()], np.int64)


def _build_design_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the row indices containing each feature, and the labels, in deterministic order."""
    bytes_per_row = len(features) // 8 + 1

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _FeatureIndex(features)
        for batch in split_batches(batches, "text"):
            has_feature = np.zeros((len(batch), 8 * bytes_per_row), bool)
            has_feature[index.find(batch["text"])] = True
            bits = [
                row.tobytes()
                for row in np.packbits(has_feature, axis=1, bitorder="little")
            ]
            yield pa.record_batch({"toxic": batch["toxic"], "bits": bits})

    table = examples.mapInArrow(pack_features, "toxic INT, bits BINARY").toArrow()
    table = table.sort_by([("toxic", "ascending"), ("bits", "ascending")])
    bits = (
        np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
        .reshape(-1, bytes_per_row)
        .T.copy()
    )
    rows_by_feature = [
        np.flatnonzero(bits[i // 8] >> i % 8 & 1) for i in range(len(features))
    ]
    return rows_by_feature, table["toxic"].to_numpy().astype(float)


def _build_counterfactual_swaps(
    examples: DataFrame, features: np.ndarray, groups: IdentityGroups
) -> list[CounterfactualSwap]:
    """Aggregate the features that counterfactuals remove and add. Weights sum to one per mention.

    Only features of the two swapped terms can differ, so ``groups`` bounds the size of the result.
    """

    def diff_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _FeatureIndex(features)
        indices_type = pa.list_(pa.int64())
        schema = pa.schema(
            {"lost": indices_type, "gained": indices_type, "weight": pa.float64()}
        )
        for batch in split_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            mentions = [
                mention
                for text in texts
                for mention in generate_counterfactuals(text, groups)
            ]
            sentences = [
                sentence
                for original, variants in mentions
                for sentence in (original, *variants)
            ]
            feature_sets = {sentence: set() for sentence in sentences}
            for sentence_index, feature_index in zip(
                *index.find(pa.array(sentences, pa.string()))
            ):
                feature_sets[sentences[sentence_index]].add(int(feature_index))
            pairs = [
                (feature_sets[original], feature_sets[variant], len(variants))
                for original, variants in mentions
                for variant in variants
            ]
            swaps = (
                CounterfactualSwap(sorted(old - new), sorted(new - old), 1 / n)
                for old, new, n in pairs
            )
            yield pa.RecordBatch.from_pylist([swap._asdict() for swap in swaps], schema)

    feature_diffs = examples.mapInArrow(
        diff_features, "lost ARRAY<BIGINT>, gained ARRAY<BIGINT>, weight DOUBLE"
    )
    totals = feature_diffs.groupBy("lost", "gained").agg(F.round(F.sum("weight"), 6))
    return sorted(CounterfactualSwap(*row) for row in totals.collect())
