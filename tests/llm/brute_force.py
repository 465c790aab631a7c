"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(lower_ascii(text))
    starts = range(max(1, len(tokens) - width + 1)) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(docs: list[tuple], width: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` at a Jaccard threshold of 0.8."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}

    def is_similar(a: set, b: set) -> bool:
        overlap = (
            len(a & b) if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) else 0
        )
        return overlap > 0 and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    components = find_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def remove_duplicate_substrings(docs: list[tuple], window: int) -> list[tuple]:
    """Remove repeated n-grams; return ``(doc_id, n_words, n_removed, space-joined kept words)``."""
    seen, results = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for index, word in enumerate(tokens) if index not in removed
        )
        results.append((doc_id, len(tokens), len(removed), deduped_text))
    return results


def quality_counts(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def detect_base_licenses(text: str | None) -> tuple:
    """Match license phrases; return ``(n_words, n_base, first_word, last_word, base_labels)``."""
    phrases = {
        "gpl": "gnu general public license",
        "apache": "apache license",
        "cc-by": "cc by",
        "mit": "mit license",
    }
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for label, phrase in zip(phrases, map(str.split, phrases.values()))
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_embedding_duplicates(
    rows: list[tuple], threshold: float = 0.93
) -> list[tuple]:
    """Return ``(vec_id, n_links, component_id, kept)`` for rows of ``(vec_id, vector, label)``."""
    ids, vectors, labels = zip(*rows)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & np.equal.outer(
        labels, labels
    )
    components = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    degrees = (adjacency.sum(1) - 1).tolist()
    return [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, degrees)
    ]
