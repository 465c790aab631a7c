"""Tests for license scanning against a brute-force reference and handwritten notices."""

import random
import re

from corate.llm import jobs
from corate.llm.license_rules import BASE_RULES, RULES, parse_rules
from corate.llm.licenses import scan_licenses
from tests.building import read_rows
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "GNU Lesser General Public License": "lgpl",
    "the GNU Affero General Public License, version 3": "agpl-3.0",
    "SPDX-License-Identifier: GPL-2.0 OR BSD-3-Clause": "bsd-3-clause,gpl-2.0",
    "SPDX-License-Identifier: MIT": "mit",
    "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy": "mit",
    "Released under the Frobnicator Community Licence": "unknown",
    "Copyright © 2020. Tous droits réservés.": "copyright,rights-reserved",
    "Er kam mit Lizenz und Apache-Helm; the general public saw a gnu.": "",
    "a permit license, an acc by-law, MİT license": "",
}


def generate_matching_phrase(pattern: str, rng: random.Random) -> str:
    """Generate a random phrase matching a rule's pattern, expanding the innermost groups first."""

    def expand_group(match: re.Match) -> str:
        bounds = {None: "1,1", "?": "0,1"}.get(match[2], match[2])
        repeats = rng.randint(*map(int, re.findall(r"\d+", bounds)))
        return "".join(rng.choice(match[1].split("|")) for _ in range(repeats))

    phrase = pattern.replace("[^ ]+", "word").replace(r"\d", "7")
    phrase = re.sub(r"\[(\w+)\]", lambda match: rng.choice(match[1]), phrase)
    phrase = re.sub(r"([\w ])(\?)", expand_group, phrase)
    while "(" in phrase:
        phrase = re.sub(r"\(\?:([^()]*)\)(\?|\{[\d,]+\}\??)?", expand_group, phrase)
    return phrase


def plain_detections(text: str) -> list[tuple]:
    """Match all rules in normalised text and resolve overlaps, without the keyword prefilter."""
    matches = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()) + 1,
            index,
            rule,
        )
        for index, rule in enumerate([*BASE_RULES, *RULES])
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text)
    ]

    def is_suppressed(start, end, index, rule) -> bool:
        return any(
            (
                other_start < end and start < other_end
                if other_rule.priority > rule.priority
                else other_start <= start
                and end <= other_end
                and (other_start - other_end, other_index) < (start - end, index)
            )
            for other_start, other_end, other_index, other_rule in matches
            if other_rule.priority >= rule.priority
        )

    detections = (candidate for candidate in matches if not is_suppressed(*candidate))
    return sorted(
        (start, end, rule.label, rule.confidence) for start, end, _, rule in detections
    )


def assert_base_findings(findings_df, docs):
    expected = [
        (doc_id, *brute_force.detect_base_licenses(text)) for doc_id, text in docs
    ]
    assert_rows_equal(findings_df.drop("labels", "score", "detections"), expected)


def test_job_finds_all_base_phrases(spark, medium_dir):
    findings_df = jobs.license_findings(spark, medium_dir)
    assert_native_plan(findings_df)
    assert_base_findings(
        findings_df, read_rows(medium_dir, "documents", "doc_id", "text")
    )


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *NOTICES, "CC cc_BY by cc\nby", "mit\u00a0license"]
    texts.append("MIT license; " * 20_000)
    docs = [
        *enumerate(texts),
        (None, "cc by"),
        (1, ""),
        (99, f"{generate_text(1, 50_000)} Apache-License"),
    ]
    assert_base_findings(scan_licenses(documents(spark, docs)), docs)


def test_notice_is_labeled_by_most_specific_rule(spark):
    findings_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    expected = [
        (doc_id, labels, labels != "") for doc_id, labels in enumerate(NOTICES.values())
    ]
    assert_rows_equal(
        findings_df.selectExpr("doc_id", "labels", "score > 0 AND score <= 1"), expected
    )


def test_overlaps_are_resolved_by_priority_and_containment(spark):
    low_priority_rules = parse_rules(
        "long B c d\n inner C d\n twin B c d\n beside D e\n beaten E f g h", 1, 0.2
    )
    rules = [*low_priority_rules, *parse_rules("strong G", 2, 0.9)]
    row = scan_licenses(documents(spark, [(1, "a b c d e f g h")]), rules).first()
    assert row.detections == [
        (1, 4, "long", 0.2),
        (3, 5, "beside", 0.2),
        (6, 7, "strong", 0.9),
    ]
    assert (row.labels, row.score) == ("beside,long,strong", 0.9)


def test_every_rule_labels_its_matching_phrases(spark):
    rng = random.Random(1)
    cases = [
        (rule.label, generate_matching_phrase(rule.pattern, rng))
        for rule in RULES
        for _ in range(8)
    ]
    docs = [(n, f"See: {phrase}.") for n, (_, phrase) in enumerate(cases)]
    labels = dict(
        collect_rows(scan_licenses(documents(spark, docs)).select("doc_id", "labels"))
    )
    assert not {
        case for n, case in enumerate(cases) if case[0] not in labels[n].split(",")
    }


def test_detections_in_concatenated_phrases_match_brute_force(spark):
    rng = random.Random(2)
    rule_samples = (rng.sample(RULES, 8) for _ in range(300))
    texts = [
        " ".join(generate_matching_phrase(rule.pattern, rng) for rule in sample)
        for sample in rule_samples
    ]
    rows = scan_licenses(documents(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row.detections for row in rows] == list(map(plain_detections, texts))


def test_no_rule_can_match_without_its_keywords():
    assert len(RULES) > 200
    for rule in RULES:
        required = re.compile(rule.pattern).pattern
        while "(" in required:
            required = re.sub(r"\([^()]*\)(?:\?|\{[\d,]+\}\??)?", " ", required)
        assert rule.keywords and set(rule.keywords) <= set(required.split()), rule


def test_empty_input(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])
