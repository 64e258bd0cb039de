import math
import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waybill.llm import jobs
from waybill.llm.license_templates import PHRASES, TEMPLATES
from waybill.llm.licenses import scan_licenses


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def mentions(text):
    words = tokenize(text)
    phrases = [(label, tokenize(phrase)) for label, phrase in PHRASES]
    positions = range(len(words))
    return [
        (label, i)
        for i in positions
        for label, p in phrases
        if words[i : i + len(p)] == p
    ]


def matches(text, templates, threshold):
    """Find matches by brute force, checking bigram containment for every block and template."""
    words = tokenize(text)
    tokenized_templates = [tokenize(template) for _, template in templates]
    stride = math.ceil(1.25 * max(map(len, tokenized_templates)))
    results = []
    template_bigrams = [set(pairwise(template)) for template in tokenized_templates]
    for start in range(0, max(len(words) - 1 - stride, 1), stride):
        block = words[start : start + 2 * stride + 1]
        for template_id, bigrams in enumerate(template_bigrams):
            containment = Fraction(
                len(bigrams.intersection(pairwise(block))), len(bigrams)
            )
            if containment >= Fraction(str(threshold)):
                label = templates[template_id][0]
                results.append(
                    (start, start + len(block), template_id, label, float(containment))
                )
    return results


def assert_matches_brute_force(spark, rows, templates, threshold):
    actual = collect_rows(
        scan_licenses(corpus.documents(spark, rows), templates, containment=threshold)
    )
    assert_same_rows(
        [
            (*r[:2], *(repr([tuple(x.values()) for x in column]) for column in r[2:]))
            for r in actual
        ],
        [
            (
                i,
                len(tokenize(t)),
                repr(mentions(t)),
                repr(matches(t, templates, threshold)),
            )
            for i, t in rows
        ],
    )
    return actual


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def generate_text(num_words):
        return " ".join(rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 1], k=num_words))

    templates = [(f"t{i % 7}", generate_text(rng.randint(2, 14))) for i in range(20)]
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(120)]
    assert any(
        row.matches
        for row in assert_matches_brute_force(spark, rows, templates, threshold)
    )


def test_edge_case_rows_and_line_wrapped_reworded_notice(spark):
    notice = (
        " * REDISTRIBUTION and use in source and binary\n * forms, with or without changes, are\n"
        " * permitted provided that the following conditions\n * are met:"
    )
    rows = corpus.edge_case_rows() + [
        (1, f"{corpus.generate_text(20_000, 1)}\n{notice}"),
        (2, "ends in MIT"),
        (
            3,
            "License comes next; MIT-license, Apache_License and GENERAL public\nlicense",
        ),
        *[(None, "All rights reserved.")] * 2,
    ]
    actual = assert_matches_brute_force(spark, rows, TEMPLATES, 0.8)
    labels = {(row.doc_id, match["label"]) for row in actual for match in row.matches}
    assert labels == {(1, "bsd"), (None, "all-rights-reserved")}


def test_empty_table(spark):
    assert scan_licenses(corpus.documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, corpus_dir):
    def build_expected_row(doc_id, text):
        phrase_hits = mentions(text)
        template_hits = matches(text, TEMPLATES, 0.8)
        positions = [pos for _, pos in phrase_hits]
        phrase_labels = {label for label, _ in phrase_hits}
        labels = (
            ",".join(sorted(group))
            for group in (phrase_labels, phrase_labels | {m[3] for m in template_hits})
        )
        position_bounds = min(positions, default=None), max(positions, default=None)
        score = max((m[4] for m in template_hits), default=0.0)
        return (
            doc_id,
            len(tokenize(text)),
            len(phrase_hits),
            *position_bounds,
            *labels,
            score,
        )

    assert_same_rows(
        collect_rows(jobs.license_containment(spark, corpus_dir)),
        [
            build_expected_row(row["doc_id"], row["text"])
            for row in corpus.read_table_rows(corpus_dir, "documents")
        ],
    )
