import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waybill.llm import jobs
from waybill.llm.quality_rules import (
    Rule,
    apply_quality_rules,
    binomial_cdf,
    calibrate,
    compute_text_signals,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_signals(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def exact_binomial_cdf(successes, trials, probability):
    numerator, denominator = Fraction(str(probability)).as_integer_ratio()
    terms = (
        math.comb(trials, k) * numerator**k * (denominator - numerator) ** (trials - k)
        for k in range(successes + 1)
    )
    return sum(terms) / denominator**trials


def test_signals_match_reference_for_unlabelled_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", "|", "é ", "\r\n"]
    rows = corpus.edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ]
    result = apply_quality_rules(
        corpus.documents(spark, rows), corpus.labels(spark, [])
    )
    expected = [compute_base_signals(*row) for row in rows]
    assert_same_rows(
        collect_rows(result.select(*BASE_COLUMNS, "kept")),
        [(*r, not r[-1]) for r in expected],
    )


def test_signals_plan_has_no_python_operators(spark):
    assert not corpus.get_python_operators(
        compute_text_signals(corpus.documents(spark, [(1, "a")]), "lang")
    )


def test_empty_table(spark):
    labels = corpus.labels(spark, [(1, 1), (None, 0), (2, None)])
    assert apply_quality_rules(corpus.documents(spark, []), labels).count() == 0


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0, 0.1),
        (0, 9, 0.5),
        (9, 9, 0.5),
        (3, 21, 0.2),
        (5, 900, 0.03),
        (380, 4000, 0.1),
    ]
    df = spark.createDataFrame(
        [*cases, (10**8, 10**9, 0.1)], "k long, n long, p double"
    )
    *actual, large_n_cdf = (
        value for (value,) in df.select(binomial_cdf(*df)).collect()
    )
    assert actual == pytest.approx(
        [exact_binomial_cdf(*case) for case in cases], rel=1e-9
    )
    assert large_n_cdf == pytest.approx(0.5, abs=1e-3)


def test_selects_best_significant_cutoff_after_bonferroni_correction(spark):
    rng = random.Random(2)
    cutoffs = [step / 100 for step in range(50, 101)]
    rows = [(i, f"s{i % 20}", rng.randrange(1000), 1000, False) for i in range(12_000)]
    label_by_id = {i: rng.random() < 0.4 for i, *_ in rows}
    signals = spark.createDataFrame(
        rows, "doc_id long, stratum string, hits long, size long, base_failed boolean"
    )
    labels = corpus.labels(spark, [(i, int(value)) for i, value in label_by_id.items()])
    actual = calibrate(
        signals, labels, [Rule("hits", "hits", "size", cutoffs, 0.2)]
    ).collect()

    def find_best_cutoff(stratum):
        stratum_rows = [
            (label_by_id[i], hits / 1000)
            for i, name, hits, *_ in rows
            if name == stratum
        ]
        n_good = sum(is_good for is_good, _ in stratum_rows)
        candidates = []
        for cutoff in cutoffs:
            rejected = Counter(
                is_good for is_good, ratio in stratum_rows if ratio > cutoff
            )
            if exact_binomial_cdf(rejected[True], n_good, 0.2) <= 0.05 / 20:
                candidates.append((rejected[False] - rejected[True], cutoff))
        return max(candidates)

    expected = {f"s{i}": find_best_cutoff(f"s{i}") for i in range(20)}
    assert {row.stratum: row.cutoff for row in actual} == {
        stratum: cutoff for stratum, (gain, cutoff) in expected.items() if gain > 0
    }
    # The ratios are uniformly distributed, so the false rejection rate is 1 - cutoff.
    assert len(actual) > 15 and all(1 - row.cutoff <= 0.2 for row in actual)


def test_rules_apply_only_to_strata_with_enough_labels(spark):
    rows, labels = [], []
    for lang, count in (("en", 400), (None, 400), ("fi", 30)):
        for i in range(count):
            is_low_quality = i % 5 == 0
            text = (" | " if is_low_quality else " ").join(corpus.words(30, len(rows)))
            rows.append((len(rows), text, lang))
            labels += [(rows[-1][0], int(not is_low_quality))] * 2
    result = apply_quality_rules(
        corpus.documents(spark, rows), corpus.labels(spark, labels)
    )
    assert {r.doc_id: r.failed_rules for r in collect_rows(result) if not r.kept} == {
        doc_id: ["symbols"]
        for doc_id, text, lang in rows
        if "|" in text and lang != "fi"
    }


def test_job_on_sample_corpus(spark, corpus_dir):
    actual = collect_rows(jobs.risk_controlled_quality(spark, corpus_dir))
    documents = corpus.read_table_rows(corpus_dir, "documents")
    expected = [compute_base_signals(row["doc_id"], row["text"]) for row in documents]
    assert_same_rows([row[:7] for row in actual], expected)
    good_ids = {
        row["doc_id"]
        for row in corpus.read_table_rows(corpus_dir, "labels")
        if row["quality"]
    }
    rejected_ids = {r.doc_id for r in actual if not r.kept and not r.base_failed}
    assert len(rejected_ids & good_ids) <= 0.05 * len(good_ids)
