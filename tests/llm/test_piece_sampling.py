import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from tests.compare import collect_rows
from tests.llm import corpus
from waybill.llm import jobs
from waybill.llm.piece_lattice import Vocabulary
from waybill.llm.piece_sampling import decode, sample_segmentations

TOY_PIECES = dict(
    enumerate([b" ", b"a", b"b", b" a", b"ab", b"ba", b" ab", b"aba"], 256)
)
TOY_LOG_PROBS = np.log([0.001] * 256 + [0.2, 0.3, 0.25, 0.1, 0.1, 0.05, 0.03, 0.02])
TOY_VOCABULARY = Vocabulary.of(TOY_PIECES, TOY_LOG_PROBS, list(range(256)), b" ")


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def enumerate_toy_segmentations(text):
    """Map every toy-vocabulary segmentation of ``text`` to its probability."""

    def segment(suffix):
        matches = [
            (i, piece) for i, piece in TOY_PIECES.items() if suffix.startswith(piece)
        ]
        return [
            (i, *tail) for i, piece in matches for tail in segment(suffix[len(piece) :])
        ] or [()]

    weights = {
        ids: math.exp(TOY_LOG_PROBS[list(ids)].sum())
        for ids in segment(b" " + text.encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_excess_sample_count_returns_each_segmentation_once(spark):
    expected = enumerate_toy_segmentations("aba ab")
    rows = [(doc_id, "aba ab") for doc_id in range(10)]
    actual = collect_rows(
        sample_segmentations(corpus.documents(spark, rows), TOY_VOCABULARY, 99, alpha=1)
    )
    assert Counter(tuple(r.ids) for r in actual) == dict.fromkeys(expected, 10)
    assert [math.exp(r.log_prob) for r in actual] == pytest.approx(
        [expected[*r.ids] for r in actual]
    )
    assert {r.log_inclusion for r in actual} == {0}


def test_samples_without_replacement_with_unbiased_weights(spark):
    probs = enumerate_toy_segmentations("ab aba")
    trials = 12_000
    documents = spark.range(trials).selectExpr("id as doc_id", "'ab aba' as text")
    actual = collect_rows(
        sample_segmentations(documents, TOY_VOCABULARY, samples=3, alpha=1)
    )
    counts = Counter((r.sample_no, *r.ids) for r in actual)
    weights = defaultdict(float)
    for row in actual:
        weights[*row.ids] += math.exp(row.log_prob - row.log_inclusion) / trials

    def draw_prob(sample_no, ids, drawn=()):
        remaining_mass = 1 - sum(probs[other] for other in drawn)
        if not sample_no:
            return probs[ids] / remaining_mass
        others = probs.keys() - {ids, *drawn}
        return sum(
            probs[o] / remaining_mass * draw_prob(sample_no - 1, ids, (*drawn, o))
            for o in others
        )

    for ids, prob in probs.items():
        for sample_no in range(3):
            expected = trials * draw_prob(sample_no, ids)
            assert abs(counts[sample_no, *ids] - expected) < 4.5 * math.sqrt(expected)
        assert weights[ids] == pytest.approx(prob, abs=4.5 * math.sqrt(prob / trials))


def test_edge_cases_round_trip_regardless_of_partitioning(spark, vocabulary, library):
    rows = corpus.edge_case_rows() + [(1, "  two spaces\r\n" + " " * 40 + "<s> <0x41>")]
    documents = corpus.documents(spark, rows)
    samples = sample_segmentations(documents, vocabulary)
    actual = collect_rows(samples.withColumn("text", decode("ids", vocabulary)))
    assert Counter((r.doc_id, r.text) for r in actual if r.sample_no == 0) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert all(r.round_trip and library.decode(r.ids) == r.text for r in actual)
    assert [r[1:5] for r in actual if r.doc_id in (901, 902)] == [(0, [], 0, 0)] * 2
    assert len({tuple(r.ids) for r in actual if r.doc_id == 909}) == 3
    repartitioned = collect_rows(
        sample_segmentations(documents.repartition(5), vocabulary)
    )
    assert Counter(repr(r[:5]) for r in repartitioned) == Counter(
        repr(r[:5]) for r in actual
    )


def test_different_seeds_produce_different_samples(spark, vocabulary):
    documents = corpus.documents(spark, [(1, corpus.generate_text(80, 1))])
    first, second = (
        sample_segmentations(documents, vocabulary, seed=s).first() for s in (1, 2)
    )
    assert first.ids != second.ids


def test_decode_handles_unicode_nulls_and_invalid_ids(spark, vocabulary, library):
    text = " Grüße,\n世界 🦜"
    invalid_ids = [None, -1, 10**6, library.piece_to_id("<0xC3>")]
    id_lists = [library.encode(text, add_bos=True, add_eos=True), None, [], invalid_ids]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    decoded = [value for (value,) in df.select(decode("ids", vocabulary)).collect()]
    assert decoded == [text, None, "", "\ufffd" * 4]


def test_empty_table(spark, vocabulary):
    assert sample_segmentations(corpus.documents(spark, []), vocabulary).count() == 0


def test_job_on_sample_corpus(spark, corpus_dir, library):
    texts = {
        row["doc_id"]: row["text"]
        for row in corpus.read_table_rows(corpus_dir, "documents")
    }
    actual = collect_rows(jobs.sampled_segmentations(spark, corpus_dir))
    assert {(r.doc_id, library.decode(r.ids)) for r in actual} == set(texts.items())
    assert len({(r.doc_id, *r.ids) for r in actual}) == len(actual) > 2.9 * len(texts)
