import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_rows
from tests.llm import corpus
from waybill.llm import jobs, quality_classifier
from waybill.llm.attention import NetworkWeights, fit, forward, compute_gradients
from waybill.llm.passages import PASSAGE_WORDS, extract_passage_features
from waybill.llm.quality_classifier import QualityClassifier


def generate_text_with_spam(seed, num_passages, spam_index):
    """Generate text in which the passage at ``spam_index`` is spam."""
    words = corpus.words(num_passages * PASSAGE_WORDS, seed)
    spam_slice = slice(spam_index * PASSAGE_WORDS, (spam_index + 1) * PASSAGE_WORDS)
    words[spam_slice] = [f"{word.upper()}$$" for word in words[spam_slice]]
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rows = [(i, corpus.generate_text(4 * PASSAGE_WORDS, i)) for i in range(1, 120, 2)]
    rows += [(i, generate_text_with_spam(i, 4, i % 3)) for i in range(0, 120, 2)]
    labels = [(i, i % 2) for i in range(120)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (909, None),
        (901, 1),
    ]
    return corpus.documents(spark, rows + corpus.edge_case_rows()), corpus.labels(
        spark, labels
    )


@pytest.fixture(scope="module")
def classifier(training):
    return QualityClassifier.train(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 1.0])
    bags = extract_passage_features(
        pa.array([corpus.generate_text(130, 1), generate_text_with_spam(2, 3, 1), ""])
    )
    network = NetworkWeights(
        *(rng.normal(0, 0.3, w.shape) for w in fit(bags, labels[:0], 0))
    )

    def compute_loss(name, delta):
        scores = forward(
            network._replace(**{name: getattr(network, name) + delta}), bags
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in compute_gradients(network, bags, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=0
        )


def test_passage_features_are_independent_of_batching():
    texts = ["a b a b", "a b", "b", "", " ", "b é"] + [
        text or "" for _, text in corpus.edge_case_rows()
    ]
    unbatched = [extract_passage_features(pa.array([text])).features for text in texts]
    assert np.array_equal(
        extract_passage_features(pa.array(texts)).features, np.vstack(unbatched)
    )


def test_attention_detects_trailing_spam_passage_in_longer_text(spark, classifier):
    rows = [
        (0, generate_text_with_spam(500, 12, 11)),
        (1, corpus.generate_text(12 * PASSAGE_WORDS, 500)),
    ]
    spam, clean = sorted(collect_rows(classifier.score(corpus.documents(spark, rows))))
    assert spam.score < 0.5 < clean.score
    assert np.argmax(spam.attention) == 11 and sum(spam.attention) == pytest.approx(1)


def test_reloaded_model_handles_edge_cases(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path))
    documents = corpus.documents(spark, corpus.edge_case_rows())
    actual = collect_rows(QualityClassifier.load(spark, str(tmp_path)).score(documents))
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(corpus.edge_case_rows()) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert (scores[901], scores[909]) == pytest.approx((scores[902], scores[2**63 - 1]))
    filtered = classifier.keep_good(documents)
    assert filtered.columns == documents.columns
    assert filtered.count() == sum(row.score >= 0.5 for row in actual)


def test_training_sample_is_bounded_and_deterministic(training, monkeypatch):
    samples = []
    monkeypatch.setattr(
        quality_classifier, "fit", lambda bags, *_: samples.append(bags)
    )
    documents, labels = training
    QualityClassifier.train(documents, labels, max_documents=30)
    QualityClassifier.train(documents.repartition(5), labels, max_documents=30)
    QualityClassifier.train(documents, labels, max_passages=50)
    assert len(samples[0].offsets) == 31 and 46 < len(samples[2].features) <= 50
    assert np.array_equal(samples[0].features, samples[1].features)


def test_empty_training_set_produces_neutral_scores(spark, training):
    empty_df = corpus.documents(spark, [])
    untrained = QualityClassifier.train(empty_df, training[1])
    assert untrained.score(empty_df).count() == 0
    assert {row.score for row in collect_rows(untrained.score(training[0]))} == {0.5}


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in corpus.read_table_rows(corpus_dir, "labels")
    }
    actual = collect_rows(jobs.attention_quality(spark, corpus_dir))
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in actual
    )
    for quality in (0, 1):
        held_out = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out]) >= 0.85
