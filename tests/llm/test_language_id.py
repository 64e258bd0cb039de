import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waybill.llm import jobs
from waybill.llm.language_id import LanguageModel, fit_mixtures


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, corpus.generate_text(200, i, lang), lang)
        for i in range(30)
        for lang in corpus.SYLLABLES
    ]
    invalid_rows = [(1, "no label", None), (2, None, "xx"), (None, "1234", "xx")]
    return LanguageModel.train(corpus.documents(spark, rows + invalid_rows))


def test_em_finds_maximum_likelihood_weights():
    likelihoods = np.random.default_rng(0).random((60, 2)) ** 4
    language_mask = np.ones((1, 2), bool)
    weights, log_likelihoods = fit_mixtures(
        likelihoods, np.array([0, 60]), np.array([0]), language_mask
    )
    grid = [
        (np.log(likelihoods @ [p, 1 - p]).sum(), p) for p in np.linspace(0, 1, 1001)
    ]
    assert (log_likelihoods[0], weights[0, 0]) == pytest.approx(max(grid), abs=0.005)


def test_estimates_language_proportions_in_multilingual_text(spark, model):
    word_counts = [
        {"en": 400},
        {"fi": 300, "en": 100},
        {"en": 9000, "ru": 700, "fi": 300},
    ]
    segments = [
        {lang: corpus.generate_text(n, 77, lang) for lang, n in counts.items()}
        for counts in word_counts
    ]
    rows = [(i, " ".join(texts.values())) for i, texts in enumerate(segments)]
    for row in collect_rows(model.identify(corpus.documents(spark, rows))):
        total_bytes = len(rows[row.doc_id][1].encode())
        expected = {
            lang: len(text.encode()) / total_bytes
            for lang, text in segments[row.doc_id].items()
        }
        actual = {entry["lang"]: entry["share"] for entry in row.languages}
        assert list(actual) == list(expected) and actual == pytest.approx(
            expected, abs=0.02
        )
        assert row.score == actual[row.lang_pred] == max(actual.values())


def test_penalty_controls_secondary_language_detection(spark, model):
    text = f"{corpus.generate_text(300, 1)} {corpus.generate_text(12, 2, 'fi')}"
    docs_df = corpus.documents(spark, [(1, text)])
    assert [len(model.identify(docs_df, p).first().languages) for p in (5, 500)] == [
        2,
        1,
    ]


def test_edge_case_rows(spark, model):
    assert model.languages == ("en", "fi", "ru")
    rows = corpus.edge_case_rows() + [(1, "😀 © — 12"), (2, "Н")]
    docs_df = corpus.documents(spark, rows)
    predictions = collect_rows(model.identify(docs_df))
    assert_same_rows(
        [(r.doc_id, r.lang_pred != "und", 0 < r.score <= 1) for r in predictions],
        [(i, *[any(map(str.isalpha, text or ""))] * 2) for i, text in rows],
    )
    repartitioned_predictions = collect_rows(model.identify(docs_df.repartition(7)))
    assert_same_rows(
        [r[:3] for r in repartitioned_predictions], [r[:3] for r in predictions]
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    assert loaded.languages == model.languages and np.array_equal(
        loaded.log_probs, model.log_probs
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = corpus.documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    predictions = collect_rows(LanguageModel.train(docs_df).identify(docs_df))
    assert [row[1:3] for row in predictions] == [("aa", 1.0)] * 2


def test_empty_table(spark, model):
    empty_df = corpus.documents(spark, [])
    assert model.identify(empty_df).count() == 0
    predictions_df = LanguageModel.train(empty_df).identify(
        corpus.documents(spark, [(1, "words")])
    )
    assert tuple(predictions_df.first()) == (1, "und", 0.0, [])


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in corpus.read_table_rows(corpus_dir, "documents")
    }
    predictions = collect_rows(jobs.language_mixtures(spark, corpus_dir))
    assert (
        np.mean([r.lang_pred == labels[r.doc_id] for r in predictions if r.held_out])
        >= 0.95
    )
