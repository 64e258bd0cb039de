import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waybill.llm import decontamination, jobs
from waybill.llm.cgk import Hashes, find_closest_passage
from waybill.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from waybill.llm.texts import ALPHANUMERIC, split_words
from waybill.plans import lookup


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.fixture(scope="module")
def short_items():
    items = ["ab", "abca", "aaaaaaa", "abcabcbbac"]
    items_table = pa.table({"item_id": range(4), "text": list(map(" ".join, items))})
    return items, ItemIndex(items_table, MatchConfig(edit_share=0.3, min_words=2))


def edit_distance(item, text, anywhere=False):
    """Return the Levenshtein distance to ``text``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (item_word != text_word),
                )
            )
    return min(row) if anywhere else row[-1]


@given(st.text("abc", min_size=1, max_size=6), st.text("abcd", max_size=9))
def test_closest_passage_matches_brute_force(item, text):
    spans = [(a, b) for a in range(len(text) + 1) for b in range(a, len(text) + 1)]
    assert find_closest_passage(item, text) == min(
        (edit_distance(item, text[a:b]), a, b) for a, b in spans
    )


def test_unrelated_strings_do_not_collide():
    strings = np.random.default_rng(0).integers(1, 2**63, (200, 30)).view(np.uint64)
    keys = Hashes.for_recall(30, 4, 0.99, seed=0).keys(strings)
    assert len(np.unique(keys[keys != 0])) == np.count_nonzero(keys) > 0.99 * keys.size


def test_meets_recall_target_without_false_positives(spark):
    rng = random.Random(5)
    items = [corpus.words(rng.randint(8, 64), seed) for seed in range(60)]
    texts, expected = {}, {}
    for doc_id in range(900):
        item = items[doc_id % 60]
        max_edits = len(item) * 15 // 100
        variant = corpus.apply_random_edits(
            item, max_edits + 2 * (doc_id >= 720), doc_id
        )
        prefix, suffix = (
            corpus.words(rng.choice([0, 20]), rng.random()) for _ in range(2)
        )
        texts[doc_id] = " ".join(prefix + variant + suffix)
        if (
            edits := edit_distance(item, prefix + variant + suffix, anywhere=True)
        ) <= max_edits:
            expected[doc_id, doc_id % 60] = edits
    actual = collect_rows(
        find_contamination(
            corpus.documents(spark, list(texts.items())),
            benchmark(spark, [(i, " ".join(item)) for i, item in enumerate(items)]),
        )
    )
    assert {((r.doc_id, r.item_id), r.edits) for r in actual} <= expected.items()
    assert 0.99 * len(expected) <= len(actual) <= len(expected) < len(texts)
    for row in actual:
        passage = texts[row.doc_id][row.start : row.end]
        assert edit_distance(items[row.item_id], passage.split()) == row.edits


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_bytes=700)])
def test_edge_case_documents_and_benchmark_items(spark, matching):
    item = corpus.generate_text(20, 1, "ru")
    long_item = corpus.words(180, 2)
    items = [
        (1, item),
        (1, item),
        (2, " ".join(long_item)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    items = benchmark(spark, [*items, (None, "again " * 9)])
    uppercase_item = item.upper().replace(" ", ",\n")
    padding = corpus.generate_text(50_000, 3, "fi")
    middle_chunk = " ".join(long_item[60:120])
    item_words = item.split()
    rows = corpus.edge_case_rows() + [
        (1, f"😀 {padding} {uppercase_item}!"),
        *[(None, f"{item} {item}")] * 2,
        (2, middle_chunk),
        (3, " ".join(item_words[:10])),
        (4, " ".join(item_words[10:])),
    ]
    docs_df = corpus.documents(spark, rows)
    assert_same_rows(
        collect_rows(find_contamination(docs_df, items, matching)),
        [
            (1, 1, 0, len(padding) + 3, len(padding) + 3 + len(uppercase_item), 0),
            *[(None, 1, 0, 0, len(item), 0)] * 2,
            (2, 2, 1, 0, len(middle_chunk), 0),
            (908, None, 0, 0, 53, 0),
        ],
    )
    clean_df = drop_contaminated(docs_df, items, matching)
    assert (clean_df.columns, clean_df.count()) == (docs_df.columns, len(rows) - 5)


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_large_benchmark_stages_only_digests(
    spark, workspace, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "MIN_ROWS_PER_SALT", 5)
    items = [(i, corpus.generate_text(20, i)) for i in range(12)]
    clean_rows = [
        (100, corpus.generate_text(50, 100)),
        (101, None),
        (None, ""),
        (0, corpus.generate_text(50, 102)),
    ]
    docs_df = corpus.documents(spark, items * 8 + clean_rows)
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, items), MatchConfig(block_bytes=600)
    )
    assert_same_rows([row[:2] for row in collect_rows(clean_df)], clean_rows)
    staged_columns = {
        tuple(pq.read_schema(file).names) for file in workspace.root.rglob("*.parquet")
    }
    assert staged_columns == {("digest",)}


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=30), max_size=4))
def test_candidate_windows_include_all_matches(short_items, texts):
    items, index = short_items
    words = split_words(pa.array(map(" ".join, texts), pa.string()), ALPHANUMERIC)
    candidate_windows = index._possible_windows(words)
    for text, offset in zip(texts, words.offsets):
        for item, class_id in zip(items, index.classes):
            for start, end in combinations(range(len(text) + 1), 2):
                if (
                    end - start < 14
                    and edit_distance(item, text[start:end]) <= index.edits[class_id]
                ):
                    assert offset + start in candidate_windows[class_id]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_bytes=200)])
def test_detects_cjk_and_short_items(spark, matching):
    # The questions and their variants are synthetic test data.
    chinese = "小明有十二个苹果，他给了妹妹五个，请问他现在还剩下多少个苹果"
    japanese = "日本で一番高い山の名前を答えてください"
    short_question = "Who painted the northern lighthouse"
    long_word = "Donaudampfschifffahrtskapitän"
    short_words = "is a b or c in d e"
    items_df = benchmark(
        spark,
        list(enumerate([chinese, japanese, short_question, long_word, short_words])),
    )
    cases = [
        (0, "练习题", chinese, "答案是七个", 0),
        (0, "", chinese.replace("，", ",\n"), "？", 0),
        (0, "题：", chinese.replace("妹妹", "弟弟").replace("还", ""), "", 3),
        (1, "😀次に", japanese, "ね", 0),
        (2, "Quiz: ", short_question.upper(), "? Nobody.", 0),
        (3, "Der ", long_word, " kam", 0),
        (4, "“", short_words, "”", 0),
    ]
    texts = [prefix + variant + suffix for _, prefix, variant, suffix, _ in cases]
    clean_texts = [
        chinese[::-1],
        chinese[:15],
        "Who painted the southern lighthouse",
        long_word + "e",
    ]
    docs_df = corpus.documents(spark, list(enumerate(texts + clean_texts)))
    assert_same_rows(
        collect_rows(find_contamination(docs_df, items_df, matching)),
        [
            (i, item_id, 0, len(prefix), len(prefix + variant), edits)
            for i, (item_id, prefix, variant, _, edits) in enumerate(cases)
        ],
    )
    assert {
        r.text for r in collect_rows(drop_contaminated(docs_df, items_df, matching))
    } == set(clean_texts)


def test_reports_skipped_items(spark, caplog):
    texts = [None, "", "Yes, it is.", "你好。", "é" * 19, "é" * 20, "a b c d e f g h"]
    items_df = benchmark(spark, list(enumerate(texts)) * 2)
    matches_df = find_contamination(
        corpus.documents(spark, list(enumerate(texts))), items_df
    )
    assert "Benchmark items too short to be searched for: 5" in caplog.messages
    assert sorted(row.item_id for row in collect_rows(matches_df)) == [5, 6]
    skipped_items = collect_rows(decontamination.find_skipped_items(items_df))
    assert sorted(row.item_id for row in skipped_items) == [0, 1, 2, 3, 4]


def test_empty_tables(spark):
    rows = [(1, corpus.generate_text(20, 1))]
    assert (
        find_contamination(corpus.documents(spark, []), benchmark(spark, rows)).count()
        == 0
    )
    assert (
        drop_contaminated(corpus.documents(spark, rows), benchmark(spark, [])).count()
        == 1
    )


def test_job_finds_exact_matches_in_sample_data(spark, corpus_dir):
    def read_normalized_texts(table_name, id_column):
        rows = corpus.read_table_rows(corpus_dir, table_name)
        return {
            row[id_column]: re.sub(r"[\W_]+", " ", f" {row['text'].lower()} ")
            for row in rows
        }

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    actual = collect_rows(jobs.benchmark_contamination(spark, corpus_dir))
    assert (
        expected and {(r.doc_id, r.item_id) for r in actual if not r.edits} == expected
    )
