from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm import corpus
from waybill.llm.jobs import load_vocabulary
from waybill.llm.piece_sampling import decode
from waybill.plans.workspace import stage

BENCHMARK_ITEM = corpus.generate_text(30, "item")


def write_tables(data_dir, rows, labels):
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    tables = {
        "documents": corpus.table(rows),
        "labels": pa.table([list(labels), list(labels.values())], schema=label_schema),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = {i: corpus.generate_text(200, i) for i in range(60)}
    low_quality_docs = {i: "$$ ".join(corpus.words(200, i)) for i in range(100, 130)}
    dirty_docs = {
        200: clean_docs[1],
        201: " ".join(corpus.apply_random_edits(clean_docs[2].split(), 2, 0)),
        202: f"{corpus.generate_text(90, 202)} {' '.join(corpus.apply_random_edits(BENCHMARK_ITEM.split(), 2, 0))}",
        # Fake credential for testing.
        203: f"{corpus.generate_text(200, 203)} token=madeupforthetest",
    }
    labels = dict.fromkeys(range(40), 1) | dict.fromkeys(range(100, 120), 0)
    data_dir = write_tables(
        tmp_path, (clean_docs | low_quality_docs | dirty_docs).items(), labels
    )
    samples_df = corpus_pipeline.run(spark, data_dir)
    actual = collect_rows(samples_df.select("doc_id", decode("ids", load_vocabulary())))
    expected = clean_docs | {
        203: dirty_docs[203].replace("madeupforthetest", "[SECRET]")
    }
    assert Counter(actual) == dict.fromkeys(expected.items(), 3)


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, [], {})
    docs_df = corpus.documents(spark, corpus.edge_case_rows())
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == corpus.documents(spark, []).dtypes
        docs_df = stage(transform(spark, docs_df, data_dir), name)
    expected = Counter(doc_id for doc_id, _ in corpus.edge_case_rows()) - Counter(
        [909, 2**63 - 1]
    )
    assert (
        Counter(row.doc_id for row in collect_rows(docs_df) if row.sample_no == 0)
        == expected
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], {})).count() == 0
