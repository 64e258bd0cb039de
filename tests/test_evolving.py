"""Tests for schema evolution in ``EvolvingTable``."""

import json

from tests import awkward
from tests.compare import assert_same_rows, collect_rows
from tests.model.evolving import expected_loaded_rows
from waybill.streaming.evolving import RESCUED, EvolvingTable


def _load_batch(spark, folder, batch_id, records, **options):
    table = EvolvingTable(spark, str(folder), "record_id long, run_no int", **options)
    rows = [(record_id, batch_id + 1, payload) for record_id, payload in records]
    table.apply(
        batch_id,
        spark.createDataFrame(rows, "record_id long, run_no int, payload string"),
    )
    return table


def _read_table_rows(table):
    return collect_rows(
        table.read().select("record_id", "run_no", table.stored_json(), RESCUED)
    )


def test_adds_columns_without_rewriting_files_or_losing_data(spark, tmp_path):
    initial = [
        {"n": 1.5, "tie": "x", "Record_ID": True, "unset": None},
        {"n": -0.0, "tie": 1},
    ]
    edge_cases = [
        {"n": value, "N": 2**63}
        for value in (2**53, -(2**53), 2**53 + 1, -(2**63), "1")
    ]
    payloads = [*map(json.dumps, initial + edge_cases), *awkward.PAYLOADS]
    first_batch = list(enumerate(payloads))[:2]
    second_batch = list(enumerate(payloads))[2:]

    table = _load_batch(spark, tmp_path, 0, first_batch)
    column_types = dict(table.read().dtypes[3:])
    assert column_types == {"n": "double", "tie": "bigint", "record_id_2": "boolean"}
    initial_files = set(table.read().inputFiles())
    _load_batch(spark, tmp_path, 1, second_batch)
    table = _load_batch(spark, tmp_path, 1, [(0, '{"from_a_repeated_batch": 1}')])
    assert initial_files < set(table.read().inputFiles())
    assert "from_a_repeated_batch" not in table.read().columns
    assert_same_rows(
        _read_table_rows(table), expected_loaded_rows([first_batch, second_batch])
    )


def test_supports_keys_named_like_partition_or_internal_columns(spark, tmp_path):
    keys = (
        "attempt",
        "part",
        "_metadata",
        "_stored",
        "_members",
        RESCUED,
        "",
        "a.b",
        "`",
        "7",
    )
    records = [(n, json.dumps(dict.fromkeys(keys, n))) for n in range(2)]
    assert_same_rows(
        _read_table_rows(_load_batch(spark, tmp_path, 0, records)),
        expected_loaded_rows([records]),
    )


def test_unpaired_surrogate_is_stored_as_question_mark(spark, tmp_path):
    table = _load_batch(spark, tmp_path, 0, [(0, json.dumps({"s": "😀 cut \ud83d"}))])
    assert table.read().first().s == "😀 cut ?"


def test_keys_exceeding_max_keys_are_stored_in_rescued_column(spark, tmp_path):
    table = _load_batch(
        spark, tmp_path, 0, [(0, '{"b": 1, "a": 2}'), (1, '{"b": 3}')], max_keys=1
    )
    assert_same_rows(
        _read_table_rows(table),
        [(0, 1, '{"b": 1}', '{"a": 2}'), (1, 1, '{"b": 3}', "{}")],
    )
