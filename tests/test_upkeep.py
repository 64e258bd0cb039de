"""Test the on-disk results of file compaction and data erasure."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, make_interval

from tests.compare import assert_same_rows, collect_rows
from tests.model import upkeep as expected
from tests.model.tables import group_by
from waybill.jobs import upkeep
from waybill.operators import erasure
from waybill.operators.compaction import HourlyLog
from waybill.sources import filesystem


def test_compaction_preserves_records_in_one_file_per_partition(spark, tables):
    cutoff = sorted(r.written_at.date() for r in tables.sink_messages)[-1:] or [
        date(2025, 2, 28)
    ]
    rows = collect_rows(upkeep.compact_sink_files(spark, tables.folder, *cutoff))
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (*vars(r).values(), r.written_at.date() < cutoff[0])
            for r in tables.sink_messages
        ],
    )
    file_partitions = {
        (
            row.file_name,
            row.written_at.date(),
            row.compacted or str(row.written_at.hour),
        )
        for row in rows
    }
    assert len(file_partitions) == len({name for name, *_ in file_partitions})
    assert all(
        len(files) == 1
        for files in group_by(file_partitions, lambda entry: entry[1:]).values()
    )


def test_compaction_recovers_from_failure_and_merges_late_records(
    spark, tmp_path, monkeypatch
):
    def make_records(start, stop):
        written_at = lit(datetime(2025, 1, 1, 22, tzinfo=UTC)) + make_interval(
            hours=expr("id % 4")
        )
        return spark.range(start, stop).withColumn("written_at", written_at)

    def open_log():
        return HourlyLog(spark, str(tmp_path), "id long, written_at timestamp")

    def get_files_by_day(expected_row_count):
        rows = collect_rows(open_log().read())
        assert sorted(row.id for row in rows) == list(range(expected_row_count))
        return [
            {row.file_name for row in rows if row.written_at.day == day}
            for day in (1, 2)
        ]

    for batch_id in (0, 1, 1):
        open_log().append(batch_id, make_records(100 * batch_id, 100 * batch_id + 100))
    small_files = get_files_by_day(200)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(filesystem, "publish_text", None)
        open_log().compact(date(2025, 1, 2))
    assert get_files_by_day(200) == small_files

    assert open_log().compact(date(2025, 1, 2), target_bytes=2_500) == [
        date(2025, 1, 1)
    ]
    compacted_files = get_files_by_day(200)
    assert (len(small_files[0]), len(compacted_files[0]), compacted_files[1]) == (
        4,
        2,
        small_files[1],
    )
    assert (
        open_log().compact(date(2025, 1, 2)) == []
        and get_files_by_day(200) == compacted_files
    )

    for batch_id in (1, 2):
        open_log().append(batch_id, make_records(200, 201))
    assert open_log().compact(date(2025, 1, 2)) and len(get_files_by_day(201)[0]) == 1


def test_rejects_column_that_conflicts_with_partition_column(spark, tmp_path):
    with pytest.raises(ValueError, match="attempt"):
        HourlyLog(spark, str(tmp_path), "Attempt string, written_at timestamp")


def test_erasure_removes_records_from_all_files(spark, sample_tables, workspace):
    erased_keys = {
        r[:2]
        for r in collect_rows(upkeep.erase_closed_accounts(spark, sample_tables.folder))
    }
    assert erased_keys
    for log, id_column in expected.LOG_ID_COLUMNS.items():
        retained_rows = [
            r
            for r in map(vars, getattr(sample_tables, log))
            if (log, r[id_column]) not in erased_keys
        ]
        stored_df = spark.read.parquet(str(workspace.folder("erased") / log))
        assert_same_rows(
            collect_rows(stored_df), [row.values() for row in retained_rows]
        )
    for file in workspace.root.rglob("part-*.parquet"):
        if {"payload", "user_id"} & set(pq.read_schema(file).names):
            assert file.is_relative_to(workspace.folder("erased"))


def test_incomplete_erasure_raises(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(erasure, "_without", lambda log_df, *_: log_df)
    with pytest.raises(erasure.ErasureIncomplete):
        upkeep.erase_closed_accounts(spark, awkward_tables.folder)
