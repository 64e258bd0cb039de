"""Test the output that jobs and writers persist to disk."""

import json
from collections import Counter
from datetime import date
from operator import attrgetter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, hll_sketch_estimate, hll_union_agg

from tests.compare import assert_same_rows, collect_rows
from tests.model import audits as expected_audits
from tests.model import recovery as expected_recovery
from tests.model.wire_format import parse_object, field, outcome
from waybill import Enrichment, Table
from waybill.jobs import learning, messages, publishing, reports, stateful, streams
from waybill.jobs.common import (
    replay_time_config,
    all_topics_config,
    read_main_route,
    select_outcomes,
    get_sink_table,
    source_log,
)
from waybill.operators import archive, recovery


def test_reprocessing_a_day_overwrites_only_its_partition(
    spark, awkward_tables, tmp_path
):
    source_df = source_log(awkward_tables.folder).read(spark)
    daily_archive = archive.DailyArchive(spark, str(tmp_path))

    def reprocess_day(day):
        files_before = set(daily_archive.table.read().inputFiles())
        daily_archive.redo_day(source_df, all_topics_config(node="second"), day)
        return {
            file.split("/")[-2]
            for file in files_before ^ set(daily_archive.table.read().inputFiles())
        }

    daily_archive.backfill(source_df, all_topics_config())
    assert reprocess_day(date(2025, 3, 9)) == {"processed_date=2025-03-09"}
    expected = collect_rows(daily_archive.table.read())
    reprocess_day(date(2025, 3, 9))
    assert reprocess_day(date(2030, 1, 1)) == set()
    assert_same_rows(collect_rows(daily_archive.table.read()), expected)
    unused_partitions = [
        folder.split("/")[-1] for folder in daily_archive.table.unused_folders()
    ]
    assert unused_partitions == 2 * ["processed_date=2025-03-09"]


def test_segments_preserve_offset_order_within_each_partition(
    spark, awkward_tables, tmp_path
):
    source_df = source_log(awkward_tables.folder).scan(spark)
    path = tmp_path / "log"
    archive.write_in_partition_order(source_df, all_topics_config(), str(path))
    partitions = list(path.glob("source_topic=*/partition_no=*"))
    assert (
        len(partitions) == source_df.select("topic", "partition_no").distinct().count()
    )
    for partition in partitions:
        offsets = []
        for segment in sorted(
            partition.iterdir(), key=lambda f: int(f.name.split("=")[1])
        ):
            [file] = segment.glob("*.parquet")
            offsets += pq.ParquetFile(file).read()["sink_offset"].to_pylist()
        assert offsets == list(range(len(offsets)))


def test_failed_topic_writes_no_partition(spark, tmp_path):
    rows = [(1, "good", "{}"), (2, "good", "[]")]
    rows += [(3, "bad", "{}"), (4, "bad", " 7"), (5, "bad", "null")]
    source_df = spark.createDataFrame(
        rows, "record_id long, topic string, payload string"
    )

    def write_topics(on_scalar):
        config = Enrichment(col("topic"), on_scalar=on_scalar)
        report = collect_rows(
            archive.write_by_topic(source_df, config, str(tmp_path / on_scalar))
        )
        return sorted(report), sorted(
            path.name for path in (tmp_path / on_scalar).glob("*=*")
        )

    success_row = ("good", "finished", None, 1, 1)
    assert write_topics("fail") == (
        [("bad", "failed", 4, 0, 0), success_row],
        ["source_topic=good"],
    )
    assert write_topics("envelope")[0] == [("bad", "finished", None, 1, 2), success_row]


def test_redelivery_appends_each_lost_message_exactly_once(
    spark, awkward_tables, tmp_path
):
    sent_df, delivered_df = read_main_route(spark, awkward_tables.folder)
    sink_copy = Table(
        str(tmp_path / "copy"),
        f"{get_sink_table(awkward_tables.folder).schema}, send_id long",
    )
    delivered_df.write.parquet(sink_copy.path)
    lost_payloads = [
        text for _, _, text in expected_recovery.redeliver_lost_messages(awkward_tables)
    ]
    assert lost_payloads

    for _ in range(2):
        recovery.redeliver(sent_df, sink_copy, replay_time_config())
        original_rows, stored_rows = collect_rows(delivered_df), collect_rows(
            sink_copy.scan(spark)
        )
        appended_rows = [row for row in stored_rows if row.send_id is not None]
        assert_same_rows(
            [row[:-1] for row in stored_rows if row.send_id is None], original_rows
        )
        assert sorted(row.payload for row in appended_rows) == sorted(lost_payloads)
        assert {row.partition_no for row in appended_rows} <= {
            row.partition_no for row in original_rows
        }
        for getter in map(attrgetter, ("sink_id", "offset_no")):
            start = max(map(getter, original_rows)) + 1
            assert sorted(map(getter, appended_rows)) == list(
                range(start, start + len(lost_payloads))
            )


def test_unrecoverable_envelopes_are_quarantined_unchanged(
    spark, awkward_tables, tmp_path
):
    sink_df = get_sink_table(awkward_tables.folder).scan(spark)
    quarantine_path = str(tmp_path / "quarantine")
    recovered_df = recovery.replay_envelopes(
        sink_df, replay_time_config(), str(tmp_path / "sink"), quarantine_path
    )
    recovered_ids = {
        row.sink_id for row in recovered_df.collect() if json.loads(row.message)
    }
    envelopes = expected_audits.envelopes(awkward_tables.sink_messages)
    assert_same_rows(
        collect_rows(spark.read.parquet(quarantine_path).select("sink_id", "payload")),
        [(r.sink_id, r.payload) for r in envelopes if r.sink_id not in recovered_ids],
    )


def _sink(spark, workspace, label):
    return spark.read.parquet(str(workspace.folder(label) / "sink"))


def _expected_outcomes(tables, get_sink_topic=lambda _: "topic-b"):
    return {
        r.record_id: outcome(
            r.payload, r.received_at, r.topic, get_sink_topic(r.record_id)
        )
        for r in tables.source_messages
    }


def test_published_actions_are_written_to_topic_folder(
    spark, awkward_tables, workspace
):
    published_rows = collect_rows(
        publishing.publish_actions(spark, awkward_tables.folder)
    )
    lines = collect_rows(spark.read.text(str(workspace.folder("actions"))))
    assert_same_rows(lines, [(row.payload,) for row in published_rows])


def test_quarantine_preserves_raw_payloads(spark, awkward_tables, workspace):
    validation_rows = collect_rows(
        messages.validate_action_messages(spark, awkward_tables.folder)
    )
    invalid_ids = {row.record_id for row in validation_rows if not row.valid}
    quarantine_df = spark.read.parquet(
        str(workspace.folder("validated") / "store=quarantine")
    )
    invalid_records = [
        r for r in awkward_tables.source_messages if r.record_id in invalid_ids
    ]
    expected = [(r.record_id, r.payload) for r in invalid_records]
    assert_same_rows(
        collect_rows(quarantine_df.select("record_id", "payload")), expected
    )


def test_dead_letters_retain_topic_partition_and_offset(
    spark, awkward_tables, workspace
):
    streams.stream_dead_letter_split(spark, awkward_tables.folder)
    columns = "record_id", "topic", "partition_no", "offset_no"
    dead_letters_df = _sink(spark, workspace, "dead-letters").where(
        "store = 'dead_letter'"
    )
    invalid_records = [
        r for r in awkward_tables.source_messages if parse_object(r.payload) is None
    ]
    assert_same_rows(
        collect_rows(dead_letters_df.select(*columns)),
        map(attrgetter(*columns), invalid_records),
    )


def test_oversize_guard_routes_messages_without_truncation(
    spark, awkward_tables, workspace
):
    streams.stream_oversize_guard(spark, awkward_tables.folder)
    assert_same_rows(
        collect_rows(
            _sink(spark, workspace, "oversize").select("record_id", "message", "store")
        ),
        [
            (record_id, text, "quarantine" if len(text) > 8192 else "sink")
            for record_id, (text, _) in _expected_outcomes(awkward_tables).items()
            if text
        ],
    )


def test_routed_messages_contain_their_sink_topic(spark, awkward_tables, workspace):
    routed_rows = collect_rows(
        streams.stream_late_messages(spark, awkward_tables.folder)
    )
    sink_topics = {row.record_id: row.lane for row in routed_rows}
    expected = _expected_outcomes(awkward_tables, sink_topics.get)
    assert_same_rows(
        collect_rows(
            _sink(spark, workspace, "lanes").select(
                "record_id", "sink_topic", "message"
            )
        ),
        [
            (record_id, topic, expected[record_id][0])
            for record_id, topic in sink_topics.items()
        ],
    )


def test_deduplicated_records_are_enriched_and_written(
    spark, awkward_tables, workspace
):
    deduplicated_rows = collect_rows(
        stateful.stream_dedup_retries(spark, awkward_tables.folder)
    )
    expected = _expected_outcomes(awkward_tables)
    assert_same_rows(
        collect_rows(select_outcomes(_sink(spark, workspace, "retries"), "record_id")),
        [(row.record_id, *expected[row.record_id]) for row in deduplicated_rows],
    )


def test_stored_hll_sketches_merge_into_total_distinct_count(
    spark, awkward_tables, workspace
):
    reports.approx_distinct_users(spark, awkward_tables.folder)
    sketches_df = spark.read.parquet(str(workspace.folder("user-sketches")))
    users = {field(r.payload, "user_id") for r in awkward_tables.source_messages} - {
        None
    }
    assert sketches_df.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ] == len(users)


def test_stored_profiles_contain_key_counts_per_cluster(
    spark, awkward_tables, workspace
):
    members = collect_rows(
        learning.cluster_message_shapes(spark, awkward_tables.folder)
    )
    messages_by_id = {
        r.record_id: parse_object(r.payload) for r in awkward_tables.source_messages
    }
    counts = Counter(
        (m.cluster_no, key)
        for m in members
        for key in [None, *messages_by_id[m.record_id]]
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(workspace.folder("shape-profiles")))),
        [
            (c, counts[c, None], key, n, n / counts[c, None])
            for (c, key), n in counts.items()
        ],
    )
