"""Test that streaming results are consistent across micro-batches, restarts and batch replays."""

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.compare import assert_same_rows, collect_rows
from tests.model import stateful as expected_state
from tests.model import streams as expected_streams
from tests.model.tables import Tables
from tests.test_open_jobs import assert_heavy_users, deduplicate_retries
from waybill import Enrichment, Job, LineFolder, RecordFolder
from waybill.jobs.common import arrival_time_config, all_topics_config, select_outcomes
from waybill.operators.routing import split_dead_letters
from waybill.sources.tables import table
from waybill.streaming import windows
from waybill.streaming.activity import RecentActivity
from waybill.streaming.deadlines import DeadlineTable
from waybill.streaming.heavy_users import HeavyUsers
from waybill.streaming.latest import LatestMessages
from waybill.streaming.retries import drop_retries
from waybill.streaming.run import drain, await_termination, start, state_on_disk
from waybill.streaming.sessions import SessionTable


class IncrementalTopicLogs:
    """Topic logs populated in three batches of randomly ordered records."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.rows = awkward.generate_table_rows()
        self.output = str(folder / "output")
        self.tables = Tables(folder)

    def stream(self, table_name="source_messages", topic=None):
        return table(str(self.folder), table_name).stream(self.spark, topic)

    def whole(self, table_name):
        """Write all rows of a table up front and return it as a static DataFrame."""
        awkward.write_table(self.folder, table_name, self.rows[table_name])
        return table(str(self.folder), table_name).scan(self.spark)

    def feed(self, make_writer):
        """Write three input batches, restarting the job for each and replaying the second."""
        checkpoint_dir = self.folder / "progress"
        for batch_id in range(3):
            for table_name in ("source_messages", "sent_messages", "sink_messages"):
                shuffled = random.Random(table_name).sample(
                    self.rows[table_name], len(self.rows[table_name])
                )
                awkward.write_table(
                    self.folder, table_name, shuffled[batch_id::3], str(batch_id)
                )
            drain(make_writer(), str(checkpoint_dir))
            if batch_id == 1:
                # Simulate a crash between writing the batch and committing it to the checkpoint.
                (checkpoint_dir / "commits" / "1").unlink()
                (checkpoint_dir / "commits" / ".1.crc").unlink()


@pytest.fixture
def arrivals(spark, tmp_path):
    with state_on_disk(spark):
        yield IncrementalTopicLogs(spark, tmp_path)


def test_basic_job(spark, arrivals):
    sink = LineFolder(arrivals.output)
    job = Job(arrival_time_config())
    arrivals.feed(lambda: sink.writer(job.transform(arrivals.stream(topic="topic-a"))))
    output_df = select_outcomes(sink.read(spark), "enrichment_type", "processed_at")
    assert_same_rows(
        collect_rows(output_df), expected_streams.stream_enrich(arrivals.tables)
    )


def test_dead_letter_split(spark, arrivals):
    schema = "record_id long, topic string, kind string, message string, store string"
    sink = RecordFolder(arrivals.output, schema, "store")
    arrivals.feed(
        lambda: sink.writer(split_dead_letters(arrivals.stream(), all_topics_config()))
    )
    output_df = select_outcomes(sink.read(spark), "record_id", "topic", "store", "kind")
    assert_same_rows(
        collect_rows(output_df),
        expected_streams.stream_dead_letter_split(arrivals.tables),
    )
    stores = {path.name for path in (arrivals.folder / "output").glob("store=*")}
    assert stores == {"store=main", "store=dead_letter"}


def test_retries_are_deduplicated_across_restarts(spark, arrivals):
    sink = RecordFolder(
        arrivals.output, "topic string, own_message_id string, payload string"
    )
    arrivals.feed(lambda: sink.writer(drop_retries(arrivals.stream())))
    assert_same_rows(
        collect_rows(sink.read(spark)),
        deduplicate_retries(arrivals.tables.source_messages),
    )


def test_upserts_latest_messages(spark, arrivals):
    latest = LatestMessages(spark, arrivals.output)
    arrivals.feed(lambda: latest.writer(arrivals.stream(), all_topics_config()))
    assert_same_rows(
        collect_rows(latest.read()),
        expected_state.stream_upsert_latest(arrivals.tables),
    )


@pytest.mark.parametrize(
    ("totals", "key", "expected"),
    [
        (windows.action_totals, "action", expected_state.stream_action_windows),
        (windows.error_rates, "topic", expected_state.stream_error_rate),
    ],
)
def test_window_tables(arrivals, totals, key, expected):
    def make_window_table():
        return windows.WindowTable(totals(arrivals.stream()), arrivals.output, key)

    arrivals.feed(lambda: make_window_table().writer())
    assert_same_rows(
        collect_rows(make_window_table().read()), expected(arrivals.tables)
    )


def test_late_records_are_merged_into_sessions(spark, arrivals):
    sessions = SessionTable(spark, arrivals.output)
    arrivals.feed(lambda: sessions.writer(arrivals.stream()))
    assert_same_rows(
        collect_rows(sessions.read()),
        expected_state.stream_user_sessions(arrivals.tables),
    )


def test_late_records_update_recent_activity(spark, arrivals):
    activity = RecentActivity(spark, arrivals.output)
    arrivals.feed(lambda: activity.writer(arrivals.stream()))
    expected = expected_state.stream_recent_activity(arrivals.tables)
    assert_same_rows(collect_rows(activity.read()), expected)


def test_late_deliveries_update_deadline_status(spark, arrivals):
    deadline_table = DeadlineTable(spark, arrivals.output)
    arrivals.feed(
        lambda: deadline_table.writer(
            arrivals.stream("sent_messages", "topic-a"),
            arrivals.stream("sink_messages", "topic-b"),
        )
    )
    expected = expected_state.stream_delivery_deadline(arrivals.tables)
    assert_same_rows(collect_rows(deadline_table.read()), expected)


def test_heavy_users_with_more_users_than_counters(spark, arrivals):
    users = (
        [*range(3_000), *range(300)]
        + 900 * ["flood"]
        + 43 * ["just over"]
        + 20 * ["under"]
    )
    template = arrivals.rows["source_messages"][0]
    arrivals.rows["source_messages"] = [
        (record_id, *template[1:-1], json.dumps({"user_id": str(user)}))
        for record_id, user in enumerate(users)
    ]
    summary = HeavyUsers(spark, arrivals.output, counters=200)
    arrivals.feed(lambda: summary.writer(arrivals.stream()))
    assert_heavy_users(collect_rows(summary.read()), arrivals.tables.source_messages)
    versions = (arrivals.folder / "output" / "data").iterdir()
    assert all(spark.read.parquet(str(version)).count() <= 201 for version in versions)


def test_failed_batch_commits_no_partial_output(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines").write_text('{"a": 1}\n' * 500 + "42\n\n")
    source = LineFolder(str(tmp_path / "in"))
    sink = LineFolder(str(tmp_path / "out"))
    checkpoint_dir = str(tmp_path / "progress")

    strict_job = Job(Enrichment(on_scalar="fail"), parallelism=8)
    with pytest.raises(StreamingQueryException, match="bare JSON scalar"):
        strict_job.run(spark, source, sink, checkpoint_dir)
    assert sink.read(spark).count() == 0

    for _ in range(2):
        Job(Enrichment(), parallelism=8).run(spark, source, sink, checkpoint_dir)
        assert sink.read(spark).count() == 502


def test_file_source_limits_batch_size_and_ingests_old_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name in "abc":
        (input_dir / name).write_text("{}\n")
    source = LineFolder(str(input_dir), batch_bytes=1)
    sink = LineFolder(str(tmp_path / "out"))
    checkpoint_dir = tmp_path / "progress"
    Job().run(spark, source, sink, str(checkpoint_dir))
    assert len(list((checkpoint_dir / "commits").glob("[0-9]"))) == 3

    (input_dir / "restored").write_text("{}\n")
    os.utime(input_dir / "restored", (1_000, 1_000))
    Job().run(spark, source, sink, str(checkpoint_dir))
    assert sink.read(spark).count() == 4


def test_rocksdb_state_store_is_scoped_to_context_manager(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    with state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(key)
    assert "RocksDB" not in spark.conf.get(key)
