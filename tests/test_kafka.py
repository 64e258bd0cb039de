"""Tests for the Kafka-to-Kafka job, using a test double for the connector."""

import json
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from waybill import Drop, Enrichment, Job, Kafka
from waybill.sources.tables import SCHEMAS
from waybill.streaming.latest import LatestMessages
from waybill.streaming.lookups import takeover_broker


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake Kafka data source and return its format name.

    The stream reader emits its own options as a message, followed by a malformed record.
    The writers save each record to a file.
    """

    class StreamReader(DataSourceStreamReader):
        def __init__(self, options):
            self.values = [json.dumps(options).encode(), b"\xff"]

        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": len(self.values)}

        def partitions(self, start, end):
            return [
                InputPartition(offset)
                for offset in range(start["offset"], end["offset"])
            ]

        def read(self, partition):
            yield b"key", self.values[
                partition.value
            ], "in", 0, partition.value, datetime.now(), 0

    class BatchReader(DataSourceReader):
        def read(self, partition):
            yield None, b'{"n":1}', "in", 3, 2**40, datetime.now(), 0

    class StreamWriter(DataSourceStreamWriter):
        def __init__(self, options):
            self.folder = Path(options["folder"])

        def write(self, rows):
            for row in rows:
                record = row.asDict() | {"value": bytes(row.value).decode()}
                (self.folder / f"{uuid.uuid4()}.sent").write_text(json.dumps(record))
            return WriterCommitMessage()

    class BatchWriter(DataSourceWriter):
        __init__, write = StreamWriter.__init__, StreamWriter.write

    class KafkaDouble(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return BatchReader()

        def writer(self, schema, overwrite):
            return BatchWriter(self.options)

        def streamReader(self, schema):
            return StreamReader(dict(self.options))

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    spark.dataSource.register(KafkaDouble)
    return KafkaDouble.name()


@pytest.mark.parametrize(
    ("drop", "envelopes"), [(Drop.NOTHING, ["\ufffd"]), (Drop.ERROR_TEXT, [])]
)
def test_unbounded_job_streams_between_topics(
    spark, connector, tmp_path, drop, envelopes
):
    broker = Kafka("a:1,b:2", "readers", {"folder": str(tmp_path)}, connector)
    job = Job(
        Enrichment("in", "out"),
        drop,
        parallelism=3,
        name="in to out",
        interval="1 second",
    )
    query = job.start(spark, broker, broker, str(tmp_path / "progress"), endless=True)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert query.name == "in to out"
    finally:
        query.stop()

    sent = [json.loads(file.read_text()) for file in tmp_path.glob("*.sent")]
    assert all(
        record.keys() == {"topic", "value"} and record["topic"] == "out"
        for record in sent
    )
    *error_envelopes, enriched = sorted(
        (json.loads(record["value"]) for record in sent), key=len
    )
    assert [message["original_message"] for message in error_envelopes] == envelopes
    assert enriched.items() >= {
        ("kafka.bootstrap.servers", "a:1,b:2"),
        ("groupidprefix", "readers"),
        ("subscribe", "in"),
        ("startingoffsets", "earliest"),
        ("minpartitions", "3"),
        ("destination_topic", "out"),
    }


def test_batch_read_and_write(spark, connector, tmp_path):
    broker = Kafka(options={"folder": str(tmp_path)}, connector=connector)
    df = broker.read(spark, "in")
    assert df.drop("received_at").collect() == [("in", 3, 2**40, None, '{"n":1}')]

    broker.write(Job(enrich=False).transform(df))
    [sent_file] = tmp_path.glob("*.sent")
    assert json.loads(sent_file.read_text()) == {"topic": "topic-b", "value": '{"n":1}'}


def test_multi_topic_read_requires_subscription_option(spark, connector):
    subscribed_broker = Kafka(options={"subscribePattern": "in.*"}, connector=connector)
    assert subscribed_broker.read(spark, None).count() == 1
    with pytest.raises(ValueError, match="subscribePattern"):
        Kafka(connector=connector).read(spark, None)


def test_latest_messages_breaks_timestamp_ties_by_kafka_offset(
    spark, connector, tmp_path
):
    df = Kafka(connector=connector).read(spark, "in").fillna({"record_key": "k"})
    next_offset_df = df.withColumns(
        {"offset_no": df.offset_no + 1, "payload": lit('{"n": 2}')}
    )
    tied_df = df.union(next_offset_df).withColumn("received_at", current_timestamp())
    latest = LatestMessages(spark, str(tmp_path), then_by=("partition_no", "offset_no"))
    latest.apply(0, tied_df, Enrichment())
    [row] = latest.read().collect()
    assert (row.offset_no, json.loads(row.message)["n"]) == (2**40 + 1, 2)


def test_takeover_sets_starting_offset_for_every_partition(spark):
    commits = [
        ("g", "in", 0, 9),
        ("g", "in", 0, 5),
        ("g", "in", 7, 1),
        ("other", "in", 1, 3),
    ]
    rows = [
        (commit_id, *commit, datetime(2025, 1, 1))
        for commit_id, commit in enumerate(commits)
    ]
    commits_df = spark.createDataFrame(rows, SCHEMAS["offset_commits"])
    broker = takeover_broker(Kafka(), {"in": 2}, commits_df, "g")
    assert json.loads(broker.options["startingOffsets"]) == {"in": {"0": 5, "1": -2}}
