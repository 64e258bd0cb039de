"""Tests for the enrichment operator and its options."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit, struct, when

from tests import awkward
from tests.model import wire_format
from waybill import Drop, Enrichment, Job, enrich, parse, publish
from waybill.functions import outline
from waybill.operators import audit, recovery
from waybill.operators.consume import typed_fields

NOW = datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=UTC)

# (original, enriched) message sizes, calculated by hand with the clock fixed at NOW.
EXPECTED_SIZES = {
    '{"user_id": "123", "action": "login", "timestamp": 1704067200.5}': (64, 338),
    "{}": (2, 273),
    '{"a":1}': (8, 281),
    '{"a":{"b":[1,null]}}': (23, 297),
    '{"a":"\u00e9"}': (15, 289),
    '{"a":"\U0001f600"}': (21, 295),
    '{"message_id":"abc"}': (21, 260),
    '{"message_id":null}': (20, 259),
    '{"Message_ID":1}': (17, 291),
    '{"source_topic":"x"}': (21, 274),
    '{"processing_node":"n"}': (24, 298),
    '{"a":1e3}': (13, 287),
    '{"a":1,"a":2}': (8, 281),
    '{"a":NaN}': (10, 284),
}


@pytest.fixture
def records(spark):
    schema = "id long, payload string"
    return lambda *payloads: spark.createDataFrame(list(enumerate(payloads)), schema)


def _collect_messages(df):
    return [row.message for row in df.orderBy("id").collect()]


def test_sizes_use_canonical_json_and_ignore_configured_topics(records):
    settings = Enrichment("a-much-longer-source", "s", lit(NOW))
    messages = map(
        json.loads, _collect_messages(enrich(records(*EXPECTED_SIZES), settings))
    )
    sizes = [(m["original_message_size"], m["enriched_message_size"]) for m in messages]
    assert sizes == list(EXPECTED_SIZES.values())


def test_adds_only_message_column(records):
    assert enrich(records("{}"), Enrichment()).columns == ["id", "payload", "message"]


def test_options_are_applied_to_message_metadata(records):
    options = {"time_zone": "Asia/Kolkata", "node": "n\u00e9", "version": "2.10"}
    settings = Enrichment(clock=lit(NOW), id_suffix=col("id"), **options)
    [message] = map(json.loads, _collect_messages(enrich(records("{}"), settings)))
    assert message["processed_at"] == "2024-01-01T05:30:07.179575"
    assert message["message_id"] == "msg_1704067207179_0"
    assert (message["processing_node"], message["enrichment_version"]) == (
        "n\u00e9",
        "2.10",
    )
    assert message["enriched_message_size"] == 273 + len("_0") + 1


def test_enricher_overwrites_or_appends_fields_of_any_type(records):
    payloads = '{"net": 1, "amount": 2e7}', '{"amount": 1}', "[]"
    enricher = {
        "net": outline.number("amount") / 2,
        "flags": struct(
            lit(True).alias("ok"), array(lit(float("nan"))).alias("\u00e9")
        ),
        "count": lit(None).cast("int"),
        "processing_node": lit("$1"),
    }
    settings = Enrichment(clock=lit(NOW), enricher=enricher)
    *enriched, envelope = _collect_messages(enrich(records(*payloads), settings))
    flags = {"ok": True, "\u00e9": [float("nan")]}
    constant_fields = {"flags": flags, "count": None, "processing_node": "$1"}
    assert enriched == [
        wire_format.enriched_text(payload, NOW, net=net, **constant_fields)
        for payload, net in zip(payloads, (1e7, 0.5))
    ]
    assert (
        envelope
        == _collect_messages(enrich(records("[]"), Enrichment(clock=lit(NOW))))[0]
    )


@pytest.mark.parametrize("drop", Drop)
def test_strict_mode_raises_on_scalar_and_reports_record(records, drop):
    job = Job(Enrichment(on_scalar="fail"), drop)
    assert _collect_messages(job.transform(records("{}", "[1]", "oops", None)))
    with pytest.raises(
        PySparkException, match='bare JSON scalar: {"id":1,"payload":"42"'
    ):
        _collect_messages(job.transform(records("{}", "42")))


def test_invalid_options_fail_fast(spark):
    with pytest.raises(ValueError, match="on_scalar"):
        Enrichment(on_scalar="skip")
    with pytest.raises(ValueError, match="parallelism"):
        Job(parallelism=0)
    with pytest.raises(ValueError, match="forwarding"):
        Job(drop=Drop.ENVELOPES, enrich=False)
    with pytest.raises(ValueError, match="flag"):
        typed_fields("name string, flag boolean")


def test_publish_serializes_nested_types(spark):
    row = (
        {"k": float("inf")},
        [(1e22, None), None],
        Decimal("1.50"),
        date(2025, 1, 2),
        NOW,
        None,
    )
    schema = (
        "m map<string, double>, a array<struct<x: double, y: string>>, d decimal(4, 2), day date, "
        "time timestamp, nothing int"
    )
    df = spark.createDataFrame([row], schema)
    assert publish(df, {name: name for name in df.columns}).first().payload == (
        '{"m": {"k": Infinity}, "a": [{"x": 1e+22, "y": null}, null], "d": 1.5, '
        '"day": "2025-01-02", "time": "2024-01-01T00:00:07.179575Z"}'
    )


def test_verification_fails_on_lost_or_changed_message(records):
    sent_df = audit.with_trace_id(
        records('{"trace_id": "a", "n": 1}', '{"trace_id": "b"}')
    )
    delivered_df = enrich(records('{"trace_id": "a", "n": 2}'), Enrichment())
    delivered_df = parse(delivered_df, "message").withColumn(
        "trace_id", outline.string("trace_id")
    )
    with pytest.raises(audit.AuditFailed, match="{'lost': 1, 'changed_fields': 1}"):
        audit.verify(
            sent_df.withColumnRenamed("id", "send_id"), delivered_df, Enrichment()
        )


def test_enrichment_is_reversible_unless_fields_were_overwritten(spark):
    payloads = [*awkward.OBJECT_PAYLOADS, '{"message_id": "msg_1704067207179"}']
    sent_df = spark.createDataFrame([(payload,) for payload in payloads], "sent string")
    delivered_df = enrich(sent_df, Enrichment(clock=lit(NOW)), "sent").toDF(
        "sent", "payload"
    )
    restored_rows = recovery.restore_originals(delivered_df).collect()
    assert len(restored_rows) == len(payloads)
    for row in restored_rows:
        message = json.loads(row.sent)
        lossless = message.keys().isdisjoint(wire_format.OVERWRITTEN_KEYS)
        assert (
            (row.status == "verified")
            == (row.restored_text == json.dumps(message))
            == lossless
        )


def test_restore_distinguishes_chained_messages_and_envelopes_from_altered_messages(
    records,
):
    def enrich_payloads(payloads, *topics):
        return _collect_messages(
            enrich(records(*payloads), Enrichment(*topics, lit(NOW)))
        )

    # These lengths cover the boundary where the recorded size grows from three digits to four.
    sent = [json.dumps({"note": "x" * length}) for length in (1, *range(600, 740, 5))]
    *chained, envelope = enrich_payloads(
        enrich_payloads([*sent, "not json"], "in", "middle"), "middle", "out"
    )
    altered = chained[0].replace('"x"', '"xy"')
    restored_df = recovery.restore_originals(
        records(*chained, envelope, altered)
    ).orderBy("id")
    assert restored_df.select("restored_text", "status").collect() == [
        *((text, "chained") for text in sent),
        ("not json", "envelope"),
        ('{"note": "xy"}', "altered"),
    ]


@pytest.mark.parametrize("payload", ["{}", "[]"])
def test_null_clock_raises_instead_of_dropping_record(records, payload):
    settings = Enrichment(clock=when(col("id") > 0, lit(NOW)))
    with pytest.raises(PySparkException, match="clock is null"):
        _collect_messages(enrich(records(payload), settings))


@pytest.mark.parametrize("name", ["_source", "_Kind", "_reading"])
def test_rejects_reserved_column_names(records, name):
    with pytest.raises(ValueError, match=name):
        enrich(records("{}").withColumn(name, lit(1)), Enrichment())


def test_enriches_deeply_nested_object(records):
    nested_json = '{"a": [' * 10_000 + "1.5" + "]}" * 10_000
    [message] = _collect_messages(
        enrich(records(nested_json.replace(" ", "")), Enrichment(clock=lit(NOW)))
    )
    assert message.startswith(nested_json[:-1] + ', "processed_at": ')
    assert f'"original_message_size": {len(nested_json)},' in message


def test_overwrites_only_exact_top_level_metadata_keys(spark):
    keys = [
        *wire_format.METADATA_KEYS,
        "process",
        "enricher",
        "reply_topic",
        "max_message_size",
    ]
    payloads = [
        json.dumps(message) for key in keys for message in ({key: 1}, {"a": {key: 1}})
    ]
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    actual = dict(enrich(df, Enrichment(clock=lit(NOW))).collect())
    assert actual == {
        payload: wire_format.enriched_text(payload, NOW) for payload in payloads
    }


def test_settings_resembling_json_members_are_serialized_as_values(spark):
    names = [
        "source_topic",
        ' "message_id": ',
        'x", "a": 1, "b ',
        "ends in a space ",
        "\\",
    ]
    rows = [
        (name, payload)
        for name in names
        for payload in ("{}", '{"source_topic": 1, "a": 2}')
    ]
    df = spark.createDataFrame(rows, "topic string, payload string")
    settings = Enrichment(col("topic"), names[1], lit(NOW), node=names[2])
    for topic, payload, message in enrich(df, settings).collect():
        assert message == wire_format.enriched_text(payload, NOW, topic, *names[1:3])
