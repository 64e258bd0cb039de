"""Small test tables covering edge cases. All data, including malformed text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.model.wire_format import METADATA_KEYS, parse_object, enriched
from waybill.sources.tables import SCHEMAS

OBJECT_PAYLOADS = [
    "{}",
    " { }\r\n",
    '{"a":1}',
    '{"a":{"b":[1,null]}}',
    '{"a":"\u00e9\U0001f600\x7f\u2028"}',
    r'{"a":"\u00E9\/\ud83d\ude00\u0041\u000a\\u00E9"}',
    '{"a":1,"b":2,"a":3}',
    '{"a":{"x":1,"x":2},"b":[{"x":1},{"x":2}]}',
    '{"a":[1e3,2.50,-0,-0.0,1E-7,0.00001,1e16,2e23,1e999,NaN,-Infinity,0.1234567]}',
    '{"a":' + "9" * 5000 + "}",
    '{"a":' * 300 + "1" + "}" * 300,
    '{"note":"' + "\u00e9" * 2000 + '"}',
    '{"note":"' + "x" * 9000 + '"}',
    '{"message_id":"abc"}',
    '{"message_id":null}',
    '{"message_id":{"processed_at": "inner"}}',
    r'{"message\u005fid":""}',
    '{"Message_ID":1,"x":{"message_id":"inner"}}',
    '{"source_topic":"x","a":1,"processed_at":null}',
    '{"processing_node":"n","enriched_message_size":[1, 2]}',
    json.dumps(dict.fromkeys(reversed(METADATA_KEYS), "$1 \\ old")),
    r'{"x\"processed_at":"decoy","y":", \"enrichment_type\": \"error_handling\"}"}',
    r'{"a":"\n\"user_id\": \"decoy\",","b\": ":":"}',
    '{"error":"Failed to parse message","original_message":"x","enrichment_type":"error_handling"}',
    '{"a":"error"}',
    '{"a":[{"error":false}]}',
    r'{"a":"\u0065rror"}',
    r'{"a":"say \"error"}',
    r'{"a":"say \"error\" now","Error":"errors"}',
    '{"source_topic":"error","level":"error","level":"info"}',
    '{"":0,"a/b~":{"*":1,"":[[],[1.5,{}]]},"*":[true],"\u00f6":{"\u00f6/":null}}',
    '{"user_id":7,"action":null,"timestamp":"1741000000","amount":"1","session_duration":1.0}',
    '{"user_id":"","action":"","timestamp":-0.0,"amount":NaN}',
    '{"user_id":"hot","action":"logout","timestamp":4102444800,"session_duration":'
    + f"{2**63}}}",
    '{"user_id":"hot","action":"purchase","timestamp":4102444799.9,"amount":'
    + "9" * 400
    + "}",
    '{"user_id":"hot","action":"purchase ","timestamp":1e-9,"amount":true}',
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " \n",
    '{"a":',
    "{'a':1}",
    '{"a":1,}',
    '{"a":[1,\n ]}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1}\n[2]\n\n{"b":2}\r\n',
    '\ufeff{"a":1}',
    '\ufeff\ufeff{"a":1}',
    '{"a":"two\nlines"}',
    r'{"a":"c:\qux"}',
    "\x00\x1f\x7f\u00ff\uabcd\\uABCD",
    "[]",
    '[1,{"a":"x,\\n"},[{"b":2}],{}]',
    "42",
    "NaN",
    "null",
    '""',
    '"plain words"',
    json.dumps(json.dumps(json.dumps({"a": "\u00e9", "source_topic": 1}))),
    json.dumps("[1]"),
    json.dumps(' "1" '),
]
PAYLOADS = OBJECT_PAYLOADS + NON_OBJECT_PAYLOADS

_TOPICS = ["topic-a"] * 6 + ["Topic-A", "error", "007", "", 'q"\\/\u00c9=%.']
_USERS = ["hot"] * 4 + ["", " hot", "u1", "u2", 'u"\u00e9']
_TEXTS = [
    None,
    "",
    "gold",
    'a"b\\c\n\x01\x7f\u00e9\uabcd\U0001f600',
    "\\uABCD $1",
    "[x]",
]
_DOUBLES = [
    None,
    0.0,
    -0.0,
    3.0,
    5e-5,
    1741000000.25,
    2e23,
    1e16,
    float("nan"),
    float("-inf"),
]
_START_TIME = datetime(2025, 3, 8, 23, tzinfo=UTC)


def write_table(data_dir, name, rows, file_name=None):
    """Write rows as the Parquet table ``name``, or as a part file if ``file_name`` is given."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = data_dir / f"{name}.parquet"
    if file_name:
        path.mkdir(exist_ok=True)
        path /= f"{file_name}.parquet"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def generate_table_rows(seed=1):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    source_rows = _generate_source_rows(rng)
    sent_rows, sink_rows = _generate_audit_rows(rng)
    invalid_utf8 = [
        b"\xff\xfe{\x00",
        b'{"a":"\xe9"}',
        b'{"a":"\xf0\x9f\x98"}',
        b"\xed\xa0\x80",
    ]
    values = [p and p.encode() for p in PAYLOADS] + invalid_utf8 + ["\ufffd".encode()]
    wire_rows = [
        (i, "topic-a", 0, i, _random_timestamp(rng), None, value)
        for i, value in enumerate(values)
    ]
    naive_times = [None, datetime(2025, 3, 9, 2, 30), datetime(1969, 1, 1, 0, 0, 0, 1)]
    return {
        "source_messages": source_rows,
        "sent_messages": sent_rows,
        "sink_messages": sink_rows,
        "wire_records": 2 * wire_rows,
        "user_actions": 2 * [_generate_action_row(rng, i) for i in range(40)]
        + [(40, _START_TIME)],
        "user_profiles": 2 * [_generate_profile_row(rng, i) for i in range(150)],
        "offset_commits": 2
        * [_generate_commit_row(rng, i, source_rows) for i in range(40)],
        "job_configs": [
            (1,),
            (2, "topic-a", "error", True, 3),
            (3, _TOPICS[-1], "../up", True),
            (4, "silent"),
            (5, "topic-a", None, None, 0),
        ],
        "events": [
            (
                i // 2,
                rng.choice(naive_times),
                None,
                "view",
                rng.choice(_DOUBLES),
                payload,
            )
            for i, payload in enumerate(PAYLOADS)
        ],
        "documents": [(i, text and text * 500, text) for i, text in enumerate(_TEXTS)],
    }


def _random_timestamp(rng):
    """Sample a timestamp from a small set of values so that ties and exact intervals occur."""
    return _START_TIME + timedelta(
        days=rng.choice([0, 0, 1, 3, 5]),
        minutes=30 * rng.randrange(20),
        microseconds=rng.choice([0, 0, 1, 120_000, 1_000_000]),
    )


def _random_message(rng):
    action = rng.choice(["login", "logout", "purchase", "view", "error"])
    user_id = rng.choice(_USERS)
    event_time = _random_timestamp(rng)
    message = {
        "user_id": user_id,
        "action": action,
        "timestamp": event_time.timestamp(),
    }
    message |= {
        "logout": {"session_duration": rng.randrange(-5, 500)},
        "purchase": {"amount": rng.randrange(-8, 800) / 4},
        "view": {"page": {"path": "/x", "depth": [1, 2.0]}},
    }.get(action, {})
    if rng.random() < 0.4:
        message["message_id"] = rng.choice(["m1", "m2", "", "msg_1", "msg_1\n"])
    return message


def _generate_source_rows(rng):
    retried_payload = '{"message_id":"retried","user_id":"hot","timestamp":1741500000}'
    payloads = (
        3 * PAYLOADS
        + 60 * [retried_payload]
        + [json.dumps(_random_message(rng)) for _ in range(300)]
    )
    rng.shuffle(payloads)
    topics = (
        [rng.choice(_TOPICS) for _ in payloads]
        + len(PAYLOADS) * ["topic-a"]
        + 3 * ["clean"]
    )
    payloads += PAYLOADS + ['{"a":1}', "{}", None]
    offsets = [
        base + delta for base in (-300, 2**18 - 300, 2**33) for delta in range(600)
    ]
    offsets = rng.sample(offsets, len(offsets))
    return [
        (
            i,
            topic,
            rng.randrange(2),
            offset,
            _random_timestamp(rng),
            rng.choice([None, *_USERS]),
            payload,
        )
        for i, (topic, payload, offset) in enumerate(zip(topics, payloads, offsets))
    ]


def _generate_audit_rows(rng):
    sent_rows, sink_rows = [], []
    trace_ids = 20 * ["hot"] + ["", *map(str, range(90))]
    messages = [parse_object(p) for p in OBJECT_PAYLOADS] + [
        _random_message(rng) for _ in range(100)
    ]
    for message in messages:
        message = message | {"trace_id": rng.choice(trace_ids)}
        sent_at = _random_timestamp(rng)
        sent_rows.append(
            (
                rng.choice(_TOPICS[:7]),
                sent_at,
                json.dumps(message, separators=(",", ":")),
            )
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            delay = rng.choice([-15.000001, -15, 0, 2, 15, 15.000001, 4000])
            written_at = sent_at + timedelta(seconds=delay)
            sink_rows.append(
                (
                    "topic-b",
                    written_at,
                    _corrupt_message(rng, enriched(message, written_at)),
                )
            )
    for payload in NON_OBJECT_PAYLOADS:
        envelope = {
            "original_message": payload,
            "error_details": rng.choice(
                [None, "line 1 column 23", "line 22 column 4", "\u0663"]
            ),
            "enrichment_type": "error_handling",
        }
        text = json.dumps(envelope).replace(
            "_hand", rng.choice(["_hand", "\\u005fhand"])
        )
        sent_rows += rng.randrange(3) * [("topic-a", _random_timestamp(rng), payload)]
        sink_rows += rng.choice([1, 1, 2]) * [("topic-b", _random_timestamp(rng), text)]
    sink_rows += [("topic-b", _random_timestamp(rng), payload) for payload in PAYLOADS]
    topic_chain = ["topic-b", *"cdefghij", "e", "e", ""]
    sink_rows += [
        (dst, _START_TIME, json.dumps({"source_topic": src}))
        for src, dst in zip(topic_chain, topic_chain[1:])
    ]

    def add_ids_and_offsets(rows):
        offsets = rng.sample(range(2**18 - 200, 2**18 + 200), len(rows))
        return [(i, row[0], i % 2, offsets[i], *row[1:]) for i, row in enumerate(rows)]

    return add_ids_and_offsets(sent_rows), add_ids_and_offsets(sink_rows)


def _corrupt_message(rng, message):
    mutations = [
        {"user_id": "someone else"},
        {"page": {"depth": [1.0, 2], "path": "/x"}},
        {"page": {"depth": [True, 2], "path": "/x"}},
        {"processing_node": None},
        {"enrichment_version": 1.0},
        {"original_message_size": 0},
        {"enriched_message_size": 400.0},
        {"processing_timestamp": "soon"},
        {"processed_at": "2025-02-30T00:00:00", "original_message_size": 1},
        {"processed_at": "2025-02-20T23:59:60", "original_message_size": 1},
        {"processed_at": "2025-03-09T02:30:00.000000"},
    ]
    if rng.random() < 0.5:
        message = message | rng.choice(mutations)
    if rng.random() < 0.1:
        del message[rng.choice(list(message))]
    text = json.dumps(message, sort_keys=rng.random() < 0.2)
    return text[:-9] if rng.random() < 0.05 else text


def _generate_action_row(rng, row_id):
    random_text = lambda: rng.choice(_TEXTS)
    random_double = lambda: rng.choice(_DOUBLES)
    device = rng.choice([None, {"os": random_text(), "build": random_text()}])
    tags = rng.choice([None, [], [random_text(), random_text()]])
    duration = rng.choice([None, 0, -(2**63)])
    core_fields = (
        row_id,
        _random_timestamp(rng),
        random_text(),
        random_text(),
        random_double(),
        random_double(),
        duration,
    )
    return *core_fields, random_text(), device, tags, random_text()


def _generate_profile_row(rng, row_id):
    valid_from = (
        rng.choice([None, datetime(1960, 1, 1, tzinfo=UTC)])
        if row_id < 6
        else _random_timestamp(rng)
    )
    return (
        row_id,
        rng.choice(_USERS[:-2] + _USERS[-1:]),
        valid_from,
        *rng.choices(_TEXTS, k=2),
    )


def _generate_commit_row(rng, row_id, source_rows):
    _, topic, partition, offset, *_ = rng.choice(source_rows)
    consumer_group = rng.choice(["consumer-group", "consumer-group", "other", ""])
    position = (
        topic,
        rng.choice([partition, partition, 9]),
        offset + rng.choice([0, 1, 2**40]),
    )
    return (
        row_id,
        consumer_group,
        *position,
        _START_TIME + timedelta(hours=rng.randrange(2)),
    )
