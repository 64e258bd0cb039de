"""Tests for JSON parsing and serialization. All malformed text and bytes are synthetic."""

import itertools
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size

from tests import awkward
from tests.compare import collect_rows
from tests.model import wire_format
from waybill.functions import codec, deep_json, json_text, outline, plain_objects
from waybill.operators.parse import KIND, REASON, canonical_text, may_mention, parse
from waybill.sources import wire

_STRINGS = st.text('ab :,"\\{}[]/\n\x7f\u00e9\U0001f600', max_size=3) | st.text(
    "ab:", max_size=3
)
_DECIMALS = st.builds(
    lambda unscaled, scale: unscaled / 10**scale,
    st.integers(-(10**16), 10**16),
    st.integers(0, 7),
)
_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | _DECIMALS | _STRINGS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_STRINGS, inner, max_size=3),
    max_leaves=6,
)
_SEPARATORS = st.sampled_from([(",", ":"), (", ", ": "), (",", ": ")])


def _outline(message):
    return "".join(
        f"\n{json.dumps(key)}: {json.dumps(value)}," for key, value in message.items()
    )


def _count_fast_path_hits(payloads):
    """Count the payloads handled by the fast path, asserting that each result is correct."""
    outlines = plain_objects.build_outlines(
        pa.array(payloads, pa.string()).cast(pa.binary())
    ).to_pylist()
    hits = [
        (payload, result)
        for payload, result in zip(payloads, outlines)
        if result is not None
    ]
    assert hits == [(payload, _outline(json.loads(payload))) for payload, _ in hits]
    return len(hits)


def _evaluate(spark, payloads, *columns):
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    return [tuple(row) for row in collect_rows(parse(df).select(*columns))]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.dictionaries(_STRINGS, _VALUES, max_size=4), _SEPARATORS),
        max_size=8,
    )
)
def test_fast_path_matches_stdlib(messages):
    _count_fast_path_hits(
        [json.dumps(message, separators=seps) for message, seps in messages]
    )


def test_fast_path_handles_fuzzed_payloads():
    rng = random.Random(0)
    text = '{"a": "x\\u00e9", "b":[1.5,{"c":null}], "ab": {"d": -20, "e": "http://y"}}'
    mutated_payloads = []
    for _ in range(40_000):
        chars = list(text)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", *'abcdeE017.-:," \\\n{}[]']
            )
        mutated_payloads.append("".join(chars))
    assert _count_fast_path_hits(mutated_payloads + awkward.PAYLOADS) > 1_000


def test_fast_path_accepts_only_numbers_in_shortest_representation():
    rng = random.Random(0)
    numbers = [
        f"{rng.randrange(10 ** rng.randint(1, 11))}.{rng.randrange(10**scale):0{scale}}"
        for scale in rng.choices(range(1, 9), k=100_000)
    ]
    assert _count_fast_path_hits([f'{{"n": {number}}}' for number in numbers]) > 50_000


def test_fast_path_handles_most_sample_messages(sample_tables):
    payloads = [record.payload for record in sample_tables.source_messages]
    assert _count_fast_path_hits(payloads) > 0.7 * len(payloads)


def test_fast_path_handles_sliced_arrow_array():
    payloads = pa.array([b"[1]", b'{"a":1}', None, b'{"b":2}', b"{}", b'{"c":3}'])
    all_outlines = plain_objects.build_outlines(payloads).to_pylist()
    assert all_outlines == [None, '\n"a": 1,', None, '\n"b": 2,', None, '\n"c": 3,']
    for start in range(1, len(payloads) + 1):
        assert (
            plain_objects.build_outlines(payloads[start:]).to_pylist()
            == all_outlines[start:]
        )


def test_error_reasons_include_parser_message_and_position(spark):
    reasons = {
        "": "Expecting value: line 1 column 1 (char 0)",
        '{"a":1} x': "Extra data: line 1 column 9 (char 8)",
        '{"a":"b': "Unterminated string starting at: line 1 column 6 (char 5)",
        '{"a":"\\q"}': "Invalid \\escape: line 1 column 7 (char 6)",
        '{"a":1,}': "Expecting property name enclosed in double quotes: line 1 column 8 (char 7)",
        "[1,\n ]": "Expecting value: line 2 column 2 (char 5)",
        "[1]": "list indices must be integers or slices, not str",
        None: "the JSON object must be str, bytes or bytearray, not NoneType",
    }
    actual = _evaluate(spark, reasons, json_text.unquote(col(REASON)))
    assert [reason for (reason,) in actual] == list(reasons.values())


def test_extreme_payloads_do_not_fail_query(spark):
    deep_json = '{"a": ' * 700 + "1" + "}" * 700
    wide_json = json.dumps({f"key{i}": "\\" for i in range(20_000)})
    payloads = [deep_json, wide_json, '{"a": "\\ud800"}', "[" * 200_000]
    assert _evaluate(spark, payloads, KIND, canonical_text()) == [
        *(("object", payload) for payload in payloads[:3]),
        ("malformed", None),
    ]


def test_string_quoting_is_canonical_and_round_trips(spark):
    unicode_chars = "".join(
        map(chr, [*range(0xD800), *range(0xE000, 0x10400), 0x10FFFF])
    )
    texts = [
        unicode_chars,
        "",
        "plain",
        "\\uABCD",
        "\\\\\uabcdABCDEF",
        '"',
        "a\n",
        None,
    ]
    quoted = json_text.quote(col("payload"))
    actual = _evaluate(spark, texts, quoted, json_text.unquote(quoted))
    assert actual == [(json.dumps(text), text) for text in texts]


@pytest.mark.parametrize("key", ["a", "", "a/b~", 'b": ', "\u00f6", "*", "user_id"])
def test_member_lookup_matches_exact_top_level_key(spark, key):
    messages = [json.loads(payload) for payload in awkward.OBJECT_PAYLOADS]
    by_column = outline.get_member_by_column(lit(json.dumps(key)))
    has_key = outline.has_any_key([key, "?"])
    actual = _evaluate(
        spark, awkward.OBJECT_PAYLOADS, outline.get_member(key), by_column, has_key
    )
    values = [
        json.dumps(message[key]) if key in message else None for message in messages
    ]
    assert actual == [(value, value, value is not None) for value in values]


def test_prefilter_handles_unicode_escapes(spark):
    payloads = ['{"error":1}', '{"\\u0065rror":1}', '{"errand":1}']
    assert _evaluate(spark, payloads, may_mention("error")) == [
        (True,),
        (True,),
        (False,),
    ]


def test_equality_ignores_formatting_but_not_type_or_array_order(spark):
    texts = [
        "1",
        "1.0",
        "true",
        '"1"',
        "0",
        "-0.0",
        "NaN",
        '"NaN"',
        "1e+22",
        "1" + "0" * 22,
    ]
    texts += [
        "[1]",
        "[1, 2]",
        "[2, 1]",
        '{"a": 1, "b": null}',
        '{"b": null, "a": 1.0}',
        '{"a": 1}',
    ]
    pairs = list(itertools.product(texts, repeat=2))
    actual_df = spark.createDataFrame(pairs, "a string, b string").select(
        codec.equal("a", "b")
    )
    expected = [wire_format.equal(json.loads(a), json.loads(b)) for a, b in pairs]
    assert [row[0] for row in actual_df.collect()] == expected


def test_each_invalid_utf8_sequence_decodes_to_one_replacement_character(spark):
    boundary_bytes = bytes.fromhex("00 41 80 8f 90 9f a0 bf c0 c2 e0 ed ef f0 f4 ff")
    values = [bytes(value) for value in itertools.product(boundary_bytes, repeat=3)]
    decoded_df = spark.createDataFrame([(v,) for v in values], "v binary").select(
        wire.decode("v")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        v.decode("utf-8", "replace") for v in values
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(_VALUES, _SEPARATORS, st.integers(0, 40), st.sampled_from(["", *'{}[],:" 1']))
def test_iterative_codec_matches_stdlib(value, separators, pos, replacement):
    def try_parse(loads, text):
        try:
            return repr(loads(text))
        except json.JSONDecodeError as error:
            return codec._reason(error)

    assert deep_json.dumps_iterative(value, json.JSONEncoder()) == json.dumps(value)
    valid = json.dumps(value, separators=separators)
    for text in (valid, valid[:pos], valid[:pos] + replacement + valid[pos + 1 :]):
        actual = try_parse(
            lambda text: deep_json.loads_iterative(text, json.JSONDecoder()), text
        )
        assert actual == try_parse(json.loads, text)


def test_supports_arbitrary_nesting_depth(spark):
    def nest(leaf, depth=20_000):
        return '{"": ' * depth + leaf + "}" * depth

    payloads = [nest("1e0"), f"[{nest('1')}]", nest("1,"), nest("1")[:-1]]
    assert _evaluate(spark, payloads, KIND, canonical_text()) == [
        ("object", nest("1.0")),
        ("array", payloads[1]),
        *[("malformed", None)] * 2,
    ]
    payload_col = col("payload")
    equals_one, equals_true = (
        codec.equal(payload_col, lit(nest(leaf))) for leaf in ("1", "true")
    )
    path_count = size(codec.inner_paths(lit(nest("1", 10_100))))
    actual = _evaluate(
        spark,
        payloads[:1],
        codec.canonical(payload_col),
        equals_one,
        equals_true,
        path_count,
    )
    assert actual == [(nest("1.0"), True, False, 10_100)]
