"""Test JSON repair on deliberately corrupted synthetic and sample messages."""

import json
import random

from tests.model.messages import parse_object_records
from waybill.functions import outline
from waybill.operators.recovery import rescue
from waybill.operators.repair import repair

REPAIRABLE_PAYLOADS = {
    '\ufeff\xa0{"a": 1}\x00': ("padding", {"a": 1}),
    "{'a': 'it\\'s //', \"b\": \"it's\"}": (
        "single_quotes",
        {"a": "it's //", "b": "it's"},
    ),
    '{"a": /* one */ "http://x"} // sent': ("comments", {"a": "http://x"}),
    '{a: 1, "b": ",c:", d_2 : 3}': ("bare_keys", {"a": 1, "b": ",c:", "d_2": 3}),
    '{"None": None, "b": [True, False]}': (
        "python_literals",
        {"None": None, "b": [True, False]},
    ),
    '{"a": [007, -01.05, +1, .5, 100, " 01"]}': (
        "number_spelling",
        {"a": [7, -1.05, 1, 0.5, 100, " 01"]},
    ),
    '{"a": [1, ], "b": ",}",},': ("trailing_commas", {"a": [1], "b": ",}"}),
    '{"a": "}", "b": [{"c": 1}, {"d": 2, "e": 3': (
        "cut_off",
        {"a": "}", "b": [{"c": 1}, {"d": 2}]},
    ),
    '{"a": "whole"': ("cut_off", {"a": "whole"}),
    '{"a": 1, "b": "half\\u00': ("cut_off", {"a": 1}),
    '{"a": "c:\\qux\\\\y\\n"}': ("stray_backslashes", {"a": "c:\\qux\\y\n"}),
    '{\n"a": "two\nlines"\n}': ("control_characters", {"a": "two\nlines"}),
    '{"a":1, "b": "c:\\", "d": 4}': (
        "final_backslashes",
        {"a": 1, "b": "c:\\", "d": 4},
    ),
    '{"a": ["c:\\"]}': ("final_backslashes", {"a": ["c:\\"]}),
    '{"a": "x\\"}", "b": 1,}': ("trailing_commas", {"a": 'x"}', "b": 1}),
    '{"a": 1, "tags": ["x", "y"': ("cut_off", {"a": 1, "tags": ["x", "y"]}),
    '{"a": 1, "b": {"c": [[true': ("cut_off", {"a": 1, "b": {"c": [[True]]}}),
    '{"a": 1, "b": {"c": "whole"': ("cut_off", {"a": 1, "b": {"c": "whole"}}),
    '{"a": [1], "b": 12 ': ("cut_off", {"a": [1], "b": 12}),
    '{"a": [1], "key"': ("cut_off", {"a": [1]}),
    """{'a': 'say "hi"', 'b': '\\\\'}""": (
        "single_quotes",
        {"a": 'say "hi"', "b": "\\"},
    ),
    '{"flag":1., "b": [2.], "c":"3.}"}': (
        "number_spelling",
        {"flag": 1.0, "b": [2.0], "c": "3.}"},
    ),
    '{"a": "bell\x07\x00\x1f"}': ("control_characters", {"a": "bell\x07\x00\x1f"}),
    "{'a': True, 'b': 2,}": (
        "single_quotes,python_literals,trailing_commas",
        {"a": True, "b": 2},
    ),
}
UNREPAIRABLE_PAYLOADS = [
    "",
    "{",
    '{"a": 12',
    "WARN disk",
    "<a/>",
    '{"a": 1}{"b": 2}',
    "[1,]",
    '{"a": 1 "b": 2}',
]
UNREPAIRABLE_PAYLOADS += ['{"a": 1, "b": "x"y", "c": 2}', '{"a": 1, "b": 2 "c": 3']


def _repair_payloads(spark, payloads):
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    rows = repair(df).select("payload", "repairs", outline.text()).collect()
    return {payload: (repairs, text) for payload, repairs, text in rows}


def test_repair_rules_fix_syntax_errors_and_preserve_strings(spark):
    expected = {
        text: (rules, json.dumps(value))
        for text, (rules, value) in REPAIRABLE_PAYLOADS.items()
    }
    assert _repair_payloads(spark, REPAIRABLE_PAYLOADS) == expected


def test_unrepairable_payloads_are_retained_with_null_results(spark):
    assert _repair_payloads(
        spark, [*UNREPAIRABLE_PAYLOADS, "{}", None]
    ) == dict.fromkeys(UNREPAIRABLE_PAYLOADS, (None, None))


def test_corrupted_sample_messages_are_restored_exactly(spark, sample_tables):
    corruptions = [
        lambda text: text[:-1] + ",}",
        lambda text: "\ufeff" + text + " // sent",
        lambda text: text.replace('"user_id"', "user_id", 1),
        lambda text: text.replace('"user_id"', "'user_id'", 1),
    ]
    texts = [
        json.dumps(m)
        for _, m in parse_object_records(sample_tables)
        if list(m)[:1] == ["user_id"]
    ]
    originals = {
        corruptions[i % len(corruptions)](text): text for i, text in enumerate(texts)
    }
    assert {
        corrupted: text
        for corrupted, (_, text) in _repair_payloads(spark, originals).items()
    } == originals


def test_truncated_messages_keep_only_complete_values(spark, sample_tables):
    rng = random.Random(0)
    texts = [
        json.dumps(message)
        for _, message in parse_object_records(sample_tables)
        if len(message) > 2
    ]
    originals = {
        text[: rng.randrange(len(text) // 2, len(text))]: text for text in texts
    }
    repaired = {
        truncated: text
        for truncated, (_, text) in _repair_payloads(spark, originals).items()
        if text
    }
    assert len(repaired) > 0.98 * len(originals)
    for truncated, text in repaired.items():
        prefix = text.rstrip("]}")
        assert (
            originals[truncated].startswith(prefix)
            and originals[truncated][len(prefix)] in ",]}"
        )


def test_rescue_unwraps_then_splits_then_repairs(spark):
    a, b = {"a": "}{"}, {"b": {"c": [2]}}
    a_json, b_json = json.dumps(a), json.dumps(b)
    cases = {
        a_json + b_json: [("split", a), ("split", b)],
        f"{a_json} ok": [("split", a)],
        f"INFO it's {a_json}\r\n\n{b_json}}}": [("split", a), ("split", b)],
        f"[1, {a_json}, [{b_json}]]": [("split", a), ("split", b)],
        f'[{a_json}, {{"b": 1, "c": 2': [("split", a), ("split,repaired", {"b": 1})],
        f'{{"b": 1, "c": "cut\n{b_json}': [("split,repaired", {"b": 1}), ("split", b)],
        "{'a': '}{'}" + b_json: [("split,repaired", a), ("split", b)],
        '{"b": 1,}': [("repaired", {"b": 1})],
        json.dumps(json.dumps(a_json)): [("unwrapped", a)],
        json.dumps(json.dumps([a, b])): [
            ("unwrapped,split", a),
            ("unwrapped,split", b),
        ],
        json.dumps('{"b": "\ud800",}'): [("unwrapped,repaired", {"b": "\ud800"})],
        **dict.fromkeys(
            [a_json, None, "", "42", "[1]", '"words"', 'ice": {"os": "x"}, "n": 1}'], []
        ),
    }
    df = spark.createDataFrame(list(enumerate(cases)), "id long, payload string")
    assert sorted(
        rescue(df).select("id", "item_no", "method", outline.text()).collect()
    ) == [
        (record_id, item_no, method, json.dumps(message))
        for record_id, items in enumerate(cases.values())
        for item_no, (method, message) in enumerate(items, 1)
    ]
