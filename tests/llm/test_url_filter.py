import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waybill.llm.url_filter import (
    PropagationSettings,
    UrlRule,
    filter_urls,
    host_reputation,
)
from waybill.plans import lookup

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def pages(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )
    return spark.createDataFrame(corpus.with_conflicting_columns(table))


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule("allow", "org", "/"),
        UrlRule("block", "example.org", "/en/1"),
        UrlRule("allow", "a.test", "/x"),
        UrlRule("block", "test", "/xyz"),
    ]
    cases = [
        (
            "HTTP://M.Example.ORG/en/12?q#f",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://myexample.org/en/1", "myexample.org", "/en/1", "org/", "allow"),
        ("http://example.org?to=/en/1", "example.org", "", None, "allow"),
        ("http://example.org:80/en/1", "example.org:80", "/en/1", None, "allow"),
        ("://É.net/a://b\nc#d", "É.net", "/a://b\nc", None, "allow"),
        ("ftp://a.test/xyz", "a.test", "/xyz", "test/xyz", "block"),
        ("file:///en/1", "", "/en/1", None, "allow"),
        ("example.org/en/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    result = filter_urls(pages(spark, [(None, url, None) for url, *_ in cases]), rules)
    assert_same_rows(
        [row[1:5] for row in collect_rows(result)], [case[1:] for case in cases]
    )


def test_unmatched_hosts_are_classified_by_link_reputation(spark):
    html = {
        "good": '<a href="http://Cited.test/x">1</a> <A class=b HREF=//news.test>2</A>',
        "spam": '<a href="https://victim.test">1</a>',
        "news": '<a href="https://spam.test/">1</a>',
        "farm": "<p>filler</p>" * 50_000 + "<a href='https://spam.test'>1</a>" * 500,
        "feeder": '<a href="https://farm.test/?a">1</a> <a href="/own">2</a>',
        "cited": '<img src="https://spam.test/p.gif"> <a data-href="https://spam.test">1</a>',
        "victim": "",
        "alone": '<a href="https://alone.test/">1</a>',
    }
    rows = [
        (i, f"https://{name}.test/", body)
        for i, (name, body) in enumerate(html.items())
    ]
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "spam.test")]
    by_host = {
        row.host: row for row in collect_rows(filter_urls(pages(spark, rows), rules))
    }
    blocked = {host for host, row in by_host.items() if row.verdict == "block"}
    assert blocked == {"spam.test", "farm.test", "feeder.test"}
    assert by_host["news.test"].trust == by_host["news.test"].distrust > 0
    assert by_host["cited.test"].trust > by_host["cited.test"].distrust == 0


def test_link_farm_is_blocked_regardless_of_size(spark):
    links = [("good", "news"), ("news", "spam1000"), ("reader", "unknown")]
    for size in (2, 13, 1_000):
        links.append((f"spam{size}", "unknown"))
        links += [(f"farm{size}-{i}", f"spam{size}") for i in range(size)]
        links += [(f"feeder{size}-{i}", f"farm{size}-0") for i in range(size)]
    rows = [
        (None, f"https://{src}.test/", f'<a href="https://{dst}.test/">1</a>')
        for src, dst in links
    ]
    rules = [UrlRule("block", f"spam{size}.test") for size in (2, 13, 1_000)]
    actual = collect_rows(
        filter_urls(pages(spark, rows), [UrlRule("allow", "good.test"), *rules])
    )
    allowed = {row.host for row in actual if row.verdict == "allow"}
    assert (len(actual), allowed) == (
        len(rows),
        {"good.test", "news.test", "reader.test"},
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_scores_match_personalised_pagerank(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "MIN_ROWS_PER_SALT", 5)
    rng = random.Random(3)
    num_hosts = 30
    settings = PropagationSettings(hops=4)
    links = [
        (rng.choice([0, rng.randrange(num_hosts)]), rng.randrange(num_hosts))
        for _ in range(150)
    ]
    seeds = [(0, True), (1, True), (1, True), (2, False), (None, False)]
    scores = host_reputation(
        spark.createDataFrame([*links, (None, 1)], "source int, target int"),
        spark.createDataFrame(seeds, "host int, trusted boolean"),
        settings,
    )
    actual = np.zeros((2, num_hosts))
    for host, *host_scores in scores.collect():
        actual[:, host] = host_scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*zip(*links)] = 1
    np.fill_diagonal(adjacency, 0)
    for scores, matrix, seed_hosts in zip(
        actual, (adjacency, adjacency.T), ([0, 1], [2])
    ):
        rank = teleport = 0.15 * np.isin(range(num_hosts), seed_hosts)
        for _ in range(settings.hops):
            rank = teleport + 0.85 * rank / np.maximum(matrix.sum(axis=1), 1) @ matrix
        assert scores == pytest.approx(rank)


def test_empty_table_and_no_rules(spark):
    assert filter_urls(pages(spark, []), []).count() == 0
