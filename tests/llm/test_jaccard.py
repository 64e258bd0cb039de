import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waybill.llm import jaccard, jobs
from waybill.llm.components import connected_components
from waybill.llm.jaccard import JaccardJoin, SimilarityConfig
from waybill.llm.jaccard_tiles import Block, TokenSet
from waybill.plans import lookup


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(rows, similarity):
    """Return the shingle set per id, all similarity edges, and the connected component rows."""
    shingle_sets = {
        doc_id: shingles(text, similarity.width) for doc_id, text in sorted(rows)
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = {
        (a, b): overlap / union_size
        for (a, b), overlap in overlaps.items()
        if overlap
        >= similarity.fraction
        * (union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return (
        shingle_sets,
        edges,
        [(i, len(shingle_sets[i]), root) for i, root in roots.items()],
    )


def generate_near_duplicate_rows(seed):
    """Generate chains of near-duplicates with similarities around the threshold.

    Ids are random, and some documents share a boilerplate passage.
    """
    rng = random.Random(seed)
    boilerplate = corpus.words(60, "passage")
    texts = [
        corpus.words(rng.randint(1, 120), i) + boilerplate * (i % 2) for i in range(14)
    ]
    while len(texts) < 300:
        source = rng.choice(texts[:2] if len(texts) % 2 else texts)
        num_edits = min(rng.randrange(4), len(source) - 1)
        texts.append(corpus.apply_random_edits(source, num_edits, len(texts) % 90))
    return list(zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("similarity", "broadcast_bytes"),
    [
        (SimilarityConfig(4, 0.85), lookup.BROADCAST_BYTES),
        (
            SimilarityConfig(1, 0.6, orders=1, block_shingles=300, tile_probes=5),
            lookup.BROADCAST_BYTES,
        ),
        (SimilarityConfig(group_shingles=50, block_shingles=1000, tile_probes=20), -1),
    ],
)
def test_components_and_pairs_match_brute_force(
    spark, monkeypatch, similarity, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "MIN_ROWS_PER_SALT", 20)
    monkeypatch.setattr(jaccard, "MAX_COPIED_TEXTS", 100)
    rows = generate_near_duplicate_rows(similarity.width)
    shingle_sets, edges, components = brute_force_jaccard(rows, similarity)
    join = JaccardJoin(corpus.documents(spark, rows), similarity)
    assert_same_rows(collect_rows(join.components()), components)

    duplicate_ids = {b for a, b in edges if shingle_sets[a] == shingle_sets[b]}
    canonical_edges = [
        (a, b, score) for (a, b), score in edges.items() if a not in duplicate_ids
    ]
    expected = [
        (a, b, score)
        for a, b, score in canonical_edges
        if b not in duplicate_ids or score == 1
    ]
    assert_same_rows(collect_rows(join.pairs()), expected)


def test_link_counts_include_all_duplicates(spark):
    rows = [*generate_near_duplicate_rows(7), (1000, None), (1001, ""), (1002, "")]
    shingle_sets, edges, _ = brute_force_jaccard(rows, SimilarityConfig())
    expected = Counter(doc_id for edge in edges for doc_id in edge)
    docs_df = corpus.documents(spark, [*rows, rows[0], (None, rows[0][1])])
    actual = collect_rows(JaccardJoin(docs_df).link_counts())
    assert_same_rows(actual, [(doc_id, expected[doc_id]) for doc_id in shingle_sets])


def test_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    rows = corpus.edge_case_rows() + [
        (1, " ".join(words)),
        (2, "\n".join(words[:84]).upper()),
        (3, " ".join(words[:70] + ["else"] * 9)),
        (4, "ONE"),
        (5, corpus.generate_text(29_000, 906)),
        (6, "two texts"),
        (6, "under one id"),
    ]
    docs_df = corpus.documents(spark, rows)
    join = JaccardJoin(docs_df)
    duplicate_to_root = {2: 1, 904: 4, 906: 5, 2**63 - 1: 909}
    assert_same_rows(
        collect_rows(join.components()),
        [(i, len(shingles(text, 5)), duplicate_to_root.get(i, i)) for i, text in rows],
    )
    deduped_rows = collect_rows(join.deduplicated())
    expected = {i: 1 + (i is None) for i, _ in rows if i not in duplicate_to_root}
    assert Counter(row.doc_id for row in deduped_rows) == expected
    assert list(deduped_rows[0]._fields) == docs_df.columns and {
        r[:2] for r in deduped_rows
    } <= set(rows)


def test_empty_table(spark):
    join = JaccardJoin(corpus.documents(spark, []))
    assert (
        join.components().count()
        == join.pairs().count()
        == join.link_counts().count()
        == 0
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    row_counts = Counter()
    original_stage = jaccard.stage

    def stage_and_count(df, label):
        df = original_stage(df, label)
        row_counts[label] += df.count()
        return df

    monkeypatch.setattr(jaccard, "stage", stage_and_count)
    original_words = corpus.words(150, 1)
    rows = [
        (i, " ".join(corpus.apply_random_edits(original_words, 1, i)))
        for i in range(3000)
    ]
    actual = collect_rows(JaccardJoin(corpus.documents(spark, rows)).components())
    assert {row.component_id for row in actual} == {0}
    assert (
        0
        < row_counts["meetings"] + row_counts["probes"] + row_counts["links"]
        < 10 * len(rows)
    )


def test_additional_token_orderings_prune_more_candidates():
    rng = np.random.default_rng(0)
    threshold = SimilarityConfig().fraction

    def make_token_set(doc_id):
        tokens = np.append(0, np.sort(rng.choice(np.arange(1, 500), 19, replace=False)))
        return TokenSet("tile", False, doc_id, doc_id, 20, tokens)

    probe, *members = map(make_token_set, range(201))
    candidate_counts = [
        len(
            Block(members, threshold, num_orderings).candidates(
                probe, np.ones(200, bool)
            )
        )
        for num_orderings in (1, 2, 3)
    ]
    assert 200 == candidate_counts[0] > candidate_counts[1] > candidate_counts[2]


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(path_nodes),
        *((999, i) for i in range(500, 600)),
        (7, 7),
        (500, 999),
    ]
    roots = connected_components(spark.createDataFrame(edges, "one long, other long"))
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert dict(roots.rows.collect()) == expected


def test_job_matches_brute_force_on_sample_data(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_table_rows(corpus_dir, "documents")
    ]
    *_, components = brute_force_jaccard(rows, SimilarityConfig(4, 0.85))
    assert_same_rows(
        collect_rows(jobs.jaccard_components(spark, corpus_dir)), components
    )
