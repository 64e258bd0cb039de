import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waybill.llm import jobs
from waybill.llm.sharding import SlotMapStore, assign_shards, select_shard, write_shards


def measured(doc_id, text):
    data = (text or "").encode()
    return doc_id, len(data) + 1, zlib.crc32(data)


def assert_contiguous_positions(assignments):
    by_shard = defaultdict(list)
    for shard, position in assignments:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def compute_shard_skew(slot_map, sizes):
    shard_sizes = Counter()
    for shard, size in zip(slot_map.shard_of, sizes):
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(slot_map.shards))
    return (
        (max(shard_sizes.values()) - min(shard_sizes.values()))
        * slot_map.shards
        / sum(sizes)
    )


def test_rebalance_limits_data_movement_and_retains_all_versions(spark, tmp_path):
    rng = random.Random(1)
    store = SlotMapStore(str(tmp_path))
    sizes = [rng.randrange(1000) for _ in range(store.slots)]
    initial = store.rebalance(spark, sizes, 16)
    assert store.rebalance(spark, sizes, 16) == initial

    scaled_out = store.rebalance(spark, sizes, 17)
    assert (
        sum(sizes[slot] for slot in scaled_out.moved_since(initial))
        < 1.05 * sum(sizes) / 17
    )
    scaled_in = store.rebalance(spark, sizes, 15)
    assert {
        scaled_out.shard_of[slot] for slot in scaled_in.moved_since(scaled_out)
    } == {15, 16}
    assert all(
        compute_shard_skew(slot_map, sizes) <= 0.01
        for slot_map in (initial, scaled_out, scaled_in)
    )

    skewed_sizes = [
        size * (2 if shard == 3 else 1)
        for size, shard in zip(sizes, scaled_in.shard_of)
    ]
    rebalanced = store.rebalance(spark, skewed_sizes, 15)
    assert compute_shard_skew(rebalanced, skewed_sizes) <= 0.01
    assert {scaled_in.shard_of[slot] for slot in rebalanced.moved_since(scaled_in)} == {
        3
    }
    assert [store.read(spark, v) for v in (1, 2, 3, None, 5)] == [
        initial,
        scaled_out,
        scaled_in,
        rebalanced,
        None,
    ]
    with pytest.raises(ValueError, match="slots"):
        SlotMapStore(str(tmp_path), slots=2048).read(spark)


def test_assigns_and_writes_shards_for_edge_cases(spark, tmp_path):
    store = SlotMapStore(f"{tmp_path}/maps", slots=64)
    rows = corpus.edge_case_rows()
    documents = corpus.documents(spark, rows)
    assigned = collect_rows(assign_shards(documents, store, 3))
    assert_same_rows([row[:3] for row in assigned], [measured(*row) for row in rows])
    assert_contiguous_positions((row.shard, row.position) for row in assigned)

    write_shards(documents, store, 3, f"{tmp_path}/shards")
    written = collect_rows(spark.read.parquet(f"{tmp_path}/shards"))
    assert_same_rows(
        [
            (*measured(r.doc_id, r.text), r.virtual_slot, r.shard, r.size)
            for r in written
        ],
        [(*row[:5], "theirs") for row in assigned],
    )


def test_updated_slot_map_applies_to_existing_shards(spark, tmp_path):
    store = SlotMapStore(f"{tmp_path}/maps", slots=16)
    documents = corpus.documents(
        spark, [(i, corpus.generate_text(20, i)) for i in range(200)]
    )
    write_shards(documents, store, 2, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    expected = collect_rows(assign_shards(written, store, 3).select("doc_id", "shard"))
    shards = [select_shard(written, store.read(spark), shard) for shard in range(4)]
    assert_same_rows(
        [(r.doc_id, r.shard) for shard in shards for r in collect_rows(shard)], expected
    )
    plan = shards[2]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[virtual_slot#\d+ IN", plan)


def test_duplicate_texts_are_distributed_evenly(spark, tmp_path):
    documents = spark.range(20_000).selectExpr(
        "id as doc_id", "'the same text' as text"
    )
    counts = (
        assign_shards(documents, SlotMapStore(str(tmp_path)), 16)
        .groupBy("shard")
        .count()
    )
    assert [count for _, count in counts.collect()] == pytest.approx(
        [1250] * 16, rel=0.01
    )


def test_empty_table_produces_balanced_slot_map(spark, tmp_path):
    store = SlotMapStore(str(tmp_path))
    assert assign_shards(corpus.documents(spark, []), store, 16).count() == 0
    assert set(Counter(store.read(spark).shard_of).values()) == {256}


def test_job_on_sample_corpus(spark, corpus_dir):
    actual = collect_rows(jobs.virtual_slot_shards(spark, corpus_dir))
    documents = corpus.read_table_rows(corpus_dir, "documents")
    assert_same_rows(
        [r[:3] for r in actual], [measured(d["doc_id"], d["text"]) for d in documents]
    )
    assert_contiguous_positions((row.shard, row.slot) for row in actual)
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(16)
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
