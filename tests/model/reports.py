"""Reference implementations of the exact (non-approximate) report jobs."""

import json
from collections import Counter
from itertools import pairwise

from tests.model.messages import parse_object_records, walk
from tests.model.tables import group_by
from tests.model.wire_format import enriched, type_name


def get_latest_commits(tables):
    commits = sorted(tables.offset_commits, key=lambda c: (c.committed_at, c.commit_id))
    return {(c.group_name, c.topic, c.partition_no): c.next_offset for c in commits}


def _group_by_partition(tables):
    return group_by(tables.source_messages, lambda r: (r.topic, r.partition_no))


def _group_by_topic_and_day(tables):
    return group_by(
        parse_object_records(tables),
        lambda pair: (pair[0].topic, pair[0].received_at.date()),
    )


def payload_schema_profile(tables):
    def format_path_segment(key):
        return "/*" if key is None else "/" + key.replace("~", "~0").replace("/", "~1")

    value_counts = Counter()
    message_counts = Counter()
    for r, message in parse_object_records(tables):
        typed_paths = [
            (
                r.topic,
                "".join(map(format_path_segment, path)),
                type_name(value, "integer", "float"),
            )
            for path, value in walk(message)
        ]
        value_counts.update(typed_paths)
        message_counts.update(set(typed_paths))
    return [(*key, value_counts[key], message_counts[key]) for key in value_counts]


def schema_drift_daily(tables):
    counts = {
        topic_day: Counter(
            (key, type_name(value)) for _, m in pairs for key, value in m.items()
        )
        for topic_day, pairs in _group_by_topic_and_day(tables).items()
    }
    for previous, current in pairwise(sorted(counts)):
        if previous[0] == current[0]:
            old, new = counts[previous], counts[current]
            yield from (
                (*current, *pair, "appeared", new[pair])
                for pair in new
                if pair not in old
            )
            yield from (
                (*current, *pair, "vanished", old[pair])
                for pair in old
                if pair not in new
            )


def size_overhead_report(tables):
    for topic_day, pairs in _group_by_topic_and_day(tables).items():
        results = [enriched(message, r.received_at, r.topic) for r, message in pairs]
        input_bytes = sum(len(r.payload.encode()) for r, _ in pairs)
        output_sizes = [len(json.dumps(result)) for result in results]
        keys = "original_message_size", "enriched_message_size"
        sizes = (sum(result[key] for result in results) for key in keys)
        yield *topic_day, len(pairs), input_bytes, *sizes, sum(output_sizes), max(
            output_sizes
        ), sum(output_sizes) / input_bytes


def partition_backlog(tables):
    commits = get_latest_commits(tables)
    for group, topic in {key[:2] for key in commits}:
        for partition, records in _group_by_partition(tables).items():
            next_offset = commits.get((group, *partition))
            backlog = [
                r.received_at
                for r in records
                if next_offset is None or r.offset_no >= next_offset
            ]
            if partition[0] == topic:
                yield group, *partition, next_offset, len(backlog), min(
                    backlog, default=None
                )


def partition_load_report(tables):
    partitions = _group_by_partition(tables)
    for partition, records in partitions.items():
        record_counts = [
            len(rows)
            for (topic, _), rows in partitions.items()
            if topic == partition[0]
        ]
        offsets = {r.offset_no for r in records}
        key_counts = Counter(r.record_key for r in records if r.record_key is not None)
        yield (
            *partition,
            len(records),
            sum(len((r.payload or "").encode()) for r in records),
            len(records) / (sum(record_counts) / len(record_counts)),
            max(offsets) - min(offsets) + 1 - len(offsets),
            *min(
                key_counts.items(),
                key=lambda item: (-item[1], item[0]),
                default=(None, 0),
            ),
        )


def commit_rewinds(tables):
    partitions = _group_by_partition(tables)
    sorted_commits = sorted(
        tables.offset_commits, key=lambda c: (c.committed_at, c.commit_id)
    )
    commits_by_consumer = group_by(
        sorted_commits, lambda c: (c.group_name, c.topic, c.partition_no)
    )
    for consumer_key, commits in commits_by_consumer.items():
        for previous, commit in pairwise({c.committed_at: c for c in commits}.values()):
            if replay_range := range(commit.next_offset, previous.next_offset):
                count = sum(
                    r.offset_no in replay_range
                    for r in partitions.get(consumer_key[1:], [])
                )
                yield commit.commit_id, *consumer_key, commit.committed_at, replay_range.stop, replay_range.start, count


def topic_silences(tables):
    for topic, records in group_by(tables.source_messages, lambda r: r.topic).items():
        for gap_start, gap_end in pairwise(sorted(r.received_at for r in records)):
            if (gap_seconds := (gap_end - gap_start).total_seconds()) > 1800:
                yield topic, gap_start, gap_end, gap_seconds
