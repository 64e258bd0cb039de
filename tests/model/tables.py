"""Load Parquet tables as lists of plain Python rows."""

from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq


class Tables:
    """Expose a folder's Parquet tables as attributes, such as ``tables.source_messages``."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        return _read_rows(f"{self.folder}/{name}.parquet")


@cache
def _read_rows(path):
    return [SimpleNamespace(**row) for row in pq.read_table(path).to_pylist()]


def filter_by_topic(records, topic):
    return [record for record in records if record.topic == topic]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)
