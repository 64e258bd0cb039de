"""Partition records into size-balanced shards using fixed virtual slots.

Each record's id hashes to a fixed slot, and a small versioned map assigns slots to shards.
Rebalancing updates the map, so only records in reassigned slots change shard. The map has one row
per slot regardless of corpus size, and only per-slot data is collected to the driver.
"""

import heapq
from bisect import bisect_left, insort
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from waybill.plans.workspace import stage
from waybill.sources import filesystem

# Limits the size of the slot map, which is collected and broadcast.
MAX_SLOTS = 2**20


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. ``shard_of[slot]`` is in ``range(shards)``."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots reassigned since ``previous``, whose records need to be copied."""
        pairs = enumerate(zip(self.shard_of, previous.shard_of))
        return [
            slot for slot, (new_shard, old_shard) in pairs if new_shard != old_shard
        ]


@dataclass(frozen=True)
class SlotMapStore:
    """A directory that stores each version of a slot map as an immutable file.

    Attributes:
        slots: Number of virtual slots, fixed for the lifetime of the store. It should be a few
            hundred times the number of shards, and large enough that a task can sort one slot.
        tolerance: Size difference allowed between two shards before slots are reassigned, as a
            fraction of the mean shard size.
    """

    folder: str
    slots: int = 4096
    tolerance: float = 0.01

    def __post_init__(self):
        if not 0 < self.slots <= MAX_SLOTS:
            raise ValueError(f"slots must be between 1 and {MAX_SLOTS}")

    def read(self, spark: SparkSession, version: int | None = None) -> SlotMap | None:
        """Read the given version (the latest by default), or return None if it does not exist."""
        if version is None:
            version = max(map(int, filesystem.names(spark, self.folder)), default=0)
        content = filesystem.read_text(spark, f"{self.folder}/{version}")
        if content is None:
            return None
        n_shards, *shard_of = map(int, content.split())
        if len(shard_of) != self.slots:
            raise ValueError(
                f"{self.folder} maps {len(shard_of)} slots, not {self.slots}"
            )
        return SlotMap(version, n_shards, tuple(shard_of))

    def rebalance(
        self, spark: SparkSession, slot_bytes: list[int], n_shards: int
    ) -> SlotMap:
        """Return the latest map if it is still balanced, or publish and return a new version."""
        if n_shards < 1:
            raise ValueError("shards must be positive")
        latest = self.read(spark) or SlotMap(0, 0, ())
        shard_of = _balance(slot_bytes, latest.shard_of, n_shards, self.tolerance)
        if (n_shards, shard_of) == (latest.shards, latest.shard_of):
            return latest
        version = latest.version + 1
        content = "\n".join(map(str, (n_shards, *shard_of)))
        filesystem.publish_text(spark, self.folder, str(version), content)
        return SlotMap(version, n_shards, shard_of)


def _balance(
    slot_bytes: list[int], previous: tuple[int, ...], n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Start from the previous assignment, place unassigned slots, then balance the shard sizes."""
    shard_slots = [[] for _ in range(n_shards)]
    unassigned = []
    for size, slot in sorted((size, slot) for slot, size in enumerate(slot_bytes)):
        is_assigned = previous and previous[slot] < n_shards
        (shard_slots[previous[slot]] if is_assigned else unassigned).append(
            (size, slot)
        )
    loads = [sum(size for size, _ in slots) for slots in shard_slots]

    load_heap = sorted(
        (loads[shard], len(shard_slots[shard]), shard) for shard in range(n_shards)
    )
    for size, slot in reversed(unassigned):
        # Distribute empty slots evenly, since future records will fill them.
        shard = heapq.heappop(load_heap)[-1] if size else slot % n_shards
        insort(shard_slots[shard], (size, slot))
        if size:
            loads[shard] += size
            heapq.heappush(load_heap, (loads[shard], len(shard_slots[shard]), shard))

    max_imbalance = tolerance * sum(loads) / n_shards
    while move := _next_move(shard_slots, loads, max_imbalance):
        source, index, target = move
        size, slot = shard_slots[source].pop(index)
        insort(shard_slots[target], (size, slot))
        loads[source] -= size
        loads[target] += size
    shard_of = {
        slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
    }
    return tuple(shard_of[slot] for slot in range(len(slot_bytes)))


def _next_move(
    shard_slots: list[list], loads: list[int], max_imbalance: float
) -> tuple | None:
    """Choose a slot to move from the largest eligible shard to the smallest shard.

    Prefer the largest slot that keeps the target at or below the mean, so that no slots need to
    move out of it later. Otherwise use the smallest non-empty slot, if it reduces the imbalance.
    """
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    headroom = sum(loads) // len(loads) - loads[target]
    for source in reversed(sources):
        imbalance = loads[source] - loads[target]
        slots = shard_slots[source]
        index = max(
            bisect_left(slots, (min(headroom, imbalance // 2) + 1,)) - 1,
            bisect_left(slots, (1,)),
        )
        if imbalance > max_imbalance and slots[index][0] < imbalance:
            return source, index, target
    return None


def record_size() -> Column:
    """Return the text size in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def virtual_slot(n_slots: int) -> Column:
    """Hash a record to a slot by its id, falling back to its text if the id is null."""
    key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return pmod(xxhash64(key), lit(n_slots)).cast("int")


def assign_shards(
    documents: DataFrame, map_store: SlotMapStore, n_shards: int
) -> DataFrame:
    """Rebalance the slot map for these documents and return their shard assignments.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``map_version``
    and ``position``, the zero-based row number within the shard, ordered by slot and id.

    Every input row gets its own position, and duplicate rows are adjacent. Null text is treated
    as empty. Documents with identical text are distributed by id, and texts are never split.
    Other columns are ignored. Empty input returns no rows but still produces a valid map.
    """
    records = documents.select(
        "doc_id",
        record_size().alias("size"),
        _checksum().alias("text_crc32"),
        virtual_slot(map_store.slots).alias("virtual_slot"),
    )
    records = stage(records, "records")
    slot_window = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    position = col("first_position") + row_number().over(slot_window) - 1
    return records.join(
        _compute_slot_layout(records, map_store, n_shards), "virtual_slot"
    ).select(*records.columns, "shard", "map_version", position.alias("position"))


def write_shards(
    documents: DataFrame, map_store: SlotMapStore, n_shards: int, path: str
) -> None:
    """Write documents to the new directory ``path``, partitioned as ``shard=N/virtual_slot=M``.

    Each slot is its own partition, so ``select_shard`` can apply a later map to these files. Row
    order matches ``assign_shards``. Existing ``shard`` and ``virtual_slot`` columns are replaced.
    """
    records = documents.drop("shard").withColumn(
        "virtual_slot", virtual_slot(map_store.slots)
    )
    layout = _compute_slot_layout(
        records.select("virtual_slot", record_size().alias("size")), map_store, n_shards
    )
    (
        records.join(layout.select("virtual_slot", "shard"), "virtual_slot")
        .repartition("virtual_slot")
        .sortWithinPartitions("shard", "virtual_slot", "doc_id", _checksum())
        .write.partitionBy("shard", "virtual_slot")
        .parquet(path)
    )


def select_shard(records: DataFrame, slot_map: SlotMap, shard: int) -> DataFrame:
    """Select one shard from the output of ``write_shards``, using any version of the slot map.

    Partition pruning limits the scan to the shard's slots, so a rebalanced map takes effect
    without copying data. Returns no rows if the shard is not in the map.
    """
    slots = [
        slot
        for slot, assigned_shard in enumerate(slot_map.shard_of)
        if assigned_shard == shard
    ]
    return records.where(col("virtual_slot").isin(slots)).withColumn(
        "shard", lit(shard)
    )


def _checksum() -> Column:
    return crc32(coalesce("text", lit("")).cast("binary"))


def _compute_slot_layout(
    records: DataFrame, map_store: SlotMapStore, n_shards: int
) -> DataFrame:
    """Rebalance the map and return each slot's shard and first row position."""
    spark = records.sparkSession
    slot_row_counts = [0] * map_store.slots
    slot_bytes = [0] * map_store.slots
    totals = records.groupBy("virtual_slot").agg(count("*"), F.sum("size"))
    for slot, n_rows, size in totals.collect():
        slot_row_counts[slot], slot_bytes[slot] = n_rows, size
    slot_map = map_store.rebalance(spark, slot_bytes, n_shards)

    shard_row_counts = [0] * n_shards
    first_positions = []
    for shard, n_rows in zip(slot_map.shard_of, slot_row_counts):
        first_positions.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    layout = pa.table(
        {
            "virtual_slot": pa.array(range(map_store.slots), pa.int32()),
            "shard": pa.array(slot_map.shard_of, pa.int32()),
            "first_position": first_positions,
        }
    )
    versioned_layout = spark.createDataFrame(layout).withColumn(
        "map_version", lit(slot_map.version)
    )
    return broadcast(versioned_layout)
