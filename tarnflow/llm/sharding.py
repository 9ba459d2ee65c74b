"""Split a table into shards of roughly equal byte size using fixed virtual slots.

Records are hashed to slots, and a small versioned map assigns each slot to a shard. Rebalancing
only updates the map, so few records move when the data grows or the shard count changes. Only
per-slot byte totals are collected to the driver; records are processed with Spark built-ins.
"""

import bisect
import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tarnflow.operators.ordered import running_totals
from tarnflow.session import parallelism
from tarnflow.storage import FileSystem

_UNASSIGNED = -1
_MAP_SCHEMA = "virtual_slot int, shard int, spread boolean, n_shards int"


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slot to shard.

    Records in the same group share a slot. Slots in `spread` are too large for a single shard, so
    their records are salted by id and distributed across all slots instead.
    """

    n_shards: int
    shards: tuple[int, ...]
    spread: frozenset[int] = frozenset()

    def virtual_slot(self, group: str, id_col: str) -> Column:
        n_slots = lit(len(self.shards))
        base, salted = (
            pmod(xxhash64(*key), n_slots) for key in ([group], [group, id_col])
        )
        return when(base.isin(sorted(self.spread)), salted).otherwise(base).cast("int")

    def shard_list(self) -> Column:
        return from_json(lit(json.dumps(self.shards)), "array<int>")


@dataclass(frozen=True)
class SlotMapStore:
    """Slot map storage with one Parquet directory per version. Uncommitted versions are skipped."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        fs = FileSystem(self.spark, self.folder)
        return [n for n in self._started() if fs.exists(f"{self._path(n)}/_COMMITTED")]

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load `version`, defaulting to the latest. Return None if the store is empty."""
        version = version or max(self.versions(), default=None)
        if version is None:
            return None
        slots = sorted(
            self.spark.read.schema(_MAP_SCHEMA).parquet(self._path(version)).collect()
        )
        salted_slots = frozenset(slot.virtual_slot for slot in slots if slot.spread)
        return SlotMap(
            slots[0].n_shards, tuple(slot.shard for slot in slots), salted_slots
        )

    def save(self, slot_map: SlotMap) -> None:
        path = self._path(max(self._started(), default=0) + 1)
        slots = posexplode(slot_map.shard_list()).alias("virtual_slot", "shard")
        is_salted = col("virtual_slot").isin(sorted(slot_map.spread))
        df = self.spark.range(1, numPartitions=1).select(slots)
        df = df.withColumns({"spread": is_salted, "n_shards": lit(slot_map.n_shards)})
        df.write.parquet(path)
        FileSystem(self.spark, path).touch(f"{path}/_COMMITTED")

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _started(self) -> list[int]:
        names = FileSystem(self.spark, self.folder).children(self.folder)
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith("version=")
        )


def text_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of `text` (0 for null), plus one for a trailing separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def move_slots(
    shards: tuple[int, ...], weights: dict[int, int], n_shards: int, tolerance: float
) -> dict[int, int]:
    """Assign the slots in `weights` to shards, moving few of them from their current `shards`.

    Unassigned slots go to the least-loaded shard, largest first. The least-loaded shard then
    repeatedly takes the slot that best balances it against the most-loaded eligible donor. This
    stops when loads differ by at most `tolerance` times the mean, or no move improves the balance.
    """
    by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    loads = [0] * n_shards
    max_gap = tolerance * sum(weights.values()) / n_shards

    def assign_slot(slot: int, shard: int) -> None:
        bisect.insort(by_shard[shard], (weights[slot], slot))
        loads[shard] += weights[slot]

    def pop_donor_slot(target: int) -> int | None:
        for donor in sorted(range(n_shards), key=loads.__getitem__, reverse=True):
            gap = loads[donor] - loads[target]
            mid = bisect.bisect(by_shard[donor], (gap // 2,))
            nearest = [
                entry
                for entry in by_shard[donor][max(mid - 1, 0) :][:2]
                if entry[0] < gap
            ]
            if gap > max_gap and nearest:
                weight, slot = min(nearest, key=lambda entry: abs(2 * entry[0] - gap))
                by_shard[donor].remove((weight, slot))
                loads[donor] -= weight
                return slot
        return None

    assigned = {slot for slot in weights if shards[slot] in range(n_shards)}
    for slot in sorted(
        weights, key=lambda slot: (slot not in assigned, -weights[slot], slot)
    ):
        assign_slot(slot, shards[slot] if slot in assigned else loads.index(min(loads)))
    while (slot := pop_donor_slot(target := loads.index(min(loads)))) is not None:
        assign_slot(slot, target)
    return {slot: shard for shard in range(n_shards) for _, slot in by_shard[shard]}


def rebalance(
    records: DataFrame,
    store: SlotMapStore,
    n_shards: int,
    size: Column | str | None = None,
    group: str = "text",
    id_col: str = "doc_id",
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the latest map in `store` for `records`, saving a new version if it changed.

    `size` is the record size in bytes and defaults to `text_size`. The first version fixes
    `n_slots`, which should be much larger than the shard count. Empty slots are balanced by
    count, so future records are also distributed evenly and an empty table gets a uniform map.
    """
    stored_map = store.load()
    slot_map = stored_map or SlotMap(n_shards, (_UNASSIGNED,) * n_slots)
    total_size = F.sum(text_size() if size is None else size)

    def collect_slot_sizes() -> dict[int, int]:
        sums = (
            records.groupBy(slot_map.virtual_slot(group, id_col))
            .agg(total_size)
            .collect()
        )
        return {slot: n_bytes for slot, n_bytes in sums if n_bytes}

    sizes = collect_slot_sizes()
    target_size = sum(sizes.values()) / n_shards
    if (
        oversized := {slot for slot in sizes if sizes[slot] > target_size}
        - slot_map.spread
    ):
        slot_map = replace(slot_map, spread=slot_map.spread | oversized)
        sizes = collect_slot_sizes()

    slots = range(len(slot_map.shards))
    empty_weights = {slot: 1 for slot in slots if slot not in sizes}
    shard_by_slot = move_slots(slot_map.shards, sizes, n_shards, tolerance)
    shard_by_slot |= move_slots(slot_map.shards, empty_weights, n_shards, tolerance)
    slot_map = SlotMap(
        n_shards, tuple(shard_by_slot[slot] for slot in slots), slot_map.spread
    )
    if slot_map != stored_map:
        store.save(slot_map)
    return slot_map


def assign_shards(
    records: DataFrame, slot_map: SlotMap, group: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Add each record's `virtual_slot` and `shard`, without a shuffle.

    Null groups and ids are treated as ordinary values, and duplicate rows go to the same shard.
    Existing columns are kept unless an output column of the same name replaces them.
    """
    with_slots = records.withColumn(
        "virtual_slot", slot_map.virtual_slot(group, id_col)
    )
    return with_slots.withColumn("shard", slot_map.shard_list()[col("virtual_slot")])


def with_positions(
    records: DataFrame, group: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Add a gapless, zero-based `position` within each `shard`, in a deterministic hash order.

    Each shard is numbered in multiple blocks, so no single task processes a whole shard.
    Duplicate rows get consecutive positions.
    """
    sort_hash = xxhash64(id_col, group)
    keyed = records.select(
        struct("*").alias("record"),
        "shard",
        sort_hash.alias("draw"),
        pmod(sort_hash, lit(parallelism(records.sparkSession))).alias("block"),
        lit(1).alias("one"),
    )
    numbered = running_totals(
        keyed, ["shard"], ["draw", col("record")[id_col]], ["one"]
    )
    record = col("record").withField("position", col("one_so_far") - 1)
    return numbered.select(record.alias("record")).select("record.*")


def write_shards(records: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by `shard`, allowing multiple tasks per shard."""
    records.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
