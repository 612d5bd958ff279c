"""Assignment of virtual slots to shards, and versioned storage of that mapping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barloom import storage
from barloom.functions.filters import constant_array


def lookup_by_slot(values: Sequence[int], slot: Column) -> Column:
    """Look up ``values[slot]`` in a constant array; there are too few slots to need a join."""
    return constant_array(values)[slot]


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping: slot ``i`` is assigned to shard ``owners[i]``."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def first(cls, slot_bytes: Sequence[int], num_shards: int) -> "SlotMap":
        """Create version 1 of the map, balancing bytes across shards."""
        return cls(
            1,
            num_shards,
            _assign_free_slots([None] * len(slot_bytes), slot_bytes, num_shards),
        )

    def rebalanced(
        self, slot_bytes: Sequence[int], num_shards: int, tolerance: float
    ) -> "SlotMap":
        """Rebalance for new slot sizes or a new shard count; return ``self`` if nothing changes.

        Slots are only moved off shards that are removed or that exceed the mean load by more than
        ``tolerance``. An overloaded shard releases at most its excess bytes.
        """
        mean_load = sum(slot_bytes) / max(num_shards, 1)
        owners = [owner if owner < num_shards else None for owner in self.owners]
        excess = [
            load - mean_load
            for load in _compute_shard_loads(owners, slot_bytes, num_shards)
        ]
        excess = [
            overload if overload > tolerance * mean_load else 0 for overload in excess
        ]
        for slot in _sort_slots_by_size(slot_bytes):
            owner = owners[slot]
            if owner is not None and 0 < slot_bytes[slot] <= excess[owner]:
                excess[owner] -= slot_bytes[slot]
                owners[slot] = None
        new_owners = _assign_free_slots(owners, slot_bytes, num_shards)
        if (num_shards, new_owners) == (self.shards, self.owners):
            return self
        return SlotMap(self.version + 1, num_shards, new_owners)


@dataclass(frozen=True)
class SlotMapHistory:
    """Version history of a slot map, stored as one immutable Parquet table per version."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        names = storage.list_dir(self.spark, self.folder)
        candidates = (
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        )
        return sorted(
            n
            for n in candidates
            if storage.exists(self.spark, f"{self._path(n)}/_COMPLETE")
        )

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read a version of the map (the latest by default), or None if there is none yet."""
        version = version or max(self.versions(), default=None)
        if version is None:
            return None
        all_rows = self.spark.read.parquet(self._path(version)).collect()
        last_attempt = max(row.attempt for row in all_rows)
        rows = sorted(
            (row for row in all_rows if row.attempt == last_attempt),
            key=lambda row: row.slot,
        )
        return SlotMap(version, rows[0].shards, tuple(row.shard for row in rows))

    def append(self, slot_map: SlotMap) -> None:
        """Write a new version. Partial output from interrupted attempts is ignored."""
        if slot_map.version in self.versions():
            raise FileExistsError(
                f"version {slot_map.version} is already in {self.folder}"
            )
        path = self._path(slot_map.version)
        slot = F.col("id").cast("int")
        slots_df = self.spark.range(0, len(slot_map.owners), numPartitions=1).select(
            slot.alias("slot"),
            lookup_by_slot(slot_map.owners, slot).cast("int").alias("shard"),
            F.lit(slot_map.shards).alias("shards"),
        )
        slots_df.write.parquet(
            f"{path}/attempt={len(storage.list_dir(self.spark, path))}"
        )
        storage.create_marker(self.spark, f"{path}/_COMPLETE")

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"


def _sort_slots_by_size(slot_bytes: Sequence[int]) -> list[int]:
    return sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot])


def _compute_shard_loads(
    owners: Sequence[int | None], slot_bytes: Sequence[int], num_shards: int
) -> list[int]:
    loads = [0] * num_shards
    for owner, size in zip(owners, slot_bytes, strict=True):
        if owner is not None:
            loads[owner] += size
    return loads


def _assign_free_slots(
    owners: list[int | None], slot_bytes: Sequence[int], num_shards: int
) -> tuple[int, ...]:
    """Assign free slots to the least-loaded shard, and empty ones round-robin for future rows."""
    if not 0 < num_shards <= len(owners):
        raise ValueError(f"{len(owners)} slots can't fill {num_shards} shards")
    loads = _compute_shard_loads(owners, slot_bytes, num_shards)
    for slot in _sort_slots_by_size(slot_bytes):
        if owners[slot] is None:
            owners[slot] = (
                loads.index(min(loads)) if slot_bytes[slot] else slot % num_shards
            )
            loads[owners[slot]] += slot_bytes[slot]
    return tuple(owners)
