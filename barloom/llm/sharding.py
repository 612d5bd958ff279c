"""Size-balanced sharding using a fixed number of virtual slots.

A record's slot never changes. Slot-to-shard assignments are stored in a small versioned map, so
adding a shard or rebalancing after growth updates only a few entries and moves few records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.documents import unpack_documents
from barloom.llm.slot_map import SlotMap, SlotMapHistory, lookup_by_slot
from barloom.plans.lineage import materialize
from barloom.plans.ordering import with_group_row_number

_MAX_SLOTS = 1 << 17
# With distinct keys, a slot never exceeds twice the mean row count plus this margin.
_HOT_SLOT_ROWS = 100


def record_bytes() -> Column:
    """Return the UTF-8 byte length of the text, plus one byte for the record terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def with_shards(
    records: DataFrame,
    num_shards: int,
    map_dir: str,
    *,
    key: Sequence[str] = ("doc_id", "text"),
    size: Column | None = None,
    slots: int = 8_192,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` (zero-based per shard) and ``map_version``.

    The ``key`` columns determine the slot, and ``size`` defaults to :func:`record_bytes`. If
    ``map_dir`` has no slot map, one is created with ``slots`` slots. An existing map is rebalanced
    if the number of shards has changed or a shard exceeds its target size by more than
    ``tolerance``. Rows are numbered per slot in hash order, so no task sorts a whole shard.
    ``records`` is read twice.

    A null or empty text has size 1, and long texts are never split. Nulls are valid key values.
    Duplicate texts with different ids are distributed independently. Rows with the same key are
    adjacent, unless there are enough of them to skew their slot, in which case they are salted
    across slots. Empty input produces empty output and a round-robin slot map. Other columns are
    preserved unless an output column has the same name.
    """
    history = SlotMapHistory(records.sparkSession, map_dir)
    stored_map = history.read()
    slots = len(stored_map.owners) if stored_map else slots
    if slots > _MAX_SLOTS:
        raise ValueError(f"a map has at most {_MAX_SLOTS} slots")
    hashed = records.select(
        F.xxhash64(*key).alias("hash"),
        (record_bytes() if size is None else size).alias("size"),
        F.struct("*").alias("document"),
    )
    slot = F.pmod("hash", F.lit(slots)).cast("int")
    slot_bytes, slot_rows = _collect_slot_sizes(hashed, slot, slots)
    if max(slot_rows) > (
        skew_threshold := 2 * sum(slot_rows) // slots + _HOT_SLOT_ROWS
    ):
        hashed = _salt_duplicate_keys(
            hashed, lookup_by_slot(slot_rows, slot) > skew_threshold
        )
        slot_bytes, slot_rows = _collect_slot_sizes(hashed, slot, slots)
    if stored_map:
        slot_map = stored_map.rebalanced(slot_bytes, num_shards, tolerance)
    else:
        slot_map = SlotMap.first(slot_bytes, num_shards)
    if slot_map != stored_map:
        history.append(slot_map)

    virtual_slot = F.col("virtual_slot")
    position_in_slot = (
        F.row_number().over(Window.partitionBy(virtual_slot).orderBy("hash")) - 1
    )
    shard_columns = {
        "shard": lookup_by_slot(slot_map.owners, virtual_slot).cast("int"),
        "position": lookup_by_slot(
            _compute_slot_offsets(slot_map, slot_rows), virtual_slot
        )
        + position_in_slot,
        "map_version": F.lit(slot_map.version),
    }
    sharded = hashed.withColumn("virtual_slot", slot).withColumns(shard_columns)
    return unpack_documents(sharded, "virtual_slot", *shard_columns)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`with_shards` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _salt_duplicate_keys(hashed: DataFrame, is_hot_slot: Column) -> DataFrame:
    """Salt the hash of every row in a hot slot, except for the first row of each key."""
    row_id = F.monotonically_increasing_id()
    hot_rows = materialize(hashed.filter(is_hot_slot).withColumn("row", row_id))
    salted_hash = F.when(F.col("place") == 1, F.col("hash")).otherwise(
        F.xxhash64("hash", "place")
    )
    salted = with_group_row_number(hot_rows, ["hash"], ["row"]).withColumn(
        "hash", salted_hash
    )
    return hashed.filter(~is_hot_slot).union(salted.select(*hashed.columns))


def _collect_slot_sizes(
    hashed: DataFrame, slot: Column, slots: int
) -> tuple[list[int], list[int]]:
    """Collect the total bytes and row count of each slot to the driver."""
    slot_bytes, slot_rows = [0] * slots, [0] * slots
    for slot_id, total_bytes, row_count in (
        hashed.groupBy(slot).agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_bytes[slot_id], slot_rows[slot_id] = total_bytes or 0, row_count
    return slot_bytes, slot_rows


def _compute_slot_offsets(slot_map: SlotMap, slot_rows: Sequence[int]) -> list[int]:
    shard_rows, offsets = [0] * slot_map.shards, []
    for shard, row_count in zip(slot_map.owners, slot_rows, strict=True):
        offsets.append(shard_rows[shard])
        shard_rows[shard] += row_count
    return offsets
