"""An index of benchmark windows in which those shared by many items are looked up only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.templates import build_hashed_windows, is_slot
from barloom.plans.lineage import materialize

ITEM_COLUMNS = ["item_id", "item_hash", "item_words"]


@dataclass(frozen=True)
class BenchmarkIndex:
    """The ``probes`` to join against all documents, and each item's ``common`` windows, if any.

    An item's common windows, such as those of a standard instruction, form its stem. The probes
    contain every item's remaining windows, plus each distinct stem once as a separate item flagged
    with ``in_stem``.
    """

    probes: DataFrame
    common: DataFrame | None

    @classmethod
    def of(
        cls, benchmark: DataFrame, window: int, common_items: int
    ) -> "BenchmarkIndex":
        """Index each distinct text under its lowest id.

        A window is common if it occurs in at least ``common_items`` items.
        """
        windows = materialize(
            _build_item_windows(benchmark, window).withColumn("in_stem", F.lit(False))
        )
        items_by_window = (
            windows.select("window_hash", "item_hash").distinct().groupBy("window_hash")
        )
        common_hashes = materialize(
            items_by_window.count().filter(F.col("count") >= common_items)
        )
        if common_hashes.isEmpty():
            return cls(windows, None)
        common = materialize(windows.join(common_hashes, "window_hash", "left_semi"))
        item_specific = windows.join(common_hashes, "window_hash", "left_anti")
        return cls(
            item_specific.unionByName(_build_stem_windows(common, window)), common
        )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.groupBy("text").agg(
        F.min("item_id").alias("item_id"), F.xxhash64("text").alias("item_hash")
    )
    is_distinctive = 2 * F.size(F.filter("template", is_slot)) <= window
    return (
        build_hashed_windows(items, ["item_id", "item_hash"], window)
        .filter(F.col("verbatim") | is_distinctive)
        .withColumnsRenamed(
            {"length": "item_words", "start": "item_start", "words": "asked"}
        )
    )


def _build_stem_windows(common: DataFrame, window: int) -> DataFrame:
    """Return the windows of each distinct stem, taken from the shortest item that contains it.

    Two stems are equal if they have the same passages, regardless of the gaps between them, and the
    same pattern of repeated slot values, regardless of the values themselves.
    """
    slot_values = F.filter("asked", lambda _, i: is_slot(F.get("template", i))).alias(
        "values"
    )
    window_struct = F.struct("item_start", "window_hash", "template", slot_values)
    stems = common.groupBy(ITEM_COLUMNS).agg(
        F.sort_array(F.collect_list(window_struct)).alias("windows")
    )
    starts, max_gap = F.col("starts"), F.lit(window)
    stem_hash = F.xxhash64(
        "windows.window_hash",
        "windows.template",
        F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), max_gap)
        ),
        F.transform("values", lambda value: F.array_position("values", value)),
    )
    shortest_items = (
        stems.withColumn("starts", F.col("windows.item_start"))
        .withColumn("values", F.flatten("windows.values"))
        .select(
            stem_hash.alias("stem"),
            F.struct("item_words", "item_id", "item_hash").alias("item"),
        )
        .groupBy("stem")
        .agg(F.min("item")["item_hash"].alias("item_hash"))
    )
    stem_columns = {"item_hash": F.col("stem"), "in_stem": F.lit(True)}
    return (
        common.join(shortest_items, "item_hash").withColumns(stem_columns).drop("stem")
    )
