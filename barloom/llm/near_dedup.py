"""Near-duplicate clustering: circulant MinHash, LSH banding, exact Jaccard, connected components.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated
first. LSH buckets with the same minimum id are then merged into a candidate group, whose texts are
compared in tiles (pairs of blocks) of bounded size.

A group too large for one tile usually consists of boilerplate or variants of a single text.
Boilerplate groups are split by regrouping on the rarest shingles (prefix filtering). Variants are
connected through a tree of tiles and need no further comparison with each other. Only the documents
left after both steps are compared block by block, so no edge is lost.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import minhash
from barloom.llm.batches import map_batches, with_computed_columns
from barloom.llm.components import find_connected_components
from barloom.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    pack_documents,
    composite_key,
    join_annotations,
)
from barloom.llm.minhash import SimilaritySettings
from barloom.llm.workspace import Materializer, workspace
from barloom.plans.joins import filter_by_keys
from barloom.plans.lineage import materialize

_MEMBER_COLUMNS = [*DOCUMENT_KEY, "n_shingles"]
_EDGE_SCHEMA = "node long, root long"
# A text with more shingles than this counts as several texts when sizing blocks.
_SHINGLES_PER_TEXT = 2_000
_TREE_FANOUT = 64


def find_duplicate_clusters(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    *,
    block_texts: int = 128,
) -> DataFrame:
    """Return one row per document key with its ``n_shingles``, ``component_id`` and ``kept``.

    Two documents share an edge if the Jaccard similarity of their full shingle sets meets the
    threshold. ``component_id`` is the minimum id in the connected component, and that document is
    marked ``kept``. Each task compares two blocks of about ``block_texts`` texts at a time.

    Texts that are null or have no words have no shingles or edges; long texts are not truncated.
    Duplicate rows count once. If several texts share an id, each is compared, and their clusters
    may merge. A row with a null id has no edges or cluster, and is kept. Empty input produces empty
    output. Other columns are ignored, regardless of their names.
    """
    texts = select_with_key(documents, "text")
    schema = "doc_id long, text_hash long, n_shingles long, set_hash binary, bands array<long>"
    with workspace(documents.sparkSession) as store:
        sketches = store(
            map_batches(texts, minhash.sketches, schema, settings=settings)
        )
        distinct_sets = store(
            sketches.filter("doc_id is not null and n_shingles > 0")
            .groupBy("set_hash")
            .agg(F.min(F.struct(*_MEMBER_COLUMNS, "bands")).alias("first"))
            .select("set_hash", "first.*")
        )
        roots = _DuplicateSearch(settings, block_texts, store).roots(
            distinct_sets, texts
        )
        clusters = store(
            distinct_sets.select("set_hash", F.col("doc_id").alias("node"))
            .join(roots, "node", "left")
            .select("set_hash", F.coalesce("root", "node").alias("root"))
        )
        component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
        return materialize(
            sketches.join(clusters, "set_hash", "left")
            .select(*_MEMBER_COLUMNS, component_id.alias("component_id"))
            .distinct()
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def with_duplicate_clusters(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join the columns from :func:`find_duplicate_clusters` onto every row."""
    return join_annotations(
        documents,
        clusters,
        n_shingles=F.lit(None),
        component_id=F.col("doc_id"),
        kept=F.lit(True),
    )


def drop_near_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the ``kept`` documents unchanged, deduplicated by id and text."""
    duplicate_keys = clusters.filter(~F.col("kept")).select(composite_key())
    deduplicated = pack_documents(documents).dropDuplicates(["key"])
    return deduplicated.join(duplicate_keys, "key", "left_anti").select("document.*")


class _DuplicateSearch:
    """Finds the component root of each matched shingle set, starting from its LSH band hashes."""

    def __init__(
        self, settings: SimilaritySettings, block_texts: int, store: Materializer
    ):
        self._settings, self._store = settings, store
        text_size = F.greatest("n_shingles", F.lit(_SHINGLES_PER_TEXT))
        self._room = F.sum(text_size)
        self._block_room = block_texts * _SHINGLES_PER_TEXT

    def roots(self, distinct_sets: DataFrame, texts: DataFrame) -> DataFrame:
        groups = self._groups(
            distinct_sets.select(*_MEMBER_COLUMNS, F.explode("bands").alias("bucket"))
        )
        texts = self._store(
            filter_by_keys(
                texts, groups.select(DOCUMENT_KEY).distinct()
            ).dropDuplicates(DOCUMENT_KEY)
        )
        is_oversized = F.col("blocks") > 2
        if groups.filter(is_oversized).isEmpty():
            return find_connected_components(
                self._links(_build_tree_tiles(groups), texts), self._store
            )

        oversized_group_texts = self._store(
            filter_by_keys(
                texts, groups.filter(is_oversized).select(DOCUMENT_KEY).distinct()
            )
        )
        prefix_groups = self._groups(
            self._rare_shingles(oversized_group_texts), overlap="remaining"
        )
        tiles = _build_tree_tiles(
            groups.filter(~is_oversized).unionByName(prefix_groups)
        )
        roots = find_connected_components(self._links(tiles, texts), self._store)
        edges = self._links(
            self._remaining_tiles(prefix_groups.filter(is_oversized), roots),
            oversized_group_texts,
        )
        return (
            roots
            if edges.isEmpty()
            else find_connected_components(roots.unionByName(edges), self._store)
        )

    def _groups(self, buckets: DataFrame, overlap: str = "n_shingles") -> DataFrame:
        """Return the members of each candidate ``group`` and its number of ``blocks``.

        A member is pruned from a bucket if its maximum possible ``overlap`` cannot meet the
        threshold even against the smallest set in that bucket.
        """
        bucket_stats = buckets.groupBy("bucket").agg(
            F.xxhash64(F.lit(overlap), F.min("doc_id")).alias("group"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("members"),
        )
        members = self._store(
            buckets.join(self._store(bucket_stats.filter("members > 1")), "bucket")
            .filter(
                self._settings.is_reached(
                    *map(F.col, (overlap, "n_shingles", "smallest"))
                )
            )
            .select("group", *_MEMBER_COLUMNS)
            .distinct()
        )
        group_sizes = members.groupBy("group").agg(
            self._blocks(self._room).alias("blocks"), F.count("*").alias("members")
        )
        return self._store(
            members.join(self._store(group_sizes.filter("members > 1")), "group")
        )

    def _rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Assign each text to one ``bucket`` per shingle that could be the rarest shared in a match.

        This is the exact prefix filter used in similarity joins: the shingle plus all more frequent
        ones (``remaining`` in total) must be enough to meet the threshold.
        """
        compute_shingles = partial(
            minhash.shingle_lists, width=self._settings.shingle_words
        )
        shingled = self._store(
            with_computed_columns(
                texts, compute_shingles, {"shingles": "array<long>"}, "text"
            ).drop("text")
        )
        n_shingles = F.size("shingles").cast("long").alias("n_shingles")
        shingles = shingled.select(
            *DOCUMENT_KEY, n_shingles, F.explode("shingles").alias("bucket")
        )
        shared_shingles = self._store(
            shingles.groupBy("bucket").count().filter("count > 1")
        )
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("count", "bucket")), asc=False
        )
        remaining = F.col("remaining")
        return self._store(
            shingles.join(shared_shingles, "bucket")
            .groupBy(_MEMBER_COLUMNS)
            .agg(by_frequency_desc.alias("order"))
            .select(
                *_MEMBER_COLUMNS,
                F.posexplode("order.bucket").alias("commoner", "bucket"),
            )
            .select(
                *_MEMBER_COLUMNS,
                "bucket",
                (F.col("commoner").cast("long") + 1).alias("remaining"),
            )
            .filter(
                self._settings.is_reached(remaining, F.col("n_shingles"), remaining)
            )
        )

    def _remaining_tiles(self, groups: DataFrame, roots: DataFrame) -> DataFrame:
        """Build tiles covering all member pairs except those within the group's largest cluster."""
        clustered = self._store(
            groups.join(
                roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            ).select(
                "group", *_MEMBER_COLUMNS, F.coalesce("root", "doc_id").alias("root")
            )
        )
        block_layout = self._store(
            clustered.groupBy("group", "root")
            .agg(self._room.alias("room"))
            .groupBy("group")
            .agg(
                F.max_by("root", "room").alias("main"),
                self._blocks(F.max("room")).alias("main_blocks"),
                self._blocks(F.sum("room") - F.max("room")).alias("loose_blocks"),
            )
            .filter("loose_blocks > 0")
        )
        num_main_blocks = F.col("main_blocks")
        num_other_blocks = F.col("loose_blocks")
        in_main_cluster = F.col("root") == F.col("main")
        block_id = F.when(
            in_main_cluster, num_other_blocks + _block_id(num_main_blocks)
        ).otherwise(_block_id(num_other_blocks))
        paired_block_ids = F.sequence(
            F.lit(0),
            F.when(in_main_cluster, num_other_blocks).otherwise(
                num_other_blocks + num_main_blocks
            )
            - 1,
        )
        tile_id = F.xxhash64(
            "group", F.least("own", "other"), F.greatest("own", "other")
        )
        return (
            clustered.join(block_layout, "group")
            .select(
                "*", block_id.alias("own"), F.explode(paired_block_ids).alias("other")
            )
            .select(*DOCUMENT_KEY, tile_id.alias("tile"), F.col("root").alias("node"))
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare the texts within each tile and return the edges between their ``node`` ids."""
        tile_texts = tiles.join(texts, DOCUMENT_KEY).select("tile", "node", "text")
        partitioned = tile_texts.repartition("tile").sortWithinPartitions("tile")
        edges = map_batches(
            partitioned, minhash.tile_links, _EDGE_SCHEMA, settings=self._settings
        )
        return self._store(edges)

    def _blocks(self, total_size: Column) -> Column:
        return F.ceil(total_size / self._block_room)


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", *DOCUMENT_KEY), num_blocks)


def _build_tree_tiles(groups: DataFrame) -> DataFrame:
    """Pair each block with its parent in a tree, which covers all pairs for up to two blocks."""
    num_blocks = F.col("blocks")
    block_id = F.col("own")
    first_child = block_id * _TREE_FANOUT
    last_child = F.least(first_child + _TREE_FANOUT, num_blocks) - 1
    children = F.when(
        first_child <= last_child, F.sequence(first_child, last_child)
    ).otherwise(F.array())
    return (
        groups.withColumn("own", _block_id(num_blocks))
        .withColumn("child", F.explode(F.array_union(F.array(block_id), children)))
        .filter("child > 0 or blocks = 1")
        .select(
            *DOCUMENT_KEY,
            F.xxhash64("group", "child").alias("tile"),
            F.col("doc_id").alias("node"),
        )
    )
