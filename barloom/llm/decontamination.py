"""Detect benchmark questions in documents, even if their numbers, names or units were changed.

Both sides are normalized to templates in which such words become typed placeholders (slots).
Sliding windows over the templates are joined by hash. Aligned windows must then fill their slots
consistently: if a question mentions "Tom" twice, a variant must use the same name, such as "Ana",
in both places.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.benchmark_index import ITEM_COLUMNS, BenchmarkIndex
from barloom.llm.bloom import apply_bloom_filter
from barloom.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    pack_documents,
    composite_key,
    join_annotations,
)
from barloom.llm.templates import NAME, build_hashed_windows, is_slot
from barloom.plans.joins import BROADCAST_BYTES
from barloom.plans.lineage import materialize, materialize_with_metrics

_OCCURRENCE_COLUMNS = [*DOCUMENT_KEY, "start", "words", "window_hash"]
_KEY_BYTES = 56
_WORD_BYTES = 24


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_words: int = 13,
    common_items: int = 32,
    broadcast_bytes: int = 4 * BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    An item leaks if matching windows cover ``min_words`` of its words, or all of a shorter item.
    Case, whitespace and punctuation are ignored. A window matches if it is verbatim, or if it has
    the same template, is at most half placeholders, and fills its slots consistently. The result
    has the document key, ``item_id``, ``matched_words``, ``coverage`` and ``reparameterised``.

    Items with identical text are reported under their lowest id. Text shared by at least
    ``common_items`` items is matched and reported once, under the shortest of them. It counts
    toward each of the others only if the document also matches an item-specific window, which
    avoids joining a document to all of those items.

    The benchmark windows are broadcast if their estimated size is at most ``broadcast_bytes``.
    Otherwise a Bloom filter of bounded size is broadcast, and only the document windows that pass
    it are shuffled.

    Null or empty texts, and texts or items with fewer than ``window`` words, never match. Long
    texts are searched in full. Ids may be null, duplicate rows count once, and other columns are
    ignored. If either input is empty, so is the result.
    """
    index = BenchmarkIndex.of(benchmark, window, common_items)
    windows = build_hashed_windows(
        select_with_key(documents, "text"), DOCUMENT_KEY, window
    ).select(_OCCURRENCE_COLUMNS)
    hits = _join_probe_windows(windows, index.probes, broadcast_bytes)
    if index.common is not None:
        hits = _with_common_hits(materialize(hits), index.common)
    covered_positions = F.transform(
        "starts", lambda start: F.sequence(start, start + window - 1)
    )
    return (
        _aggregate_alignments(hits)
        .withColumn("at", F.explode(F.array_distinct(F.flatten(covered_positions))))
        .groupBy(*DOCUMENT_KEY, *ITEM_COLUMNS)
        .agg(
            F.size(F.collect_set("at")).cast("long").alias("matched_words"),
            F.bool_or("changed").alias("reparameterised"),
        )
        .filter(F.col("matched_words") >= F.least(F.lit(min_words), "item_words"))
        .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
        .select(
            *DOCUMENT_KEY, "item_id", "matched_words", "coverage", "reparameterised"
        )
    )


def with_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids``, and each metric's maximum across leaks."""
    annotations = leaks.groupBy(DOCUMENT_KEY).agg(
        F.lit(True).alias("contaminated"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("matched_words").alias("matched_words"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return join_annotations(
        documents,
        annotations,
        contaminated=F.lit(False),
        item_ids=F.array(),
        matched_words=F.lit(0),
        coverage=F.lit(0.0),
        reparameterised=F.lit(False),
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents reported by :func:`find_benchmark_leaks`, leaving the rest unchanged.

    Leaks are rare, so their keys can usually be broadcast to avoid shuffling the corpus.
    """
    leak_keys, metrics = materialize_with_metrics(
        leaks.select(composite_key()), rows=F.count("*")
    )
    join_hint = (
        "broadcast" if metrics["rows"] * _KEY_BYTES <= BROADCAST_BYTES else "merge"
    )
    return (
        pack_documents(documents)
        .join(leak_keys.hint(join_hint), "key", "left_anti")
        .select("document.*")
    )


def _join_probe_windows(
    windows: DataFrame, probes: DataFrame, broadcast_bytes: int
) -> DataFrame:
    word_bytes = (
        F.octet_length(F.array_join("asked", "")) + F.size("asked") * _WORD_BYTES
    )
    probes, metrics = materialize_with_metrics(
        probes, bytes=F.sum(word_bytes + 2 * _KEY_BYTES)
    )
    if (metrics["bytes"] or 0) <= broadcast_bytes:
        return windows.join(F.broadcast(probes), "window_hash")
    return apply_bloom_filter(windows, probes, "window_hash").join(
        probes.hint("merge"), "window_hash"
    )


def _with_common_hits(hits: DataFrame, common: DataFrame) -> DataFrame:
    """Add hits on an item's common windows for documents that match one of its other windows.

    Every common window belongs to a stem, so its occurrences in the documents are already known.
    """
    occurrences = hits.filter("in_stem").select(_OCCURRENCE_COLUMNS).distinct()
    candidates = (
        hits.filter("not in_stem").select(*DOCUMENT_KEY, "item_hash").distinct()
    )
    return hits.unionByName(
        candidates.join(common, "item_hash").join(
            occurrences, [*DOCUMENT_KEY, "window_hash"]
        )
    )


def _aggregate_alignments(hits: DataFrame) -> DataFrame:
    """Group hits by document, item and offset, and return the ``starts`` of valid matches.

    Only verbatim windows count if the slots are inconsistent. The size of each collected array is
    bounded by the item length.
    """
    word_pairs = F.arrays_zip(
        F.col("template").alias("type"), "asked", F.col("words").alias("found")
    )
    slots = F.filter(word_pairs, lambda pair: is_slot(pair["type"]))

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter("slots", lambda slot: slot["type"] == NAME)
    # Each item value must map to one replacement, and distinct names must stay distinct.
    is_consistent = all_distinct(F.col("slots.asked")) & all_distinct(
        name_slots["found"]
    )
    is_changed = F.exists("slots", lambda slot: slot["asked"] != slot["found"])
    return (
        hits.groupBy(
            *DOCUMENT_KEY,
            *ITEM_COLUMNS,
            (F.col("start") - F.col("item_start")).alias("offset"),
        )
        .agg(
            F.collect_set("item_start").alias("all_starts"),
            F.collect_set(F.when(F.col("verbatim"), F.col("item_start"))).alias(
                "verbatim_starts"
            ),
            F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
        )
        .withColumn("consistent", is_consistent)
        .select(
            *DOCUMENT_KEY,
            *ITEM_COLUMNS,
            F.expr("if(consistent, all_starts, verbatim_starts)").alias("starts"),
            (F.col("consistent") & is_changed).alias("changed"),
        )
    )
