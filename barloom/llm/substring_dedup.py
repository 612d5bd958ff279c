"""Exact substring deduplication across documents, using sharded FM-indexes.

Searching every shard for every document would take quadratic time, so shards are partitioned by
content: each word window has an anchor, and all passages with the same anchor go to the same shard.
A passage is searched only in that shard, and is skipped if no other document has its anchor.
Identical passages form one variant (``wording``), indexed once under its earliest document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import passages
from barloom.llm.batches import map_batches, with_computed_columns
from barloom.llm.documents import DOCUMENT_KEY, select_with_key, join_annotations
from barloom.llm.workspace import Materializer, workspace
from barloom.plans.lineage import materialize

_VARIANT_KEY = ["anchor", "wording"]
_RESULT_SCHEMA = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed": "array<struct<start: int, end: int>>",
    "kept_text": "string",
}


def with_repeats_removed(
    documents: DataFrame,
    *,
    window: int = 50,
    shard_bytes: int = 1 << 21,
    max_wordings: int = 500
) -> DataFrame:
    """Add ``kept_text``, the ``removed`` word intervals, ``n_words`` and ``n_removed``.

    A word is removed if it is part of a sequence of ``window`` words that also occurs in the input
    text of a document with a smaller id. Words must match exactly; whitespace is ignored.

    Each task holds one index at a time, covering about ``shard_bytes`` of text. Skewed anchors with
    more than ``max_wordings`` distinct passages, such as a boilerplate line in many contexts, are
    not indexed. Their windows are partitioned by window hash instead, which gives the same result.

    Null text is treated as empty. Texts shorter than a window are left intact, and long texts are
    searched in full. Rows with the same id are not deduplicated against each other, so duplicate
    rows get the same result. Rows with a null id are excluded from matching. Empty input gives
    empty output. Other columns are preserved, unless a result column has the same name.
    """
    texts_df = select_with_key(documents, "text").filter(F.col("doc_id").isNotNull())
    with workspace(documents.sparkSession) as stage:
        candidates_df = stage(_find_candidate_passages(texts_df, window, stage))
        earliest = F.min(F.struct(*DOCUMENT_KEY, "start", "end")).alias("first")
        variants_df = stage(
            candidates_df.groupBy(_VARIANT_KEY)
            .agg(earliest)
            .select(*_VARIANT_KEY, "first.*")
        )
        collisions_df = stage(_get_colliding_variants(texts_df, variants_df, stage))
        is_skewed = F.col("wordings") > max_wordings
        repeats_df = _find_repeats_by_shard(
            collisions_df.filter(~is_skewed), window, shard_bytes
        )
        if not collisions_df.filter(is_skewed).isEmpty():
            repeats_df = repeats_df.unionByName(
                _find_repeats_by_window(collisions_df.filter(is_skewed), window, stage)
            )
        spans_df = materialize(
            _collect_removal_spans(candidates_df, variants_df, repeats_df, stage)
        )
    annotated_df = join_annotations(documents, spans_df, removed=F.array())
    return with_computed_columns(
        annotated_df, passages.cut_spans, _RESULT_SCHEMA, "text", "removed"
    )


def _find_candidate_passages(
    texts_df: DataFrame, window: int, stage: Materializer
) -> DataFrame:
    schema = (
        "doc_id long, text_hash long, start int, end int, anchor long, wording long"
    )
    passages_df = stage(
        map_batches(texts_df, passages.anchored_passages, schema, window=window)
    )
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("several")
    anchors_df = stage(
        passages_df.groupBy("anchor")
        .agg(in_multiple_docs)
        .filter("several")
        .select("anchor")
    )
    return passages_df.join(anchors_df, "anchor", "left_semi")


def _get_colliding_variants(
    texts_df: DataFrame, variants_df: DataFrame, stage: Materializer
) -> DataFrame:
    """Return the text of every variant that shares its anchor with another variant."""
    anchors_df = variants_df.groupBy("anchor").agg(
        F.count("*").alias("wordings"), F.min("doc_id").alias("earliest")
    )
    passage_ref = F.struct(
        *_VARIANT_KEY, "doc_id", "earliest", "wordings", "start", "end"
    )
    refs_df = (
        variants_df.join(stage(anchors_df.filter("wordings > 1")), "anchor")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_list(passage_ref).alias("wanted"))
    )
    schema = "anchor long, wording long, doc_id long, earliest long, wordings long, text string"
    return map_batches(
        texts_df.dropDuplicates(DOCUMENT_KEY).join(refs_df, DOCUMENT_KEY),
        passages.passage_texts,
        schema,
    )


def _find_repeats_by_shard(
    collisions_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    schema = "anchor long, wording long, start int, end int"
    partitioned_df = (
        collisions_df.drop("wordings")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        partitioned_df,
        passages.repeated_intervals,
        schema,
        window=window,
        shard_bytes=shard_bytes,
    )


def _find_repeats_by_window(
    collisions_df: DataFrame, window: int, stage: Materializer
) -> DataFrame:
    schema = "anchor long, wording long, doc_id long, start int, window_hash long"
    texts_df = collisions_df.select(*_VARIANT_KEY, "doc_id", "text")
    windows_df = stage(
        map_batches(texts_df, passages.window_hashes, schema, window=window)
    )
    doc_ranges_df = windows_df.groupBy("window_hash").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    return (
        windows_df.join(stage(doc_ranges_df.filter("earliest < latest")), "window_hash")
        .filter("doc_id > earliest")
        .select(*_VARIANT_KEY, "start", (F.col("start") + window).alias("end"))
    )


def _collect_removal_spans(
    candidates_df: DataFrame,
    variants_df: DataFrame,
    repeats_df: DataFrame,
    stage: Materializer,
) -> DataFrame:
    """Collect the word spans to remove from each document.

    In a variant's earliest document, only the matched intervals are removed. In later documents,
    the whole passage is removed.
    """
    intervals = F.collect_list(F.struct("start", "end")).alias("intervals")
    matches_df = variants_df.select(
        *_VARIANT_KEY, F.col("doc_id").alias("earliest")
    ).join(repeats_df.groupBy(_VARIANT_KEY).agg(intervals), _VARIANT_KEY, "left")
    start = F.col("start")
    absolute_spans = F.transform(
        "intervals",
        lambda span: F.struct(
            *((start + span[name]).alias(name) for name in ("start", "end"))
        ),
    )
    full_span = F.array(F.struct("start", "end"))
    spans = F.when(F.col("doc_id") > F.col("earliest"), full_span).otherwise(
        absolute_spans
    )
    return (
        candidates_df.join(stage(matches_df), _VARIANT_KEY)
        .select(*DOCUMENT_KEY, F.explode(spans).alias("span"))
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("span").alias("removed"))
    )
