"""Predefined ``(spark, data_dir)`` queries that run each operator on a full stored corpus.

They return digests instead of long texts, so that results are cheap to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.chat_digests import digest_conversations
from barloom.llm.chat_formatting import format_conversations
from barloom.llm.chat_template import BracketTemplate
from barloom.llm.decontamination import find_benchmark_leaks, with_contamination
from barloom.llm.documents import DOCUMENT_KEY, select_with_key, word_count
from barloom.llm.extraction.main_text import Extractor, with_main_text
from barloom.llm.minhash import SimilaritySettings
from barloom.llm.mixing import cyclic_weights, plan_mix, with_copy_counts
from barloom.llm.near_dedup import find_duplicate_clusters, with_duplicate_clusters
from barloom.llm.quality_classifier import SubwordClassifier, with_quality_score
from barloom.llm.quality_model import QualityModel
from barloom.llm.quality_rules import with_quality_verdict
from barloom.llm.sharding import record_bytes, with_shards
from barloom.llm.substring_dedup import with_repeats_removed
from barloom.llm.tables import read_corpus_table
from barloom.llm.training import sample_examples
from barloom.plans.lineage import materialize
from barloom.storage import new_work_dir

NUM_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return with_main_text(
        read_corpus_table(spark, data_dir, "pages"), Extractor.fit()
    ).drop("html")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that occur in earlier documents and hash the remaining text."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return with_repeats_removed(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, calibrated quality probability and filter result."""
    documents = _read_documents(spark, data_dir)
    examples = sample_examples(documents, read_corpus_table(spark, data_dir, "labels"))
    scored = with_quality_verdict(documents, QualityModel.fit(examples))
    return scored.select(*scored.drop("text", "probability").columns, "probability")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards; ``slot`` is the row index within a shard."""
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    sharded = with_shards(
        materialize(records),
        NUM_SHARDS,
        new_work_dir(spark, "slot-map"),
        key=("doc_id", "text_crc32"),
        size=F.col("size"),
    )
    return sharded.select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`chat_round_trip` digests for the stored conversations."""
    return chat_round_trip(read_corpus_table(spark, data_dir, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and masked text recovered from the output."""
    template = BracketTemplate()
    return digest_conversations(format_conversations(turns, template), template)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    documents = _read_documents(spark, data_dir, "source")
    document_sizes = materialize(
        select_with_key(documents, "source", word_count().alias("size"))
    )
    plan = plan_mix(
        document_sizes,
        cyclic_weights(SOURCE_WEIGHTS),
        size=F.col("size"),
        key=DOCUMENT_KEY,
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return with_copy_counts(document_sizes, plan, key=DOCUMENT_KEY).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    documents = _read_documents(spark, data_dir)
    leaks = find_benchmark_leaks(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return with_contamination(documents, leaks).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        "matched_words",
        "coverage",
        "reparameterised",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    documents = _read_documents(spark, data_dir)
    clusters = find_duplicate_clusters(
        documents, SimilaritySettings(shingle_words=3, threshold=0.85)
    )
    return with_duplicate_clusters(documents, clusters).drop("text")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out about 20% of the labels from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    documents = _read_documents(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = SubwordClassifier.fit(sample_examples(documents, train_labels))
    scored = with_quality_score(documents, model, threshold=0.3)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text", *extra_columns
    )
