"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix, shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last return rows of ``docs`` unmodified, preserving every column regardless of its
name. Long texts are never truncated, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.decontamination import find_benchmark_leaks, drop_contaminated
from barloom.llm.mixing import cyclic_weights, mix_documents, plan_mix
from barloom.llm.near_dedup import find_duplicate_clusters, drop_near_duplicates
from barloom.llm.quality_model import QualityModel
from barloom.llm.quality_rules import filter_by_quality
from barloom.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from barloom.llm.sharding import with_shards, write_shards
from barloom.llm.tables import read_corpus_table
from barloom.llm.training import sample_examples
from barloom.session import build_session
from barloom.sinks.parquet import write_parquet
from barloom.storage import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the quality rules and a model trained on the labelled rows of ``docs``.

    Null and empty texts are dropped. Duplicate rows get the same result. If there are no labelled
    rows, only the count-based rules reject documents.
    """
    examples = sample_examples(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, QualityModel.fit(examples))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Identical rows are deduplicated to one. Rows with no words or a null id never match other rows.
    """
    return drop_near_duplicates(docs, find_duplicate_clusters(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row containing a benchmark item, even if its id is null. Null texts are kept."""
    return drop_contaminated(
        docs, find_benchmark_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, roughly preserving the total word count.

    A document appears at most three times and keeps its id. Null is treated as a separate source.
    """
    return mix_documents(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a unique ``position`` in one of eight shards of equal byte size.

    Null and duplicate rows are included. Existing ``position``, ``shard``, ``virtual_slot`` and
    ``map_version`` columns are overwritten.
    """
    return with_shards(docs, NUM_SHARDS, new_work_dir(spark, "slot-map"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each output to the shared work directory."""
    work_dir = new_work_dir(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder of documents, labels and benchmark, as NAME.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(arguments)
    write_shards(run(build_session("corpus-pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
