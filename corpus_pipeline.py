"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` contains the `labels` and `benchmark` tables. Stages pass extra columns through
unchanged, and empty input produces empty output. To run the full pipeline::

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.llm import decontamination, mixing, near_duplicates, quality, sharding
from cliptally.llm.queries import TRAINING_MIX, read_corpus_table, document_site
from cliptally.sources.scratch import materialize, scratch_location


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    classifier = quality.fit_text_classifier(docs, labels, "quality")
    return quality.drop_low_quality(docs, classifier, *document_site())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text contains a benchmark item. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, dropping documents with no words."""
    mixed = mixing.apply_mix(docs, mixing.plan_mix(docs, TRAINING_MIX))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to size-limited shards and return them with their shard assignments."""
    return sharding.write_shards(docs, scratch_location(spark, "shards"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages on the `documents` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, writing the shards to a persistent location instead of scratch storage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new location for the shards")
    parser.add_argument("--shard-bytes", type=int, default=sharding.SHARD_BYTES)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    sharding.write_shards(
        run(spark, args.folder, STAGES[:-1]), args.output, args.shard_bytes
    )


if __name__ == "__main__":
    main()
