"""Queries that apply each corpus operator to a full table, as functions of (spark, folder).

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding), each as `NAME.parquet`. Queries that write output use a new scratch location and return
the data read back from it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.llm import (
    decontamination,
    extraction,
    language,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    sharding,
    token_files,
    toxicity,
)
from cliptally.llm.labelled_pages import labelled_pages
from cliptally.sources.scratch import scratch_location
from cliptally.sources.tables import STRICT_READ_OPTIONS, table_location

TRAINING_MIX = mixing.Recipe(weights=(3, 1, 2), total_share=1.5, max_repeats=2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
NUM_TOXIC_GRADES = 3
QUERY_ID_MODULUS = 100


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder` with all its columns."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(
        table_location(folder, name)
    )


def document_site() -> tuple[Column, Column]:
    """Return `source` and `lang` as proxies for host and path, since documents have no URL."""
    return F.col("source"), F.col("lang")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected toxicity severity, from 0 (harmless) to 3."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity(
        docs, labels, "toxic", split_top_grade=NUM_TOXIC_GRADES
    )
    return toxicity.score_severity(docs.select("doc_id", "text"), model).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matching items and their positions."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_passages(docs, items)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `keep` flag and its overall, text, host and path quality scores."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    classifier = quality.fit_text_classifier(docs, labels, "quality")
    return quality.score_quality(docs, classifier, *document_site()).select(
        "doc_id", "keep", "quality", "text_quality", "host_quality", "path_quality"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, excluding the third marked `held_out` from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    model = language.fit_language_model(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_language(texts, model).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count `TRAINING_MIX` selects per document, with its source's target."""
    docs = read_corpus_table(spark, folder, "documents")
    return mixing.count_selected_words(mixing.plan_mix(docs, TRAINING_MIX))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    tree = extraction.fit_block_tree(labelled_pages())
    pages = extraction.extract_main_text(
        read_corpus_table(spark, folder, "pages"), tree
    )
    return pages.select("page_id", "url", "text", "n_chars")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector with an id divisible by `QUERY_ID_MODULUS`."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(vectors), query_vectors)


def token_file_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum.

    `tokenizer_folder` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_corpus_table(spark, folder, "documents")
    location = scratch_location(spark, "tokens")
    token_files.write_token_files(docs, location, tokenizer_path, END_ID)
    return token_files.read_token_files(spark, location).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "compressed_bytes",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to size-bounded shards, then read back each document's shard."""
    docs = read_corpus_table(spark, folder, "documents")
    sharded_docs = sharding.write_shards(docs, scratch_location(spark, "shards"))
    return sharded_docs.select("doc_id", "shard", "hash_prefix", "n_bytes")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates.group_near_duplicates(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
