"""Deterministic sampling and bounded collection to the driver, for model fitting and indexing."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cliptally.sources.scratch import materialize


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a deterministic, uniform value between 0 and 1."""
    return F.xxhash64(F.lit(seed), *key_cols) / float(2**64) + 0.5


def downsample(df: DataFrame, key_col: str, target_rows: int, seed: int) -> DataFrame:
    """Sample about `target_rows` rows by key hash, or all rows if `df` is no larger than that."""
    return df.filter(uniform(seed, key_col) <= target_rows / max(df.count(), 1))


def collect_examples(examples: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows to the driver, ordered deterministically by content hash."""
    return examples.orderBy(F.xxhash64(*examples.columns)).limit(limit).toArrow()


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, seed: int
) -> DataFrame:
    """Return (text, label) for at most `limit` labelled document ids, deduplicated by text.

    Null ids, labels and texts are dropped. Conflicting labels resolve to the maximum. Only the
    sampled ids are broadcast, so the texts of the other documents are never shuffled.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        downsample(valid_labels, "doc_id", limit, seed)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(uniform(seed, "doc_id"), "doc_id")
        .limit(limit)
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return texts.groupBy("text").agg(F.max("label").alias("label"))


def iter_row_batches(
    df: DataFrame, size_fn: Callable[[Row], int], limit: int
) -> Iterator[list[Row]]:
    """Yield all rows in batches of total size at most `limit`; an oversized row is its own batch.

    Rows are materialized first and fetched one file split at a time, so the table can be any size
    and losing an executor cannot change the remaining batches.
    """
    batch, batch_size = [], 0
    for row in materialize(df.hint("rebalance"), "blocks").toLocalIterator():
        if batch and batch_size + size_fn(row) > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(row)
        batch_size += size_fn(row)
    if batch:
        yield batch
