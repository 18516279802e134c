"""Assign documents to size-bounded shards using extendible hashing.

A document's bucket is determined by the leading bits of a hash of its id and text. All documents
start in one bucket, and only buckets above the byte limit are split on the next bit, until every
bucket fits (Fagin et al., "Extendible hashing", 1979). When the corpus grows, a bucket that still
fits keeps its prefix and its documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.llm.frames import working_name
from cliptally.llm.hamming import expand_ranges
from cliptally.operators.running import compute_running_totals
from cliptally.sources.scratch import materialize
from cliptally.sources.tables import write_table

HASH_BITS = 62
SHARD_BYTES = 2**25
ID_BYTES = 8
MAX_BUCKETS = 2**23

# Number of bits added to the hash prefix in each size aggregation pass after the first.
_BITS_PER_LOOK = 8


class Buckets(NamedTuple):
    """Non-empty buckets in hash order, stored as one array per property."""

    depth: np.ndarray
    lowest_hash: np.ndarray
    highest_hash: np.ndarray
    documents: np.ndarray
    size: np.ndarray
    largest_document: np.ndarray

    def prefixes(self) -> np.ndarray:
        return self.lowest_hash >> (HASH_BITS - self.depth)

    def only(self, indexer: np.ndarray) -> "Buckets":
        return Buckets(*(values[indexer] for values in self))

    def merged_to(self, depth: int) -> tuple["Buckets", np.ndarray]:
        """Roll up to a shallower depth, returning the parents and each bucket's parent index."""
        prefixes = self.lowest_hash >> (HASH_BITS - depth)
        _, offsets, parent_indices = np.unique(
            prefixes, return_index=True, return_inverse=True
        )
        reducers = np.minimum, np.maximum, np.add, np.add, np.maximum
        merged = (
            reducer.reduceat(values, offsets)
            for reducer, values in zip(reducers, self[1:])
        )
        return Buckets(np.full(len(offsets), depth), *merged), parent_indices


def assign_shards(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add three shard assignment columns to `docs`, replacing any with the same names.

    `shard` is the zero-based shard number in hash order, and `hash_prefix` holds the leading hash
    bits shared by the shard's documents. `n_bytes` is the row size: `ID_BYTES` plus the UTF-8 byte
    length of its text, with null text treated as empty. A null id is hashed like any other value.

    Rows with the same id and text have the same hash, so if they alone exceed `shard_bytes` they
    are distributed across several shards with the same prefix. A single document above the limit
    gets its own shard, which is the only case in which a shard exceeds the limit.
    """
    if shard_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS
    )
    size = F.zeroifnull(F.octet_length("text")).cast("long") + ID_BYTES
    entries = docs.select(
        doc_hash.alias("hash"), size.alias("n_bytes"), F.struct("*").alias("row")
    )
    buckets = split_oversized_buckets(
        materialize(entries.drop("row"), "shard-sizes"), shard_bytes
    )

    directory, slot_bits = _build_directory(buckets, shard_bytes)
    row_prefix = F.expr(f"shiftright(hash, {HASH_BITS} - depth)")
    assigned = entries.join(
        F.broadcast(docs.sparkSession.createDataFrame(directory)),
        (_hash_prefix(slot_bits) == F.col("slot")) & (row_prefix == F.col("prefix")),
    )
    if directory["copies_per_shard"].null_count < len(directory):
        assigned = _split_overflow_rows(assigned)

    bits = F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    new_cols = {
        "shard": F.col("shard"),
        "hash_prefix": bits,
        "n_bytes": F.col("n_bytes"),
    }
    aliases = {name: working_name(name) for name in new_cols}
    df = assigned.select(
        "row.*", *(col.alias(aliases[name]) for name, col in new_cols.items())
    )
    return df.withColumns({name: F.col(aliases[name]) for name in new_cols}).drop(
        *aliases.values()
    )


def write_shards(
    docs: DataFrame, location: str, shard_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Write the `assign_shards` output to a new location, one Parquet file per `shard=N` partition.

    Returns the rows read back from that location. The document text is shuffled once.
    """
    sharded = assign_shards(docs, shard_bytes, seed).repartition("shard")
    return write_table(sharded, location, partition_by=["shard"])


def split_oversized_buckets(entries: DataFrame, shard_bytes: int) -> Buckets:
    """Split (hash, n_bytes) entries into buckets that fit `shard_bytes` or cannot be split further.

    Spark aggregates sizes a few bits deeper than the current split depth, so one aggregation
    resolves several levels of splits. Only buckets that are still oversized are aggregated again.
    The data collected to the driver scales with the number of shards, and a pass that produces
    more than `MAX_BUCKETS` groups raises `ValueError`.
    """
    total_bytes = entries.agg(F.sum("n_bytes")).first()[0] or 0
    depth = 0
    prefix_bits = (total_bytes // shard_bytes).bit_length() + 1
    leaf_buckets = []
    while True:
        pending = _sum_sizes_by_prefix(entries, prefix_bits)
        for level in range(depth, prefix_bits + 1):
            buckets, parent_indices = pending.merged_to(level)
            is_leaf = (buckets.size <= shard_bytes) | (
                buckets.lowest_hash == buckets.highest_hash
            )
            leaf_buckets.append(buckets.only(is_leaf))
            pending = pending.only(~is_leaf[parent_indices])
        if not len(pending.size):
            buckets = Buckets(*map(np.concatenate, zip(*leaf_buckets)))
            return buckets.only(np.argsort(buckets.lowest_hash))
        oversized = entries.sparkSession.createDataFrame(
            pa.table({"prefix": pending.prefixes()})
        )
        matches = _hash_prefix(prefix_bits) == F.col("prefix")
        entries = materialize(
            entries.join(F.broadcast(oversized), matches, "left_semi"), "splits"
        )
        depth = prefix_bits + 1
        prefix_bits = min(prefix_bits + _BITS_PER_LOOK, HASH_BITS)


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def _sum_sizes_by_prefix(entries: DataFrame, depth: int) -> Buckets:
    prefix_stats = entries.groupBy(_hash_prefix(depth)).agg(
        F.min("hash"), F.max("hash"), F.count("*"), F.sum("n_bytes"), F.max("n_bytes")
    )
    table = prefix_stats.limit(MAX_BUCKETS + 1).toArrow()
    if len(table) > MAX_BUCKETS:
        raise ValueError(
            f"this takes more than {MAX_BUCKETS} buckets; allow larger shards"
        )
    buckets = Buckets(
        np.full(len(table), depth), *(col.to_numpy() for col in table.columns[1:])
    )
    return buckets.only(np.argsort(buckets.lowest_hash))


def _build_directory(buckets: Buckets, shard_bytes: int) -> tuple[pa.Table, int]:
    """Return the hash directory and the number of leading hash bits that identify a slot.

    A shallow bucket fills all slots that start with its prefix. The few buckets deeper than the
    directory share a slot, so the directory has at most three rows per bucket regardless of depth.
    """
    docs_per_shard = np.maximum(shard_bytes // buckets.largest_document, 1)
    shard_counts = np.where(
        buckets.size > shard_bytes, -(-buckets.documents // docs_per_shard), 1
    )
    slot_bits = len(shard_counts).bit_length()
    first_slots = (buckets.prefixes() << (HASH_BITS - buckets.depth)) >> (
        HASH_BITS - slot_bits
    )
    bucket_ids, slots = expand_ranges(
        first_slots, 1 << np.maximum(slot_bits - buckets.depth, 0)
    )
    columns = {
        "prefix": buckets.prefixes(),
        "depth": buckets.depth.astype(np.int32),
        "shard": np.cumsum(shard_counts) - shard_counts,
        "copies_per_shard": pa.array(docs_per_shard, mask=shard_counts == 1),
        "copies_before": np.cumsum(buckets.documents * (shard_counts > 1))
        - buckets.documents,
    }
    return (
        pa.table(columns).take(bucket_ids).append_column("slot", pa.array(slots)),
        slot_bits,
    )


def _split_overflow_rows(df: DataFrame) -> DataFrame:
    """Number the rows of overflowing buckets, and start a new shard each time one is full."""
    is_overflow = F.col("copies_per_shard").isNotNull()
    overflow_df = df.filter(is_overflow).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    order = [F.col("hash"), F.col("row_no")]
    numbered = compute_running_totals(
        materialize(overflow_df, "copies"), order, copy=F.lit(1)
    ).rows
    target_shard = F.expr("shard + (copy - 1 - copies_before) div copies_per_shard")
    reassigned = numbered.withColumn("shard", target_shard).select(df.columns)
    return df.filter(~is_overflow).unionByName(reassigned)
