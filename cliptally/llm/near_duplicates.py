"""Near-duplicate document clustering using SimHash fingerprints and pigeonring filtering.

The 64 bits of a fingerprint are split into a ring of `d + 1` segments. If two fingerprints are
within Hamming distance `d`, there is a starting segment from which every chain of `n` consecutive
segments has at most `n * d / (d + 1)` differing bits (Qin and Xiao, "Pigeonring", 2018). So the
first segment matches exactly, the first two differ in at most one bit, the first three in two.

Chain prefixes serve as bucket keys for candidate generation: at distance 3 there are twenty 32-bit
keys, whereas the plain pigeonhole principle gives only 16-bit keys. Within a bucket, per-chain
thresholds prune candidate pairs before the full Hamming distance is computed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cliptally.functions.literals import typed_literal
from cliptally.llm.components import connected_components, union_sets
from cliptally.llm.frames import document_key, documents_by_key
from cliptally.llm.lookup import look_up
from cliptally.llm.text import map_texts
from cliptally.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SLICE_SIZE = 1024

_SHINGLES_PER_BATCH = 2**15


class Probe(NamedTuple):
    """A bucket key bitmask (`key`) and the cumulative segment bitmasks (`chains`) for pruning."""

    key: int
    chains: list[int]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `docs`, ignoring other columns.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the document's connected component. Null and blank texts have fingerprint 0 and
    are matched like any other. Duplicate rows are preserved. Null ids sort last, so `component_id`
    is null only when every id in the group is null.
    """
    return _with_group_min_key(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per group, keeping the smallest id and all columns.

    Ties on id are broken by text hash, and null ids sort last.
    """
    grouped = _with_group_min_key(docs, shingle_words, max_distance)
    canonical_keys = (
        grouped.filter(F.col("key") == F.col("first")).select("key").distinct()
    )
    keyed_docs = documents_by_key(docs, document_key("text"))
    return keyed_docs.join(canonical_keys, "key", "left_semi").select("document.*")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's SimHash as a signed long: the bitwise majority of shingle XXH64s.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(value, shingle_words) for value in encoded], pa.int64()
        )

    return map_texts(compute_fingerprints, text, "long")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return (node, other) edges spanning each near-duplicate component of distinct fingerprints.

    Matching pairs are never materialized: a task emits at most one edge per fingerprint per batch.
    Buckets larger than `slice_size` are split into slices and each pair of slices is compared
    independently, which spreads a skewed bucket across tasks without losing connectivity.
    """
    probes = build_ring_probes(max_distance)
    masks = typed_literal(
        _to_signed([probe.key for probe in probes]).tolist(), "array<bigint>"
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("probe", "mask")
    )
    entries = entries.selectExpr("fingerprint", "probe", "fingerprint & mask AS bucket")
    bucket_counts = (
        entries.groupBy("probe", "bucket").count().filter(F.col("count") > 1)
    )

    num_slices = F.ceil(F.col("count") / slice_size)
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    other_slice = F.col("other_slice")
    tiles = (
        look_up(
            entries,
            materialize(bucket_counts, "buckets"),
            ["probe", "bucket"],
            size="count",
        )
        .dropna(subset="count")
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .filter((slice_id != other_slice) | (num_slices == 1))
        .groupBy(
            "probe",
            "bucket",
            F.least(slice_id, other_slice),
            F.greatest(slice_id, other_slice),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    chains = _to_signed([probe.chains for probe in probes])
    find_edges = partial(_find_tile_edges, chains=chains, max_distance=max_distance)
    return tiles.select("probe", "members").mapInArrow(
        find_edges, "node long, other long"
    )


def build_ring_probes(max_distance: int) -> list[Probe]:
    """Build probes such that any two fingerprints within `max_distance` match at least one.

    Given a matching first segment, either the second also matches, or it differs in one bit and
    the third in at most one. In the latter case, one half of each of those two segments matches.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"the distance must be from 0 to {BITS // 2 - 1}, not {max_distance}"
        )
    segments = np.array_split(np.arange(BITS), max_distance + 1)
    probes = []
    for start in range(len(segments)):
        ring = segments[start:] + segments[:start]
        chains = list(accumulate(map(_build_bitmask, ring)))
        keys = [chains[0]]
        if len(ring) >= 3:
            second, third = (
                [_build_bitmask(half) for half in np.array_split(s, 2)]
                for s in ring[1:3]
            )
            keys = [chains[1], *(chains[0] | a | b for a in second for b in third)]
        probes += [Probe(key, chains) for key in keys]
    return probes


def _with_group_min_key(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (key, fingerprint, first) per row, where `first` is the minimum key in its group.

    Fingerprints are deduplicated before the search. Results are joined back with skew-aware
    lookups, which spread a very large group or a very common fingerprint across all tasks.
    """
    fingerprints = docs.select(
        document_key("text"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    null_ids_last = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min(null_ids_last).alias("least"), F.count("*").alias("rows")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")

    edges = materialize(find_spanning_edges(distinct_df, max_distance), "near-links")
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = materialize(
        distinct_df.join(components, "fingerprint", "left")
        .filter((F.col("rows") > 1) | F.col("component").isNotNull())
        .withColumn("component", F.coalesce("component", "fingerprint")),
        "grouped-fingerprints",
    )
    min_keys = duplicates.groupBy("component").agg(
        F.min("least")["key"].alias("first"), F.count("*").alias("members")
    )
    members = look_up(
        duplicates, materialize(min_keys, "group-firsts"), ["component"], size="members"
    )
    members = materialize(
        members.select("fingerprint", "rows", "first"), "group-members"
    )
    grouped = look_up(fingerprints, members, ["fingerprint"], size="rows")
    return grouped.select(
        "key", "fingerprint", F.coalesce("first", "key").alias("first")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted = (
            words[start + n : start + n + _SHINGLES_PER_BATCH] for n in range(width)
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], chains: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        probes = np.repeat(batch["probe"].to_numpy(), sizes)
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_idx = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))

        rows = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            rows = rows[rows + offset < tile_ends[rows]]
            unmerged = rows[roots[node_idx[rows]] != roots[node_idx[rows + offset]]]
            diff_bits = members[unmerged] ^ members[unmerged + offset]
            matches = unmerged[
                _filter_near_pairs(diff_bits, probes[unmerged], chains, max_distance)
            ]
            if len(matches):
                roots = union_sets(roots, node_idx[matches], node_idx[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}
        )


def _filter_near_pairs(
    diff_bits: np.ndarray, probes: np.ndarray, chains: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return indices of pairs within all their probe's chain thresholds and `max_distance`."""
    num_segments = chains.shape[1]
    candidates = np.arange(len(diff_bits))
    for length in range(2, num_segments):
        chain_diffs = diff_bits[candidates] & chains[probes[candidates], length - 1]
        candidates = candidates[
            _popcount(chain_diffs) <= length * max_distance // num_segments
        ]
    return candidates[_popcount(diff_bits[candidates]) <= max_distance]


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _build_bitmask(bits: np.ndarray) -> int:
    return sum(1 << bit for bit in bits.tolist())


def _to_signed(masks: list) -> np.ndarray:
    return np.array(masks, np.uint64).view(np.int64)
