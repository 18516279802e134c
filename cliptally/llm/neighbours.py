"""Approximate nearest neighbour search by Euclidean distance, using multi-index hashing.

Each vector is encoded as the signs of its coordinates under rotations learned to minimize
quantization error (Gong and Lazebnik, "Iterative quantization", 2011). The binary code is split
into substrings, each with its own lookup table. Two codes within a Hamming radius must be close in
some substring, so probing around each query substring retrieves every such code (Norouzi et al.,
"Fast search in Hamming space with multi-index hashing", 2012). Candidates are then reranked by
exact distance.

Indexed rows are never shuffled: each task builds lookup tables for its own partition and receives
the queries in blocks. Each query's radius is fixed up front, so results do not depend on
partitioning. As the table grows and true neighbours get closer, the radius shrinks and each query
scans a smaller fraction of the rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cliptally.llm.hamming import Postings, bit_flip_masks, substring_radii
from cliptally.llm.sampling import collect_examples, iter_row_batches, downsample
from cliptally.sources.scratch import materialize

SUBSTRINGS, SUBSTRING_BITS = 32, 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
SAMPLE_SIZE = 8_192
TARGET_RECALL = 0.98
VALUES_PER_QUERY_BLOCK = 2**21

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, bits int"
_ROTATION_STEPS = 10
_CALIBRATION_QUERIES = 200


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes using the signs of `(vector - centre) @ projection`."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Coder":
        """Learn rotations of the leading principal axes, each randomly initialized."""
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        normalized = _normalize_vectors(sample - centre)
        axes = np.linalg.eigh(normalized.T @ normalized).eigenvectors[:, -CODE_BITS:]
        projected = normalized @ axes
        num_axes = axes.shape[1]
        rotated_axes = []
        for _ in range(math.ceil(CODE_BITS / num_axes)):
            rotation = np.linalg.qr(rng.normal(size=(num_axes, num_axes))).Q
            for _ in range(_ROTATION_STEPS):
                u, _, vh = np.linalg.svd(
                    projected.T @ np.sign(projected @ rotation) + rotation
                )
                rotation = u @ vh
            rotated_axes.append(axes @ rotation)
        return cls(centre, np.hstack(rotated_axes)[:, :CODE_BITS])

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of `SUBSTRINGS` uint16 values."""
        signs = ((vectors - self.centre) @ self.projection > 0).reshape(
            -1, SUBSTRING_BITS
        )
        return (
            np.packbits(signs, axis=1, bitorder="little")
            .view("<u2")
            .reshape(-1, SUBSTRINGS)
        )


class MultiIndex:
    """One lookup table per code substring, concatenated so that all can be probed at once."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._table_starts = np.arange(SUBSTRINGS) << SUBSTRING_BITS
        keys = codes + self._table_starts
        key_bits = int(self._table_starts[-1]).bit_length()
        self._tables = Postings.of(
            keys.ravel(), np.arange(len(codes)).repeat(SUBSTRINGS), key_bits
        )
        self._probes: dict[int, tuple[np.ndarray, list[int]]] = {}

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance `radius` of `code`."""
        candidates = self.probe(code, radius)
        return candidates[hamming_distances(self._codes[candidates], code) <= radius]

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return indices of candidate codes that may be within `radius`, by substring distance."""
        if radius >= CODE_BITS:
            return np.arange(len(self._codes))
        if radius not in self._probes:
            masks = [
                bit_flip_masks(SUBSTRING_BITS, r)
                for r in substring_radii(radius, SUBSTRINGS)
            ]
            self._probes[radius] = np.concatenate(masks).astype(np.uint16), list(
                map(len, masks)
            )
        masks, counts = self._probes[radius]
        matched = np.zeros(len(self._codes), bool)
        matched[
            self._tables.look_up((code + self._table_starts).repeat(counts) ^ masks)[1]
        ] = 1
        return np.flatnonzero(matched)


class VectorIndex(NamedTuple):
    """All valid rows as (vec_id, embedding, code), with their encoder and search parameters.

    A query's wide radius is the smallest that contains `shortlist` of the `sample_codes`. The full
    table is denser than the sample, so that radius is scaled down by the ratio `narrowing`.
    """

    rows: DataFrame
    coder: Coder
    sample_codes: np.ndarray
    shortlist: int
    narrowing: float = 1.0

    def wide_radii(self, points: np.ndarray, neighbours: int) -> np.ndarray:
        """Return a radius per point that is guaranteed to contain `neighbours` other rows."""
        kth = max(self.shortlist - 1, neighbours)
        if kth >= len(self.sample_codes):
            return np.full(len(points), CODE_BITS)
        dists = (
            hamming_distances(self.sample_codes, code)
            for code in self.coder.codes(points)
        )
        return np.array([np.partition(point_dists, kth)[kth] for point_dists in dists])


def build_index(
    vectors: DataFrame,
    neighbours: int = 10,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> VectorIndex:
    """Encode every valid (vec_id, embedding) row and write it to shared storage.

    A row is skipped if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one. Other columns are ignored.

    The rotations are fitted on at most `sample_size` distinct vectors. Calibration queries within
    that sample are compared with brute-force search to choose a radius that covers `target_recall`
    of the true `neighbours`. The same queries are then run by brute force over all rows to find
    how far that radius can shrink for the full table at the same recall.
    """
    valid_df = _filter_valid_vectors(vectors)
    dim_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    dim = most_common.length if most_common else 1
    valid_df = valid_df.filter(F.size("embedding") == dim)

    examples = downsample(valid_df, "vec_id", sample_size, seed)
    examples = examples.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    examples = examples.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    examples = collect_examples(examples, sample_size)
    sample = _to_matrix(examples["embedding"].combine_chunks(), dim)
    coder = Coder.fit(sample, seed)

    def encode_batch(embeddings: pa.Array) -> pa.Array:
        codes = coder.codes(_to_matrix(embeddings, dim))
        return pa.array([code.tobytes() for code in codes], pa.binary())

    encoded_df = valid_df.withColumn(
        "code", F.arrow_udf(encode_batch, "binary")("embedding")
    )
    codes = coder.codes(sample)
    shortlist_size = _calibrate_shortlist_size(target_recall, sample, codes, neighbours)
    index = VectorIndex(
        materialize(encoded_df, "vector-index"), coder, codes, shortlist_size
    )
    queries = (
        examples["vec_id"].to_numpy()[:_CALIBRATION_QUERIES],
        sample[:_CALIBRATION_QUERIES],
    )
    return index._replace(
        narrowing=_calibrate_radius_ratio(target_recall, index, *queries, neighbours)
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 10,
    exhaustive: bool = False,
    numbers_per_block: int = VALUES_PER_QUERY_BLOCK,
) -> DataFrame:
    """Return the top matches per (vec_id, embedding) query as (query_id, rank, vec_id, score).

    `score` is the double-precision Euclidean distance between the original vectors. Ranks start at
    1 and ties go to the smaller `vec_id`. Rows with the query's own id are excluded, and a query
    returns `neighbours` rows unless there are fewer candidates. Invalid queries return no rows.
    Duplicate index rows are separate candidates, while queries are deduplicated by id, keeping the
    minimum vector.

    Each block of at most `numbers_per_block` query vector components takes one pass over the index.
    Queries with too few results in their narrowed radius are retried with their wide radius. With
    `exhaustive`, every row is searched, which gives the ground truth for measuring recall.
    """
    dim = len(index.coder.centre)
    valid_queries = _filter_valid_vectors(queries).filter(F.size("embedding") == dim)
    valid_queries = valid_queries.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )

    results = [
        _select_top_k(
            queries.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), neighbours
        ).limit(0)
    ]
    for block in iter_row_batches(valid_queries, lambda _: dim, numbers_per_block):
        ids, points = (np.array(column) for column in zip(*block))
        wide = narrow = np.full(len(ids), CODE_BITS)
        if not exhaustive:
            wide = index.wide_radii(points, neighbours)
            narrow = np.ceil(wide * index.narrowing).astype(int)
        top_k = materialize(
            _search_within_radius(index, ids, points, narrow, neighbours), "nearest"
        )
        completed = top_k.filter(F.col("rank") == neighbours).select("query_id")
        retry = (narrow < wide) & ~np.isin(
            ids, completed.toArrow()["query_id"].to_numpy()
        )
        if retry.any():
            retried = _search_within_radius(
                index, ids[retry], points[retry], wide[retry], neighbours
            )
            top_k = materialize(
                top_k.join(completed, "query_id", "left_semi").union(retried), "nearest"
            )
        results.append(top_k)
    return reduce(DataFrame.union, results).drop("bits")


def measure_recall(
    index: VectorIndex, queries: DataFrame, neighbours: int = 10
) -> float:
    """Return the fraction of true nearest neighbours the index finds, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    exact = nearest_neighbours(index, queries, neighbours, exhaustive=True)
    missed = exact.join(
        nearest_neighbours(index, queries, neighbours), join_keys, "left_anti"
    )
    return 1 - missed.count() / max(exact.count(), 1)


def hamming_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `code` to each of `codes`."""
    diff_bits = codes.view(np.uint64) ^ code.view(np.uint64)
    return np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int32)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dim)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors so outliers cannot dominate the rotations. Zero vectors stay zero."""
    norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
    return vectors / np.where(norms > 0, norms, 1)


def _euclidean_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - point).sum(axis=1))


def _calibrate_shortlist_size(
    recall: float, sample: np.ndarray, codes: np.ndarray, neighbours: int
) -> int:
    """Return the number of nearest codes needed to reach `recall` on the sample."""
    required_sizes = [1]
    for point, code in zip(sample[:_CALIBRATION_QUERIES], codes):
        dists = hamming_distances(codes, code)
        nearest = np.argsort(_euclidean_distances(sample, point))[1 : neighbours + 1]
        required_sizes += np.searchsorted(
            np.sort(dists), dists[nearest], side="right"
        ).tolist()
    return int(np.quantile(required_sizes, recall, method="higher"))


def _calibrate_radius_ratio(
    recall: float,
    index: VectorIndex,
    ids: np.ndarray,
    points: np.ndarray,
    neighbours: int,
) -> float:
    """Return the fraction of the wide radius needed to reach `recall` on the full table."""
    if not len(ids):
        return 1.0
    exact = _search_within_radius(
        index, ids, points, np.full(len(ids), CODE_BITS), neighbours
    ).collect()
    radius_by_id = dict(
        zip(ids.tolist(), np.maximum(index.wide_radii(points, neighbours), 1))
    )
    ratios = [row.bits / radius_by_id[row.query_id] for row in exact] or [1.0]
    return min(float(np.quantile(ratios, recall, method="higher")), 1.0)


def _search_within_radius(
    index: VectorIndex,
    ids: np.ndarray,
    points: np.ndarray,
    radii: np.ndarray,
    neighbours: int,
) -> DataFrame:
    """Return each query's nearest rows within its radius, with the Hamming distance as `bits`."""
    search = partial(
        _search_partition,
        ids,
        points,
        index.coder.codes(points),
        radii.tolist(),
        neighbours,
    )
    return _select_top_k(index.rows.mapInArrow(search, _CANDIDATE_SCHEMA), neighbours)


def _select_top_k(candidates: DataFrame, neighbours: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id", "bits")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "bits"
    )
    return ranked.filter(F.col("rank") <= neighbours)


def _search_partition(
    query_ids: np.ndarray,
    points: np.ndarray,
    codes: np.ndarray,
    radii: list[int],
    neighbours: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k candidates within one partition."""
    best_ids = [np.zeros(0, np.int64)] * len(query_ids)
    best_scores = [np.zeros(0)] * len(query_ids)
    best_bits = [np.zeros(0, np.int32)] * len(query_ids)
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["embedding"], points.shape[1])
        batch_codes = np.frombuffer(b"".join(batch["code"].to_pylist()), "<u2").reshape(
            -1, SUBSTRINGS
        )
        batch_index = MultiIndex(batch_codes)
        for i, query_id in enumerate(query_ids):
            candidates = batch_index.within(codes[i], radii[i])
            candidates = candidates[ids[candidates] != query_id]
            scores = _euclidean_distances(vectors[candidates], points[i])
            if len(candidates) > neighbours:
                within_cutoff = scores <= np.partition(scores, neighbours)[neighbours]
                candidates = candidates[within_cutoff]
                scores = scores[within_cutoff]
            vec_ids, scores = np.append(best_ids[i], ids[candidates]), np.append(
                best_scores[i], scores
            )
            bits = np.append(
                best_bits[i], hamming_distances(batch_codes[candidates], codes[i])
            )
            top_k = np.lexsort((bits, vec_ids, scores))[:neighbours]
            best_ids[i], best_scores[i], best_bits[i] = (
                vec_ids[top_k],
                scores[top_k],
                bits[top_k],
            )
    columns = {
        "query_id": np.repeat(query_ids, [len(vec_ids) for vec_ids in best_ids]),
        "vec_id": np.concatenate(best_ids),
        "score": np.concatenate(best_scores),
        "bits": np.concatenate(best_bits),
    }
    yield pa.record_batch(columns)
