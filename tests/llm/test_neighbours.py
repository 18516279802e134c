import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from cliptally.llm import neighbours
from cliptally.schemas import DOUBLE, LONG, build_schema
from tests.llm.brute_force import exact_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import INF, NAN, to_multiset, make_dataframe

VECTOR_SCHEMA = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def generate_points(kind, count=2500):
    rng = np.random.default_rng(1)
    points = {
        "sphere": lambda: rng.normal(size=(count, 48)),
        "clusters": lambda: rng.normal(50 + 4 * np.eye(16)[np.arange(count) % 7]),
        "any length": lambda: rng.normal(size=(count, 8))
        * rng.lognormal(size=(count, 1)),
    }[kind]()
    return (
        points / np.linalg.norm(points, axis=1)[:, None] if kind == "sphere" else points
    )


def search(spark, rows, queries, **options):
    index = neighbours.build_index(
        with_conflicting_columns(
            make_dataframe(spark, rows, VECTOR_SCHEMA), "code", "score"
        )
    )
    return neighbours.nearest_neighbours(
        index, make_dataframe(spark, queries, VECTOR_SCHEMA), **options
    )


@pytest.mark.parametrize("radius", [0, 31, 32, 100, 150, neighbours.CODE_BITS])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(radius):
    points = generate_points("clusters")
    codes = neighbours.Coder.fit(points, seed=0).codes(points)
    multi_index = neighbours.MultiIndex(codes)
    bits = np.unpackbits(codes.view(np.uint8), axis=1)
    for query in range(5):
        expected = np.flatnonzero((bits != bits[query]).sum(axis=1) <= radius)
        assert multi_index.within(codes[query], radius).tolist() == expected.tolist()


def test_learned_rotations_quantize_better_than_random_ones():
    points = generate_points("clusters")
    coder = neighbours.Coder.fit(points, seed=0)
    learned_rotation = coder.projection[:, :16]
    random_rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(16, 16))).Q
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(16))
    centred = points - coder.centre
    assert (
        np.abs(centred @ learned_rotation).mean()
        > 1.02 * np.abs(centred @ random_rotation).mean()
    )


@pytest.mark.parametrize("kind", ["sphere", "clusters", "any length"])
def test_index_fitted_on_sample_has_high_recall_against_brute_force(spark, kind):
    rows = list(enumerate(generate_points(kind).tolist()))
    vectors = make_dataframe(spark, rows, VECTOR_SCHEMA).repartition(3)
    index = neighbours.build_index(vectors, sample_size=1000)
    queries = vectors.filter("vec_id < 40")
    nearest = neighbours.nearest_neighbours(index, queries).collect()
    scores = {(row.query_id, row.vec_id): row.score for row in nearest}
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in exact_neighbours(rows, rows[:40])
    }
    recall = len(exact_pairs & scores.keys()) / len(exact_pairs)
    assert len(scores) == 400 and recall >= 0.95
    assert neighbours.measure_recall(index, queries) == pytest.approx(recall)
    assert index.shortlist < 400 and index.rows.count() == len(rows)
    assert scores == pytest.approx(
        {(a, b): math.dist(rows[a][1], rows[b][1]) for a, b in scores}
    )


def test_radius_narrows_when_sample_contains_few_true_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(rng.normal(size=(200, 32)).repeat(12, axis=0), 0.1)
    rows = list(enumerate(points.tolist()))
    vectors = make_dataframe(spark, rows, VECTOR_SCHEMA).repartition(3)
    index = neighbours.build_index(vectors, sample_size=200)
    nearest = neighbours.nearest_neighbours(
        index, vectors.filter("vec_id % 60 = 0")
    ).collect()
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in exact_neighbours(rows, rows[::60])
    }
    assert len(nearest) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in nearest}
    ) >= 0.95 * len(exact_pairs)

    codes = index.coder.codes(points)
    radius = math.ceil(index.wide_radii(points[:1], 10)[0] * index.narrowing)
    assert len(neighbours.MultiIndex(codes).probe(codes[0], radius)) < len(rows) / 10


def test_query_with_too_few_candidates_falls_back_to_wide_radius(spark):
    rows = [
        *enumerate(generate_points("sphere", 300).tolist()),
        *((n, [1.0] * 48) for n in range(300, 320)),
    ]
    vectors = make_dataframe(spark, rows, VECTOR_SCHEMA)
    index = neighbours.build_index(vectors)
    queries = vectors.filter("vec_id IN (1, 2, 305)")
    narrow_df, wide_df = (
        neighbours.nearest_neighbours(index._replace(narrowing=factor), queries)
        for factor in (0, 1)
    )
    assert narrow_df.count() == 30 and to_multiset(narrow_df) == to_multiset(wide_df)


def test_result_is_independent_of_partitioning_and_query_block_size(spark):
    vectors = make_dataframe(
        spark, list(enumerate(generate_points("sphere", 600).tolist())), VECTOR_SCHEMA
    )
    first_df, second_df = (
        neighbours.nearest_neighbours(
            neighbours.build_index(vectors.repartition(num_partitions)),
            vectors.filter("vec_id < 12"),
            numbers_per_block=block_size,
        )
        for num_partitions, block_size in [(1, 10**6), (6, 48 * 5)]
    )
    assert to_multiset(first_df) == to_multiset(second_df)


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rows = [
        *enumerate(generate_points("sphere", 200).tolist()),
        *((n, [1.0] * 48) for n in range(300, 200, -1)),
    ]
    queries = [(205, [1.0] * 48)]
    assert to_multiset(search(spark, rows, queries)) == to_multiset(
        exact_neighbours(rows, queries)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (4, [1e30, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    expected = exact_neighbours(valid_rows, dict(valid_rows).items())
    assert to_multiset(search(spark, rows, rows), digits=8) == to_multiset(
        expected, digits=8
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result_df = search(spark, rows, rows)
    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
