"""Brute-force reference implementations of the similarity searches."""

import math
from collections import defaultdict
from itertools import combinations

from xxhash import xxh64_intdigest

from tests.llm.corpus import split_words


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash(text, shingle_size=3):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(' '.join(words[n : n + shingle_size]).encode(), 42):064b}"
        for n in starts
    ]
    bits = "".join(hashes)
    majority_bits = [
        "01"[2 * bits[position::64].count("1") > len(hashes)] for position in range(64)
    ]
    return to_signed_int64(int("".join(majority_bits), 2))


def groups(nodes, edges):
    """Map each node to its connected component by merging components along each edge."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def expected_groups(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = groups(fingerprints, near_pairs(set(fingerprints), 3))
    ids_by_component = defaultdict(set)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_component[components[fingerprint]] |= {doc_id} - {None}
    return [
        (
            row[0],
            fingerprint,
            min(ids_by_component[components[fingerprint]], default=None),
        )
        for row, fingerprint in zip(rows, fingerprints)
    ]


def exact_neighbours(rows, queries, k=10):
    expected = []
    for query_id, query_vector in queries:
        neighbours = sorted(
            (math.dist(query_vector, vector), n) for n, vector in rows if n != query_id
        )
        expected += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(neighbours[:k], 1)
        ]
    return expected
