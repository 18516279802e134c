import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cliptally.llm import decontamination
from cliptally.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    RadiusIndex,
    RollingSimHash,
)
from cliptally.schemas import LONG, TEXT, build_schema
from tests.llm.corpus import (
    long_text,
    edge_case_texts,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_dataframe

ITEMS = [
    (item_id, generate_text(f"item {item_id}", size))
    for item_id, size in enumerate([5, 14, 16, 40, 47, 300])
]
ITEM_SCHEMA = build_schema(item_id=LONG, text=TEXT)


def find_matching_passages(text, items, matching=MatchConfig()):
    ids, item_texts = map(pa.array, zip(*items))
    shingle_counts = Counter(
        decontamination.distinct_shingles(item_texts, matching).flatten().to_pylist()
    )
    passages = (
        ItemIndex(ids, item_texts, shingle_counts, matching)
        .passages(pa.array([text]))[0]
        .as_py()
    )
    return {
        passage["item_id"]: (passage["similarity"], passage["first_word"])
        for passage in passages
    }


def best_similarity(text, item, items):
    """Return the largest fraction of the item's shingle weight in any item-sized text window."""

    def tokenize(raw_text):
        return re.findall(r"\w+", raw_text.lower())

    def get_shingles(words):
        return set(zip(*(words[n:] for n in range(5))))

    shingle_counts = Counter(
        shingle
        for _, item_text in items
        for shingle in get_shingles(tokenize(item_text))
    )
    item_shingles = get_shingles(tokenize(item))
    size = len(tokenize(item))
    doc_words = tokenize(text)
    windows = (get_shingles(doc_words[n : n + size]) for n in range(len(doc_words)))
    max_overlap = max(
        sum(1 / shingle_counts[shingle] for shingle in item_shingles & window)
        for window in windows
    )
    return max_overlap / sum(1 / shingle_counts[shingle] for shingle in item_shingles)


@pytest.mark.parametrize("size", [1, 14, 255, 256, 700])
def test_rolling_simhash_matches_per_window_simhash(size):
    hashes = np.random.default_rng(size).integers(2**64, size=900, dtype=np.uint64)
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    majority_masks = (
        2 * bits[n : n + size].sum(axis=0) > size for n in range(len(hashes) - size + 1)
    )
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(mask)) for mask in majority_masks
    ]
    assert RollingSimHash(hashes, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 5, 7, 12])
def test_radius_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(40)]
    queries = [
        fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), radius + extra_bits))
        for fingerprint in indexed * 10
        for extra_bits in (0, 1)
    ]
    matches = RadiusIndex(np.array(indexed, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert set(zip(*matches)) == {
        (i, j)
        for i, left in enumerate(queries)
        for j, right in enumerate(indexed)
        if (left ^ right).bit_count() <= radius
    }


@pytest.mark.parametrize("words_before", [0, 100, 2**13 - 3, 2**13])
def test_finds_verbatim_item_at_any_offset(words_before):
    for item_id, item in ITEMS:
        text = f"{generate_text('before', words_before)} {item}"
        assert find_matching_passages(text, ITEMS) == {item_id: (1.0, words_before)}


def test_finds_item_without_surrounding_word_boundaries():
    for item_id, item in ITEMS[1:]:
        assert list(
            find_matching_passages(
                f"{generate_text(1, 20)}{item}{generate_text(2, 20)}", ITEMS
            )
        ) == [item_id]


def test_matching_ignores_case_punctuation_and_whitespace():
    reformatted = "!!\n".join(ITEMS[3][1].upper().split())
    assert find_matching_passages(
        f"{generate_text(1, 20)} {reformatted}, {generate_text(2, 20)}", ITEMS
    ) == {3: (1.0, 20)}


def test_edited_passage_similarity_matches_brute_force():
    rng, match_count = random.Random(3), 0
    for trial in range(40):
        item_id, item = ITEMS[3 + trial % 3]
        words = item.split()
        words[rng.randrange(len(words))] = "edited"
        text = (
            f"{generate_text(trial, 30)} {' '.join(words)} {generate_text(-trial, 30)}"
        )
        if passage := find_matching_passages(text, ITEMS).get(item_id):
            match_count += 1
            assert passage[0] == pytest.approx(best_similarity(text, item, ITEMS))
    assert match_count >= 34


@pytest.mark.parametrize("words_around", [0, 20])
@pytest.mark.parametrize("shared_words", [0, 30])
@pytest.mark.parametrize("min_similarity", [0.6, 0.8])
def test_truncated_passage_detection_matches_brute_force(
    words_around, shared_words, min_similarity
):
    instructions = generate_text("instructions", shared_words)
    items = [
        (size, f"{instructions} {generate_text(size, size)}")
        for size in (19, 24, 52, 59)
    ]
    for item_id, item in items:
        words = item.split()
        for trim_count in (1, 3, 5, 9, 10, 11, 12, 18):
            for truncated in (
                words[trim_count:],
                words[:-trim_count],
                words[trim_count // 2 : -trim_count // 2],
            ):
                text = " ".join(
                    [
                        generate_text(1, words_around),
                        *truncated,
                        generate_text(2, words_around),
                    ]
                )
                expected = round(best_similarity(text, item, items), 9)
                matches = find_matching_passages(
                    text, items, MatchConfig(min_similarity=min_similarity)
                )
                assert (item_id in matches) == (expected >= min_similarity)
                if item_id in matches:
                    assert matches[item_id][0] == pytest.approx(expected)


@pytest.mark.parametrize("size", [1, 2, 3, 4])
def test_item_shorter_than_shingle_requires_full_match(size):
    words = ["name", "the", "largest", "moon"][:size]
    items = [*ITEMS, (9, " ".join(words)), (10, "?!")]
    assert find_matching_passages(" ".join(words), items) == {9: (1.0, 0)}
    assert find_matching_passages(" ".join([ITEMS[1][1], *words]), items) == {
        1: (1.0, 0),
        9: (1.0, 14),
    }
    assert find_matching_passages(" ".join([*words[:-1], "other"]), items) == {}
    assert bool(find_matching_passages(" ".join(reversed(words)), items)) == (size == 1)


# Synthetic questions in Chinese, Japanese and Thai.
@pytest.mark.parametrize(
    "item",
    [
        "小明有三个苹果，又买了五个，现在他一共有多少个苹果",
        "スーパーでりんごを三つ買いました。全部でいくらですか",
        "แมวของฉันชอบกินปลาทูทอดในตอนเช้าหรือไม่",
    ],
)
def test_finds_embedded_item_in_scripts_without_spaces(item):
    items = [*ITEMS, (9, item)]
    assert find_matching_passages(f"two words 请问{item}谢谢", items) == {9: (1.0, 4)}
    assert list(find_matching_passages(f"请问{item[2:]}谢谢", items)) == [9]
    assert find_matching_passages(
        f"请问{item[:10]}谢谢{ITEMS[1][1]}", items
    ).keys() == {1}


def test_reordered_words_do_not_match():
    assert find_matching_passages(" ".join(reversed(ITEMS[3][1].split())), ITEMS) == {}


@pytest.mark.parametrize(
    "index_characters", [45_000, decontamination.MAX_INDEX_CHARACTERS]
)
def test_shared_shingles_are_downweighted_in_every_index(spark, index_characters):
    instructions = generate_text("instructions", 130)
    items = [
        (item_id, f"{instructions} {generate_text(item_id, 4)}")
        for item_id in range(60)
    ]
    docs = texts(
        spark, [(1, f"{instructions} {generate_text('other', 4)}"), (2, items[7][1])]
    ).coalesce(1)
    result = decontamination.find_benchmark_passages(
        docs,
        make_dataframe(spark, items, ITEM_SCHEMA),
        index_characters=index_characters,
    )
    assert to_multiset(result) == to_multiset(
        [(1, False, []), (2, True, [(7, 1.0, 0)])]
    )


@pytest.mark.parametrize(
    "index_characters", [400, decontamination.MAX_INDEX_CHARACTERS]
)
def test_single_and_multi_pass_search_return_passages_for_every_row(
    spark, index_characters
):
    first_half = ITEMS[3][1][:110]
    second_half = ITEMS[3][1][110:]
    clean = [*edge_case_texts(), (1, first_half), (2, second_half), (3, "short, too")]
    two_item_row = (4, f"{ITEMS[4][1]} {ITEMS[1][1]} {ITEMS[1][1]}")
    contaminated = [
        two_item_row,
        two_item_row,
        (5, f"{long_text()} {ITEMS[2][1]}"),
        (None, generate_text("unnamed", 9)),
    ]
    contaminated += [(6, "too short to match"), (7, "一二too short")]
    edge_case_items = [
        ITEMS[1],
        (10, None),
        (11, ""),
        (12, "too short"),
        (None, generate_text("unnamed", 9)),
    ]
    items = make_dataframe(spark, ITEMS + edge_case_items, ITEM_SCHEMA)
    docs = with_conflicting_columns(
        texts(spark, clean + contaminated), "passages", "contaminated"
    ).coalesce(1)

    result = decontamination.find_benchmark_passages(
        docs, items, index_characters=index_characters
    )
    assert to_multiset(result) == to_multiset(
        [
            *((doc_id, False, []) for doc_id, _ in clean),
            *[(4, True, [(1, 1.0, 47), (4, 1.0, 0)])] * 2,
            (5, True, [(2, 1.0, 400_000)]),
            (6, True, [(12, 1.0, 0)]),
            (7, True, [(12, 1.0, 2)]),
            (None, True, [(None, 1.0, 0)]),
        ]
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean = with_conflicting_columns(texts(spark, edge_case_texts()), "passages")
    contaminated = with_conflicting_columns(
        texts(spark, [(9006, ITEMS[1][1])]), "passages"
    )
    result = decontamination.drop_contaminated(
        clean.union(contaminated), make_dataframe(spark, ITEMS, ITEM_SCHEMA)
    )
    assert (result.dtypes, to_multiset(result)) == (clean.dtypes, to_multiset(clean))


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], ITEMS), (edge_case_texts(), []), (edge_case_texts(), [(1, "")])],
)
def test_empty_corpus_or_benchmark_yields_no_matches(spark, rows, items):
    docs = texts(spark, rows)
    benchmark = make_dataframe(spark, items, ITEM_SCHEMA)
    result = decontamination.find_benchmark_passages(docs, benchmark)
    assert to_multiset(result) == to_multiset((doc_id, False, []) for doc_id, _ in rows)
