"""Detect benchmark contamination in training documents.

A sliding window, sized for each benchmark item, produces a SimHash at every word position of every
text. A multi-index of four 16-bit blocks returns all item fingerprints within a Hamming radius of
the window's fingerprint. Each candidate is then verified by weighted shingle similarity: the
fraction of the item's shingle weight contained in the passage. Shingles are weighted by inverse
item frequency, so boilerplate repeated across a benchmark's questions contributes little.

Case, punctuation and layout are ignored. A verbatim passage is always found, even if truncated, as
long as it meets the similarity threshold. Fingerprints use single words, which are far less
sensitive to edits than shingles, so lightly edited passages are also found if within the radius.

An item's window is no longer than the shortest passage that could meet the threshold, and every
window of that size in the item is indexed. Items whose minimum passage lengths are within a factor
of `SIZE_TOLERANCE` share a window size, so the number of windows per word grows logarithmically
with item length rather than with the number of items.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cliptally.llm.frames import working_name
from cliptally.llm.hamming import (
    Postings,
    bit_flip_masks,
    expand_ranges,
    substring_radii,
)
from cliptally.llm.sampling import iter_row_batches
from cliptally.llm.text import TokenizedTexts, map_texts, split_words_or_characters
from cliptally.sources.scratch import materialize

SIZE_TOLERANCE = 1.2
MAX_INDEX_CHARACTERS = 2**23
PASSAGES_SCHEMA = (
    "array<struct<item_id: bigint, similarity: double, first_word: bigint>>"
)

_BLOCKS, _BLOCK_BITS = 4, 16
_WINDOWS_PER_BATCH = 2**13
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MatchConfig(NamedTuple):
    """Passage matching criteria: shingle size, minimum similarity and Hamming radius in bits."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_characters: int = MAX_INDEX_CHARACTERS,
) -> DataFrame:
    """Return (doc_id, contaminated, passages) for every row of `docs`, ignoring other columns.

    `items` needs an integer `item_id` and a `text` column. `passages` lists every item found in the
    document, sorted by id, with its highest similarity and the zero-based word offset of the first
    passage with that score. In scripts without spaces, such as Chinese, each character is a word.
    Null and empty texts are never flagged, and nothing is flagged if there are no items. An item
    shorter than one shingle matches wherever all its words appear consecutively, and an item with
    no words never matches. Items are deduplicated, and null ids are preserved.

    Each index holds at most `index_characters` of item text, or one item, and is sent to every
    task. Larger benchmarks take one pass over the documents per index. Document text is never
    shuffled.
    """
    annotated_df = _with_passages(
        docs.select("doc_id", "text"), "passages", items, matching, index_characters
    )
    return annotated_df.select(
        "doc_id", (F.size("passages") > 0).alias("contaminated"), "passages"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_characters: int = MAX_INDEX_CHARACTERS,
) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_passages`, leaving the rest unchanged."""
    passages_col = working_name("passages")
    annotated_df = _with_passages(docs, passages_col, items, matching, index_characters)
    return annotated_df.filter(F.size(passages_col) == 0).drop(passages_col)


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash for each word in the tokenized texts."""
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    return np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))[
        words.ids
    ]


def distinct_shingles(texts: pa.Array, matching: MatchConfig) -> pa.Array:
    """Return a list of distinct shingle hashes for each text."""
    words = split_words_or_characters(texts)
    widths = _shingle_widths(words, matching)
    hashed_shingles = _hash_shingles(
        hash_words(words), words.bounds[:-1], words.bounds[1:], widths
    )
    text_idx, shingles = np.unique(np.stack(hashed_shingles), axis=1)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), shingles
    )


class RollingSimHash:
    """Computes the SimHash of windows of up to `max_window_size` words from per-bit prefix sums.

    Several counters are packed into each 64-bit integer. They may overflow into each other while
    accumulating, but the difference between two positions is exact because no count within a window
    overflows.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(np.insert(hashes, 0, 0).view(np.uint8)).reshape(-1, 64)
        self._running = (
            bits.astype(self._counter, copy=False).view(np.uint64).cumsum(axis=0)
        )

    def fingerprints(self, size: int) -> np.ndarray:
        """Return one fingerprint for each full window of `size` words."""
        counts = (self._running[size:] - self._running[:-size]).view(self._counter)
        return np.packbits(counts > size // 2).view(np.uint64)


class RadiusIndex:
    """Index for finding all 64-bit fingerprints within a fixed Hamming radius of a query.

    Each fingerprint is indexed under every value in the Hamming neighbourhood of each of its
    blocks, so a search needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for keys, block_radius in zip(
            _split_into_blocks(fingerprints), substring_radii(radius, _BLOCKS)
        ):
            masks = bit_flip_masks(_BLOCK_BITS, block_radius).astype(np.uint16)
            entries = np.repeat(np.arange(len(keys)), len(masks))
            self._tables.append(
                Postings.of((keys[:, None] ^ masks).ravel(), entries, _BLOCK_BITS)
            )

    def search(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, entry) for each pair within the radius, once per matching block."""
        hits = [
            table.look_up(keys)
            for table, keys in zip(self._tables, _split_into_blocks(fingerprints))
        ]
        query_idx, entries = map(np.concatenate, zip(*hits))
        in_radius = (
            np.bitwise_count(fingerprints[query_idx] ^ self._fingerprints[entries])
            <= self._radius
        )
        return query_idx[in_radius], entries[in_radius]


class _WindowSizeGroup(NamedTuple):
    """Item windows of one size. Index entry `n` starts at word `offsets[n]` of item `items[n]`."""

    size: int
    index: RadiusIndex
    items: np.ndarray
    offsets: np.ndarray


class ItemIndex:
    """Index of the fingerprints and weighted shingles of a batch of benchmark items.

    `shared_counts` maps each shingle that occurs in multiple items to the number of items that
    contain it across the whole benchmark.
    """

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        shared_counts: Mapping[int, int],
        matching: MatchConfig,
    ):
        words = split_words_or_characters(texts)
        hashes = hash_words(words)
        self._item_ids = item_ids
        self._matching = matching
        self._sizes = words.counts()
        self._widths = _shingle_widths(words, matching)

        item_idx, shingles = _hash_shingles(
            hashes, words.bounds[:-1], words.bounds[1:], self._widths
        )
        self._keys, unique_idx = np.unique(
            _shingle_keys(shingles, item_idx), return_index=True
        )
        weights = 1 / np.array(
            [shared_counts.get(shingle, 1) for shingle in shingles[unique_idx].tolist()]
        )
        self._shares = (
            weights / np.bincount(item_idx[unique_idx], weights)[item_idx[unique_idx]]
        )

        min_lengths = self._shortest_passages(item_idx[unique_idx])
        self._classes = list(
            self._size_classes(np.split(hashes, words.bounds[1:-1]), min_lengths)
        )

    def passages(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching passage for every item found in each text."""
        words = split_words_or_characters(texts)
        hashes = hash_words(words)
        best = {}
        for text_idx, item_idx, item_starts in self._candidates(hashes, words.bounds):
            starts = np.maximum(item_starts, words.bounds[text_idx])
            ends = np.minimum(
                item_starts + self._sizes[item_idx], words.bounds[text_idx + 1]
            )
            similarities = self._similarities(hashes, item_idx, starts, ends)
            for i in np.flatnonzero(similarities >= self._matching.min_similarity):
                passage = -similarities[i], starts[i] - words.bounds[text_idx[i]]
                best[text_idx[i], item_idx[i]] = min(
                    passage, best.get((text_idx[i], item_idx[i]), passage)
                )

        matches = sorted(best)
        fields = {
            "item_id": self._item_ids.take(
                pa.array([item for _, item in matches], pa.int64())
            ),
            "similarity": pa.array([-best[pair][0] for pair in matches], pa.float64()),
            "first_word": pa.array([best[pair][1] for pair in matches], pa.int64()),
        }
        bounds = np.searchsorted(
            [row_idx for row_idx, _ in matches], np.arange(len(texts) + 1)
        )
        return pa.ListArray.from_arrays(
            bounds, pa.record_batch(fields).to_struct_array()
        )

    def _shortest_passages(self, item_idx: np.ndarray) -> np.ndarray:
        """Return each item's minimum match length in words, using its highest-weight shingles."""
        order = np.lexsort((-self._shares, item_idx))
        bounds = np.searchsorted(item_idx[order], np.arange(1, len(self._sizes)))
        counts_below_threshold = [
            np.searchsorted(weights.cumsum().round(9), self._matching.min_similarity)
            for weights in np.split(self._shares[order], bounds)
        ]
        return np.array(counts_below_threshold) + self._widths

    def _size_classes(
        self, item_hashes: list[np.ndarray], min_lengths: np.ndarray
    ) -> Iterator[_WindowSizeGroup]:
        remaining = np.flatnonzero(self._sizes)
        while len(remaining):
            size = int(min_lengths[remaining].min())
            in_tolerance = min_lengths[remaining] <= size * SIZE_TOLERANCE
            members, remaining = remaining[in_tolerance], remaining[~in_tolerance]
            fingerprints = [
                RollingSimHash(item_hashes[i], size).fingerprints(size) for i in members
            ]
            member_idx, offsets = expand_ranges(
                np.zeros_like(members), self._sizes[members] - size + 1
            )
            index = RadiusIndex(np.concatenate(fingerprints), self._matching.radius)
            yield _WindowSizeGroup(size, index, members[member_idx], offsets)

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text index, item index, item start position) for windows within the radius."""
        max_size = max((group.size for group in self._classes), default=1)
        for batch_start in range(0, len(hashes), _WINDOWS_PER_BATCH):
            simhash = RollingSimHash(
                hashes[batch_start : batch_start + _WINDOWS_PER_BATCH + max_size],
                max_size,
            )
            for size, index, item_idx, offsets in self._classes:
                window_idx, entries = index.search(
                    simhash.fingerprints(size)[:_WINDOWS_PER_BATCH]
                )
                starts = batch_start + window_idx
                text_idx = np.searchsorted(bounds, starts, side="right") - 1
                if (in_bounds := starts + size <= bounds[text_idx + 1]).any():
                    candidates = np.stack(
                        [text_idx, item_idx[entries], starts - offsets[entries]]
                    )
                    yield np.unique(candidates[:, in_bounds], axis=1)

    def _similarities(
        self,
        hashes: np.ndarray,
        item_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        passage_idx, shingles = _hash_shingles(
            hashes, starts, ends, self._widths[item_idx]
        )
        keys = _shingle_keys(shingles, item_idx[passage_idx])
        key_idx = np.searchsorted(self._keys, keys) % len(self._keys)
        matches = np.unique(
            (passage_idx * len(self._keys) + key_idx)[self._keys[key_idx] == keys]
        )
        passage_idx, key_idx = np.divmod(matches, len(self._keys))
        return np.bincount(passage_idx, self._shares[key_idx], len(item_idx)).round(9)


def _with_passages(
    docs: DataFrame,
    output_col: str,
    items: DataFrame,
    matching: MatchConfig,
    index_characters: int,
) -> DataFrame:
    if (
        matching.shingle_words < 1
        or matching.radius < 0
        or not 0 < matching.min_similarity <= 1
    ):
        raise ValueError(f"cannot match passages with {matching}")
    item_batches = iter_row_batches(
        _with_shared_shingle_counts(items, matching),
        lambda item: len(item.text),
        index_characters,
    )
    docs = docs.withColumn(output_col, F.array().cast(PASSAGES_SCHEMA))
    for batch_idx, batch in enumerate(item_batches):
        if batch_idx:
            # Materialize the previous pass so each task holds only one index in memory at a time.
            docs = materialize(docs, "searched")
        item_ids = pa.array([item.item_id for item in batch], pa.int64())
        shared_counts = dict(entry for item in batch for entry in item.shared or ())
        index = ItemIndex(
            item_ids, pa.array([item.text for item in batch]), shared_counts, matching
        )
        passages = map_texts(index.passages, "text", PASSAGES_SCHEMA)
        docs = docs.withColumn(output_col, F.sort_array(F.concat(output_col, passages)))
    return docs


def _with_shared_shingle_counts(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate items and add `shared`, the (shingle, count) of shingles in multiple items."""
    distinct_items = (
        items.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    shingles = map_texts(
        partial(distinct_shingles, matching=matching), "text", "array<bigint>"
    )
    new_columns = {"item_no": F.monotonically_increasing_id(), "shingles": shingles}
    items = materialize(distinct_items.withColumns(new_columns), "items")
    item_shingles = items.select("item_no", F.explode("shingles").alias("shingle"))
    shared_counts = item_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    shared_by_item = item_shingles.join(shared_counts, "shingle").groupBy("item_no")
    shared_by_item = shared_by_item.agg(
        F.collect_list(F.struct("shingle", "count")).alias("shared")
    )
    return items.join(shared_by_item, "item_no", "left").select(
        "item_id", "text", "shared"
    )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _shingle_widths(items: TokenizedTexts, matching: MatchConfig) -> np.ndarray:
    """Return each item's shingle width in words. Items below the full width form one shingle."""
    return items.counts().clip(1, matching.shingle_words)


def _hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (span index, signed hash) for each shingle in the given word spans."""
    counts = np.maximum(ends - starts - widths + 1, 0)
    span_idx, positions = expand_ranges(starts, counts)
    shingles = np.zeros(len(positions), np.uint64)
    widths = widths[span_idx]
    for offset in range(widths.max(initial=0)):
        extended = shingles * _ODD_MULTIPLIER + hashes.take(
            positions + offset, mode="clip"
        )
        shingles = np.where(offset < widths, extended, shingles)
    return span_idx, shingles.view(np.int64)


def _shingle_keys(shingles: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
    """Combine each shingle hash and its item index into a single lookup key."""
    return shingles + item_idx
