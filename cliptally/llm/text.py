"""Vectorized processing of text columns in chunks of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**21

_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]\pM*"
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry in `ids`."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, one value per vocabulary entry, over the words of each text."""
        return segment_sums(vocab_values[self.ids], self.bounds)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `bounds`, which must run from 0 to `len(values)`."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    text_indices = word_lists.value_parent_indices().filter(non_empty).to_numpy()
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), bounds
    )


def split_normalized_words(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Split texts into lowercase runs of letters, combining marks and, optionally, digits."""
    non_word_pattern = r"[^\pL\pM\pN ]+" if digits else r"[^\pL\pM ]+"
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), non_word_pattern, " ")
    )


def split_words_or_characters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize like `split_normalized_words`, but split scripts without spaces into characters."""
    words = split_normalized_words(texts)
    if not matches(words.vocabulary, _UNSPACED_CHARACTER).any():
        return words
    tokens = split_words(
        pc.replace_substring_regex(words.vocabulary, _UNSPACED_CHARACTER, r" \0 ")
    )
    tokens_by_word = pa.LargeListArray.from_arrays(tokens.bounds, tokens.ids).take(
        words.ids
    )
    bounds = tokens_by_word.offsets.to_numpy()[words.bounds]
    return TokenizedTexts(tokens.vocabulary, tokens_by_word.values.to_numpy(), bounds)


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match for the regex `pattern`."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges, each no larger than its first text plus `CHUNK_BYTES`."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return pairwise([0, *split_points.tolist(), len(texts)])


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: DataType | str,
) -> Column:
    """Apply `function` to chunks of a text column as an Arrow UDF, treating nulls as empty strings.

    Working memory scales with the chunk size or the longest text, not with the partition size.
    """

    def map_chunks(texts: pa.Array) -> pa.Array:
        chunks = (texts[start:end].fill_null("") for start, end in chunk_bounds(texts))
        return pa.concat_arrays([function(chunk) for chunk in chunks])

    # Marked nondeterministic only so the optimizer does not copy it into filters on its result.
    return F.arrow_udf(map_chunks, return_type).asNondeterministic()(
        F.make_valid_utf8(text)
    )
