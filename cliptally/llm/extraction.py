"""Extract the main text of web pages by classifying text blocks with a decision tree.

Each page is flattened into blocks. A block is classified by its enclosing markup and by the word
count and link density of the block and its two neighbours (Kohlschütter et al., "Boilerplate
detection using shallow text features", 2010).
"""

from collections.abc import Collection, Iterable, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.llm.html_blocks import BlockFeatures, extract_blocks
from cliptally.llm.text import map_texts

MAX_LABELLED_BLOCKS = 100_000
MAX_DEPTH = 10


class Split(NamedTuple):
    """Decision tree node: follow `low` if the feature is at most the threshold, else `high`."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def fit_block_tree(
    pages: Iterable[tuple[str | None, Collection[str] | None]],
    max_blocks: int = MAX_LABELLED_BLOCKS,
    max_depth: int = MAX_DEPTH,
) -> Split | bool:
    """Train a block classifier on (html, main-content block texts) rows.

    Pass `labelled_pages.labelled_pages()`, or `toLocalIterator()` of your own DataFrame. At most
    `max_blocks` blocks are read. Nulls are treated as empty, and with no training blocks the tree
    keeps everything.
    """
    samples = (
        (*block.features, block.text in (main_blocks or ()))
        for html, main_blocks in pages
        for block in extract_blocks(html or "")
    )
    training_data = np.array(list(islice(samples, max_blocks))).reshape(
        -1, len(BlockFeatures._fields) + 1
    )
    return fit_decision_tree(training_data[:, :-1], training_data[:, -1] > 0, max_depth)


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add `text` and `n_chars` columns to `pages`, replacing any columns with those names.

    `text` contains all blocks of `html` that the tree keeps, in page order and joined by single
    spaces; it is empty for null pages and pages without main text. `n_chars` is its length in code
    points. Malformed HTML is parsed on a best-effort basis. Rows are processed independently,
    without a shuffle.
    """

    def extract_page(html: str) -> str:
        return " ".join(
            block.text
            for block in extract_blocks(html)
            if predict_label(tree, block.features)
        )

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_page, html_batch.to_pylist()), pa.string())

    extracted_df = pages.withColumn("text", map_texts(extract_batch, "html", "string"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> Split | bool:
    """Fit a tree greedily by Gini impurity. Leaves predict the majority label, or True on a tie."""
    splits = [
        (*split, feature)
        for feature, values in enumerate(features.T)
        if max_depth > 0
        and 0 < labels.sum() < len(labels)
        and (split := _find_best_split(values, labels))
    ]
    if not splits:
        return bool(2 * labels.sum() >= len(labels))
    _, threshold, feature = min(splits)
    is_low = features[:, feature] <= threshold
    branches = [
        fit_decision_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    ]
    return (
        branches[0]
        if branches[0] == branches[1]
        else Split(feature, threshold, *branches)
    )


def predict_label(tree: Split | bool, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float] | None:
    """Return (impurity, threshold) of a feature's best split, or None for a constant feature."""
    unique_values, inverse_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return None
    low_counts = np.bincount(inverse_idx).cumsum()[:-1]
    low_positives = np.bincount(inverse_idx, labels).cumsum()[:-1]
    high_counts = len(labels) - low_counts
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / low_counts) + high_positives * (
        1 - high_positives / high_counts
    )
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(
        unique_values[best_idx : best_idx + 2].mean()
    )
