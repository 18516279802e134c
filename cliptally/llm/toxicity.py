"""Score toxicity severity using cumulative-link ordinal regression on sparse term counts.

A text's score is computed from one weight per term, shared across all grades. The probability that
a text exceeds grade `k` is `sigmoid(score - thresholds[k])`, with thresholds in ascending order
(McCullagh, "Regression models for ordinal data", 1980). Terms are words and word prefixes, so the
model also recognizes inflected forms of an insult that are absent from the training data.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.llm.frames import with_fields
from cliptally.llm.logistic import sigmoid
from cliptally.llm.sampling import collect_examples, sample_labelled_texts
from cliptally.llm.text import TokenizedTexts, map_texts, split_normalized_words
from cliptally.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7)
MAX_EXAMPLES = 20_000
MAX_TERMS = 5_000
MAX_GRADES = 32

# Minimum G statistic for a term to be selected as a feature, corresponding to roughly p = 0.001.
_MIN_G_STATISTIC = 10.8
_L1_PENALTY = 0.5
_TRAINING_STEPS = 500
_LEARNING_RATE = 0.3


class TermCounts(NamedTuple):
    """A sparse document-term matrix of log-scaled counts in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def gradient(self, score_grad: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * score_grad[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per term and one threshold per pair of adjacent grades."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        counts = _count_terms(split_normalized_words(texts), self.terms)
        prob_above = sigmoid(counts.scores(self.weights)[:, None] - self.thresholds)
        prob_above[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        median_level = (prob_above > 0.5).sum(axis=1)
        fields = {
            "expected_severity": self.grades[0] + prob_above @ np.diff(self.grades),
            "grade": self.grades[median_level].astype(np.int32),
            "toxic_probability": prob_above.max(axis=1, initial=0),
            "toxic": median_level > 0,
        }
        return pa.record_batch(fields).to_struct_array()


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    split_top_grade: int = 1,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    seed: int = 0,
) -> SeverityModel:
    """Fit a severity model on the full texts of at most `max_examples` labelled documents.

    `labels` has `doc_id` and the integer column `grade_col`, whose lowest value means non-toxic.
    Spark selects the `max_terms` most informative terms, and only their counts are collected. Null
    texts and grades are ignored, and texts are deduplicated. With no examples the model always
    predicts grade 0; with only one distinct grade it always predicts that grade.

    Binary labels carry no severity levels, but `split_top_grade` can derive them: examples in the
    top grade are ranked by an initial fit and binned into that many grades before refitting.
    """
    examples = materialize(
        sample_labelled_texts(docs, labels, grade_col, max_examples, seed), "examples"
    )
    terms = _select_informative_terms(examples, max_terms)
    features = map_texts(
        partial(_term_lists, terms=terms),
        "text",
        "array<struct<term: bigint, value: double>>",
    )
    sample = collect_examples(
        examples.select("label", features.alias("terms")), max_examples
    )
    grades, levels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            terms[:0], np.zeros(0), np.zeros(0), np.append(grades, 0)[:1]
        )

    term_lists = sample["terms"].combine_chunks()
    entries = [term_lists.value_parent_indices(), *term_lists.flatten().flatten()]
    counts = TermCounts(
        (len(term_lists), len(terms)), *(column.to_numpy() for column in entries)
    )
    weights, thresholds = fit_cumulative_link(counts, levels)
    if split_top_grade > 1:
        refined_grades = _split_top_grade(
            grades[levels], counts.scores(weights), split_top_grade
        )
        grades, levels = np.unique(refined_grades, return_inverse=True)
        weights, thresholds = fit_cumulative_link(counts, levels)
    nonzero_indices = np.flatnonzero(weights)
    return SeverityModel(
        terms.take(nonzero_indices), weights[nonzero_indices], thresholds, grades
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add four prediction columns to `docs`, replacing columns with the same names.

    `expected_severity` is the mean of the predicted grade distribution and `grade` is its median.
    `toxic_probability` is the probability of exceeding the non-toxic grade, and `toxic` is true
    when it is above 0.5. Texts are not truncated, and null or empty ones have probability 0. Rows
    are scored independently, without a shuffle.
    """
    schema = (
        "expected_severity double, grade int, toxic_probability double, toxic boolean"
    )
    return with_fields(docs, map_texts(model.predict, "text", schema))


def fit_cumulative_link(
    counts: TermCounts, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit maximum-likelihood (weights, thresholds) for levels 0, 1, ..., with an L1 weight penalty.

    Uses Adam with soft thresholding after each update. The thresholds stay ordered because they
    are parameterized as the first threshold and the logarithms of the gaps.
    """
    n_terms = counts.shape[1]
    n_thresholds = levels.max()
    params, first_moment, second_moment = np.zeros((3, n_terms + n_thresholds))
    weights = params[:n_terms]
    spacing = params[n_terms:]
    for step in range(1, _TRAINING_STEPS + 1):
        edges = np.concatenate([[-np.inf], _spacing_to_thresholds(spacing), [np.inf]])
        scores = counts.scores(weights)
        cdf_lo = sigmoid(edges[levels] - scores)
        cdf_hi = sigmoid(edges[levels + 1] - scores)
        likelihood = np.maximum(cdf_hi - cdf_lo, 1e-12)
        edge_grad = np.bincount(
            levels, cdf_lo * (1 - cdf_lo) / likelihood, n_thresholds + 2
        )
        edge_grad -= np.bincount(
            levels + 1, cdf_hi * (1 - cdf_hi) / likelihood, n_thresholds + 2
        )
        spacing_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        gradient = np.concatenate([counts.gradient(1 - cdf_lo - cdf_hi), spacing_grad])

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_sizes = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            / (np.sqrt(second_moment) + 1e-3)
        )
        step_sizes[n_terms + 1 :] *= 0.2
        params -= step_sizes * first_moment
        shrinkage = step_sizes[:n_terms] * _L1_PENALTY
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return weights, _spacing_to_thresholds(spacing)


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _split_top_grade(grades: np.ndarray, scores: np.ndarray, n_bins: int) -> np.ndarray:
    is_top_grade = grades == grades.max()
    quantiles = np.quantile(scores[is_top_grade], np.arange(1, n_bins) / n_bins)
    return grades + is_top_grade * np.searchsorted(quantiles, scores)


def _select_informative_terms(examples: DataFrame, limit: int) -> pa.Array:
    """Select the terms whose grade distribution differs most from the overall one, by G-test."""
    grade_counts = dict(
        examples.groupBy("label").count().limit(MAX_GRADES + 1).collect()
    )
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"the labels have more than {MAX_GRADES} grades")
    g_statistic = F.lit(0.0)
    for grade, count in sorted(grade_counts.items()):
        observed = F.count_if(F.col("label") == grade)
        expected = F.count("*") * (count / sum(grade_counts.values()))
        g_statistic += 2 * observed * F.log(F.greatest(observed, F.lit(1)) / expected)
    top_terms = (
        examples.select(
            "label", map_texts(_distinct_terms, "text", "array<string>").alias("terms")
        )
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "term")
        .limit(limit)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _term_forms(words: TokenizedTexts) -> list[pa.Array]:
    """Return the vocabulary and its prefixes per stem length, null where a word is too short."""
    vocabulary = words.vocabulary.cast(pa.string())
    forms = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "-", ""
        )
        forms.append(
            pc.if_else(pc.greater(pc.utf8_length(vocabulary), length), stems, None)
        )
    return forms


def _count_terms(words: TokenizedTexts, terms: pa.Array) -> TermCounts:
    text_indices = words.owners()
    n_columns = max(len(terms), 1)
    forms = _term_forms(words)
    columns_by_form = (
        pc.index_in(pa.concat_arrays(forms), terms).fill_null(-1).to_numpy()
    )
    flat_indices = []
    for columns in np.split(columns_by_form, len(forms)):
        columns = columns[words.ids]
        flat_indices.append((text_indices * n_columns + columns)[columns >= 0])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    shape = len(words.bounds) - 1, len(terms)
    return TermCounts(shape, *np.divmod(flat_indices, n_columns), np.log2(1 + counts))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = split_normalized_words(texts)
    terms = pa.concat_arrays(_term_forms(words)).drop_null().unique()
    counts = _count_terms(words, terms)
    return _group_by_row(counts, terms.take(counts.columns))


def _term_lists(texts: pa.Array, terms: pa.Array) -> pa.Array:
    counts = _count_terms(split_normalized_words(texts), terms)
    entries = pa.record_batch({"term": counts.columns, "value": counts.values})
    return _group_by_row(counts, entries.to_struct_array())


def _group_by_row(counts: TermCounts, entries: pa.Array) -> pa.Array:
    bounds = np.searchsorted(counts.rows, np.arange(counts.shape[0] + 1))
    return pa.ListArray.from_arrays(bounds, entries)
