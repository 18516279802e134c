"""Document quality scoring from text and site statistics, using hierarchical empirical Bayes.

A logistic classifier scores each text independently. Its probabilities are summed per host and per
path within a host. A host's rate of good documents has a beta prior centred on the corpus rate,
and a path's has one centred on its host's rate. Each prior's strength (pseudo-count) is estimated
from the variance between hosts, and between paths within hosts. Small sites are therefore shrunk
towards the parent level, while large sites are dominated by their own data. The path posterior
then replaces the classifier's prior for each document. Posteriors are leave-one-out to avoid double
counting: a path is excluded from its host's posterior, and a document from its path's.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.llm.frames import working_name
from cliptally.llm.logistic import to_log_odds, to_probability, sigmoid
from cliptally.llm.lookup import look_up
from cliptally.llm.sampling import collect_examples, sample_labelled_texts
from cliptally.llm.text import TokenizedTexts, map_texts, matches, split_words
from cliptally.sources.scratch import materialize

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

# The fraction of a text's words that match each pattern is a classifier feature.
WORD_PATTERNS = {
    "capitals only": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "no letter or digit": r"^[^\pL\pN]+$",
    "with a digit": r"\pN",
    "with a run of symbols": r"[^\pL\pM\pN]{2}",
    "exclaimed": r"!$",
}
# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (1.0, 1e6)

# Count repeated bigrams only within windows of this many words, to avoid penalizing long texts.
_WINDOW_WORDS = 256
_L2_PENALTY = 0.01
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on `extract_text_features`; `base_rate` is the training positive rate."""

    weights: np.ndarray
    base_rate: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or null if it has no words."""
        words = split_words(texts)
        return pa.array(
            sigmoid(extract_text_features(words) @ self.weights),
            mask=words.counts() == 0,
        )


class Priors(NamedTuple):
    """The corpus-wide rate of good documents and the prior strength (pseudo-count) per level."""

    rate: float
    host_strength: float
    path_strength: float


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> TextClassifier:
    """Fit on the full texts of at most `max_examples` documents; `label_col` above 0 means good.

    Null texts and labels are skipped, and texts are deduplicated. With no training examples, the
    classifier predicts 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(extract_text_features(split_words(texts))), pa.list_(pa.float64())
        )

    examples = sample_labelled_texts(
        docs, labels, label_col, max_examples, seed
    ).select("label", map_texts(featurize, "text", "array<double>").alias("signals"))
    sample = collect_examples(examples, max_examples)
    y = sample["label"].to_numpy() > 0
    dim = len(featurize(pa.array([""]))[0])
    features = np.array(sample["signals"].to_pylist()).reshape(-1, dim)

    weights = np.zeros(dim)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            dim
        )
        weights += np.linalg.solve(
            hessian, features.T @ (y - probs) - _L2_PENALTY * weights
        )
    return TextClassifier(weights, float(y.sum() + 1) / (len(y) + 2))


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add five quality columns to `docs`, replacing any existing columns with the same names.

    `text_quality` is the classifier's probability, `host_quality` and `path_quality` are the
    leave-one-out posterior rates, `quality` combines them, and `keep` indicates whether it meets
    `threshold`. A null host or path is treated as a regular site, and duplicate rows all count.
    A text that is null or has no words gets quality 0 and does not affect its site's posterior.

    Site totals cover all documents and are partially aggregated before the shuffle. Texts are
    classified twice, once for the totals and once for the result, which is cheaper than
    materializing them. The join is skew-aware, so very large sites stay spread across all tasks.
    """
    site = F.struct(host.alias("host"), path.alias("path"))
    # Cast to decimal so that sums do not depend on row order.
    text_score = map_texts(classifier.predict, "text", "double").cast("decimal(10,9)")
    sites, priors = _site_posteriors(
        docs.select(site.alias("site"), text_score.alias("good"))
    )

    key_col, size_col, totals_col, score_col = map(
        working_name, ("site", "rows", "totals", "evidence")
    )
    sites = sites.select("site", "rows", F.struct("documents", "good", "host_quality"))
    scored = docs.withColumns({key_col: site, score_col: text_score})
    joined = look_up(
        scored, sites.toDF(key_col, size_col, totals_col), [key_col], size_col
    )
    text_quality = F.coalesce(F.col(score_col).cast("double"), F.lit(0.0))
    totals = F.col(totals_col)
    has_words = F.col(score_col).isNotNull()
    path_quality = _posterior_rate(
        totals["host_quality"],
        priors.path_strength,
        totals["good"] - text_quality,
        totals["documents"] - has_words.cast("int"),
    )
    log_bayes_factor = to_log_odds(text_quality) - to_log_odds(
        F.lit(classifier.base_rate)
    )
    quality = F.when(
        has_words, to_probability(log_bayes_factor + to_log_odds(path_quality))
    ).otherwise(0)
    columns = {
        "text_quality": text_quality,
        "host_quality": totals["host_quality"],
        "path_quality": path_quality,
        "quality": quality,
        "keep": has_words & (quality >= threshold),
    }
    return joined.withColumns(columns).drop(key_col, size_col, totals_col, score_col)


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` marks as `keep`, with columns unchanged."""
    wrapped = docs.select(
        "text", host.alias("host"), path.alias("path"), F.struct("*").alias("document")
    )
    scored = score_quality(wrapped, classifier, F.col("host"), F.col("path"), threshold)
    return scored.filter("keep").select("document.*")


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Parse a URL into (host, path): its host without `www.` and its first directory, if any."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def extract_text_features(words: TokenizedTexts) -> np.ndarray:
    """Return a feature matrix with one row per text.

    The columns are an intercept, then the rates of `WORD_PATTERNS` matches, long words,
    consecutive duplicate words and repeated bigrams.
    """
    counts = words.counts()
    totals = [
        words.total(matches(words.vocabulary, pattern))
        for pattern in WORD_PATTERNS.values()
    ]
    totals.append(words.total(pc.utf8_length(words.vocabulary).to_numpy() > 30))

    def sort_bigrams(ids: np.ndarray) -> np.ndarray:
        window_ids = np.arange(len(ids))[1:] // _WINDOW_WORDS
        vocab_size = len(words.vocabulary)
        return np.sort((window_ids * vocab_size + ids[:-1]) * vocab_size + ids[1:])

    ids_per_text = np.split(words.ids, words.bounds[1:])[:-1]
    for sequences in (ids_per_text, map(sort_bigrams, ids_per_text)):
        totals.append([np.count_nonzero(seq[1:] == seq[:-1]) for seq in sequences])
    return np.column_stack([np.ones(len(counts)), *(np.array(totals) / (counts + 1))])


def _site_posteriors(text_scores: DataFrame) -> tuple[DataFrame, Priors]:
    """Return (site, rows, documents, good, host_quality) per path, and the estimated priors."""
    paths = text_scores.groupBy("site").agg(
        F.count("*").alias("rows"),
        F.count("good").alias("documents"),
        F.zeroifnull(F.sum("good")).alias("good"),
    )
    paths = materialize(paths, "paths").withColumn("host", F.struct("site.host"))
    hosts = paths.groupBy("host").agg(
        F.sum("documents").alias("host_documents"),
        F.sum("good").cast("double").alias("host_good"),
        F.count_if(F.col("documents") > 0).alias("paths"),
        F.sum(F.pow("documents", 2)).alias("squared_path_sizes"),
        F.sum(F.try_divide(F.pow("good", 2), "documents")).alias("path_squares"),
    )
    hosts = materialize(hosts, "hosts")
    priors = _estimate_priors(hosts)
    host_quality = _posterior_rate(
        F.lit(priors.rate),
        priors.host_strength,
        F.col("host_good") - F.col("good"),
        F.col("host_documents") - F.col("documents"),
    )
    sites = look_up(paths, hosts, ["host"], size="paths").withColumn(
        "host_quality", host_quality
    )
    sites = sites.select(
        "site", "rows", "documents", F.col("good").cast("double"), "host_quality"
    )
    return materialize(sites, "sites"), priors


def _estimate_priors(hosts: DataFrame) -> Priors:
    """Estimate priors by the method of moments: a nested ANOVA over hosts, paths and documents."""
    doc_count = F.col("host_documents")
    score_sum = F.col("host_good")
    sums = (
        hosts.filter(doc_count > 0)
        .agg(
            F.count("*").alias("hosts"),
            F.sum("paths").alias("paths"),
            F.sum(doc_count).alias("documents"),
            F.sum(score_sum).alias("good"),
            F.sum(score_sum**2 / doc_count).alias("host_squares"),
            F.sum("path_squares").alias("path_squares"),
            F.sum(doc_count**2).alias("squared_host_sizes"),
            F.sum(F.col("squared_path_sizes") / doc_count).alias("path_overlap"),
        )
        .first()
    )
    if not sums.hosts:
        return Priors(0.5, PRIOR_STRENGTH_RANGE[1], PRIOR_STRENGTH_RANGE[1])
    rate = round((sums.good + 1) / (sums.documents + 2), 9)

    def estimate_strength(ss_between: float, dof: int, weight: float) -> float:
        """Estimate prior strength from overdispersion relative to binomial sampling at `rate`."""
        variance = rate * (1 - rate)
        excess = ss_between - dof * variance
        if dof == 0 or excess <= 0 or weight <= dof:
            return PRIOR_STRENGTH_RANGE[1]
        correlation = excess / (variance * (weight - dof))
        return round(float(np.clip(1 / correlation - 1, *PRIOR_STRENGTH_RANGE)), 3)

    return Priors(
        rate,
        host_strength=estimate_strength(
            sums.host_squares - sums.good**2 / sums.documents,
            sums.hosts - 1,
            sums.documents - sums.squared_host_sizes / sums.documents,
        ),
        path_strength=estimate_strength(
            sums.path_squares - sums.host_squares,
            sums.paths - sums.hosts,
            sums.documents - sums.path_overlap,
        ),
    )


def _posterior_rate(
    prior: Column, strength: float, score_sum: Column, doc_count: Column
) -> Column:
    return (prior * strength + score_sum) / (strength + doc_count)
