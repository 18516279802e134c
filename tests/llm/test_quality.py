import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cliptally.llm import quality
from cliptally.schemas import TEXT, build_schema
from tests.llm.corpus import (
    LABEL_SCHEMA,
    TEXT_SCHEMA,
    long_text,
    edge_case_texts,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_dataframe

SITE_TEXT_SCHEMA = build_schema(TEXT_SCHEMA, host=TEXT, path=TEXT)
# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: " ".join(f"{word}$$$" for word in words),
]


def make_example_text(doc_id, is_good):
    text = generate_text(doc_id, 20 + doc_id % 90)
    return text if is_good else TEXT_CORRUPTIONS[doc_id % 4](text.split())


def score(spark, classifier, rows):
    docs = make_dataframe(spark, rows, SITE_TEXT_SCHEMA)
    return quality.score_quality(
        docs, classifier, F.col("host"), F.col("path")
    ).collect()


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    docs = texts(
        spark,
        [
            *((n, make_example_text(n, is_good)) for n, is_good in labels),
            *edge_case_texts(),
        ],
    )
    labels = make_dataframe(
        spark, [*labels, (None, 1), (1, None), labels[2], (9001, 1)], LABEL_SCHEMA
    )
    return quality.fit_text_classifier(with_conflicting_columns(docs), labels, "label")


@pytest.fixture(scope="module")
def hesitant():
    """Return a classifier that scores prose high, uppercase text low and a mix as borderline."""
    weights = np.zeros(len(quality.WORD_PATTERNS) + 4)
    weights[:2] = 8, -16
    return quality.TextClassifier(weights, base_rate=0.5)


def site(host, path, num_good, num_bad):
    """Build a site's good and bad documents, plus one borderline document with ID 0."""
    rows = [(1, "fine words " * 20)] * num_good + [(2, "LOUD WORDS " * 20)] * num_bad
    return [(*row, host, path) for row in [*rows, (0, "HALF LOUD text")]]


def test_rejects_corrupted_text_and_keeps_prose_on_held_out_data(spark, classifier):
    rows = [
        (n, make_example_text(n, n % 5), f"host {n % 7}", f"path {n % 2}")
        for n in range(1000, 1300)
    ]
    assert all(
        row.keep == bool(row.doc_id % 5) for row in score(spark, classifier, rows)
    )


def test_site_prior_shifts_borderline_scores_according_to_evidence(spark, hesitant):
    rng = random.Random(1)
    rows = [
        *site("good", "a", 95, 5),
        *site("good", "new", 0, 0),
        *site("bad", "a", 5, 95),
        *site("bad", "new", 0, 0),
        *site("mixed", "articles", 90, 10),
        *site("mixed", "spam", 10, 90),
        *site("sparse", "a", 0, 1),
        *site("unknown", "a", 0, 0),
    ]
    for host_id in range(30):
        num_good = rng.randrange(10, 31)
        rows += site(f"ordinary {host_id}", "a", num_good, 40 - num_good)
    scores = {
        (r.host, r.path): r.quality
        for r in score(spark, hesitant, rows)
        if r.doc_id == 0
    }
    assert scores["good", "a"] > 0.85 and scores["bad", "a"] < 0.15
    assert scores["good", "new"] > 0.85 and scores["bad", "new"] < 0.15
    assert scores["mixed", "articles"] > 0.8 and scores["mixed", "spam"] < 0.2
    assert scores["unknown", "a"] == pytest.approx(0.5, abs=0.05)
    assert scores["bad", "a"] < scores["sparse", "a"] < scores["unknown", "a"]


def test_sites_differing_only_by_sampling_noise_shrink_to_corpus_mean(spark, hesitant):
    rows = [
        row
        for n in range(40)
        for row in site(f"host {n // 2}", str(n), 7 + n % 3, 3 - n % 3)
    ]
    scores = [row.quality for row in score(spark, hesitant, rows) if row.doc_id == 0]
    assert max(scores) - min(scores) < 0.001


def test_posteriors_match_beta_binomial_model_with_true_prior_strength(spark, hesitant):
    rng = np.random.default_rng(2)
    prior_strength = 6
    rows = []
    for host_id in range(300):
        rate = rng.beta(0.7 * prior_strength, 0.3 * prior_strength)
        for path in "ab":
            good_counts = int(rng.binomial(12, rate))
            rows += site(f"host {host_id}", path, good_counts, 12 - good_counts)[:-1]
    scored_rows = score(spark, hesitant, rows)
    good_counts = defaultdict(float)
    for row in scored_rows:
        good_counts[row.host, row.path] += row.text_quality
    rate = sum(good_counts.values()) / len(scored_rows)
    for row in scored_rows:
        other_path_count = good_counts[row.host, "a" if row.path == "b" else "b"]
        expected = (prior_strength * rate + other_path_count) / (prior_strength + 12)
        odds = math.prod(p / (1 - p) for p in (row.text_quality, row.path_quality))
        assert row.host_quality == pytest.approx(expected, abs=0.04)
        assert row.quality == pytest.approx(odds / (1 + odds))


def test_scores_edge_cases_and_rejects_only_null_or_blank_text(spark, classifier):
    edge_cases = [row for row in edge_case_texts() if row[0] not in (9005, -9007)]
    rows = [(*row, host, None) for row in edge_cases for host in (None, "a")]
    rows += [(1, None, "only null", "a"), (2, long_text(), "a", "a")]
    scored_rows = score(spark, classifier, rows)
    assert to_multiset(row[:4] for row in scored_rows) == to_multiset(rows)
    assert all(row.keep == bool(row.text and row.text.strip()) for row in scored_rows)
    assert {row.quality for row in scored_rows if not row.keep} == {0.0}
    assert score(spark, classifier, []) == []


def test_detects_low_quality_content_after_long_clean_prefix(spark, hesitant):
    (row,) = score(
        spark,
        hesitant,
        [(1, f"{generate_text(1, 5000)} {long_text().upper()}", "a", "a")],
    )
    assert not row.keep


def test_filtering_preserves_input_columns_with_conflicting_names(spark, classifier):
    rows = [
        (doc_id, make_example_text(doc_id, doc_id % 2), "a", "b")
        for doc_id in range(20)
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows, SITE_TEXT_SCHEMA), "keep", "quality", "site", "good"
    )
    filtered_df = quality.drop_low_quality(
        docs, classifier, F.col("host"), F.col("path")
    )
    assert (filtered_df.dtypes, to_multiset(filtered_df)) == (
        docs.dtypes,
        to_multiset(docs.filter("doc_id % 2 = 1")),
    )
    scored_df = quality.score_quality(docs, classifier, F.col("host"), F.col("path"))
    assert {(row.keep, row.site) for row in scored_df.collect()} == {
        (True, "theirs"),
        (False, "theirs"),
    }


def test_classifier_fitted_without_labels_rejects_no_text(spark):
    untrained = quality.fit_text_classifier(
        texts(spark, []), make_dataframe(spark, [], LABEL_SCHEMA), "label"
    )
    assert {row.keep for row in score(spark, untrained, site("a", "b", 2, 2))} == {True}


def test_parse_url_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.Example.org/en/7?x=/y/",
        "http://example.org/page",
        "not a url",
        None,
    ]
    urls_df = make_dataframe(spark, [(url,) for url in urls], build_schema(url=TEXT))
    assert urls_df.select(*quality.parse_url_site(F.col("url"))).collect() == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
