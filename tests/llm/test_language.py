import numpy as np
import pyarrow as pa
import pytest

from cliptally.llm import language
from cliptally.schemas import TEXT, build_schema
from tests.llm.corpus import (
    TEXT_SCHEMA,
    edge_case_texts,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import make_dataframe

LABELLED_SCHEMA = build_schema(TEXT_SCHEMA, lang=TEXT)
# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ba de ki lo mu na pe ri".split(),
    "bb": "ba de ki lo sch ung ör tz".split(),
    "cc": "ba de mu na eau ré oi çu".split(),
}


def written(seed, num_words):
    lang = sorted(SYLLABLES)[seed % 3]
    return seed, generate_text(seed, num_words, SYLLABLES[lang]), lang


def predict(model, *input_texts):
    return model.predict(pa.array(input_texts)).to_pylist()


TRAINING = [written(seed, 10 + seed % 80) for seed in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xx"), (2, "12 34", "yy"), (3, "unlabelled words", None)]
    docs = make_dataframe(
        spark, [*TRAINING, *TRAINING[:5], *invalid_rows], LABELLED_SCHEMA
    )
    return language.fit_language_model(with_conflicting_columns(docs, "words"))


def test_identifies_language_of_held_out_texts(spark, model):
    docs = make_dataframe(
        spark, [written(seed, 12) for seed in range(1000, 1300)], LABELLED_SCHEMA
    )
    predictions = language.identify_language(docs, model).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang for row in predictions)
    assert np.mean([row.accepted for row in predictions]) > 0.97


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(model):
    _, single_words, labels = zip(*(written(seed, 1) for seed in range(2000, 5000)))
    predictions = predict(model, *single_words)
    correct = np.array([row["lang_pred"] for row in predictions]) == labels
    accepted = np.array([row["accepted"] for row in predictions])
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        correct.mean(), abs=0.05
    )
    assert correct[accepted].mean() > correct[~accepted].mean() + 0.3


def test_unknown_script_is_rejected(model):
    (prediction,) = predict(
        model, generate_text(1, 200, "да ну жи ло фы щу эх юг".split())
    )
    assert prediction["lang_pred"] in SYLLABLES and not prediction["accepted"]


def test_score_is_softmax_of_mean_embedding_logits(model):
    buckets, _ = language.subword_buckets(["bade", "ki", "bade"])
    logits = model.embeddings[:, buckets].mean(axis=1) @ model.output
    probabilities = model.calibration.probabilities(
        logits[None], np.array([len(buckets)])
    )
    assert predict(model, "Bade, ki 7 BADE!")[0]["score"] == pytest.approx(
        probabilities.max(), rel=1e-5
    )


def test_subwords_do_not_cross_word_boundaries():
    buckets, offsets = language.subword_buckets(["a", "bcd"])
    per_word_buckets = [language.subword_buckets([word])[0] for word in ("a", "bcd")]
    assert offsets.tolist() == [0, 4, 16]
    assert buckets.tolist() == np.concatenate(per_word_buckets).tolist()


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = " ".join([written(0, 3000)[1], *[written(1, 20_000)[1]] * 20])
    assert (
        language.identify_language(texts(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_texts(), (1, "² ½ ́")]
    predictions = language.identify_language(
        with_conflicting_columns(texts(spark, rows), "score"), model
    ).collect()
    assert [(row.doc_id, row.text, row.key) for row in predictions] == [
        (*row, "theirs") for row in rows
    ]
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)
    assert language.identify_language(texts(spark, []), model).collect() == []


def test_small_sample_keeps_rare_languages_and_is_independent_of_partitioning(spark):
    docs = make_dataframe(
        spark,
        [row for row in TRAINING if row[2] == "aa" or row[0] < 30],
        LABELLED_SCHEMA,
    )
    first, second = (
        language.fit_language_model(docs.repartition(n), 45) for n in (1, 5)
    )
    assert first.languages == ["aa", "bb", "cc"]
    assert np.array_equal(first.embeddings, second.embeddings)


def test_training_example_length_is_configurable(spark, monkeypatch):
    row = written(0, 400)
    original_subword_buckets = language.subword_buckets
    examples = []

    def spy_subword_buckets(words):
        examples.append(words)
        return original_subword_buckets(words)

    monkeypatch.setattr(language, "subword_buckets", spy_subword_buckets)
    docs = make_dataframe(spark, [row], LABELLED_SCHEMA)
    for max_chars in (1, 1000, None):
        language.fit_language_model(docs, example_characters=max_chars)
    short_example, long_example, full_example = examples
    assert len(" ".join(short_example)) == 1 and len(" ".join(long_example)) in (
        999,
        1000,
    )
    assert sorted(full_example) == sorted(row[1].split())
    with pytest.raises(ValueError):
        language.fit_language_model(docs, example_characters=0)


def test_untrained_model_predicts_undetermined(spark):
    untrained = language.fit_language_model(make_dataframe(spark, [], LABELLED_SCHEMA))
    assert predict(untrained, "words") == [
        {"lang_pred": "und", "score": 0, "accepted": False}
    ]
