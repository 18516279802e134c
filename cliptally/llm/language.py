"""Language identification using averaged embeddings of hashed subwords.

Subwords are the character n-grams (n = 1 to 4) of each word, including word boundary markers. Their
embeddings are averaged over the whole text and fed to a linear softmax classifier, as in Joulin
et al., "Bag of tricks for efficient text classification", 2016. Both layers are trained jointly
with stochastic gradient descent. A holdout set is then used to calibrate the probabilities, with
lower confidence for short texts, and to choose the score threshold for accepting a prediction.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.literals import typed_literal
from cliptally.llm.frames import with_fields
from cliptally.llm.sampling import collect_examples, uniform
from cliptally.llm.text import map_texts, matches, split_normalized_words, segment_sums

UNDETERMINED = "und"
BUCKET_BITS = 16
DIMENSIONS = 16
LONGEST_SUBWORD = 4
MAX_EXAMPLES = 8_000
MAX_LANGUAGES = 1_000
EXAMPLE_CHARACTERS = 256
TARGET_PRECISION = 0.99

_MIN_STEPS, _PASSES = 4_000, 2
_EMBEDDING_RATE, _OUTPUT_RATE = 20.0, 0.02
_HELD_BACK_ONE_IN = 5
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


class Calibration(NamedTuple):
    """Scale logits by `n / (n + patience) / temperature` for a text with `n` subwords."""

    temperature: float = 1.0
    patience: float = 1.0
    min_score: float = 0.5

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        scale = subword_counts / (subword_counts + self.patience) / self.temperature
        return _softmax(logits * scale[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `embeddings` has one row per dimension, and `output` maps dimensions to `languages`.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    calibration: Calibration

    def predict(self, texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts, digits=False)
        buckets, bounds = subword_buckets(words.vocabulary.to_pylist())
        subword_counts = words.total(np.diff(bounds))
        sums = [
            words.total(segment_sums(row.take(buckets), bounds))
            for row in self.embeddings
        ]
        mean_embeddings = np.column_stack(sums) / np.maximum(subword_counts, 1)[:, None]
        probs = self.calibration.probabilities(
            mean_embeddings @ self.output, subword_counts
        )

        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        is_scorable = matches(texts, r"\pL") & (self.languages != [UNDETERMINED])
        scores = np.where(is_scorable, probs.max(axis=1), 0.0)
        fields = {
            "lang_pred": pa.array(
                np.where(is_scorable, predictions, UNDETERMINED), pa.string()
            ),
            "score": scores,
            "accepted": scores >= self.calibration.min_score,
        }
        return pa.record_batch(fields).to_struct_array()


class _Example(NamedTuple):
    language: int
    buckets: np.ndarray
    word_bounds: np.ndarray

    def snippet(self, rng: np.random.Generator) -> np.ndarray:
        """Return the subword buckets of a random span of words with log-uniform length."""
        num_words = len(self.word_bounds) - 1
        length = int((num_words + 1) ** rng.random())
        start = rng.integers(num_words - length + 1)
        return self.buckets[self.word_bounds[start] : self.word_bounds[start + length]]


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    target_precision: float = TARGET_PRECISION,
    seed: int = 0,
    example_characters: int | None = EXAMPLE_CHARACTERS,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_examples` rows, stratified by language.

    Each example is a random sample of words from the whole text, truncated to `example_characters`,
    or all of its words if that is None. Rows with a null language or no letters are ignored, and
    duplicate rows count once. With no examples, the model predicts `und` for every text. The
    acceptance threshold is the lowest score, at least 0.5, at which the accepted holdout snippets
    reach `target_precision`.
    """
    if example_characters is not None and example_characters < 1:
        raise ValueError("an example needs at least one character")
    sample = _sample_training_examples(
        docs, max_examples, example_characters, seed
    ).to_pylist()
    languages = sorted({row["lang"] for row in sample}) or [UNDETERMINED]
    examples = []
    for row in sample:
        buckets, bounds = subword_buckets(row["words"].split())
        examples.append(
            _Example(languages.index(row["lang"]), buckets.astype(np.int32), bounds)
        )

    train = []
    holdout = []
    lang_counts = [0] * len(languages)
    for example in examples:
        lang_counts[example.language] += 1
        (
            train if lang_counts[example.language] % _HELD_BACK_ONE_IN else holdout
        ).append(example)

    rng = np.random.default_rng(seed)
    embeddings, output = _run_gradient_descent(train, len(languages), rng)
    calibration = _calibrate(holdout, embeddings, output, target_precision, rng)
    return LanguageModel(
        languages, np.ascontiguousarray(embeddings.T), output, calibration
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add three prediction columns to `docs`, replacing any existing columns with the same names.

    `lang_pred` is the most probable language of the whole text, with ties broken alphabetically,
    and `score` is its calibrated probability. `accepted` is false when the score is below the
    threshold, e.g. for very short text or an unknown script. Text that is null or has no letters
    gets `und` with score 0. Only `text` is read, and rows are scored independently with no shuffle.
    """
    schema = "lang_pred string, score double, accepted boolean"
    return with_fields(docs, map_texts(model.predict, "text", schema))


def subword_buckets(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of subword hash buckets and the offsets that delimit each word."""
    delimited = "".join(f"<{word}>" for word in words)
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    is_start = code_points == ord("<")
    is_end = code_points == ord(">")
    buckets = np.empty((len(code_points), LONGEST_SUBWORD), np.uint32)
    is_valid = np.empty(buckets.shape, bool)
    hashes = np.zeros(len(code_points), np.uint32)
    in_word = np.ones(len(code_points), bool)
    for offset in range(LONGEST_SUBWORD):
        hashes = (
            hashes ^ (hashes >> 15) ^ np.roll(code_points, -offset)
        ) * _ODD_MULTIPLIER
        buckets[:, offset], is_valid[:, offset] = hashes >> (32 - BUCKET_BITS), in_word
        in_word &= ~np.roll(is_end, -offset)
    is_valid[is_start | is_end, 0] = False
    end_offsets = np.cumsum(is_valid.sum(axis=1))[is_end]
    return buckets[is_valid].astype(np.intp), np.append(0, end_offsets)


def _sample_training_examples(
    docs: DataFrame, max_examples: int, max_chars: int | None, seed: int
) -> pa.Table:
    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    fractions = {
        lang: max_examples / len(counts) / count for lang, count in counts.items()
    }
    fraction = F.element_at(
        typed_literal(fractions, "map<string, double>"), F.col("lang")
    )

    def sample_words(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts, digits=False)
        samples = []
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        for text, ids in zip(texts, np.split(words.ids, words.bounds[1:-1])):
            rng = np.random.default_rng([seed, zlib.crc32(text.as_buffer())])
            sample_size = (
                len(ids) if max_chars is None else min(len(ids), (max_chars + 1) // 2)
            )
            sampled_ids = rng.choice(ids, sample_size, replace=False)
            samples.append(" ".join(vocabulary[sampled_ids])[:max_chars])
        return pa.array(samples, pa.string())

    sampled_df = labelled_df.filter(
        (uniform(seed, "text") <= fraction) & F.col("text").rlike(r"\p{L}")
    )
    examples_df = sampled_df.select(
        "lang", map_texts(sample_words, "text", "string").alias("words")
    )
    return collect_examples(
        examples_df.filter(F.col("words") != "").distinct(), max_examples
    )


def _run_gradient_descent(
    examples: list[_Example], num_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train with SGD and return (embeddings, output).

    Embeddings are initialized to zero, so an unseen subword favours no language.
    """
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, num_languages)).astype(
        np.float32
    )
    num_steps = max(_MIN_STEPS, _PASSES * len(examples)) if examples else 0
    for step in range(num_steps):
        example = examples[rng.integers(len(examples))]
        buckets, counts = np.unique(example.snippet(rng), return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ output)
        error[example.language] -= 1
        error *= 1 - step / num_steps
        embeddings[buckets] = vectors - np.outer(
            frequencies, _EMBEDDING_RATE * (output @ error)
        )
        output -= np.outer(mean_embedding, _OUTPUT_RATE * error)
    return embeddings, output


def _calibrate(
    examples: list[_Example],
    embeddings: np.ndarray,
    output: np.ndarray,
    target_precision: float,
    rng: np.random.Generator,
) -> Calibration:
    if not examples:
        return Calibration()
    oversampled = [
        examples[i % len(examples)] for i in range(max(len(examples), _MIN_STEPS))
    ]
    snippets = [example.snippet(rng) for example in oversampled]
    labels = np.array([example.language for example in oversampled])
    logits = (
        np.array([embeddings[snippet].mean(axis=0) for snippet in snippets]) @ output
    )
    subword_counts = np.array([len(snippet) for snippet in snippets])

    def compute_log_loss(calibration: Calibration) -> float:
        label_probs = calibration.probabilities(logits, subword_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-12).sum()

    grid = product(
        np.geomspace(0.125, 4, 11).tolist(), np.geomspace(1, 256, 9).tolist()
    )
    best = min((Calibration(*params) for params in grid), key=compute_log_loss)

    probs = best.probabilities(logits, subword_counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = probs.argmax(axis=1)[order] == labels[order]
    meets_target = np.cumsum(is_correct) >= target_precision * np.arange(
        1, len(is_correct) + 1
    )
    threshold = probs.max(axis=1)[order][meets_target].min(initial=1.0)
    return best._replace(min_score=max(float(threshold), best.min_score))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
