"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary logistic classifier is trained on
hashed byte n-grams. Prediction uses loss-weighted decoding: it selects the codeword with the lowest
loss, weighting each bit by its classifier's accuracy on that language (Escalera, Pujol and Radeva,
2010). This makes the prediction robust to a few misclassified bits.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadflow.llm.arrays import (
    lengths_to_offsets,
    distinct,
    lengths_to_segment_ids,
    segment_sums,
    sigmoid,
)
from threadflow.llm.columns import Columns, select_id_and_text, apply_text_kernel
from threadflow.llm.sampling import draw_sample, fit_on_executor, build_sampling_key
from threadflow.llm.words import LETTERS, Words, concat_text_bytes, iter_text_slices

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)

BUCKET_BITS = 17
NGRAM_SIZES = (1, 2, 3, 4)
# Added to a text's byte count before averaging, to shrink the margins of short texts.
DAMPING_BYTES = 8
MAX_EXHAUSTIVE_LANGUAGES = 6

EPOCHS = 3
MIN_STEPS = 150
BATCH_BYTES = 1 << 17
LEARNING_RATE = 0.5
FRAGMENTS_PER_TEXT = 4
FRAGMENT_WORDS = 2


def make_codewords(n_languages: int) -> np.ndarray:
    """Build a -1/+1 codeword per language: exhaustive for a few, else well-separated random."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2 ** max(n_languages - 1, 0), 2))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced = np.tile(
        np.resize([1.0, -1.0], n_languages), (math.ceil(8 * math.log2(n_languages)), 1)
    )
    rng = np.random.default_rng(0)
    return max(
        (rng.permuted(balanced, axis=1).T for _ in range(32)), key=least_distance
    )


def least_distance(codewords: np.ndarray) -> float:
    """Return the minimum Hamming distance between any two codewords."""
    n_bits = codewords.shape[1]
    distances = (n_bits - codewords @ codewords.T) / 2
    return distances[np.triu_indices(len(codewords), 1)].min(initial=n_bits)


@dataclass(frozen=True)
class _Bags:
    """Bag-of-words features, deduplicated per text so repeated lines or words cannot dominate."""

    buckets: np.ndarray
    word_bytes: np.ndarray
    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = Words.split(pc.utf8_lower(texts), LETTERS)
        encoded = words.strings().dictionary_encode()
        pairs = distinct(words.owners() << 32 | encoded.indices.to_numpy())
        data, offsets = concat_text_bytes(encoded.dictionary, b" ")
        sizes = np.bincount(pairs >> 32, minlength=len(texts))
        return cls(
            _compute_ngram_buckets(data), np.diff(offsets), pairs & 0xFFFFFFFF, sizes
        )

    def with_fragments(self, rng: np.random.Generator) -> tuple["_Bags", np.ndarray]:
        """Augment with sampled words to mimic short texts; also return each bag's text index."""
        text_ids = np.repeat(np.flatnonzero(self.sizes), FRAGMENTS_PER_TEXT)
        offsets = lengths_to_offsets(self.sizes)
        source_ids = np.repeat(text_ids, FRAGMENT_WORDS)
        sampled = self.members[
            rng.integers(offsets[source_ids], offsets[source_ids + 1])
        ]
        sizes = np.concatenate([self.sizes, np.full(len(text_ids), FRAGMENT_WORDS)])
        bags = replace(
            self, members=np.concatenate([self.members, sampled]), sizes=sizes
        )
        return bags, np.concatenate([np.arange(len(self.sizes)), text_ids])

    def _scale(self) -> np.ndarray:
        total_bytes = segment_sums(
            self.word_bytes[self.members], lengths_to_offsets(self.sizes)
        )
        return 1 / (total_bytes[:, None] + DAMPING_BYTES)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the damped mean n-gram weight for each bag and bit."""
        word_offsets = lengths_to_offsets(self.word_bytes)
        bag_offsets = lengths_to_offsets(self.sizes)
        word_sums = (
            segment_sums(w.take(self.buckets).sum(axis=0), word_offsets)
            for w in weights
        )
        bag_sums = [
            segment_sums(s.astype(float)[self.members], bag_offsets) for s in word_sums
        ]
        return np.column_stack(bag_sums) * self._scale()

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the weights, given the error for each bag and bit."""
        bag_ids = lengths_to_segment_ids(self.sizes)
        gradients = []
        for bit_errors in (errors * self._scale()).T:
            word_grads = np.bincount(
                self.members, bit_errors[bag_ids], len(self.word_bytes)
            )
            ngram_grads = np.tile(
                np.repeat(word_grads, self.word_bytes), len(NGRAM_SIZES)
            )
            gradients.append(
                np.bincount(self.buckets.ravel(), ngram_grads, 1 << BUCKET_BITS)
            )
        return np.array(gradients, np.float32)


def _compute_ngram_buckets(data: bytes) -> np.ndarray:
    """Hash the n-gram ending at each byte of space-terminated words, for each n-gram size."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    prev_bytes, buckets = np.roll(codes, 1), []
    is_word_start = prev_bytes == ord(" ")
    for size in NGRAM_SIZES:
        buckets.append(codes * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))
        codes = codes | prev_bytes << np.uint32(8 * size % 32)
        prev_bytes = np.where(
            is_word_start, np.uint32(ord(" ")), np.roll(prev_bytes, 1)
        )
    return np.array(buckets, np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: a codeword and decoding weights (``trust``) per language, a classifier per bit.

    The model takes 0.5 MB per bit. A prediction is ambiguous when the top two probabilities
    differ by less than ``min_lead``.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    min_lead: float = 0.2

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
        # The bits separating two codewords all see the same evidence, so rescale to count it once.
        losses *= self.codewords.shape[1] / least_distance(self.codewords)
        odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> Columns:
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        can_predict = has_letter & bool(self.languages)
        probs = (
            self.decode(_Bags.of(texts).margins(self.weights)) * can_predict[:, None]
        )
        probs = np.pad(probs, ((0, 0), (0, 2)))
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        top_prob, runner_up_prob = np.take_along_axis(probs, top_indices, axis=1).T
        labels = pa.array([*self.languages, None, None], pa.string())
        return {
            "lang_pred": pc.if_else(
                can_predict, labels.take(top_indices[:, 0]), UNDETERMINED
            ),
            "score": top_prob,
            "runner_up": pc.if_else(can_predict, labels.take(top_indices[:, 1]), None),
            "ambiguous": can_predict & (top_prob - runner_up_prob < self.min_lead),
        }


def fit_language_model(texts: pa.Array, labels: Sequence[str]) -> LanguageModel:
    """Fit the per-bit classifiers to a sample with AdaGrad, then compute the decoding weights."""
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    codewords = make_codewords(len(languages))
    weights = np.zeros((codewords.shape[1], 1 << BUCKET_BITS), np.float32)
    grad_sq_sum = np.full_like(weights, 1e-4)
    rng = np.random.default_rng(0)
    batches = [
        (_Bags.of(texts[batch]), classes[batch])
        for batch in iter_text_slices(texts, BATCH_BYTES)
    ]
    batches = [(replace(b, buckets=b.buckets.astype(np.int32)), c) for b, c in batches]

    for step in range(max(EPOCHS * len(batches), MIN_STEPS) if batches else 0):
        batch_bags, y_true = batches[step % len(batches)]
        bags, text_ids = batch_bags.with_fragments(rng)
        gradient = bags.gradient(
            sigmoid(bags.margins(weights)) - (codewords[y_true[text_ids]] > 0)
        )
        grad_sq_sum += gradient * gradient
        weights -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)

    n_correct = np.ones(codewords.shape)
    for batch_bags, y_true in batches:
        bags, text_ids = batch_bags.with_fragments(rng)
        np.add.at(
            n_correct,
            y_true[text_ids],
            bags.margins(weights) * codewords[y_true[text_ids]] > 0,
        )
    decoding_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages), codewords, decoding_weights, weights)


def train_language_model(
    docs: DataFrame, max_texts: int = 4000, max_bytes: int = 8 << 20
) -> LanguageModel:
    """Train on a sample of ``text`` and ``lang``, capped at ``max_texts`` and ``max_bytes`` total.

    The sample is stratified equally by language, and texts are not truncated. Rows with a null
    language or no letters are ignored, and texts are deduplicated per language. If no valid rows
    remain, the model has no languages.
    """
    valid_docs = docs.filter(
        col("lang").isNotNull() & col("text").cast("string").rlike(r"\p{L}")
    )
    sampling_keys = valid_docs.select(
        col("lang").cast("string"), build_sampling_key(col("text"))
    )

    def fit(sample: pa.Table) -> dict:
        return vars(
            fit_language_model(
                sample["text"].combine_chunks(), sample["lang"].to_pylist()
            )
        )

    sample = draw_sample(valid_docs, sampling_keys, ["lang"], max_texts, max_bytes)
    return LanguageModel(**fit_on_executor(sample, fit))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` for each row.

    Prediction uses only the text and requires no shuffle. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties resolve to the
    language that sorts first and are marked ambiguous. Each input row produces one output row,
    even with a null or duplicate id, and empty input produces empty output.
    """
    prediction = apply_text_kernel(model.predict, PREDICTION_SCHEMA, col("text")).alias(
        "found"
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows unambiguously classified as one of ``languages`` (default: any in the model).

    A model with no languages cannot classify anything, so in that case only null texts and texts
    without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").cast("string").rlike(r"\p{L}"))
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def check_language(texts: pa.Array) -> Columns:
        predictions = model.predict(texts)
        is_allowed = np.asarray(pc.is_in(predictions["lang_pred"], allowed_languages))
        return {
            "accepted": is_allowed
            & (predictions["score"] > 0)
            & ~predictions["ambiguous"]
        }

    return docs.filter(
        apply_text_kernel(check_language, "accepted boolean", col("text")).accepted
    )
