"""Score toxicity with a small convolutional network over hashed word embeddings.

Convolution filters of several widths are followed by global max pooling and a linear layer that
outputs a logit (Kim, 2014), so a single insult is detected regardless of text length. The logit
is then compared with the threshold for the text's detected language. The network is trained on a
bounded sample; the thresholds are calibrated on the full label set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    create_map,
    exp,
    expr,
    lit,
)

from threadflow.llm.arrays import (
    lengths_to_offsets,
    distinct,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    sigmoid,
)
from threadflow.llm.columns import Columns, select_id_and_text, apply_text_kernel
from threadflow.llm.language import UNDETERMINED, LanguageModel, fit_language_model
from threadflow.llm.sampling import draw_sample, fit_on_executor, build_sampling_key
from threadflow.llm.words import ALPHANUMERIC, Words, iter_text_slices
from threadflow.workspace import stage

LOGIT_SCHEMA = "lang_pred string, logit double"

# Each word maps to three embedding rows: two hashes of the word, which rarely both collide, and
# one hash of its stem, which its inflections share. Row 0 is the padding between texts.
N_HASHES = 3
BUCKET_BITS = 18
STEM_BYTES = 7
ROW_SIZE = 4
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
WINDOWS_PER_BATCH = 1 << 15

EPOCHS = 2
MIN_STEPS = 300
BATCH_BYTES = 1 << 17
DENSE_LEARNING_RATE = 0.1
EMBEDDING_LEARNING_RATE = 0.02
CALIBRATION_STRIDE = 5
# For threshold calibration, logits are clipped to this magnitude and binned in steps of 0.1.
MAX_LOGIT = 30


@dataclass(frozen=True)
class Sequence:
    """Concatenated embedding indices for a batch of texts, with padding around each text."""

    rows: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sequence":
        words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC)
        padding = max(FILTER_WIDTHS) - 1
        hashes = words.hashes()
        window_counts = words.counts + padding
        positions = concat_ranges(
            lengths_to_offsets(window_counts)[:-1] + padding, words.counts
        )
        rows = np.zeros((window_counts.sum() + padding, N_HASHES), np.int32)
        keys = hashes, hashes >> np.uint64(32), mix64(words.heads(STEM_BYTES))
        for i, key in enumerate(keys):
            rows[positions, i] = key % np.uint64(1 << BUCKET_BITS) + (
                1 + (i << BUCKET_BITS)
            )
        return cls(rows, window_counts)

    def owners(self) -> np.ndarray:
        """Return the text index of each position. Padding is assigned to an adjacent text."""
        return np.pad(
            lengths_to_segment_ids(self.windows), (0, max(FILTER_WIDTHS) - 1), "edge"
        )


@dataclass(frozen=True)
class Network:
    """A text CNN (embeddings, filters and output layer) with forward and backward passes."""

    embeddings: np.ndarray
    in_width: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    @classmethod
    def untrained(cls) -> "Network":
        taps = np.arange(max(FILTER_WIDTHS)).repeat(N_HASHES * ROW_SIZE)
        width_mask = taps < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
        filters = (
            np.random.default_rng(0).normal(0, 0.1, width_mask.shape).astype(np.float32)
        )
        filters[:, ::ROW_SIZE] = np.abs(filters[:, ::ROW_SIZE])
        return cls(
            embeddings=np.zeros((1 + (N_HASHES << BUCKET_BITS), ROW_SIZE), np.float32),
            in_width=width_mask,
            filters=filters * width_mask,
            biases=np.zeros(len(filters), np.float32),
            output=np.full(len(filters), 0.1, np.float32),
            intercept=np.full(1, -2, np.float32),
        )

    def logits(
        self, sequence: Sequence, inputs: np.ndarray | None = None
    ) -> np.ndarray:
        pooled, _ = self._pool(sequence, inputs)
        return (
            np.maximum(pooled + self.biases, 0).astype(float) @ self.output
            + self.intercept
        )

    def _pool(
        self, sequence: Sequence, inputs: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the max-pooled activation and its window position for each text and filter."""
        offsets = lengths_to_offsets(sequence.windows)
        width = max(FILTER_WIDTHS)
        pooled = np.full(
            (len(sequence.windows), len(self.filters)), -np.inf, np.float32
        )
        positions = np.zeros(pooled.shape, np.int64)
        filter_ids = np.arange(len(self.filters))
        for i in range(len(pooled)):
            for start in range(offsets[i], offsets[i + 1], WINDOWS_PER_BATCH):
                batch = slice(
                    start, min(start + WINDOWS_PER_BATCH, offsets[i + 1]) + width - 1
                )
                vectors = (
                    self.embed(sequence.rows[batch])
                    if inputs is None
                    else inputs[batch]
                )
                n_windows = len(vectors) - width + 1
                windows = np.hstack(
                    [vectors[tap : tap + n_windows] for tap in range(width)]
                )
                activations = self.filters @ windows.T
                argmax = activations.argmax(axis=1)
                is_new_max = activations[filter_ids, argmax] > pooled[i]
                pooled[i, is_new_max] = activations[filter_ids, argmax][is_new_max]
                positions[i, is_new_max] = argmax[is_new_max] + start
        return pooled, positions

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows, axis=0).reshape(len(rows), -1)

    def gradients(
        self,
        sequence: Sequence,
        inputs: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the weighted log loss.

        Returns the gradients for ``dense()``, the embedding rows used, and their gradients.
        """
        pooled, positions = self._pool(sequence, inputs)
        hidden = np.maximum(pooled + self.biases, 0)
        errors = (sigmoid(hidden @ self.output + self.intercept) - labels) * weights
        deltas = errors[:, None] * self.output * (hidden > 0)
        taps = positions[..., None] + np.arange(max(FILTER_WIDTHS))
        windows = inputs[taps].reshape(*positions.shape, -1)
        filter_grads = np.einsum("tf,tfi->fi", deltas, windows) * self.in_width
        rows, idx = np.unique(sequence.rows[taps], return_inverse=True)
        row_grads = np.zeros((len(rows), ROW_SIZE))
        np.add.at(
            row_grads,
            idx.ravel(),
            (deltas[..., None] * self.filters).reshape(-1, ROW_SIZE),
        )
        row_grads[rows == 0] = row_grads[:, 0] = 0
        return (
            [filter_grads, deltas.sum(axis=0), errors @ hidden, errors.sum()],
            rows,
            row_grads,
        )

    def dense(self) -> list[np.ndarray]:
        return [self.filters, self.biases, self.output, self.intercept]


class _LikelihoodRatios:
    """Toxic-to-clean log-likelihood ratios, used as the first value of each embedding row.

    This feature lets the network learn from a few dozen toxic texts. Training uses leave-one-out
    ratios to avoid target leakage, so the filters learn how reliable it is on unseen texts.
    """

    def __init__(self, batches: list[tuple[Sequence, np.ndarray]], size: int):
        self.uses = np.zeros((2, size), np.float32)
        self.texts = np.ones(2)
        for sequence, labels in batches:
            pairs = distinct((sequence.owners()[:, None] << 32 | sequence.rows).ravel())
            np.add.at(
                self.uses, (labels[pairs >> 32], pairs & 0xFFFFFFFF), np.float32(1)
            )
            self.texts += np.bincount(labels, minlength=2)

    def _log_ratio(self, n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        """Return the smoothed log-likelihood ratio, shrunk towards zero by one standard error."""
        prior_clean, prior_toxic = (self.texts / self.texts.min()).astype(np.float32)
        n_clean = n_clean + prior_clean
        n_toxic = n_toxic + prior_toxic
        ratio = np.log(n_toxic / n_clean * (prior_clean / prior_toxic))
        return np.sign(ratio) * np.maximum(
            np.abs(ratio) - np.sqrt(1 / n_clean + 1 / n_toxic), 0
        )

    def of_all(self) -> np.ndarray:
        return np.append(0, self._log_ratio(*self.uses[:, 1:]))

    def of_others(self, sequence: Sequence, labels: np.ndarray) -> np.ndarray:
        is_toxic = labels.astype(np.float32)[sequence.owners(), None]
        n_clean, n_toxic = (counts.take(sequence.rows) for counts in self.uses)
        return self._log_ratio(n_clean - (1 - is_toxic), n_toxic - is_toxic) * (
            sequence.rows > 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity network (13 MB) and a language identification model.

    ``sampled`` holds the sampling hash (``lot``) of each text in the training sample. Texts held
    out from filter training also have an out-of-sample logit in ``unseen_logit``.
    """

    network: Network
    languages: LanguageModel
    sampled: pa.Table

    def respond(self, texts: pa.Array) -> Columns:
        language = self.languages.predict(texts)["lang_pred"]
        return {"lang_pred": language, "logit": self.network.logits(Sequence.of(texts))}


def calibrate(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
) -> float:
    """Find by bisection the threshold at which the scores sum to the number of toxic texts.

    The result is regularized towards ``prior``, which dominates when there are few examples.
    """
    low, high = prior - MAX_LOGIT, prior + MAX_LOGIT
    for _ in range(50):
        mid = (low + high) / 2
        residual = weights @ (sigmoid(logits - mid) - labels) - (mid - prior)
        low, high = (mid, high) if residual > 0 else (low, mid)
    return (low + high) / 2


def _fit_network(
    texts: pa.Array, targets: np.ndarray, is_train: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Train on the ``is_train`` texts with Adagrad. Return the network and logits for all texts."""
    network = Network.untrained()
    slices = list(iter_text_slices(texts, BATCH_BYTES))
    batches = [
        (Sequence.of(texts[text_slice]), targets[text_slice]) for text_slice in slices
    ]
    ratios = _LikelihoodRatios(batches, len(network.embeddings))

    def build_inputs(sequence: Sequence, labels: np.ndarray) -> np.ndarray:
        inputs = network.embed(sequence.rows)
        inputs[:, ::ROW_SIZE] = ratios.of_others(sequence, labels)
        return inputs

    dense_accums = [np.full_like(param, 1e-6) for param in network.dense()]
    row_accum = np.ones(len(network.embeddings), np.float32)
    for i in range(max(EPOCHS * len(slices), MIN_STEPS) if slices else 0):
        (sequence, labels), weights = (
            batches[i % len(slices)],
            is_train[slices[i % len(slices)]],
        )
        inputs = build_inputs(sequence, labels)
        dense_grads, rows, row_grads = network.gradients(
            sequence, inputs, labels, weights
        )
        for param, accum, grad in zip(network.dense(), dense_accums, dense_grads):
            accum += grad * grad
            param -= DENSE_LEARNING_RATE * grad / np.sqrt(accum)
        row_accum[rows] += (row_grads * row_grads).sum(axis=1)
        network.embeddings[rows] -= (
            EMBEDDING_LEARNING_RATE * row_grads / np.sqrt(row_accum[rows, None])
        )

    logits = [network.logits(batch[0], build_inputs(*batch)) for batch in batches]
    network.embeddings[:, 0] = ratios.of_all()
    return network, np.concatenate([[], *logits])


def _fit_models(sample: pa.Table) -> dict:
    """Fit both models, holding out every fifth text from filter training for calibration."""
    texts = sample["text"].combine_chunks()
    labels = np.asarray(sample["toxic"], np.int64)
    labelled = sample.select(["text", "lang"]).drop_null()
    lang_model = fit_language_model(
        labelled["text"].combine_chunks(), labelled["lang"].to_pylist()
    )

    is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    network, logits = _fit_network(texts, labels, ~is_holdout)
    sampled = pa.table(
        {"lot": sample["lot"], "unseen_logit": pa.array(logits, mask=~is_holdout)}
    )
    return {"network": vars(network), "languages": vars(lang_model), "sampled": sampled}


def _clean_labels(labels: DataFrame) -> DataFrame:
    is_toxic = (col("toxic").cast("int") > 0).alias("toxic")
    return labels.select("doc_id", is_toxic).dropna().distinct()


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_texts: int = 8000, max_bytes: int = 24 << 20
) -> ToxicityModel:
    """Train on up to ``max_texts`` labelled, untruncated texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The ``lang`` of the labelled documents is
    used to train language identification, and the sample is stratified equally by language and
    label. Null labels and ids are ignored, and texts are deduplicated per label and language.
    With no labelled text, the model classifies everything as non-toxic.
    """
    candidates = docs.select(
        "doc_id", col("lang").cast("string"), build_sampling_key(col("text"))
    )
    candidates = candidates.join(_clean_labels(labels), "doc_id")
    sample = draw_sample(docs, candidates, ["toxic", "lang"], max_texts, max_bytes)
    params = fit_on_executor(sample, _fit_models)
    network = Network(**params["network"])
    lang_model = LanguageModel(**params["languages"])
    return ToxicityModel(network, lang_model, params["sampled"])


def predict_toxicity_logits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the sampling hash (``lot``), ``lang_pred`` and ``logit`` for each row."""
    text = col("text")
    prediction = apply_text_kernel(model.respond, LOGIT_SCHEMA, text).alias("response")
    scored = select_id_and_text(docs).select(
        "doc_id", build_sampling_key(text), prediction
    )
    return scored.select("doc_id", "ticket.lot", "response.*")


def calibrate_thresholds(
    logits: DataFrame, labels: DataFrame, model: ToxicityModel
) -> dict[str, float]:
    """Return the toxicity logit threshold for each language, including ``und``.

    Uses every distinct labelled text except those the filters were trained on. A language with
    few examples stays close to the global threshold.
    """
    sampled = logits.sparkSession.createDataFrame(model.sampled).withColumn(
        "known", lit(True)
    )
    clipped_logit = (
        f"least(greatest(if(known, unseen_logit, logit), -{MAX_LOGIT}), {MAX_LOGIT})"
    )
    group_columns = ["lang_pred", "logit", "toxic"]
    histogram = (
        logits.join(_clean_labels(labels), "doc_id")
        .join(broadcast(sampled), "lot", "left")
        .filter("known IS NULL OR unseen_logit IS NOT NULL")
        .withColumn("logit", expr(f"round({clipped_logit}, 1)"))
        .groupBy(*group_columns)
        .agg(count_distinct("lot"))
        .toArrow()
        .sort_by([(name, "ascending") for name in group_columns])
    )
    languages, logit_bins, is_toxic, weights = map(np.asarray, histogram.columns)
    global_threshold = calibrate(logit_bins, is_toxic, weights, 0.0)
    return {
        lang: calibrate(
            logit_bins, is_toxic, weights * (languages == lang), global_threshold
        )
        for lang in (*model.languages.languages, UNDETERMINED)
    }


def apply_thresholds(logits: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Convert logits to a ``score`` that is 0.5 at the threshold for the text's language."""
    lookup = create_map(*(lit(item) for entry in thresholds.items() for item in entry))
    score = 1 / (1 + exp(lookup[col("lang_pred")] - col("logit")))
    scored = logits.select("doc_id", score.alias("score"), "lang_pred")
    return scored.selectExpr(
        "doc_id", "score", "int(score >= 0.5) AS predicted", "lang_pred"
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, labels: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``lang_pred`` for each row.

    Thresholds are calibrated on the documents in ``labels``. Given the thresholds, a row's score
    depends only on its text, and no text is shuffled. ``predicted`` is 1 when ``score >= 0.5``.

    Null text is scored as an empty string. Every input row produces one output row, even with a
    null or duplicate id, and an empty input produces an empty result.
    """
    logits = stage(predict_toxicity_logits(docs, model))
    return apply_thresholds(logits, calibrate_thresholds(logits, labels, model))
