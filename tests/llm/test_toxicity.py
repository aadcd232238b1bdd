import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import assert_rows_equal, create_df, get_physical_plan
from threadflow.llm.arrays import sigmoid
from threadflow.llm.toxicity import (
    Network,
    Sequence,
    apply_thresholds,
    calibrate,
    calibrate_thresholds,
    score_toxicity,
    predict_toxicity_logits,
    train_toxicity_model,
)

# These nonsense words are placeholders for real insults.
INSULTS = {"aa": ["grokle", "snarp"], "bb": ["pfuidork", "blödzek"]}
LABELS_SCHEMA = "doc_id long, toxic int"


def example(number: int) -> tuple[int, str, str]:
    lang = ("aa", "bb")[number % 2]
    rng = random.Random(number)
    words = generate_text(number, 50, lang).split()
    if number % 3 == 0:
        words.insert(rng.randrange(50), rng.choice(INSULTS[lang]))
    return number, " ".join(words), lang


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(example, range(300)),
        example(0),
        (400, None, None),
        (None, "ka", "aa"),
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (1, None), (None, 1), (400, 0), (999, 1)]
    return train_toxicity_model(
        documents(spark, rows, "lang string"), create_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture
def no_labels(spark):
    return create_df(spark, [], LABELS_SCHEMA)


def test_predicts_toxicity_and_language_for_unseen_texts(spark, model, no_labels):
    rows = list(map(example, range(1000, 1200)))
    result_df = score_toxicity(
        documents(spark, [row[:2] for row in rows]), model, no_labels
    )
    expected = [(doc_id, int(doc_id % 3 == 0), lang) for doc_id, _, lang in rows]
    assert_rows_equal(result_df.select("doc_id", "predicted", "lang_pred"), expected)
    assert "Exchange" not in get_physical_plan(
        predict_toxicity_logits(documents(spark, []), model)
    )


def test_calibrates_per_language_thresholds_using_all_labels(spark, model):
    logits_df = spark.range(8000).selectExpr(
        "id AS doc_id",
        "id AS lot",
        "if(id % 2 = 0, 'aa', 'bb') AS lang_pred",
        "id / 400 - 10 AS logit",
    )
    labels_df = logits_df.selectExpr(
        "doc_id", "int(logit > if(lang_pred = 'aa', 3, -1)) AS toxic"
    )
    thresholds = calibrate_thresholds(logits_df, labels_df, model)
    assert thresholds == pytest.approx({"aa": 3, "bb": -1, "und": 1}, abs=0.05)
    predictions_df = apply_thresholds(logits_df, thresholds).join(labels_df, "doc_id")
    assert predictions_df.filter("predicted != toxic").count() < 20


def test_learns_all_sampled_languages_despite_long_texts(spark, no_labels):
    languages = ("aa", "bb", "cc")
    rows = [
        (n, generate_text(n, 200, lang) + " " * (2 << 20), lang)
        for n, lang in enumerate(languages)
    ]
    docs_df = documents(spark, rows, "lang string")
    model = train_toxicity_model(
        docs_df, create_df(spark, [(0, 0), (1, 1), (2, 0)], LABELS_SCHEMA)
    )
    logits_df = predict_toxicity_logits(docs_df, model)
    assert_rows_equal(
        logits_df.select("doc_id", "lang_pred"), list(enumerate(languages))
    )
    assert set(calibrate_thresholds(logits_df, no_labels, model)) == {*languages, "und"}


def test_detects_insult_at_end_of_long_text(model):
    long_text = generate_text("long", 40) + " kaki" * 100_000
    clean_logit, toxic_logit = model.respond(
        pa.array([long_text, long_text + " SNARP!"])
    )["logit"]
    assert clean_logit < 0 < toxic_logit


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["snarp", "", "kaki", "grokle snarp", None, "ma no grokle"]
    unbatched_logits = [
        model.respond(pa.array([text], pa.string()))["logit"][0] for text in texts
    ]
    assert model.respond(pa.array(texts))["logit"] == pytest.approx(
        unbatched_logits, abs=1e-9
    )
    assert unbatched_logits[1] == unbatched_logits[4]


def test_gradients_match_finite_differences():
    network = Network.untrained()
    labels = np.array([1, 0])
    network.embeddings[1:] = np.random.default_rng(0).normal(
        size=network.embeddings[1:].shape
    )
    sequence = Sequence.of(pa.array([generate_text(1, 9), generate_text(2, 6)]))

    def compute_loss() -> float:
        return np.logaddexp(0, network.logits(sequence) * (1 - 2 * labels)).sum()

    def estimate_gradient(params: np.ndarray, index: tuple) -> float:
        base_loss = compute_loss()
        params[index] += 1e-3
        perturbed_loss = compute_loss()
        params[index] -= 1e-3
        return (perturbed_loss - base_loss) / 1e-3

    dense_grads, embedding_rows, embedding_grads = network.gradients(
        sequence, network.embed(sequence.rows), labels, np.ones(2)
    )
    for params, gradient in zip(network.dense(), map(np.atleast_1d, dense_grads)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert estimate_gradient(params, index) == pytest.approx(
            gradient[index], rel=0.02
        )
    row, column = np.unravel_index(
        np.abs(embedding_grads).argmax(), embedding_grads.shape
    )
    assert estimate_gradient(
        network.embeddings, (embedding_rows[row], column)
    ) == pytest.approx(embedding_grads[row, column], rel=0.02)


def test_calibration_finds_shifted_threshold_and_falls_back_without_examples():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 3, 5000)
    labels = rng.random(5000) < sigmoid(logits - 2)
    assert calibrate(logits, labels, np.ones(5000), 0.0) == pytest.approx(2, abs=0.15)
    assert calibrate(logits, labels, np.zeros(5000), 0.7) == pytest.approx(0.7)


def test_handles_edge_case_rows_and_empty_tables(spark, model, no_labels):
    docs_df = documents(
        spark, [(*row, None) for row in make_edge_case_rows()], "lang string"
    )
    is_valid_expr = "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5)"
    expected = [(doc_id, True) for doc_id, _ in make_edge_case_rows()]
    assert_rows_equal(
        score_toxicity(docs_df, model, no_labels).selectExpr("doc_id", is_valid_expr),
        expected,
    )
    model_without_labels = train_toxicity_model(docs_df, no_labels)
    assert_rows_equal(
        score_toxicity(docs_df, model_without_labels, no_labels).selectExpr(
            "doc_id", "predicted = 0"
        ),
        expected,
    )
    assert score_toxicity(docs_df.limit(0), model, no_labels).collect() == []
