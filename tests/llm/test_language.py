import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import SYLLABLES, make_edge_case_rows, documents, generate_text
from tests.support import assert_rows_equal, get_physical_plan
from threadflow.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
    least_distance,
    make_codewords,
    train_language_model,
)
from threadflow.llm.sampling import draw_sample, build_sampling_key

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 60, lang), lang)
    for doc_id in range(40)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    noisy_rows = [
        (1, None, "dd"),
        (2, "123", "ee"),
        (None, generate_text(0, 9), None),
        *[TRAINING_ROWS[0]] * 50,
    ]
    return train_language_model(
        documents(spark, TRAINING_ROWS + noisy_rows, "lang string")
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 30, 200])
def test_codewords_correct_bit_errors(languages):
    codewords = make_codewords(languages)
    correctable = int(least_distance(codewords) - 1) // 2
    assert correctable >= 1
    bit_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    decoder = LanguageModel(("x",) * languages, codewords, bit_weights, np.zeros(0))
    flips = np.where(np.arange(codewords.shape[1]) < correctable, -3, 3)
    margins = codewords * np.random.default_rng(1).permuted(
        np.tile(flips, (languages, 1)), axis=1
    )
    assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_respects_bit_weights():
    codewords = np.array([[1.0, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -2, -2]])
    for bit_weights, expected in (([1 / 3] * 3, 1), ([0.8, 0.1, 0.1], 0)):
        decoder = LanguageModel(
            ("a", "b"), codewords, np.array([bit_weights, bit_weights]), np.zeros(0)
        )
        assert decoder.decode(margins).argmax() == expected


def test_classifies_unseen_texts_across_many_languages():
    def make_text(language: int, seed: int) -> str:
        syllables = random.Random(language).sample(
            [a + b for a in "bdgklmnpst" for b in "aeiou"], 12
        )
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(30))

    pairs = [(language, seed) for seed in range(12) for language in range(10)]
    texts = pa.array([make_text(*pair) for pair in pairs])
    labels = [str(pair[0]) for pair in pairs]
    fitted_model = fit_language_model(texts[:80], labels[:80])
    assert fitted_model.predict(texts[80:])["lang_pred"].to_pylist() == labels[80:]


def test_prediction_uses_full_text_and_flags_even_mixes_as_ambiguous(spark, model):
    rows = [
        (1, generate_text("short", 3, "bb").upper()),
        (
            2,
            generate_text("opening", 150, "bb")
            + " "
            + generate_text("body", 5000, "cc"),
        ),
        (3, generate_text("body", 80, "cc") + " kaki mano" * 500),
        (4, "жщф юя"),
    ]
    actual = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in actual[:3]] == ["bb", "cc", "cc"]
    assert [row.ambiguous for row in actual] == [False, False, False, True]
    mixed_texts = [
        f"{generate_text(1, n_words, 'bb')} {generate_text(2, 100 - n_words, 'cc')}"
        for n_words in range(101)
    ]
    flagged = np.flatnonzero(model.predict(pa.array(mixed_texts))["ambiguous"])
    assert len(flagged) and 20 < flagged.min() and flagged.max() < 80


def test_handles_edge_case_rows_without_a_shuffle(spark, model):
    docs = documents(spark, make_edge_case_rows())
    actual = identify_languages(docs, model)
    expected = [
        (i, not any(map(str.isalpha, text or "")), True)
        for i, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        actual.selectExpr("doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"),
        expected,
    )
    filtered_docs = filter_by_language(docs, model, ["aa"])
    assert filtered_docs.columns == docs.columns
    assert {9006, 9009, None} <= {row.doc_id for row in filtered_docs.collect()} - {
        9001,
        9002,
        9003,
        9004,
    }
    assert filtered_docs.filter("doc_id < 9005 AND doc_id > 0").isEmpty()
    assert "Exchange" not in get_physical_plan(actual) + get_physical_plan(
        filtered_docs
    )


def test_handles_invalid_utf8(spark, model):
    malformed_docs = spark.sql(
        f"SELECT 1 AS doc_id, '{generate_text(1, 30)}' || string(x'FFC3') AS text"
    )
    assert identify_languages(malformed_docs, model).first().lang_pred == "aa"


def test_trains_with_zero_or_one_language(spark):
    docs = documents(spark, [(1, "kaki", None), (2, "12", None)], "lang string")
    empty_model = train_language_model(docs)
    assert_rows_equal(
        identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(filter_by_language(docs, empty_model).select("doc_id"), [(1,)])
    monolingual_model = train_language_model(docs.withColumn("lang", lit("aa")))
    assert_rows_equal(
        identify_languages(docs, monolingual_model).select("lang_pred", "score"),
        [("aa", 1.0), ("und", 0.0)],
    )
    assert (
        identify_languages(docs.limit(0), train_language_model(docs.limit(0))).collect()
        == []
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    skewed_rows = [
        (doc_id, generate_text(doc_id, 60), "aa") for doc_id in range(100, 900)
    ]
    samples = []
    for n_partitions, max_bytes in ((1, 10**6), (5, 10**6), (2, 6000)):
        docs = documents(spark, TRAINING_ROWS + skewed_rows, "lang string").repartition(
            n_partitions
        )
        sampling_keys = docs.select("lang", build_sampling_key(col("text")))
        samples.append(draw_sample(docs, sampling_keys, ["lang"], 30, max_bytes))
    assert_rows_equal(samples[0], samples[1])
    assert_rows_equal(
        samples[0].groupBy("lang").count(), [(lang, 10) for lang in SYLLABLES]
    )
    assert 4000 < samples[2].selectExpr("sum(octet_length(text))").first()[0] <= 6000
