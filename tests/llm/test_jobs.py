"""Validate jobs on the sample tables against reference SQL, brute force and held-out labels."""

import math
import re
from collections import Counter
from pathlib import Path
from statistics import mean

import duckdb
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpora import assign_fold, read_sample_rows
from tests.llm.test_neighbours import brute_force_neighbours
from tests.support import assert_rows_equal
from threadflow.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.license_scan, jobs_sql.LICENSE_FAMILY_POSITIONS),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.repeated_passages, jobs_sql.TRIMMED_DOCUMENTS),
    ],
    ids=["licences", "near duplicates", "passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(sample_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = conn.sql(statement).to_arrow_table()
    assert_rows_equal(job(spark, sample_dir).select(expected.column_names), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    actual = jobs.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        i: assign_fold(i, 4) == 2 for i in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in actual if row.held_out)
        > 0.99
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(large_dir, "labels")
    }
    actual = jobs.toxicity_scores(spark, large_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in actual)
    assert (
        mean(
            row.predicted
            for row in actual
            if row.held_out and labels.get(row.doc_id) == 1
        )
        > 0.85
    )
    assert (
        mean(
            row.predicted
            for row in actual
            if row.held_out and labels.get(row.doc_id) == 0
        )
        < 0.02
    )


@pytest.mark.parametrize(
    ("job", "folds", "fold"), [(jobs.language_id, 4, 2), (jobs.toxicity_scores, 5, 0)]
)
def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, folds, fold
):
    held_out = f"crc32(string(doc_id)) % {folds} = {fold}"
    column_overrides = {
        "documents": {
            "lang": expr(f"if({held_out}, 'xx', lang)"),
            "source": lit("other"),
        },
        "labels": {"toxic": expr(f"if({held_out}, 1 - toxic, toxic)")},
    }
    for table, columns in column_overrides.items():
        df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
        df.withColumns(columns).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_rows_equal(job(spark, str(tmp_path)), job(spark, sample_dir))


def test_contamination_flags_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_sample_rows(sample_dir, "benchmark")))
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        jobs.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_secret_scan_redacts_only_secrets(spark, sample_dir):
    expected = [
        (
            doc["doc_id"],
            *re.subn(r'(?i)(?<=token = ")[0-9a-f]{40}', "[SECRET]", doc["text"]),
        )
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        jobs.secret_scan(spark, sample_dir).select("doc_id", "text", "n_secrets"),
        expected,
    )


def test_unigram_baseline_is_exact_and_suffix_tree_outperforms_it_on_held_out_documents(
    spark, sample_dir
):
    docs = read_sample_rows(sample_dir, "documents")
    tokens_by_doc = {
        doc["doc_id"]: [*doc["text"].encode().lower().split(), None] for doc in docs
    }
    train_counts = Counter(
        t
        for i, tokens in tokens_by_doc.items()
        if assign_fold(i, 7) != 2
        for t in tokens
    )
    total = train_counts.total()
    actual = jobs.language_model_scores(spark, sample_dir).collect()
    assert len(actual) == len(docs)
    for row in actual:
        counts = [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        assert row[1:5] == (
            assign_fold(row.doc_id, 7) == 2,
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        base_score = sum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in counts
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_nearest_neighbour_recall(spark, large_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(large_dir, "embeddings")
    ]
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(rows, [r for r in rows if r[0] % 100 == 0])
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.nearest_neighbours(spark, large_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_packing_efficiency(spark, sample_dir):
    sequences = jobs.packed_sequences(spark, sample_dir)
    assert sequences.selectExpr("sum(n_tokens) / sum(capacity)").first()[0] > 0.99
