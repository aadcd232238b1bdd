import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import create_df
from threadflow.llm.tokens import Tokenizer
from threadflow.workspace import stage

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"
# Synthetic test value, not a real credential.
FAKE_SECRET = hashlib.sha1(b"made up").hexdigest()
LEAKED_BENCHMARK_TEXT = generate_text("benchmark", 25)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_df(
        spark, [(1, LEAKED_BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (n, generate_text(n, 80, ("aa", "bb")[n % 2]), ("aa", "bb")[n % 2], "web", 0)
        for n in range(60)
    ]
    injected_rows = [
        (100, "1234 ..."),
        (101, generate_text(2, 80)),
        (102, generate_text(4, 80) + " kaki"),
        (103, f"{generate_text(103, 50)} {LEAKED_BENCHMARK_TEXT.title()}"),
        (104, f'{generate_text(104, 80)} token = "{FAKE_SECRET}"'),
    ]
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] not in (9005, 9007)
    ]
    docs = documents(
        spark,
        rows + [(*row, None, None, None) for row in injected_rows + edge_case_rows],
        EXTRA_COLUMNS_SCHEMA,
    )
    dropped_ids_by_stage = []
    for _, transform in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = stage(transform(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_df = (
            docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .orderBy("doc_id")
        )
        dropped_ids_by_stage.append([row.doc_id for row in dropped_df.collect()])
        docs = output_df
    no_language_ids = [None, 100, 9001, 9002, 9003, 9004, 9010]
    assert dropped_ids_by_stage == [no_language_ids, [None, 101, 102, 9009], [103], []]
    redacted = docs.filter("doc_id = 104").first()
    assert redacted.text.endswith('token = "[SECRET]"') and redacted.n_chars == len(
        redacted.text
    )

    sequences = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, folder).collect()
    assert {i for row in sequences for i in row.doc_ids} == {
        row.doc_id for row in docs.collect()
    }
    text = (
        Tokenizer().encoding().decode([i for row in sequences for i in row.token_ids])
    )
    assert "[SECRET]" in text and FAKE_SECRET not in text


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_corpus_without_text_produces_no_sequences(spark, folder, rows):
    documents(spark, rows, EXTRA_COLUMNS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
