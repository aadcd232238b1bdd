"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, which is materialized as Parquet in
between. All stages except the last preserve their input columns, including any extra ones.
Handling of nulls, empty texts, ties and duplicate rows is documented by the operator each stage
calls. An empty input produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from threadflow.llm.corpus import labelled_findings, read_documents, read_table
from threadflow.llm.decontamination import drop_contaminated
from threadflow.llm.language import filter_by_language, train_language_model
from threadflow.llm.near_duplicates import drop_near_duplicates
from threadflow.llm.packing import pack_documents
from threadflow.llm.secrets import redact_secrets, train_secret_forest
from threadflow.llm.tokens import Tokenizer
from threadflow.workspace import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are ambiguous among the labelled languages."""
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the benchmark table under ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows, and recompute ``n_chars`` if present."""
    redacted = redact_secrets(
        docs, train_secret_forest(labelled_findings(spark, sf_dir))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the tokens into sequences."""
    return pack_documents(docs, Tokenizer())


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences."""
    df = read_documents(spark, sf_dir)
    for _, transform in PIPELINE_STAGES:
        df = stage(transform(spark, df, sf_dir))
    return df
