"""Jobs that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    lit,
    sha2,
    size,
)

from threadflow.llm.corpus import in_fold, labelled_findings, read_documents, read_table
from threadflow.llm.decontamination import find_contamination
from threadflow.llm.language import identify_languages, train_language_model
from threadflow.llm.license_templates import FAMILY_NAMES
from threadflow.llm.licenses import scan_licenses
from threadflow.llm.near_duplicates import group_near_duplicates
from threadflow.llm.neighbours import build_index, search
from threadflow.llm.packing import pack_documents
from threadflow.llm.secrets import scan_secrets, train_secret_forest
from threadflow.llm.substrings import remove_repeated_passages
from threadflow.llm.suffix_tree import score_texts, train_suffix_tree
from threadflow.llm.tokens import Tokenizer
from threadflow.llm.toxicity import score_toxicity, train_toxicity_model


def _mark_held_out(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])


def _format_labels(matches: Column) -> Column:
    return array_join(array_sort(array_distinct(matches.label)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence text in each document.

    The base columns summarize mentions of licence family names. ``labels`` also includes matched
    notices, versions and full texts. A licence text that is truncated or modified after its
    opening gets only a label with the ``-opening`` suffix.
    """
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match.template < len(FAMILY_NAMES))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        "score",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = train_language_model(docs.filter(~held_out))
    return _mark_held_out(identify_languages(docs, model), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching spans and items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact the credentials in each document."""
    forest = train_secret_forest(labelled_findings(spark, data_dir))
    return scan_secrets(read_documents(spark, data_dir), forest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity_model(docs.filter(~held_out), labels)
    return _mark_held_out(score_toxicity(docs, model, labels), held_out)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Find the ten nearest embeddings of each row whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % every == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that appear in an earlier document and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Tokenizer(tokenizer)
    )
