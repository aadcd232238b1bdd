"""Repairs and migrations of stored layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit, struct

from threadflow.functions.messages import to_json_text
from threadflow.functions.text import digest
from threadflow.operators.joins import skew_join
from threadflow.operators.ranking import get_latest_rows
from threadflow.plans.layers import to_bronze, to_storage_format
from threadflow.plans.sightings import drop_redeliveries
from threadflow.schemas import (
    DOUBLE,
    INT,
    LAYER_SCHEMAS,
    LOG_POSITION_SCHEMA,
    POST_SCHEMA,
    STRING,
    build_schema,
)
from threadflow.sources.tables import KeyedTable

# Fields that producers added in version 2 of the message schema.
ADDED_FIELDS = build_schema(flair=STRING, upvote_ratio=DOUBLE)
BRONZE_V2_SCHEMA = build_schema(
    LOG_POSITION_SCHEMA, LAYER_SCHEMAS["bronze"], ADDED_FIELDS, schema_version=INT
)


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each id, which is the resulting state of a keyed table."""
    return get_latest_rows(writes, ["id"], "written_at")


def find_duplicates(df: DataFrame) -> DataFrame:
    """Map each id to the earliest-written id with the same content and the number of copies.

    Rows are compared by content hash, so no text is shuffled.
    """
    # Adding zero normalizes -0.0 to 0.0, so both hash the same.
    normalized = df.withColumn("created_utc", expr("created_utc + 0F"))
    hashed = normalized.select(
        "id", "written_at", digest(to_json_text(struct(*POST_SCHEMA.names))).alias("of")
    )
    hash_groups = hashed.groupBy("of").agg(
        expr("min(struct(written_at, id)).id AS kept_id"), count("*").alias("n_copies")
    )
    return skew_join(hashed, hash_groups, ["of"]).selectExpr(
        "id", "kept_id", "n_copies", "id != kept_id AS removed"
    )


def get_bronze_v2_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a bronze table with the version 2 schema. Older files are read without a rewrite."""
    return KeyedTable(spark, path, BRONZE_V2_SCHEMA, key=["id"])


def to_bronze_v2(messages: DataFrame) -> DataFrame:
    """Parse version 2 rows, including the added fields and using ``selftext`` as a fallback body."""
    parsed = to_bronze(
        drop_redeliveries(messages),
        build_schema(POST_SCHEMA, ADDED_FIELDS, selftext=STRING),
    )
    v2_cols = {"post_body": coalesce("post_body", "selftext"), "schema_version": lit(2)}
    return to_storage_format(parsed.withColumns(v2_cols), BRONZE_V2_SCHEMA)
