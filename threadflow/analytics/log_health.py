"""Message log monitoring: schema drift, daily volumes and offset gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, inline, octet_length

from threadflow.functions.messages import decode_text, parse_variant
from threadflow.functions.times import utc_day
from threadflow.operators.ordered import scan_in_order
from threadflow.operators.word_lists import WordList
from threadflow.plans.layers import GoldRules, to_bronze, to_gold, to_silver
from threadflow.plans.sightings import drop_redeliveries
from threadflow.schemas import (
    COMMENT_SCHEMA,
    COMMENTS_TYPE,
    DOUBLE,
    INT,
    LOG_POSITION_COLUMNS,
    POST_SCHEMA,
    STRING,
)

COMMENT_PATH_PREFIX = "comments[]."
_JSON_TYPES = {
    STRING: "string",
    INT: "number",
    DOUBLE: "number",
    COMMENTS_TYPE: "array",
}
EXPECTED_TYPES = {
    prefix + field.name: _JSON_TYPES[field.dataType]
    for prefix, schema in {"": POST_SCHEMA, COMMENT_PATH_PREFIX: COMMENT_SCHEMA}.items()
    for field in schema
}


def _json_path_types_sql(variant: str, prefix: str) -> str:
    """Build SQL for an array of (path, json_type) per JSON object key; empty for non-objects."""
    return f"""coalesce(
        transform(map_entries(try_cast({variant} AS MAP<STRING, VARIANT>)), entry -> struct(
          '{prefix}' || entry.key AS path,
          CASE left(schema_of_variant(entry.value), 4)
            WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number'
          END AS json_type)),
        array())"""


def detect_schema_drift(log: DataFrame) -> DataFrame:
    """Report each observed JSON path and type, when it was seen and if it matches the schema."""
    comments_sql = (
        "coalesce(try_variant_get(post, '$.comments', 'array<variant>'), array())"
    )
    comment_paths_sql = f"flatten(transform({comments_sql}, comment -> {_json_path_types_sql('comment', COMMENT_PATH_PREFIX)}))"
    message_paths = log.withColumn(
        "post", parse_variant(decode_text(col("msg_value")))
    ).selectExpr(
        *LOG_POSITION_COLUMNS,
        "msg_time",
        f"array_distinct(concat({_json_path_types_sql('post', '')}, {comment_paths_sql})) AS paths",
    )
    expected_types_sql = ", ".join(
        f"'{path}', '{json_type}'" for path, json_type in EXPECTED_TYPES.items()
    )
    return (
        drop_redeliveries(message_paths)
        .select("msg_time", inline("paths"))
        .groupBy("path", "json_type")
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn(
            "expected",
            expr(f"try_element_at(map({expected_types_sql}), path) <=> json_type"),
        )
    )


def compute_daily_metrics(log: DataFrame, stop_words: WordList) -> DataFrame:
    """Compute delivery counts, error counts and per-layer volumes by day and log partition."""
    has_null_field = " OR ".join(f"{name} IS NULL" for name in POST_SCHEMA.names)
    bronze_metrics = {
        "n_unreadable": expr("int(NOT readable)"),
        "n_incomplete": expr(f"int(readable AND ({has_null_field}))"),
        "bronze_comments": array_size("comments"),
    }
    gold_metrics = {
        "silver_comments": array_size("comments"),
        "gold_tokens": array_size("cleaned_post_body_tokens"),
    }
    metric_cols = ["n_bytes", *bronze_metrics, *gold_metrics]
    parsed = to_bronze(
        log.withColumn("n_bytes", octet_length("msg_value"))
    ).withColumns(bronze_metrics)
    messages = (
        to_gold(to_silver(parsed), GoldRules(stop_words))
        .withColumns(gold_metrics)
        .groupBy(utc_day("msg_time").alias("day"), *LOG_POSITION_COLUMNS, *metric_cols)
        .count()
    )
    return messages.groupBy("day", "topic", "msg_partition").agg(
        F.sum("count").alias("n_deliveries"),
        count("*").alias("n_messages"),
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols),
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each partition."""
    offsets = log.groupBy(*LOG_POSITION_COLUMNS).agg(
        F.min("msg_time").alias("msg_time")
    )
    ordered_offsets = scan_in_order(
        offsets,
        ["topic", "msg_partition"],
        ["msg_offset"],
        neighbours=["msg_offset", "msg_time"],
    )
    return ordered_offsets.filter("previous.msg_offset + 1 < msg_offset").selectExpr(
        "topic",
        "msg_partition",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous.msg_offset AS n_missing",
        "previous.msg_time AS time_before",
        "msg_time AS time_after",
    )
