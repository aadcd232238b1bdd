"""Jobs that stream the message log into the bronze, silver and gold tables.

``source`` is a Kafka address or a message directory, and defaults to the archive's log. ``sink``
is a Cassandra address or a directory, and defaults to ``out_dir``, which also holds checkpoints.
A job stops after processing all available data, unless ``every_seconds`` sets a trigger interval.
"""

import hashlib
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    json_array_length,
    length,
    lit,
    octet_length,
    posexplode,
)

from threadflow.functions.comments import NOTICE_PREFIXES, concat_comment_bodies
from threadflow.functions.messages import message_id
from threadflow.functions.text import (
    ASCII_WORD_PATTERN,
    LINK_PATTERN,
    UNICODE_WORD_PATTERN,
)
from threadflow.plans.layers import (
    LEGACY_SILVER,
    GoldRules,
    SilverRules,
    to_bronze,
    from_storage_format,
    to_gold,
)
from threadflow.plans.sightings import drop_redeliveries, parse_selected_fields
from threadflow.schemas import (
    LAYER_SCHEMAS,
    LOG_POSITION_COLUMNS,
    TOKENIZED_COMMENTS_TYPE,
)
from threadflow.sources.archive import Archive
from threadflow.sources.files import StoragePath
from threadflow.sources.message_log import FolderLog
from threadflow.sources.stores import open_store
from threadflow.streaming.dead_letters import ValidatingFeed
from threadflow.streaming.layers import LayerFeed
from threadflow.streaming.runner import resolve_checkpoint_dir
from threadflow.workspace import resolve_output_dir

# Timestamp at which the restart and replay tests split the log.
RECOVERY_TEST_CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)


def _get_checkpoint_name(name: str, source: str | None) -> str:
    """Return a per-source checkpoint name, since offsets are not valid across sources."""
    if not source:
        return f"progress/{name}"
    return f"progress/{name}-{hashlib.sha256(source.partition('?')[0].encode()).hexdigest()[:16]}"


def _stream_to_layer(
    name: str,
    archive: Archive,
    source: str | None,
    out_dir: str | None,
    sink: str | None,
    every_seconds: float | None,
    **rules,
) -> DataFrame:
    """Stream messages into one layer and read its table back."""
    output_dir = resolve_output_dir(archive.spark, out_dir)
    feed = LayerFeed(open_store(sink or output_dir), [name], **rules)
    checkpoint_dir = f"{output_dir}/{_get_checkpoint_name(name, source)}"
    feed.run(archive.message_stream(source), checkpoint_dir, every_seconds)
    return feed.store.layer(archive.spark, name).read()


def _create_all_layers_feed(archive: Archive, sink: str) -> LayerFeed:
    return LayerFeed(open_store(sink), gold_rules=GoldRules(archive.stop_words()))


def _get_checkpoint_dir(spark: SparkSession, folder: str, replay: bool = False) -> str:
    return resolve_checkpoint_dir(spark, f"{folder}/progress/layers", replay)


def _resume_stream(
    archive: Archive, folder: str, source: str | None, replay: bool, batches: int = 1
) -> tuple[DataFrame, str]:
    """Return the message stream for the three layers and its source's checkpoint directory.

    The archive's log is read the same way as on the first run: either in place, or from the copy
    created by splitting a single file into ``batches``.
    """
    spark = archive.spark
    split_dir = f"{folder}/split_log"
    if source:
        checkpoint_dir = resolve_checkpoint_dir(
            spark, f"{folder}/{_get_checkpoint_name('layers', source)}", replay
        )
        return archive.message_stream(source), checkpoint_dir
    is_first_run = not StoragePath(spark, _get_checkpoint_dir(spark, folder)).exists()
    if StoragePath(spark, split_dir).exists() or (is_first_run and batches > 1):
        messages_df = archive.stream_in_batches("post_messages", batches, split_dir)
    else:
        messages_df = archive.message_stream()
    return messages_df, _get_checkpoint_dir(spark, folder, replay)


def _get_position_columns(layer_df: DataFrame) -> list[str]:
    """Return the log position columns of a layer, if its store persists them."""
    return [name for name in LOG_POSITION_COLUMNS if name in layer_df.columns]


def _union_layers(spark: SparkSession, feed: LayerFeed) -> DataFrame:
    """Union the current layer tables on their common columns, adding the ``layer`` name."""
    common_columns = ["id", "category", "score", "comments"]
    layer_dfs = (
        feed.store.layer(spark, name)
        .read()
        .select(lit(name).alias("layer"), *common_columns)
        for name in feed.layers
    )
    return reduce(DataFrame.union, layer_dfs)


def _concat_tokens(name: str = "cleaned_post_body_tokens") -> Column:
    return array_join("cleaned_post_body_tokens", " ").alias(name)


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sink: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Stream the log into bronze: decode each message, parse it and assign an id."""
    bronze_df = _stream_to_layer(
        "bronze", Archive(spark, data_dir), source, out_dir, sink, every_seconds
    )
    return bronze_df.withColumn("n_comments", json_array_length("comments"))


def silver_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sink: str | None = None,
    every_seconds: float | None = None,
    notice_openings: Sequence[str] = NOTICE_PREFIXES,
    link_pattern: str = LINK_PATTERN,
) -> DataFrame:
    """Stream the log into silver: drop notices, strip comment links, parse epoch timestamps."""
    archive = Archive(spark, data_dir)
    rules = SilverRules(notice_openings, link_pattern)
    silver_df = _stream_to_layer(
        "silver", archive, source, out_dir, sink, every_seconds, silver_rules=rules
    )
    parsed_df = from_storage_format(silver_df.withColumn("as_text", col("comments")))
    return parsed_df.withColumns(
        {
            "comments": col("as_text"),
            "n_comments": array_size("comments"),
            "comment_text": concat_comment_bodies(col("comments")),
        }
    ).drop("as_text")


def gold_tokenize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sink: str | None = None,
    every_seconds: float | None = None,
    token_pattern: str = ASCII_WORD_PATTERN,
) -> DataFrame:
    """Stream the log into gold: lower-case each body, tokenize it and remove stop words."""
    archive = Archive(spark, data_dir)
    rules = GoldRules(archive.stop_words(), token_pattern)
    gold_df = _stream_to_layer(
        "gold", archive, source, out_dir, sink, every_seconds, gold_rules=rules
    )
    return gold_df.select(
        *_get_position_columns(gold_df),
        "id",
        "category",
        "title",
        "score",
        "comments",
        json_array_length("comments").alias("n_comments"),
        "cleaned_post_body",
        _concat_tokens(),
        array_size("cleaned_post_body_tokens").alias("n_tokens"),
    )


def gold_comment_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sink: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Build gold with tokenized comments, and return one row per stored comment."""
    archive = Archive(spark, data_dir)
    rules = GoldRules(archive.stop_words(), tokenize_comments=True)
    gold_df = _stream_to_layer(
        "gold", archive, source, out_dir, sink, every_seconds, gold_rules=rules
    )
    exploded_comments = posexplode(
        from_json("comments", TOKENIZED_COMMENTS_TYPE)
    ).alias("index", "comment")
    return gold_df.select("*", exploded_comments).selectExpr(
        *(_get_position_columns(gold_df) or ["id"]),
        "index + 1 AS ordinal",
        "comment.score",
        "comment.created_utc",
        "comment.body",
        "array_join(comment.tokens, ' ') AS tokens",
    )


def gold_tokenize_unicode(
    spark: SparkSession, data_dir: str, token_pattern: str = UNICODE_WORD_PATTERN
) -> DataFrame:
    """Return gold tokens using a pattern that preserves accented words and non-Latin scripts."""
    archive = Archive(spark, data_dir)
    parsed_df = drop_redeliveries(
        parse_selected_fields(archive.messages(), "post_body")
    )
    return to_gold(parsed_df, GoldRules(archive.stop_words(), token_pattern)).select(
        *LOG_POSITION_COLUMNS,
        _concat_tokens("tokens"),
        array_size("cleaned_post_body_tokens").alias("n_tokens"),
        array_size(
            F.filter(
                "cleaned_post_body_tokens",
                lambda token: octet_length(token) > length(token),
            )
        ).alias("n_non_ascii"),
    )


def silver_legacy_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy silver (low-precision timestamps, links retained) with current silver."""
    current_rules = SilverRules()
    comparison_df = drop_redeliveries(
        to_bronze(Archive(spark, data_dir).messages())
    ).select(
        *LOG_POSITION_COLUMNS,
        LEGACY_SILVER.created().alias("legacy_created"),
        LEGACY_SILVER.comments().alias("legacy_comments"),
        current_rules.created().alias("created"),
        current_rules.comments().alias("comments"),
    )
    mismatches_expr = "filter(zip_with(legacy_comments, comments, (a, b) -> a.body != b.body), x -> x)"
    return comparison_df.select(
        *LOG_POSITION_COLUMNS,
        "legacy_created",
        expr("unix_seconds(legacy_created) - unix_seconds(created) AS shift_seconds"),
        concat_comment_bodies(col("legacy_comments")).alias("legacy_comment_text"),
        expr(f"array_size({mismatches_expr}) AS n_differing"),
    )


def layers_fanout_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sink: str | None = None,
    every_seconds: float | None = None,
    replay: bool = False,
    batches: int = 3,
) -> DataFrame:
    """Fan out one read of the log to all three layers, and return the tables joined on id.

    With ``replay``, the stream restarts from the earliest offset and overwrites existing rows.
    The archive's log is processed in about ``batches`` micro-batches.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    feed = _create_all_layers_feed(archive, sink or output_dir)
    batches = batches if every_seconds is None else 1
    feed.run(
        *_resume_stream(archive, output_dir, source, replay, batches), every_seconds
    )

    bronze_df, silver_df, gold_df = (
        feed.store.layer(spark, name).read() for name in feed.layers
    )
    comment_count = json_array_length("comments")
    return (
        bronze_df.withColumn("bronze_comments", comment_count)
        .drop("title")
        .join(
            silver_df.select("id", "created", comment_count.alias("silver_comments")),
            "id",
        )
        .join(gold_df.select("id", "title", _concat_tokens()), "id")
        .select(
            *_get_position_columns(bronze_df),
            "id",
            "category",
            "score",
            "url",
            "created_utc",
            "bronze_comments",
            "created",
            "silver_comments",
            "title",
            "cleaned_post_body_tokens",
        )
    )


def layers_supervised_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sink: str | None = None,
    every_seconds: float | None = None,
    replay: bool = False,
    notice_openings: Sequence[str] = NOTICE_PREFIXES,
    link_pattern: str = LINK_PATTERN,
    token_pattern: str = ASCII_WORD_PATTERN,
    tokenize_comments: bool = False,
) -> DataFrame:
    """Run the three layers and report the number of rows written and stored per layer.

    An interrupt stops all layers and still returns the report. A failure stops all layers and is
    raised with the row counts written so far attached as an exception note.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    feed = LayerFeed(
        open_store(sink or output_dir),
        silver_rules=SilverRules(notice_openings, link_pattern),
        gold_rules=GoldRules(archive.stop_words(), token_pattern, tokenize_comments),
    )
    rows_written = feed.run_and_report(
        *_resume_stream(archive, output_dir, source, replay), every_seconds
    )
    report_dfs = (
        feed.store.layer(spark, name)
        .read()
        .selectExpr(
            f"'{name}' AS layer",
            f"{row_count}L AS rows_written",
            "count(*) AS rows_stored",
        )
        for name, row_count in rows_written.items()
    )
    return reduce(DataFrame.union, report_dfs)


def layers_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime = RECOVERY_TEST_CUTOFF,
) -> DataFrame:
    """Test restarts: run the layers on messages before ``cut``, on the rest, then on no new data.

    Returns each table's row count after each run, to verify that no message is lost or duplicated.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    feed = _create_all_layers_feed(archive, output_dir)
    landing_log = FolderLog(f"{output_dir}/messages")
    is_before_cutoff = col("msg_time") < cut
    snapshot_dfs = []
    for run, message_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff, None], start=1
    ):
        if message_filter is not None:
            landing_log.table(spark).append(
                archive.read("post_messages").filter(message_filter), f"run{run}"
            )
        feed.run(landing_log.stream(spark), _get_checkpoint_dir(spark, output_dir))
        # Add placeholder rows with a null id so that empty tables still appear in the report.
        placeholders_df = spark.range(1).selectExpr(
            f"explode(array{tuple(LAYER_SCHEMAS)}) AS layer"
        )
        snapshot_df = _union_layers(spark, feed).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        snapshot_dfs.append(snapshot_df.withColumn("run", lit(run)))
    return (
        reduce(DataFrame.union, snapshot_dfs)
        .groupBy("run", "layer")
        .agg(
            count("id").alias("n_rows"),
            count_distinct("id").alias("n_ids"),
            F.sum("score").alias("score_sum"),
        )
        .selectExpr(
            "run",
            "layer",
            "n_rows",
            "n_ids",
            "n_rows - lag(n_rows, 1, 0) OVER (PARTITION BY layer ORDER BY run) AS n_added",
            "coalesce(score_sum, 0) AS score_sum",
        )
    )


def layers_replay_from_start(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime = RECOVERY_TEST_CUTOFF,
) -> DataFrame:
    """Test replay: load the layers up to ``cut``, then stream the full log with a new checkpoint.

    Returns row counts per layer and category, and how many rows existed before the replay.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    feed = _create_all_layers_feed(archive, output_dir)
    before_cutoff_df = archive.stream("post_messages").filter(col("msg_time") < cut)
    feed.run(before_cutoff_df, _get_checkpoint_dir(spark, output_dir))
    existing_ids_df = _union_layers(spark, feed).selectExpr(
        "layer", "id", "true AS is_known"
    )
    feed.run(
        archive.stream("post_messages"),
        _get_checkpoint_dir(spark, output_dir, replay=True),
    )
    return (
        _union_layers(spark, feed)
        .withColumn("n_comments", json_array_length("comments"))
        .join(existing_ids_df, ["layer", "id"], "left")
        .groupBy("layer", "category")
        .agg(
            count("*").alias("n_rows"),
            count("is_known").alias("n_known"),
            expr("coalesce(sum(n_comments), 0) AS n_comments"),
        )
    )


def stream_dead_letter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sink: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Validate messages, route each to bronze or the dead-letter table, and return the routes.

    Messages are identified by log position, or by id if the sink does not store positions.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    store = open_store(sink or output_dir)
    validating_feed = ValidatingFeed(
        LayerFeed(store, ["bronze"]), f"{output_dir}/dead_letters"
    )
    messages_df = Archive(spark, data_dir).message_stream(source)
    validating_feed.run(
        messages_df,
        f"{output_dir}/{_get_checkpoint_name('guarded', source)}",
        every_seconds,
    )

    valid_df = store.layer(spark, "bronze").read()
    dead_letter_df = (
        validating_feed.dead_letters(spark).read().withColumn("id", message_id())
    )
    key_columns = _get_position_columns(valid_df) or ["id"]
    return valid_df.selectExpr(
        *key_columns,
        "'bronze' AS route",
        "0 AS n_problems",
        "string(NULL) AS first_path",
        "score",
    ).union(
        dead_letter_df.selectExpr(
            *key_columns,
            "'dead_letter'",
            "size(problems)",
            "array_min(problems.path)",
            "int(NULL)",
        )
    )
