"""Table maintenance jobs: load, rebuild, deduplication, purge and schema evolution."""

import warnings
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    isnull,
    json_array_length,
    lit,
    when,
)

from threadflow.functions.comments import concat_comment_bodies
from threadflow.functions.messages import message_id, parse_json
from threadflow.plans import maintenance
from threadflow.plans.layers import GoldRules, to_bronze, from_storage_format
from threadflow.plans.purge import purge_removed_posts
from threadflow.plans.sightings import drop_redeliveries
from threadflow.schemas import (
    LAYER_SCHEMAS,
    LOG_POSITION_COLUMNS,
    STORED_POSTS_SCHEMA,
    STRING_ARRAY,
)
from threadflow.sources.archive import Archive
from threadflow.sources.stores import FolderStore, open_store
from threadflow.sources.tables import (
    MAX_FOLDERS,
    KeyedTable,
    generate_batch_label,
    write_table,
)
from threadflow.streaming.layers import LayerFeed
from threadflow.streaming.runner import run_stream
from threadflow.workspace import materialize, resolve_output_dir, run_concurrently

# When producers switched to version 2 of the message schema.
SCHEMA_EVOLUTION_CUTOFF = datetime(2025, 3, 20, tzinfo=UTC)


def keyed_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert a stream of writes into a table keyed by id, with last-write-wins semantics.

    Writes with mismatched columns are rejected, as a missing column would null out stored values.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    archive.check_columns("stored_posts")
    table = KeyedTable(
        spark,
        f"{output_dir}/raw",
        STORED_POSTS_SCHEMA,
        key=["id"],
        recency=["written_at"],
    )
    table.take_over()

    def upsert_batch(batch: DataFrame, batch_label: str) -> None:
        table.upsert(
            maintenance.get_latest_writes(archive.check_batch("stored_posts", batch)),
            batch_label,
        )
        table.compact(MAX_FOLDERS)

    writes = archive.stream_in_batches("stored_posts", batches, f"{output_dir}/writes")
    writes = writes.withColumn("_file", col("_metadata.file_path"))
    run_stream(writes, upsert_batch, f"{output_dir}/progress/raw")
    return table.read()


def raw_table_takeover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the log into the legacy raw table, keeping its rows, schema and 32-bit timestamps.

    Returns the table, with ``stored_id`` for existing rows and the log position for new rows.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    store = FolderStore(output_dir, positions=False, epochs="float")
    table = store.layer(spark, "bronze")
    if not table.last_number():
        archive.check_columns("stored_posts")
        history = maintenance.get_latest_writes(archive.read("stored_posts"))
        table.upsert(history.drop("written_at"), "history")
    messages = archive.stream_in_batches(
        "post_messages", batches, f"{output_dir}/split_log"
    )
    LayerFeed(store, ["bronze"]).run(messages, f"{output_dir}/progress/takeover")

    log_positions = drop_redeliveries(
        archive.read("post_messages").select(*LOG_POSITION_COLUMNS)
    )
    joined = table.read().join(
        log_positions.withColumn("id", message_id()), "id", "left"
    )
    return joined.select(
        when(isnull("msg_offset"), col("id")).alias("stored_id"),
        *LOG_POSITION_COLUMNS,
        *table.schema.names,
        array_size(parse_json("comments", STRING_ARRAY)).alias("n_comments"),
    )


def layers_rebuild_from_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Rebuild silver and gold from the raw table to backfill history the log no longer retains."""
    archive = Archive(spark, data_dir)
    store = open_store(sink or resolve_output_dir(spark, out_dir), positions=False)
    feed = LayerFeed(
        store, ["silver", "gold"], gold_rules=GoldRules(archive.stop_words())
    )
    feed.write(
        from_storage_format(
            maintenance.get_latest_writes(archive.read("stored_posts"))
        ),
        generate_batch_label(),
    )

    silver, gold = (store.layer(spark, name).read() for name in feed.layers)
    tokens = array_join("cleaned_post_body_tokens", " ").alias(
        "cleaned_post_body_tokens"
    )
    return (
        from_storage_format(silver)
        .select(
            "id",
            "category",
            "title",
            "score",
            "created",
            array_size("comments").alias("n_comments"),
            concat_comment_bodies(col("comments")).alias("comment_text"),
        )
        .join(gold.select("id", tokens), "id")
    )


def store_duplicate_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw table, removing rows that restarts wrote again under new ids.

    Writes retained rows to ``raw``, and each removed id with its ``kept_id`` to ``removed``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    stored_posts = maintenance.get_latest_writes(
        Archive(spark, data_dir).read("stored_posts")
    )
    dedup_results = materialize(maintenance.find_duplicates(stored_posts))
    duplicates = dedup_results.filter("removed").select("id", "kept_id")
    run_concurrently(
        spark,
        lambda: write_table(
            stored_posts.join(duplicates, "id", "left_anti"), f"{output_dir}/raw"
        ),
        lambda: write_table(duplicates, f"{output_dir}/removed"),
    )
    return dedup_results


def removed_post_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write bronze, silver and gold, then purge the bodies of posts that were later removed.

    Returns the purged tables joined on id. Directories left in ``out_dir`` by earlier runs are
    no longer read, and a warning lists them for manual deletion.
    """
    archive = Archive(spark, data_dir)
    store = FolderStore(resolve_output_dir(spark, out_dir))
    tables = {name: store.layer(spark, name) for name in LAYER_SCHEMAS}
    feed = LayerFeed(
        store, gold_rules=GoldRules(archive.stop_words()), taken_over=tables
    )
    feed.write(to_bronze(drop_redeliveries(archive.messages())), generate_batch_label())
    purge_result = purge_removed_posts(tables, archive.read("post_messages"))
    if purge_result.leftovers:
        warnings.warn(
            f"erased bodies may remain in {', '.join(purge_result.leftovers)}",
            stacklevel=2,
        )

    bronze, silver, gold = (table.read() for table in tables.values())
    # Count comments before the joins to avoid shuffling them.
    gold_with_counts = gold.withColumn("n_comments", json_array_length("comments"))
    return (
        gold_with_counts.join(bronze.selectExpr("id", "post_body AS bronze_body"), "id")
        .join(silver.selectExpr("id", "post_body AS silver_body"), "id")
        .join(purge_result.ids.withColumn("purged", lit(True)), "id", "left")
        .selectExpr(
            *LOG_POSITION_COLUMNS,
            "purged IS TRUE AS purged",
            "bronze_body",
            "silver_body",
            "title",
            "n_comments",
            "cleaned_post_body",
            "array_join(cleaned_post_body_tokens, ' ') AS cleaned_post_body_tokens",
        )
    )


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime = SCHEMA_EVOLUTION_CUTOFF,
) -> DataFrame:
    """Write messages before ``cut`` with bronze schema v1 and the rest with v2, then read both."""
    messages = Archive(spark, data_dir).messages()
    is_before_cutoff = col("msg_time") < cut
    store = FolderStore(resolve_output_dir(spark, out_dir))
    LayerFeed(store, ["bronze"]).write(
        to_bronze(drop_redeliveries(messages.filter(is_before_cutoff))),
        generate_batch_label(),
    )

    table = maintenance.get_bronze_v2_table(spark, store.layer(spark, "bronze").path)
    table.upsert(
        maintenance.to_bronze_v2(messages.filter(~is_before_cutoff)),
        generate_batch_label(),
    )
    return table.read().selectExpr(
        *LOG_POSITION_COLUMNS,
        "coalesce(schema_version, 1) AS schema_version",
        "title",
        "score",
        "post_body",
        "flair",
        "upvote_ratio",
    )
