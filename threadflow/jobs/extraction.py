"""Extraction jobs: build post listings, validate the posts and publish them as messages.

``heat`` is the SQL expression over post columns used to rank the hot listing. ``dumps`` is a
directory of JSON dumps, as written by ``community_dump_read``, to read instead of the archive's
posts and comments. When it is set, only files for the requested communities are read.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, count_if, inline

from threadflow.functions.comments import concat_comment_bodies, is_placeholder
from threadflow.plans.comments import get_latest_comments
from threadflow.plans.extract import ExtractSettings, Listings, build_current_listings
from threadflow.plans.layers import GoldRules, from_storage_format
from threadflow.plans.posts import (
    HOT_RANK_METRIC,
    LISTING_SIZE,
    POLL_KEY,
    get_latest_posts,
)
from threadflow.plans.publishing import Publisher
from threadflow.plans.validation import validate_payloads
from threadflow.sources.archive import Archive
from threadflow.sources.dumps import Dumps, land_dump
from threadflow.sources.files import StoragePath
from threadflow.sources.message_log import DEFAULT_TOPIC, FolderLog, KafkaLog
from threadflow.sources.stores import open_store
from threadflow.sources.tables import generate_batch_label, write_table
from threadflow.streaming.layers import LayerFeed
from threadflow.streaming.poller import POLL_INTERVAL_SECONDS, Poller
from threadflow.streaming.runner import resolve_checkpoint_dir
from threadflow.workspace import resolve_output_dir, run_concurrently


def _create_publisher(
    spark: SparkSession, out_dir: str | None, topic: str, brokers: str | None
) -> Publisher:
    base_dir = resolve_output_dir(spark, out_dir)
    message_log = (
        KafkaLog(brokers, topic)
        if brokers
        else FolderLog(f"{base_dir}/messages", topic)
    )
    return Publisher(message_log, base_dir)


def _load_listings(
    archive: Archive, dumps: str | None, settings: ExtractSettings
) -> Listings:
    if not dumps:
        return build_current_listings(
            archive.read("forum_posts"), archive.comments(), settings
        )
    source = Dumps(archive.spark, dumps, settings.communities)
    return build_current_listings(source.posts(), source.comments(), settings)


def _build_idempotency_key(
    archive: Archive, dumps: str | None, settings: ExtractSettings
) -> str:
    """Fingerprint the input files and settings so that an identical rerun publishes nothing."""
    if dumps:
        return Dumps(archive.spark, dumps, settings.communities).fingerprint(
            repr(settings)
        )
    return archive.fingerprint(["forum_posts", "forum_comments"], repr(settings))


def _publish_listings(
    archive: Archive, dumps: str | None, publisher: Publisher, settings: ExtractSettings
) -> DataFrame:
    key_columns = ["community", "category", "post_id"]
    batch_label = _build_idempotency_key(archive, dumps, settings)
    return publisher.publish_listings(
        _load_listings(archive, dumps, settings), key_columns, batch_label
    )


def _land_dumps(
    archive: Archive, dumps_dir: str, post_group_columns: Sequence[str] = ()
) -> None:
    run_concurrently(
        archive.spark,
        partial(
            land_dump,
            archive.read("forum_posts"),
            f"{dumps_dir}/posts",
            post_group_columns,
        ),
        partial(land_dump, archive.comments(), f"{dumps_dir}/comments"),
    )


def _create_layer_feed(
    archive: Archive, publisher: Publisher, sink: str | None
) -> tuple[LayerFeed, str]:
    """Return the bronze/silver/gold feed for a publisher's log and its checkpoint directory."""
    store = open_store(sink or publisher.folder)
    checkpoint_dir = resolve_checkpoint_dir(
        archive.spark, f"{publisher.folder}/progress/layers"
    )
    return LayerFeed(store, gold_rules=GoldRules(archive.stop_words())), checkpoint_dir


def _join_layers(spark: SparkSession, feed: LayerFeed) -> DataFrame:
    bronze, silver, gold = (
        feed.store.layer(spark, name).read() for name in feed.layers
    )
    bronze_posts = bronze.selectExpr(
        "id",
        "category",
        "title",
        "score",
        "url",
        "json_array_length(comments) AS bronze_comments",
    )
    silver_posts = from_storage_format(silver).select(
        "id",
        "created",
        array_size("comments").alias("n_comments"),
        concat_comment_bodies(col("comments")).alias("comment_text"),
    )
    tokens = array_join("cleaned_post_body_tokens", " ").alias(
        "cleaned_post_body_tokens"
    )
    joined = bronze_posts.join(silver_posts, "id").join(gold.select("id", tokens), "id")
    return joined.select(
        *bronze_posts.columns[:-1],
        "created",
        "bronze_comments",
        "n_comments",
        "comment_text",
        "cleaned_post_body_tokens",
    )


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    communities: Sequence[str] | None = None,
    listing_size: int = LISTING_SIZE,
    heat: str = HOT_RANK_METRIC,
    dumps: str | None = None,
) -> DataFrame:
    """Write each community's new and hot listings, with human comments nested in thread order.

    Returns the ``listings`` table flattened to one row per comment. A post without comments
    produces a single row with ordinal 0.
    """
    settings = ExtractSettings(communities, listing_size, heat)
    listings = _load_listings(Archive(spark, data_dir), dumps, settings)
    write_table(listings.nested(), f"{resolve_output_dir(spark, out_dir)}/listings")
    return listings.flat().selectExpr(
        "community",
        "category",
        "post_id",
        "title",
        "score",
        "url",
        "created_utc",
        "post_body",
        "ordinal",
        "comment.body AS comment_body",
        "comment.score AS comment_score",
        "comment.created_utc AS comment_created_utc",
    )


def extract_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    communities: Sequence[str] | None = None,
    listing_size: int = LISTING_SIZE,
    heat: str = HOT_RANK_METRIC,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    dumps: str | None = None,
) -> DataFrame:
    """Extract the listings once, publish the valid posts and return each listed post's status.

    Messages go to Kafka if ``brokers`` is set, otherwise to the ``messages`` directory.
    """
    outcomes = _publish_listings(
        Archive(spark, data_dir),
        dumps,
        _create_publisher(spark, out_dir, topic, brokers),
        ExtractSettings(communities, listing_size, heat),
    )
    return outcomes.select(
        "community",
        "category",
        "post_id",
        "status",
        "n_comments",
        "topic",
        "preview",
        "message",
    )


def poll_and_publish_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    communities: Sequence[str] | None = None,
    listing_size: int = LISTING_SIZE,
    heat: str = HOT_RANK_METRIC,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    pause_seconds: float = POLL_INTERVAL_SECONDS,
    follow: bool = False,
    dumps: str | None = None,
) -> DataFrame:
    """Publish the new and hot listings for every landed poll not processed by an earlier run.

    If ``follow`` is set, check for new poll files every ``pause_seconds`` until interrupted.
    """

    def open_source(session: SparkSession) -> Archive | Dumps:
        return (
            Dumps(session, dumps, communities) if dumps else Archive(session, data_dir)
        )

    poller = Poller(
        lambda session: open_source(session).comments(),
        _create_publisher(spark, out_dir, topic, brokers),
        ExtractSettings(communities, listing_size, heat),
    )
    poller.run(open_source(spark).polls(), pause_seconds if follow else None)
    return poller.report(spark).read()


def validate_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Validate pulled JSON records, coerce compatible values and publish the valid records.

    Records processed by an earlier run with the same ``out_dir`` are reported but not republished.
    """
    archive = Archive(spark, data_dir)
    batch_label = archive.fingerprint(["pulled_records"])
    validated = validate_payloads(archive.pulled_records(), "payload").selectExpr(
        "record_id",
        "pulled_at",
        "if(post IS NULL, payload, NULL) AS payload",
        "problems",
        "post",
        "post.score",
        "post.created_utc",
        "array_size(post.comments) AS n_comments",
    )
    publisher = _create_publisher(spark, out_dir, topic, brokers)
    return publisher.publish_records(validated, ["record_id"], batch_label).select(
        "record_id",
        "status",
        "score",
        "created_utc",
        "n_comments",
        "preview",
        "message",
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invalid pulled records to the ``rejects`` table and return one row per field error."""
    validated = validate_payloads(Archive(spark, data_dir).pulled_records(), "payload")
    # Use explode instead of a filter: predicate pushdown would evaluate the validation again.
    rejects = validated.selectExpr(
        "record_id",
        "pulled_at",
        "payload",
        "explode(if(size(problems) > 0, array(problems), NULL)) AS problems",
    )
    stored_rejects = write_table(
        rejects, f"{resolve_output_dir(spark, out_dir)}/rejects"
    )
    return stored_rejects.select("record_id", "pulled_at", inline("problems"))


def dumps_to_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    communities: Sequence[str] | None = None,
    listing_size: int = LISTING_SIZE,
    heat: str = HOT_RANK_METRIC,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    dumps: str | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Run the full pipeline: extract, validate, publish and stream into bronze, silver and gold.

    The job is idempotent: rerunning it on unchanged dumps adds no rows.
    """
    archive = Archive(spark, data_dir)
    publisher = _create_publisher(spark, out_dir, topic, brokers)
    settings = ExtractSettings(communities, listing_size, heat)
    if not publisher.has_published(
        spark, _build_idempotency_key(archive, dumps, settings)
    ):
        _publish_listings(archive, dumps, publisher, settings)
    feed, checkpoint_dir = _create_layer_feed(archive, publisher, sink)
    feed.run(publisher.log.stream(spark), checkpoint_dir)
    return _join_layers(spark, feed)


def community_polls_to_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    community: str = "Morocco",
    listing_size: int = LISTING_SIZE,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    dumps: str | None = None,
    sink: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Publish one community's landed polls and write bronze, silver and gold to the keyed store.

    Without ``dumps``, the first run lands the archive as JSON in ``out_dir``. Later runs are
    incremental and process only newly landed polls.
    """
    archive = Archive(spark, data_dir)
    publisher = _create_publisher(spark, out_dir, topic, brokers)
    if not dumps:
        dumps = f"{publisher.folder}/dumps"
        if not StoragePath(spark, dumps).exists():
            staging_dir = f"_pending-{generate_batch_label()}"
            _land_dumps(archive, f"{publisher.folder}/{staging_dir}", POLL_KEY)
            StoragePath(spark, publisher.folder).rename(staging_dir, "dumps")
    poller = Poller(
        lambda session: Dumps(session, dumps, [community]).comments(),
        publisher,
        ExtractSettings([community], listing_size),
    )
    poller.run(Dumps(spark, dumps, [community]).polls(batches), None)
    feed, checkpoint_dir = _create_layer_feed(archive, publisher, sink)
    if poller.report(spark).last_number():
        feed.run(publisher.log.stream(spark), checkpoint_dir)
    return _join_layers(spark, feed)


def community_dump_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    community: str = "Morocco",
) -> DataFrame:
    """Land all posts and comments as JSON partitioned by community; load one community's posts."""
    source = Dumps(spark, resolve_output_dir(spark, out_dir), [community])
    _land_dumps(Archive(spark, data_dir), source.path)
    posts = get_latest_posts(source.posts())
    comments = get_latest_comments(source.comments())
    placeholder = is_placeholder(col("kind"))
    counts = comments.groupBy("post_id").agg(
        count_if(~placeholder).alias("n_comments"),
        count_if(placeholder).alias("n_placeholders"),
    )
    columns = [
        "post_id",
        "polled_at",
        "author",
        "title",
        "selftext",
        "url",
        "score",
        "created_utc",
    ]
    return (
        posts.select(*columns)
        .join(counts, "post_id", "left")
        .fillna(0, ["n_comments", "n_placeholders"])
    )
