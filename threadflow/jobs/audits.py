"""Data quality jobs that monitor the dumps, the cleaning rules and the message log."""

from pyspark.sql import DataFrame, SparkSession

from threadflow.analytics import dump_health, layer_health, log_health
from threadflow.plans.posts import LISTING_SIZE
from threadflow.sources.archive import Archive
from threadflow.sources.tables import KeyedTable, generate_batch_label
from threadflow.workspace import materialize, resolve_output_dir


def comment_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments removed by each cleaning rule in each community."""
    return dump_health.audit_comment_filters(Archive(spark, data_dir).comments())


def missed_notice_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find greetings missed by the notice filter, as candidate prefixes for the silver layer."""
    return dump_health.find_missed_notices(Archive(spark, data_dir).comments())


def listing_coverage(
    spark: SparkSession, data_dir: str, listing_size: int = LISTING_SIZE
) -> DataFrame:
    """Report missed and duplicated posts across listings, to help tune the listing size."""
    return dump_health.compute_listing_coverage(
        Archive(spark, data_dir).read("forum_posts"), listing_size
    )


def dump_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingested comments with a missing post, a missing parent or an invalid timestamp."""
    archive = Archive(spark, data_dir)
    return dump_health.find_integrity_violations(
        archive.read("forum_posts"), archive.comments()
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, renamed and retyped message fields that the fixed schema would silently drop."""
    return log_health.detect_schema_drift(Archive(spark, data_dir).messages())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the ingested message log."""
    return log_health.find_offset_gaps(Archive(spark, data_dir).read("post_messages"))


def layers_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored layers with the log to find missing, duplicate or mismatched messages."""
    archive = Archive(spark, data_dir)
    return layer_health.reconcile_layers(archive.messages(), archive.layer_exports())


def layer_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored layer's hourly lag behind the log, to detect stalls and size workers."""
    archive = Archive(spark, data_dir)
    return layer_health.compute_hourly_backlog(
        archive.read("post_messages"), archive.layer_exports()
    )


def layer_metrics_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily volume, error and loss metrics to ``metrics``, overwriting recomputed days."""
    archive = Archive(spark, data_dir)
    metrics = materialize(
        log_health.compute_daily_metrics(archive.messages(), archive.stop_words())
    )
    path = f"{resolve_output_dir(spark, out_dir)}/metrics"
    table = KeyedTable(
        spark, path, metrics.schema, key=["day", "topic", "msg_partition"]
    )
    table.replace(table.lookup(metrics.select("day")), metrics, generate_batch_label())
    return table.read()
