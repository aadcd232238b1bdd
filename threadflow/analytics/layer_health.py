"""Reconcile stored layers against the message log and measure their ingestion lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, struct

from threadflow.functions.times import SECONDS_PER_HOUR, period_start, seconds_between
from threadflow.operators.joins import skew_join
from threadflow.plans.sightings import drop_redeliveries, parse_selected_fields
from threadflow.schemas import LAYER_SCHEMAS, LOG_POSITION_COLUMNS
from threadflow.workspace import materialize

LAYER_POSITION_COLUMNS = ["layer", *LOG_POSITION_COLUMNS]
SHARED_VALUE_COLUMNS = ("category", "title", "score")


def _explode_layers(df: DataFrame) -> DataFrame:
    return df.withColumn("layer", explode(array(*map(lit, LAYER_SCHEMAS))))


def reconcile_layers(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per layer, log position and discrepancy.

    A message absent from a layer is 'missing' if the layer has a later offset in the same
    partition, otherwise 'pending'. A stored position is an 'orphan' if it is not in the log, a
    'duplicate' if it has multiple rows, and a 'mismatch' if any of them differs from the message.
    """
    values = struct(*SHARED_VALUE_COLUMNS)
    partition_cols = LAYER_POSITION_COLUMNS[:-1]
    messages = drop_redeliveries(parse_selected_fields(log, *SHARED_VALUE_COLUMNS))
    expected = _explode_layers(
        messages.select(*LOG_POSITION_COLUMNS, "msg_time", values.alias("logged"))
    )
    actual = stored.groupBy(*LAYER_POSITION_COLUMNS).agg(
        count("*").alias("n_stored"),
        F.min(values).alias("low"),
        F.max(values).alias("high"),
    )
    max_offsets = stored.groupBy(*partition_cols).agg(
        F.max("msg_offset").alias("reached")
    )
    problems_sql = """array_compact(array(
        if(n_stored IS NULL, 'pending', NULL),
        if(logged IS NULL, 'orphan', NULL),
        if(n_stored > 1, 'duplicate', NULL),
        if(logged != low OR logged != high, 'mismatch', NULL)))"""
    discrepancies = expected.join(actual, LAYER_POSITION_COLUMNS, "full").selectExpr(
        *LAYER_POSITION_COLUMNS,
        f"explode({problems_sql}) AS problem",
        "coalesce(n_stored, 0) AS n_stored",
        "msg_time",
    )
    problem_type = expr(
        "if(problem = 'pending' AND msg_offset < reached, 'missing', problem)"
    )
    classified = skew_join(
        discrepancies, max_offsets, partition_cols, "left"
    ).withColumn("problem", problem_type)
    return classified.drop("reached")


def compute_hourly_backlog(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute sent and written counts and end-of-hour backlog per layer, for hours with traffic.

    A message's write time is that of its first stored row, clamped to be at least its send time.
    """
    messages = materialize(
        drop_redeliveries(log.select(*LOG_POSITION_COLUMNS, "msg_time"))
    )
    first_writes = stored.groupBy(*LAYER_POSITION_COLUMNS).agg(
        F.min("written_at").alias("written_at")
    )
    written_at = expr("if(written_at < msg_time, msg_time, written_at)")
    # Messages that were never written go into a null hour bucket, which sorts last.
    hourly_written = materialize(
        _explode_layers(messages)
        .join(first_writes, LAYER_POSITION_COLUMNS, "left")
        .groupBy(
            "layer", period_start(written_at, SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("n_written"),
            F.max(seconds_between("msg_time", written_at)).alias("max_delay"),
            F.min("msg_time").alias("oldest"),
        )
    )
    hourly_sent = (
        messages.select(
            period_start("msg_time", SECONDS_PER_HOUR).alias("hour_start"),
            lit(1).alias("n"),
        )
        .union(hourly_written.select("hour_start", lit(0)))
        .groupBy("hour_start")
        .agg(F.sum("n").alias("n_sent"))
    )
    window_sql = "PARTITION BY layer ORDER BY hour_start NULLS LAST"
    oldest_pending_sql = """min(oldest) OVER (PARTITION BY layer ORDER BY hour_start DESC NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        _explode_layers(hourly_sent)
        .unionByName(hourly_written, allowMissingColumns=True)
        .groupBy("layer", "hour_start")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n_sent", "n_written")
            ),
            *(F.max(name).alias(name) for name in ("max_delay", "oldest")),
        )
        .withColumn("backlog", expr(f"sum(n_sent - n_written) OVER ({window_sql})"))
        .withColumn(
            "oldest_waiting", expr(f"if(backlog > 0, {oldest_pending_sql}, NULL)")
        )
        .filter("hour_start IS NOT NULL")
        .drop("oldest")
    )
