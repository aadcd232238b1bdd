"""Parse the message log into post observations.

Messages have no post id, so a post is identified by its url and creation time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, expr, inline, struct, when
from pyspark.sql.types import StructType

from threadflow.operators.ranking import deduplicate_by_key
from threadflow.plans.layers import SilverRules, to_bronze
from threadflow.schemas import LOG_POSITION_COLUMNS, POST_SCHEMA

POST_KEY = ("url", "created")
MESSAGE_ORDER_COLUMNS = ("msg_time", *LOG_POSITION_COLUMNS)


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """Deduplicate by log position. Applied after parsing, it shuffles only columns used downstream."""
    return deduplicate_by_key(df, LOG_POSITION_COLUMNS)


def parse_selected_fields(log: DataFrame, *fields: str) -> DataFrame:
    """Return bronze rows with only the given post fields. The parser skips the others."""
    return to_bronze(
        log, StructType([field for field in POST_SCHEMA if field.name in fields])
    )


def parse_observations(log: DataFrame, *columns: str) -> DataFrame:
    """Return silver rows for messages with a post key, including redeliveries. Supports streaming.

    ``columns`` selects silver columns, or ``n_comments``, in addition to the post key, message
    time and log position.
    """
    rules = SilverRules()
    column_builders = {
        "comments": rules.comments,
        "n_comments": lambda: array_size(rules.comments()),
    }
    derived_cols = {
        name: build_column()
        for name, build_column in column_builders.items()
        if name in columns
    }
    parsed = parse_selected_fields(
        log, "url", "created_utc", *columns, *(["comments"] if derived_cols else [])
    )
    silver = parsed.withColumns({"created": rules.created(), **derived_cols})
    observation = struct(*POST_KEY, *columns)
    has_post_key = expr("url IS NOT NULL AND created IS NOT NULL")
    # Filter with a generator, since predicate pushdown on a plain filter would repeat the parsing.
    return silver.select(
        *MESSAGE_ORDER_COLUMNS, inline(when(has_post_key, array(observation)))
    )


def sightings(log: DataFrame, *columns: str) -> DataFrame:
    """Return one observation per message with a post key, dropping redeliveries."""
    return drop_redeliveries(parse_observations(log, *columns))
