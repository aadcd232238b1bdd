"""Bronze (parsed), silver (cleaned) and gold (tokenized) layers, each with one row per message.

The layers are plain projections, so the same code runs in batch and streaming without a shuffle.
Comments stay an array between layers and are serialized to JSON only on write. Columns that a
layer does not use, such as the log position, pass through.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lower
from pyspark.sql.types import FloatType, StructType

from threadflow.functions import text
from threadflow.functions.comments import (
    NOTICE_PREFIXES,
    drop_notices,
    strip_comment_links,
    tokenize_comments,
)
from threadflow.functions.messages import (
    comments_from_json,
    decode_text,
    message_id,
    parse_json,
    to_json_text,
)
from threadflow.functions.times import epoch_to_timestamp
from threadflow.operators.word_lists import (
    InlineWords,
    WordList,
    remove_nested_words,
    remove_words,
)
from threadflow.schemas import POST_SCHEMA


def _comments_type(epoch_type: str) -> str:
    return f"array<struct<body: string, score: int, created_utc: {epoch_type}>>"


@dataclass(frozen=True)
class SilverRules:
    """Silver cleaning options: notice prefixes, link pattern and epoch precision."""

    notice_openings: Sequence[str] = NOTICE_PREFIXES
    link_pattern: str = text.LINK_PATTERN
    epoch_type: Literal["double", "float"] = "double"

    def comments(self) -> Column:
        """Return a bronze row's comments with notices dropped and links stripped."""
        typed_comments = col("comments").cast(_comments_type(self.epoch_type))
        filtered_comments = drop_notices(typed_comments, self.notice_openings)
        return strip_comment_links(filtered_comments, self.link_pattern)

    def created(self) -> Column:
        """Return a bronze row's creation time as a timestamp."""
        return epoch_to_timestamp(expr(f"double({self.epoch_type}(created_utc))"))


# Legacy silver tables kept their links and read epochs as 32-bit floats (128-second resolution).
LEGACY_SILVER = SilverRules(link_pattern=text.LEGACY_LINK_PATTERN, epoch_type="float")


@dataclass(frozen=True)
class GoldRules:
    """Gold options: stop words (None for the default list), token pattern and comment tokenization."""

    stop_words: WordList | None = None
    token_pattern: str = text.ASCII_WORD_PATTERN
    tokenize_comments: bool = False


def to_bronze(messages: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Parse each message into the fields of ``schema`` and assign it an ``id``.

    A value that is not a JSON object yields null fields and ``readable`` set to false.
    """
    passthrough_cols = [
        name for name in messages.columns if name not in ("msg_key", "msg_value")
    ]
    parsed = messages.withColumn(
        "post", parse_json(decode_text(col("msg_value")), schema)
    )
    return parsed.select(
        *passthrough_cols,
        message_id().alias("id"),
        "post.*",
        isnotnull("post").alias("readable"),
    )


def to_silver(df: DataFrame, rules: SilverRules = SilverRules()) -> DataFrame:
    """Drop notices, strip links from comments and replace the post's epoch with ``created``."""
    cleaned_cols = {"comments": rules.comments(), "created": rules.created()}
    return df.withColumns(cleaned_cols).drop("created_utc")


def to_gold(df: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Replace the post body with its lowercased text and its tokens, excluding stop words."""
    stop_words = rules.stop_words or InlineWords(text.load_default_stop_words())
    tokenized = df.withColumns(
        {
            "cleaned_post_body": lower("post_body"),
            "cleaned_post_body_tokens": text.tokenize("post_body", rules.token_pattern),
        }
    ).drop("post_body", "url", "created")
    if rules.tokenize_comments:
        tokenized_comments = tokenize_comments("comments", rules.token_pattern)
        tokenized = tokenized.withColumn("comments", tokenized_comments)
        tokenized = remove_nested_words(tokenized, "comments", stop_words)
    return remove_words(tokenized, "cleaned_post_body_tokens", stop_words)


def to_storage_format(df: DataFrame, schema: StructType) -> DataFrame:
    """Project a layer's rows onto its table schema, serializing comments to JSON.

    If the table stores the post's epoch as a 32-bit float, comment epochs are rounded to match.
    """
    if "created_utc" in schema.names and schema["created_utc"].dataType == FloatType():
        # Cast back to double so that the rounded epochs are serialized with all their digits.
        comments = (
            col("comments").cast(_comments_type("float")).cast(_comments_type("double"))
        )
        df = df.withColumns(
            {"created_utc": expr("float(created_utc)"), "comments": comments}
        )
    return df.withColumn("comments", to_json_text("comments")).select(*schema.names)


def from_storage_format(df: DataFrame) -> DataFrame:
    """Deserialize stored comments into an array, or null if the JSON is malformed."""
    return df.withColumn("comments", comments_from_json("comments"))
