"""Schemas for every input table, message and stored layer."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
BINARY = BinaryType()
STRING_ARRAY = ArrayType(STRING)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


COMMENT_SCHEMA = build_schema(body=STRING, score=INT, created_utc=DOUBLE)
COMMENTS_TYPE = ArrayType(COMMENT_SCHEMA)
TOKENIZED_COMMENTS_TYPE = ArrayType(
    build_schema(score=INT, created_utc=DOUBLE, body=STRING, tokens=STRING_ARRAY)
)
POST_SCHEMA = build_schema(
    category=STRING,
    title=STRING,
    score=INT,
    url=STRING,
    created_utc=DOUBLE,
    post_body=STRING,
    comments=COMMENTS_TYPE,
)
VALIDATION_ERRORS_TYPE = ArrayType(build_schema(path=STRING, problem=STRING))

# A message's position in the log. Deliveries with the same position are duplicates.
LOG_POSITION_SCHEMA = build_schema(topic=STRING, msg_partition=INT, msg_offset=LONG)
LOG_POSITION_COLUMNS = tuple(LOG_POSITION_SCHEMA.names)
MESSAGE_SCHEMA = build_schema(
    LOG_POSITION_SCHEMA, msg_time=TIMESTAMP, msg_key=BINARY, msg_value=BINARY
)

FORUM_POSTS_SCHEMA = build_schema(
    post_id=LONG,
    community=STRING,
    polled_at=TIMESTAMP,
    author=STRING,
    title=STRING,
    selftext=STRING,
    url=STRING,
    score=INT,
    created_utc=DOUBLE,
)
FORUM_COMMENTS_SCHEMA = build_schema(
    comment_id=LONG,
    post_id=LONG,
    parent_id=LONG,
    sibling_pos=INT,
    kind=STRING,
    community=STRING,
    author=STRING,
    body=STRING,
    score=INT,
    created_utc=DOUBLE,
    fetched_at=TIMESTAMP,
)
PULLED_RECORDS_SCHEMA = build_schema(
    record_id=LONG, pulled_at=TIMESTAMP, payload=STRING
)
STORED_POSTS_SCHEMA = build_schema(
    id=STRING,
    category=STRING,
    title=STRING,
    score=INT,
    url=STRING,
    created_utc=FloatType(),
    post_body=STRING,
    comments=STRING,
    written_at=TIMESTAMP,
)
# An export of the columns common to all layers, with the log position of each row's source message.
LAYER_EXPORT_SCHEMA = build_schema(
    build_schema(row_id=LONG),
    LOG_POSITION_SCHEMA,
    category=STRING,
    title=STRING,
    score=INT,
    written_at=TIMESTAMP,
)
SENTIMENT_LABELS_SCHEMA = build_schema(
    comment_id=LONG, sentiment=STRING, holdout=BOOLEAN
)
STOP_WORDS_SCHEMA = build_schema(word=STRING, word_list=STRING)
SENTIMENT_LEXICON_SCHEMA = build_schema(word=STRING, polarity=INT)
WATCH_TERMS_SCHEMA = build_schema(term=STRING, subject=STRING)

# Layers store their comments as JSON strings, since keyed stores do not support nested types.
_LAYER_BASE_SCHEMA = build_schema(id=STRING, category=STRING, title=STRING, score=INT)
LAYER_SCHEMAS = {
    "bronze": build_schema(
        _LAYER_BASE_SCHEMA,
        url=STRING,
        created_utc=DOUBLE,
        post_body=STRING,
        comments=STRING,
    ),
    "silver": build_schema(
        _LAYER_BASE_SCHEMA,
        url=STRING,
        post_body=STRING,
        created=TIMESTAMP,
        comments=STRING,
    ),
    "gold": build_schema(
        _LAYER_BASE_SCHEMA,
        comments=STRING,
        cleaned_post_body=STRING,
        cleaned_post_body_tokens=STRING_ARRAY,
    ),
}


def get_layer_schema(layer: str, epoch_type: str = "double") -> StructType:
    """Return a stored layer's schema, with epochs as 'double' or, for legacy raw tables, 'float'."""
    type_overrides = {
        "created_utc": {"double": DOUBLE, "float": FloatType()}[epoch_type]
    }
    return build_schema(
        **{
            field.name: type_overrides.get(field.name, field.dataType)
            for field in LAYER_SCHEMAS[layer]
        }
    )


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match its table's declared schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the columns of ``df`` to match ``schema``; raise on missing, extra or mistyped columns.

    Columns are never cast or filled in, because that would hide a bug in the writer.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    for name, data_type in actual_types.items():
        if name not in expected_types:
            errors.append(f"{name} is not declared")
        elif data_type != expected_types[name]:
            errors.append(f"{name} is {data_type}, not {expected_types[name]}")
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.select(*expected_types)
