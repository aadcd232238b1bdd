"""Producer-side post validation: every field is required, and numbers are coerced leniently.

Validation produces a ``problems`` array of (path, problem), which is empty for a valid post. A
problem is 'unreadable', 'missing', 'null' or 'invalid'. One invalid comment fails the whole post.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructType

from threadflow.functions.messages import parse_variant
from threadflow.schemas import COMMENT_SCHEMA, DOUBLE, INT, POST_SCHEMA, STRING

# SQL templates that convert a variant to each declared type, returning null for invalid values.
# Variants drop trailing zeros, so the integer regex matches 12.0 as well as "12".
_CONVERSIONS = {
    STRING: "if(schema_of_variant({0}) = 'STRING', CAST({0} AS STRING), NULL)",
    INT: """
        CASE
          WHEN schema_of_variant({0}) = 'BIGINT' THEN try_cast({0} AS INT)
          WHEN schema_of_variant({0}) = 'DOUBLE'
            THEN if(rint(CAST({0} AS DOUBLE)) = CAST({0} AS DOUBLE), try_cast({0} AS INT), NULL)
          WHEN CAST({0} AS STRING) RLIKE r'\\A-?[0-9]+\\z' THEN try_cast({0} AS INT)
        END""",
    DOUBLE: """
        CASE
          WHEN abs(try_cast({0} AS DOUBLE)) < double('infinity') AND CASE schema_of_variant({0})
            WHEN 'STRING' THEN CAST({0} AS STRING) RLIKE r'\\A-?[0-9]+(\\.[0-9]+)?\\z'
            WHEN 'BOOLEAN' THEN false
            ELSE true
          END THEN try_cast({0} AS DOUBLE)
        END""",
}


def _variant_type(schema: StructType) -> str:
    """Return a struct type that holds each raw field as a variant, or SQL null if it is absent."""
    return "struct<" + ", ".join(f"{name}: variant" for name in schema.names) + ">"


def _convert_fields_sql(source: str, schema: StructType) -> str:
    """Build SQL that converts the scalar fields of a struct of variants to their declared types."""
    return ", ".join(
        _CONVERSIONS[field.dataType].format(f"{source}.{field.name}")
        + f" AS {field.name}"
        for field in schema
        if field.dataType in _CONVERSIONS
    )


def _error_sql(condition: str, path: str, error_type: str) -> str:
    return f"if({condition}, struct({path} AS path, {error_type} AS problem), NULL)"


def _conversion_error_sql(path: str, raw_value: str, converted_value: str) -> str:
    """Build SQL that returns an error if a value could not be converted, and null otherwise."""
    error_type = f"if({raw_value} IS NULL, 'missing', if(is_variant_null({raw_value}), 'null', 'invalid'))"
    return _error_sql(f"{converted_value} IS NULL", path, error_type)


def _all_errors_sql(post_errors: list[str], comment_errors: str) -> str:
    """Build SQL for all of a post's errors; ``comment_errors`` checks the comment at index ``i``."""
    nested_errors = (
        f"flatten(transform(post.comments, (comment, i) -> {comment_errors}))"
    )
    return f"array_compact(concat(array({', '.join(post_errors)}), coalesce({nested_errors}, array())))"


def _nullify_invalid_posts(validated: DataFrame) -> DataFrame:
    return validated.withColumn("post", expr("if(size(problems) = 0, post, NULL)"))


def validate_payloads(df: DataFrame, payload: Column | str) -> DataFrame:
    """Validate JSON payloads, adding ``problems`` and a typed ``post`` struct (null if invalid).

    Integers may be written as 12, 12.0 or "12", and epochs as numbers or decimal strings.
    Text fields must be JSON strings. Unknown keys are dropped.
    """
    post_errors = [
        _conversion_error_sql(f"'{name}'", f"given.{name}", f"post.{name}")
        for name in POST_SCHEMA.names
    ]
    field_errors = ", ".join(
        _conversion_error_sql(
            f"'comments[' || i || '].{name}'", f"objects[i].{name}", f"comment.{name}"
        )
        for name in COMMENT_SCHEMA.names
    )
    element_error = _conversion_error_sql(
        "'comments[' || i || ']'", "elements[i]", "objects[i]"
    )
    comment_errors = (
        f"if(objects[i] IS NULL, array({element_error}), array({field_errors}))"
    )
    parse_error = "array(struct('$' AS path, 'unreadable' AS problem))"
    comments_sql = f"transform(objects, item -> struct({_convert_fields_sql('item', COMMENT_SCHEMA)}))"
    column_exprs = {
        "elements": "try_cast(given.comments AS ARRAY<VARIANT>)",
        "objects": f"transform(elements, item -> try_cast(item AS {_variant_type(COMMENT_SCHEMA)}))",
        "post": f"struct({_convert_fields_sql('given', POST_SCHEMA)}, {comments_sql} AS comments)",
        "problems": f"if(given IS NULL, {parse_error}, {_all_errors_sql(post_errors, comment_errors)})",
    }
    validated = df.withColumn(
        "given", parse_variant(payload).try_cast(_variant_type(POST_SCHEMA))
    )
    for name, sql in column_exprs.items():
        validated = validated.withColumn(name, expr(sql))
    return _nullify_invalid_posts(validated).select(*df.columns, "post", "problems")


def _is_missing_sql(value: str, data_type: DataType) -> str:
    if data_type == DOUBLE:
        return f"(abs({value}) < double('infinity')) IS NOT TRUE"
    return f"{value} IS NULL"


def _typed_column_errors(schema: StructType, path_prefix: str) -> Column:
    error_exprs = (
        _error_sql(
            _is_missing_sql(field.name, field.dataType),
            f"{path_prefix} || '{field.name}'",
            f"if({field.name} IS NULL, 'null', 'invalid')",
        )
        for field in schema
        if field.dataType in _CONVERSIONS
    )
    return expr(f"array_compact(array({', '.join(error_exprs)}))")


def post_validation_errors() -> Column:
    """Return the validation errors for a typed post row, excluding its comments."""
    return _typed_column_errors(POST_SCHEMA, "''")


def comment_validation_errors() -> Column:
    """Return the validation errors for a typed comment row with a 1-based ``ordinal``."""
    return _typed_column_errors(COMMENT_SCHEMA, "'comments[' || (ordinal - 1) || '].'")
