"""Column expressions for parsing and serializing JSON Lines records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    contains,
    decode,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from wakeline.functions.columns import prevent_inlining

# Disable Spark's non-standard JSON extensions and lift its limit on number length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "1000000",
}
# Matches a non-ASCII Unicode escape: a surrogate pair or a single non-surrogate code unit.
_NON_ASCII_ESCAPE_PATTERN = r"\\u(?i:d[89ab]\p{XDigit}{2}\\ud[c-f]\p{XDigit}{2}|(?!00[0-7]|d[89a-f])\p{XDigit}{4})"


def with_json_object(
    df: DataFrame, output_column: str, text_column: str, fields_ddl: str
) -> DataFrame:
    """Parse `text_column` into a struct with schema `fields_ddl`; null unless the text is exactly one JSON object.

    Duplicate keys resolve to the last value. A `string` field accepts any value as text. A `variant` field
    preserves the JSON type and distinguishes an explicit null from a missing key.
    """
    # Spark's parser stops at the first closing bracket. Wrap the text in an array with a trailing sentinel to force
    # a full parse. The sentinel is the text's own hash, so the text cannot contain it.
    text = col(text_column).cast("string")
    sentinel = xxhash64(text).cast("string")
    json_array = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    elements = from_json(
        json_array, f"array<struct<{fields_ddl}, _seal string>>", _STRICT_JSON_OPTIONS
    )
    is_single_object = (size(output_column) == 2) & (
        get(output_column, 1)["_seal"] == sentinel
    )
    parsed = df.withColumn(output_column, prevent_inlining(elements))
    return parsed.withColumn(
        output_column, when(is_single_object, get(output_column, 0).dropFields("_seal"))
    )


def json_double(variant: str) -> Column:
    """Cast a variant to double if it is a JSON number; return null otherwise, including for quoted numbers."""
    is_number = f"substring_index(schema_of_variant({variant}), '(', 1) IN ('DECIMAL', 'BIGINT', 'DOUBLE')"
    return expr(f"if({is_number}, try_cast({variant} AS double), NULL)")


def json_int(variant: str) -> Column:
    """Cast a variant to int if it is a 32-bit integer literal (no quotes, fraction or exponent); otherwise null."""
    return expr(
        f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS int), NULL)"
    )


def has_value(variant: str) -> Column:
    """Return whether a variant field is present and not a JSON null."""
    return expr(f"{variant} IS NOT NULL AND NOT is_variant_null({variant})")


def is_empty_object(column: str) -> Column:
    """Return whether the text is an empty JSON object."""
    return col(column).rlike(r"^\s*\{\s*\}\s*$")


def encode_record(columns: Sequence[str]) -> Column:
    """Serialize `columns` to one JSON line, in order. Nulls are included and non-ASCII text is not escaped."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def unescape_non_ascii(column: str) -> Column:
    """Decode non-ASCII Unicode escapes in JSON text, leaving all other bytes unchanged."""

    def decode_escape(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.startswith("\\u") & (length(token) > 2), character).otherwise(
            token
        )

    tokens = regexp_extract_all(
        column, lit(rf"{_NON_ASCII_ESCAPE_PATTERN}|\\.|[^\\]+"), 0
    )
    unescaped = array_join(transform(tokens, decode_escape), "")
    return when(contains(column, lit("\\u")), unescaped).otherwise(col(column))
