"""Parse, validate, encode and deduplicate events from JSON log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    expr,
    isnull,
    lit,
    when,
)

from wakeline.functions.columns import prevent_inlining
from wakeline.functions.json_lines import (
    encode_record,
    has_value,
    is_empty_object,
    json_double,
    json_int,
    unescape_non_ascii,
    with_json_object,
)
from wakeline.functions.times import format_instant, parse_instant
from wakeline.plans.joins import skew_safe_lookup_join
from wakeline.schemas import SHIPS, Feed, to_ddl

_READERS = {"string": col, "int": json_int, "double": json_double}


def _decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed fields, `ts`, and a `_record` struct that holds numeric fields as raw variants."""
    raw_ddl = to_ddl(feed.fields | dict.fromkeys(feed.numeric_fields, "variant"))
    return (
        with_json_object(messages, "_record", "value", raw_ddl)
        .withColumns(
            {
                name: _READERS[dtype](f"_record.{name}")
                for name, dtype in feed.fields.items()
            }
        )
        .withColumn("value", col("value").cast("string"))
        .withColumn("ts", prevent_inlining(parse_instant("timestamp")))
    )


def parse_messages(
    messages: DataFrame, feed: Feed, keep_value: bool = False
) -> DataFrame:
    """Parse `value` (JSON text or UTF-8 bytes) into the feed's typed fields and the timestamp `ts`.

    All rows are preserved. A field of the wrong type becomes null without affecting the others; a line that is not a
    single JSON object yields all nulls. Supports streaming DataFrames.
    """
    parsed = _decode(messages, feed).drop("_record")
    return parsed if keep_value else parsed.drop("value")


def ensure_ts(events: DataFrame) -> DataFrame:
    """Derive `ts` from the `timestamp` string for tables that were stored without it."""
    return (
        events
        if "ts" in events.columns
        else events.withColumn("ts", parse_instant("timestamp"))
    )


def filter_with_time_and_location(events: DataFrame) -> DataFrame:
    """Return the events or readings with a non-null `ts` and `location`."""
    return events.filter("ts IS NOT NULL AND location IS NOT NULL")


def validate_messages(messages: DataFrame, feed: Feed, harbors: DataFrame) -> DataFrame:
    """Parse messages, keeping `value`, and add `reason`: the first failed check, or null for valid messages."""
    invalid_number_flags = [
        has_value(f"_record.{name}") & isnull(name) for name in feed.numeric_fields
    ]
    failure_conditions = {
        "blank": expr(r"value IS NULL OR btrim(value, ' \t') = ''"),
        "not_object": isnull("_record"),
        "bad_number": array_contains(array(*invalid_number_flags), True),
        "no_location": expr("location IS NULL OR location = ''"),
        "bad_time": isnull("ts"),
        "wrong_stream": col("stream") != feed.name,
        "bad_event": (
            expr("(event IN ('enter', 'exit')) IS NOT TRUE")
            if feed == SHIPS
            else lit(False)
        ),
        "unknown_location": isnull("registered"),
    }
    first_failure = coalesce(
        *(when(condition, reason) for reason, condition in failure_conditions.items())
    )
    known_locations = harbors.selectExpr(
        "name AS location", "true AS registered"
    ).distinct()
    joined = skew_safe_lookup_join(
        _decode(messages, feed), known_locations, ["location"]
    )
    return joined.select(
        *messages.columns, *feed.fields, "ts", first_failure.alias("reason")
    )


def encode_events(events: DataFrame, feed: Feed) -> DataFrame:
    """Add `timestamp` (`ts` as an ISO string) and `value` (the event serialized in the wire format)."""
    return events.withColumn("timestamp", format_instant()).withColumn(
        "value", encode_record(feed.wire_order)
    )


def fill_envelope_defaults(messages: DataFrame, feed: Feed) -> DataFrame:
    """Keep the lines that are JSON objects and fill in missing `timestamp` and `stream` keys.

    `timestamp` defaults to `logged_at`, or the current time if that column is absent, and `stream` to the feed name.
    Existing keys are preserved, even if null or not in the feed's schema. `location`, `timestamp` and `stream` are
    also returned as columns.
    """
    if "logged_at" not in messages.columns:
        messages = messages.withColumn("logged_at", current_timestamp())
    trimmed = messages.withColumn("value", expr(r"btrim(string(value), ' \t\r\n')"))
    records = with_json_object(
        trimmed,
        "_record",
        "value",
        "location string, timestamp variant, stream variant",
    )
    records = records.filter("_record IS NOT NULL").withColumn(
        "value", unescape_non_ascii("value")
    )

    json_members = [
        when(~is_empty_object("value"), expr("substr(value, 2, length(value) - 2)"))
    ]
    columns = {"location": col("_record.location")}
    for key, default in {
        "timestamp": format_instant("logged_at"),
        "stream": lit(feed.name),
    }.items():
        raw_value = col(f"_record.{key}")
        json_members.append(
            when(raw_value.isNull(), concat(lit(f'"{key}": "'), default, lit('"')))
        )
        columns[key] = when(raw_value.isNull(), default).otherwise(
            raw_value.cast("string")
        )
    columns["value"] = concat(lit("{"), concat_ws(", ", *json_members), lit("}"))
    return records.withColumns(columns).drop("_record")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event, treating rows that differ only in `seq` as duplicates.

    `seq` is the lowest sequence number, `deliveries` counts distinct sequence numbers and `copies` counts rows.
    Pre-aggregating by `seq` avoids skew from frequently re-sent events, such as the empty event. Counts in a
    previously compacted archive are discarded and recomputed.
    """
    events = events.drop("deliveries", "copies")
    dedup_columns = [name for name in events.columns if name != "seq"]
    return (
        events.groupBy("seq", *dedup_columns)
        .count()
        .groupBy(*dedup_columns)
        .agg(
            F.min("seq").alias("seq"),
            count("*").alias("deliveries"),
            F.sum("count").alias("copies"),
        )
        .select(*events.columns, "deliveries", "copies")
    )
