"""Validate the last weather log record for every harbor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from wakeline.functions.json_lines import with_json_object
from wakeline.plans.joins import last_per_key
from wakeline.schemas import to_ddl

REQUIRED_FIELDS = ("timestamp", "temperature_2m", "wave_height")
LAST_RECORD_DDL = (
    f"location string, seq bigint, {to_ddl(dict.fromkeys(REQUIRED_FIELDS, 'string'))}"
)


def get_last_records(
    lines: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return each location's last record in log order, regardless of timestamp, with `fields` as raw strings."""
    records = with_json_object(
        lines, "record", "value", to_ddl(dict.fromkeys(["location", *fields], "string"))
    )
    return last_per_key(
        records.select("seq", "record.*").filter("location IS NOT NULL"),
        ["location"],
        ["seq"],
    )


def verify_latest_weather(lines: DataFrame, harbors: DataFrame) -> DataFrame:
    """Run `verify_records` on each location's last record in the full log."""
    return verify_records(get_last_records(lines), harbors)


def verify_records(records: DataFrame, harbors: DataFrame) -> DataFrame:
    """Return one row per harbor with a `status` of `ok`, `no_record` or `missing_fields` (listed in `missing`)."""
    missing = concat_ws(",", *(when(isnull(name), name) for name in REQUIRED_FIELDS))
    status = (
        when(isnull("missing"), "no_record")
        .when(col("missing") == "", "ok")
        .otherwise("missing_fields")
    )
    return (
        harbors.selectExpr("harbor_id", "name AS location")
        .join(records.withColumn("missing", missing), "location", "left")
        .select(
            "harbor_id",
            "location",
            status.alias("status"),
            "seq",
            "timestamp",
            "missing",
        )
    )
