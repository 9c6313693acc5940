"""Helpers for building small test tables and comparing results."""

import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.queries import sql
from wakeline.schemas import TABLES
from wakeline.sources.tables import table_path

MIDNIGHT = datetime(2026, 1, 1, tzinfo=UTC)
NAN = float("nan")
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
CALM_READING = {
    "wave_height": 0.2,
    "temperature_2m": 18.0,
    "precipitation": 0.0,
    "weather_code": 0,
    "visibility": 20_000.0,
    "wind_speed_10m": 3.0,
    "day_or_night": "day",
    "wind_gusts_10m": 5.0,
}


def at(hours=0, minutes=0, seconds=0, microseconds=0):
    """Return the timestamp at the given offset from 2026-01-01 00:00 UTC."""
    return MIDNIGHT + timedelta(
        hours=hours, minutes=minutes, seconds=seconds, microseconds=microseconds
    )


def reading(seq, location, ts, **overrides):
    """Build a weather reading with calm defaults and optional field overrides."""
    return {
        "seq": seq,
        "stream": "weather",
        "location": location,
        "ts": ts,
        **CALM_READING,
        **overrides,
    }


def ship(seq, location, ts, event="enter", **overrides):
    return {
        "seq": seq,
        "stream": "ships",
        "location": location,
        "ts": ts,
        "event": event,
        "track_id": seq,
        **overrides,
    }


def harbor(harbor_id, name, **overrides):
    return {
        "harbor_id": harbor_id,
        "name": name,
        "latitude": 50.0,
        "longitude": -4.0,
        "timezone": "UTC",
        **overrides,
    }


def line_of(record):
    """Serialize an archive record as a JSON log line."""
    fields = {key: value for key, value in record.items() if key not in ("seq", "ts")}
    return json.dumps(
        {**fields, "timestamp": record["ts"] and record["ts"].isoformat()}
    )


def to_log_messages(records):
    """Convert archive records to log messages whose ingestion time equals their event time."""
    return [
        {"seq": record["seq"], "logged_at": record["ts"], "value": line_of(record)}
        for record in records
    ]


def arrow_table(schema, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    )


def table(spark, schema, records):
    """Create a DataFrame from dicts, treating missing keys as null. `schema` is an input table name or DDL string."""
    return spark.createDataFrame(
        arrow_table(schema, records), TABLES.get(schema, schema)
    )


def write_tables(tables_dir, **records):
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, records.get(name, [])), table_path(str(tables_dir), name)
        )
    return str(tables_dir)


def read_log_lines(log_dir):
    """Read all lines from a text log's part files, in path order."""
    return [
        line
        for part in sorted(Path(log_dir).rglob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def collect_dicts(df):
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _row_sort_key(row):
    """Return a null-safe sort key that compares floats last and at reduced precision."""
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _normalize_result(result):
    result = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result
    ]
    return pa.table(columns, result.column_names)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = _normalize_result(actual), _normalize_result(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sorted_results = (
        sorted(zip(*result.to_pydict().values(), strict=True), key=_row_sort_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_duckdb(tables_dir, statement):
    """Run DuckDB SQL against the input tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(tables_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_named_statement(tables_dir, name):
    """Run one of the library's DuckDB statements by name."""
    return run_duckdb(tables_dir, sql.statement(name))


def get_physical_plan(df):
    """Return the physical plan as text. After the DataFrame is collected, this is the final executed plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def console_output(spark):
    """Capture console output from streams started in this context, yielding a function that returns the text."""
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    original_stdout = console.out()
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    console.setOutDirect(spark._jvm.java.io.PrintStream(buffer, True, "UTF-8"))
    try:
        yield lambda: buffer.toString("UTF-8")
    finally:
        console.setOutDirect(original_stdout)


def parse_show_output(text):
    """Parse `show` or console sink output into rows of cells, including headers."""
    return [
        [cell.strip() for cell in line.split("|")[1:-1]]
        for line in text.splitlines()
        if line.startswith("|")
    ]
