"""Tests for parsing, validating and encoding log lines. All malformed lines are synthetic."""

import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import encode

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    harbor,
    line_of,
    ship,
    table,
    collect_tuples,
)
from wakeline.functions.times import format_instant, parse_instant
from wakeline.operators.events import (
    deduplicate_events,
    fill_envelope_defaults,
    encode_events,
    ensure_ts,
    parse_messages,
    validate_messages,
)
from wakeline.schemas import SHIPS, WEATHER
from wakeline.sources.tables import load


def messages(spark, lines):
    return table(
        spark,
        "ship_log",
        ({"seq": n, "logged_at": at(9), "value": line} for n, line in enumerate(lines)),
    )


def collect_in_seq_order(df, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in collect_tuples(df, "seq", *columns)
    ]


def test_numeric_type_mismatch_preserves_other_fields(spark):
    raw_values = [
        "7",
        "-2147483648",
        "2147483648",
        "7.0",
        "7e0",
        '"7"',
        "true",
        "[7]",
        '{"n": 7}',
        "null",
    ]
    parsed = parse_messages(
        messages(
            spark, (f'{{"track_id": {text}, "event": "exit"}}' for text in raw_values)
        ),
        SHIPS,
    )
    assert (
        collect_in_seq_order(parsed, "track_id", "event")
        == [(7, "exit"), (-(2**31), "exit")] + [(None, "exit")] * 8
    )


def test_lines_that_are_not_a_single_json_object_parse_to_null(spark):
    valid = '{"event": "exit"}'
    invalid = [
        None,
        "",
        "null",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid}]",
        f"{valid},{valid}",
        "{'event': 'exit'}",
    ]
    parsed = parse_messages(
        messages(
            spark, [f" {valid}\t", *invalid, '{"event": "exit", "track_id": NaN}']
        ),
        SHIPS,
    )
    assert collect_in_seq_order(parsed, "event") == ["exit"] + [None] * 10


def test_trailing_content_is_rejected_and_oversized_number_nulls_only_its_field(spark):
    suffixes = [",null] trailing", ',{"_seal":"0"}] trailing', ",{}]"]
    lines = [
        *('{"location":"a"}' + suffix for suffix in suffixes),
        f'{{"location":"a","track_id":{"7" * 1200}}}',
    ]
    parsed = parse_messages(
        messages(spark, [*lines, '{"location":"a","_seal":[1]}']), SHIPS
    )
    assert (
        collect_in_seq_order(parsed, "location", "track_id")
        == [(None, None)] * 3 + [("a", None)] * 2
    )


def _reference_parse(line):
    try:
        record = json.loads(line)
    except ValueError:
        record = {}
    location, wave_height, code = (
        record.get(key) for key in ("location", "wave_height", "weather_code")
    )
    return (
        (
            location
            if isinstance(location, str | None)
            else json.dumps(location, separators=(",", ":"))
        ),
        float(wave_height) if type(wave_height) in (int, float) else None,
        code if type(code) is int and -(2**31) <= code < 2**31 else None,
    )


@st.composite
def json_lines(draw):
    keys = st.sampled_from(
        ["location", "wave_height", "weather_code", "Location", "note"]
    )
    numbers = st.integers(-(2**33), 2**33) | st.integers(-999, 999).map(
        lambda hundredths: hundredths / 100
    )
    texts = st.text(st.characters(exclude_categories=["Cs"]), max_size=5)
    values = (
        st.none()
        | st.booleans()
        | numbers
        | texts
        | st.lists(numbers)
        | st.dictionaries(keys, numbers)
    )
    ensure_ascii = draw(st.booleans())
    members = draw(st.lists(st.tuples(keys, values), max_size=6))
    line = (
        "{"
        + ", ".join(
            f'"{key}": {json.dumps(value, ensure_ascii=ensure_ascii)}'
            for key, value in members
        )
        + "}"
    )
    return line[: draw(st.none() | st.none() | st.integers(0, len(line)))]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(json_lines(), min_size=30, max_size=60))
def test_parsing_matches_python_reference(spark, lines):
    parsed = parse_messages(
        messages(spark, lines).withColumn("value", encode("value", "UTF-8")), WEATHER
    )
    assert collect_in_seq_order(
        parsed, "location", "wave_height", "weather_code"
    ) == list(map(_reference_parse, lines))


def test_timestamp_parsing(spark):
    cases = {
        "2026-01-01T10:00": at(10),
        "2026-01-01 10:00Z": at(10),
        "2026-01-01T10:00+05:30": at(4, 30),
        "2026-01-01T10:00:01.1234569-01:00": at(11, 0, 1, 123_456),
    }
    invalid = [
        "2026-01-01",
        "2026-02-30T10:00",
        "2026-01-01T24:00",
        "2026-01-01T10:00+0100",
        " 2026-01-01T10:00",
    ]
    cases |= dict.fromkeys(invalid)
    raw_df = table(spark, "timestamp string", ({"timestamp": text} for text in cases))
    assert dict(collect_tuples(ensure_ts(raw_df))) == cases


def test_dst_gap_and_overlap_use_pre_transition_offset(spark):
    records = [
        {"text": text, "zone": "Europe/Madrid"}
        for text in ("2026-03-29T02:30", "2026-10-25T02:30")
    ]
    parsed = table(spark, "text string, zone string", records).select(
        parse_instant("text", "zone").alias("ts")
    )
    assert collect_tuples(parsed) == [
        (datetime(2026, 3, 29, 1, 30, tzinfo=UTC),),
        (datetime(2026, 10, 25, 0, 30, tzinfo=UTC),),
    ]


def test_formatting_omits_zero_fractional_seconds(spark):
    timestamps_df = table(
        spark, "ts timestamp", [{"ts": at(9)}, {"ts": at(9, microseconds=250_000)}, {}]
    )
    formatted = collect_tuples(timestamps_df.select(format_instant().alias("text")))
    assert formatted == [
        (None,),
        ("2026-01-01T09:00:00+00:00",),
        ("2026-01-01T09:00:00.250000+00:00",),
    ]


def test_event_encoding_round_trips(spark, odd_dir):
    events = load(spark, odd_dir, "ship_events")
    parsed = parse_messages(encode_events(events, SHIPS).select("seq", "value"), SHIPS)
    assert_same_rows(parsed.select(*events.columns), events)


def test_deduplication_is_idempotent(spark, odd_dir):
    events = load(spark, odd_dir, "ship_events")
    deduplicated_df = deduplicate_events(events)
    assert (
        sum(copies for (copies,) in collect_tuples(deduplicated_df, "copies"))
        == events.count()
    )
    assert collect_tuples(deduplicate_events(deduplicated_df)) == [
        (*row, 1, 1) for row in collect_tuples(deduplicated_df, *events.columns)
    ]


def test_validation_reports_each_rejection_reason(spark):
    valid_event = ship(1, "Cove", at(9))
    cases = {
        line_of(valid_event): None,
        " \t": "blank",
        "[]": "not_object",
        line_of(valid_event | {"track_id": "1", "location": None}): "bad_number",
        line_of(valid_event | {"track_id": None, "location": ""}): "no_location",
        line_of(valid_event | {"ts": None}): "bad_time",
        line_of(valid_event | {"stream": "radar"}): "wrong_stream",
        line_of(valid_event | {"stream": None, "event": "ENTER"}): "bad_event",
        line_of(valid_event | {"location": "cove"}): "unknown_location",
    }
    harbors = table(spark, "harbors", [harbor("hb_1", "Cove"), harbor("hb_2", "Cove")])
    assert collect_in_seq_order(
        validate_messages(messages(spark, cases), SHIPS, harbors), "reason"
    ) == list(cases.values())


def test_envelope_defaults_fill_only_missing_keys(spark):
    records = [
        {},
        {"timestamp": None, "stream": "radar"},
        {"location": "Bahía ⛵🚢", "note": {"stream": 1.5}},
    ]
    filled_df = fill_envelope_defaults(
        messages(spark, [*map(json.dumps, records), "null", "{"]), SHIPS
    )
    lines = collect_in_seq_order(filled_df, "value")
    defaults = {"timestamp": "2026-01-01T09:00:00+00:00", "stream": "ships"}
    assert list(map(json.loads, lines)) == [defaults | record for record in records]
    assert "Bahía ⛵🚢" in lines[2]
    assert collect_in_seq_order(filled_df, "timestamp", "stream")[:2] == [
        tuple(defaults.values()),
        (None, "radar"),
    ]


def test_publishing_only_unescapes_non_ascii_characters(spark):
    cases = {
        r'"location":"\ud83d\udea4","track_id":3.0': '"location":"🚤","track_id":3.0',
        r'"a":"\u00e9", "b":1e400,"c":0.12345678901234567890123': '"a":"é", "b":1e400,"c":0.12345678901234567890123',
        r'"a":1,"a":"\uD83D\uDEA4\ufeff"': '"a":1,"a":"🚤\ufeff"',
        r'"a":"\\u00e9 \\\u00e9 \u0022\n\ud83d \udea4"': r'"a":"\\u00e9 \\é \u0022\n\ud83d \udea4"',
    }
    lines, expected = (
        [f'{{{fragment},"timestamp":null,"stream":1E2}}' for fragment in fragments]
        for fragments in zip(*cases.items())
    )
    assert (
        collect_in_seq_order(
            fill_envelope_defaults(messages(spark, lines), SHIPS), "value"
        )
        == expected
    )


def test_envelope_timestamp_defaults_to_now_without_logged_at(spark):
    before = datetime.now(UTC)
    (record,) = collect_dicts(
        fill_envelope_defaults(messages(spark, ["{}"]).drop("logged_at"), SHIPS)
    )
    assert before <= datetime.fromisoformat(record["timestamp"]) <= datetime.now(UTC)
