"""Schemas for the two event feeds and the input tables."""

from dataclasses import dataclass


def to_ddl(fields: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class Feed:
    """Definition of a JSON feed: its schema, serialized field order, log table and broker topic."""

    name: str
    fields: dict[str, str]
    wire_order: tuple[str, ...]
    log_table: str
    topic_column: str
    default_topic: str

    @property
    def numeric_fields(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.fields.items()
            if data_type != "string"
        }

    @property
    def archive_columns(self) -> list[str]:
        """Archive column names: the log position `seq`, then the fields with `timestamp` replaced by parsed `ts`."""
        return ["seq", *("ts" if name == "timestamp" else name for name in self.fields)]

    @property
    def archive_ddl(self) -> str:
        column_types = {"seq": "bigint", "ts": "timestamp", **self.fields}
        return to_ddl({name: column_types[name] for name in self.archive_columns})


_CROSSING_FIELDS = {
    "event": "string",
    "track_id": "int",
    "zone_from": "string",
    "zone_to": "string",
    "enter_total": "int",
    "exit_total": "int",
}
_CONDITION_FIELDS = {
    "wave_height": "double",
    "temperature_2m": "double",
    "precipitation": "double",
    "weather_code": "int",
    "visibility": "double",
    "wind_speed_10m": "double",
    "day_or_night": "string",
    "wind_gusts_10m": "double",
}
_ENVELOPE_FIELDS = {"stream": "string", "location": "string", "timestamp": "string"}

CROSSING_COLUMNS = tuple(_CROSSING_FIELDS)
CONDITION_COLUMNS = tuple(_CONDITION_FIELDS)
CROSSING_DDL = to_ddl(_CROSSING_FIELDS)
CONDITIONS_DDL = to_ddl(_CONDITION_FIELDS)

SHIPS = Feed(
    name="ships",
    fields=_ENVELOPE_FIELDS | _CROSSING_FIELDS,
    wire_order=("location", "timestamp", *CROSSING_COLUMNS, "stream"),
    log_table="ship_log",
    topic_column="ship_topic",
    default_topic="ship-events",
)
WEATHER = Feed(
    name="weather",
    fields=_ENVELOPE_FIELDS | _CONDITION_FIELDS,
    wire_order=(*_ENVELOPE_FIELDS, *CONDITION_COLUMNS),
    log_table="weather_log",
    topic_column="weather_topic",
    default_topic="weather-events",
)
FEEDS = {feed.name: feed for feed in (SHIPS, WEATHER)}


def get_feed(name: str) -> Feed:
    """Return the feed with the given name, or raise `ValueError` if it is unknown."""
    if name not in FEEDS:
        raise ValueError(f"Unknown feed {name!r}; expected one of {sorted(FEEDS)}")
    return FEEDS[name]


MESSAGE_DDL = "seq bigint, logged_at timestamp, value string"
_BOX_DDL = "x1 double, y1 double, x2 double, y2 double, score double"
_IMAGE_DDL = "camera_id string, frame_no bigint, ts timestamp, width int, height int, data binary"

TABLES = {
    "harbors": (
        "harbor_id string, name string, latitude double, longitude double, timezone string, "
        "ship_topic string, weather_topic string"
    ),
    "cameras": (
        "camera_id string, harbor_id string, location string, "
        "calibration array<struct<expected_zone string, x double, y double>>"
    ),
    "zones": "camera_id string, zone string, vertices array<struct<x int, y int>>",
    "frames": _IMAGE_DDL,
    "video_frames": _IMAGE_DDL,
    "frame_labels": (
        "camera_id string, frame_no bigint, split string, "
        "boxes array<struct<label string, x1 int, y1 int, x2 int, y2 int>>"
    ),
    "ticks": "camera_id string, tick bigint, ts timestamp, width int, height int, inference_ms double, error string",
    "detections": (
        f"det_id bigint, camera_id string, tick bigint, tile_x int, tile_y int, {_BOX_DDL}, class_id int, label string"
    ),
    "track_boxes": f"camera_id string, tick bigint, track_id int, {_BOX_DDL}",
    "ship_events": SHIPS.archive_ddl,
    "weather_readings": WEATHER.archive_ddl,
    "ship_log": MESSAGE_DDL,
    "weather_log": MESSAGE_DDL,
    "weather_responses": "harbor_id string, polled_at timestamp, endpoint string, attempt int, status int, body string",
}
