"""Small edge-case input tables covering nulls, ties, duplicates and boundary values.

All data, including the malformed lines, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product

from tests.clips import clip, label_rows
from tests.support import NAN, harbor, line_of

# DST ends in Madrid an hour after this timestamp, and in the session time zone a week later.
START = datetime(2026, 10, 25, tzinfo=UTC)
LOCATIONS = ["Alder Quay"] * 4 + [
    'Bahía "Sur"',
    'Bahía "Sur"',
    "alder quay",
    "Alder Quay ",
    "Cove",
    "",
    None,
]
CAMERAS = ["cam_a", "cam_b", "cam_c", "cam_lost", "cam_new"]
BAD_LINES = [
    None,
    "",
    " \t",
    "null",
    "{}",
    "[1]",
    "7",
    "gate restarted",
    '{"location": "Alder',
    '{"event": "exit"} x',
]
TIMESTAMP_STRINGS = [
    "2026-10-25T02:30",
    "2026-10-25 01:15Z",
    "2026-10-25T03:00+05:30",
    "2026-02-30T10:00",
    "soon",
    "",
    None,
]


def _random_timestamp(rng):
    if rng.random() < 0.04:
        return None
    day = rng.choice([0, 0, 0, 1, 7])
    minutes = rng.randrange(-24, 72) * 5
    return START + timedelta(
        days=day, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_ship_event(rng, seq):
    return {
        "seq": seq,
        "stream": rng.choice(["ships"] * 9 + ["radar", None]),
        "location": rng.choice(LOCATIONS),
        "ts": _random_timestamp(rng),
        "event": rng.choice(["enter", "exit"] * 5 + ["ENTER", "exit ", "", None]),
        "track_id": rng.choice([1, 2, 3, None]),
        "zone_from": "mouth",
        "zone_to": rng.choice(["inner", None]),
        "enter_total": rng.choice([0, 3, 4, 2**31 - 1, None]),
        "exit_total": rng.choice([0, 3, 9, 2**31 - 1, None]),
    }


def _random_reading(rng, seq):
    def sample_measurement(baseline, threshold, out_of_range):
        return rng.choice(
            [baseline] * 5 + [threshold, threshold, out_of_range, None, NAN]
        )

    return {
        "seq": seq,
        "stream": "weather",
        "location": rng.choice(LOCATIONS),
        "ts": _random_timestamp(rng),
        "wave_height": sample_measurement(0.4, 0.6, 1.2),
        "temperature_2m": sample_measurement(rng.randrange(-5, 25) / 2, 0.0, 40.0),
        "precipitation": sample_measurement(0.0, 0.1, 0.11),
        "weather_code": rng.choice([0, 0, 1, 3, 3, 65, 65, 45, None]),
        "visibility": sample_measurement(20_000.0, 5000.0, 4999.0),
        "wind_speed_10m": sample_measurement(8.0, 10.0, 12.0),
        "day_or_night": rng.choice(["day", "night", "Day", None]),
        "wind_gusts_10m": sample_measurement(12.0, 15.0, 21.0),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_archive(rng, make_record):
    rows = [make_record(rng, seq) for seq in range(0, 900, 3)]
    redelivered = [row | {"seq": row["seq"] + 1} for row in rng.sample(rows, 40)]
    return _with_duplicates(rng, [*rows, *redelivered, {"seq": 2}, {"seq": 899}])


def _generate_log(rng, make_record, numeric_key):
    messages = []
    for seq in range(840, 1100):
        record = {
            key: None if value != value else value
            for key, value in make_record(rng, seq).items()
        }
        corruptions = [
            {numeric_key: rng.choice(["3", 3.5, 2**40, True, [1]])},
            {"timestamp": rng.choice(TIMESTAMP_STRINGS)},
        ]
        fields = json.loads(line_of(record)) | rng.choice(
            [{}] * 8 + [{"note": {"location": "Cove"}}, *corruptions]
        )
        line = rng.choice(
            [json.dumps(fields)] * 8
            + [rng.choice(BAD_LINES), *(m["value"] for m in messages[-1:])]
        )
        delay = timedelta(minutes=rng.choice([0, 1, 60, 61, -60, 3000]))
        messages.append(
            {"seq": seq, "logged_at": (record["ts"] or START) + delay, "value": line}
        )
    return messages


def _generate_responses(rng):
    rows = []
    for harbor_id, poll, endpoint, attempt in product(
        ["hb_main", "hb_2", "hb_3", "hb_gone"],
        range(15),
        ["forecast", "marine"],
        [1, 2, 3],
    ):
        choices = {
            "time": TIMESTAMP_STRINGS[:3] * 2
            + ["2026-03-29T02:30", *TIMESTAMP_STRINGS],
            "wave_height": [0.5, 1, None, "0.5"],
            "precipitation": [0.2, None],
            "weather_code": [3, 3.0, 3.5, "3"],
            "is_day": [0, 1, 2],
        }
        valid_json = json.dumps(
            {
                "current": {
                    key: rng.choice(values)
                    for key, values in choices.items()
                    if rng.random() < 0.7
                }
            }
        )
        body = rng.choice(
            [valid_json] * 8
            + [
                valid_json[:-3],
                "{}",
                " { } ",
                '{"current": null}',
                "<html>busy</html>",
                None,
            ]
        )
        response = {"status": rng.choice([200] * 5 + [399, 400, None]), "body": body}
        if rng.random() < 0.8:
            key = {
                "harbor_id": harbor_id,
                "polled_at": START + timedelta(minutes=10 * poll),
            }
            rows.append({**key, "endpoint": endpoint, "attempt": attempt, **response})
    return rows


def _generate_zones():
    def make_zone(camera_id, zone, *vertices):
        return {
            "camera_id": camera_id,
            "zone": zone,
            "vertices": [{"x": x, "y": y} for x, y in vertices],
        }

    zones = [
        make_zone("cam_c", "mouth", (240, 200), (280, 320)),
        make_zone("cam_c", "inner"),
        make_zone("cam_a", "sea"),
    ]
    for camera_id in ("cam_a", "cam_b", "cam_lost", "cam_new"):
        zones.append(
            make_zone(
                camera_id, "mouth", (250, 0), (400, 0), (400, 400), (250, 400), (250, 0)
            )
        )
        zones.append(
            make_zone(
                camera_id,
                "inner",
                (0, 400),
                (260, 400),
                (260, 280),
                (200, 260),
                (260, 240),
                (260, 0),
            )
        )
    return zones


def _generate_camera_output(rng):
    """Simulate boats moving in coarse steps near a corner of the join grid and zones, so ties are common."""
    ticks, track_boxes, raw_detections = [], [], []
    for camera_id in CAMERAS:
        width = 1708 if camera_id == "cam_b" else 640
        tick = -20
        ts = START - timedelta(seconds=20)
        scale, x_by_track = max(width // 854, 1), dict.fromkeys(range(4), 230)
        for _ in range(70):
            tick += rng.choice([1] * 8 + [2, 20_000])
            ts += timedelta(seconds=rng.choice([0, 0.5, 1, 1, 3]))
            frame_key = {"camera_id": camera_id, "tick": tick}
            if rng.random() < 0.97:
                metrics = {"inference_ms": rng.choice([20.0, 1000 / 15, 90.0, None])}
                error = "timeout" if rng.random() < 0.05 else None
                ticks.append(
                    {
                        **frame_key,
                        "ts": ts,
                        "width": width,
                        "height": 480,
                        "error": error,
                        **metrics,
                    }
                )
            for track_id in (track for track in x_by_track if rng.random() < 0.85):
                x = x_by_track[track_id] = min(
                    max(x_by_track[track_id] + rng.choice([-10, 0, 10]), 190), 270
                )
                y = 200 + 10 * rng.choice([track_id, 2 * track_id])
                corners = [
                    x * scale + 0.9,
                    y * scale,
                    (x + 40) * scale,
                    (y + 40) * scale + 0.5,
                ]
                invalid_boxes = [
                    [-10.9, -5.5, 3.2, -0.5],
                    [x, y, x, y + 9],
                    [x, y, x - 9, y - 9],
                ]
                corners = rng.choice([corners] * 20 + invalid_boxes)
                box = dict(
                    zip(("x1", "y1", "x2", "y2"), map(float, corners), strict=True)
                )
                track_boxes.append(
                    {**frame_key, "track_id": track_id, **box, "score": 0.5}
                )
                for tile_x in rng.choices([0, 128], k=rng.choice([1, 1, 2, 3])):
                    tile_box = box | {
                        "x1": box["x1"] - tile_x + rng.choice([0, 0, 20]),
                        "x2": box["x2"] - tile_x,
                    }
                    prediction = {
                        "score": rng.choice([0.34, 0.35, 0.6, 0.6, 0.9]),
                        "class_id": rng.choice([8] * 9 + [0]),
                    }
                    raw_detections.append(
                        {
                            **frame_key,
                            "tile_x": tile_x,
                            "tile_y": 0,
                            **tile_box,
                            **prediction,
                        }
                    )
    ids = rng.sample(range(2**60, 2**60 + 10_000), len(raw_detections))
    detections = [
        row | {"det_id": det_id}
        for row, det_id in zip(raw_detections, ids, strict=True)
    ]
    return {
        "ticks": ticks,
        "track_boxes": _with_duplicates(rng, track_boxes),
        "detections": detections,
    }


def _generate_frames(rng):
    rows = []
    for frame_no, (width, height) in enumerate(
        [(1, 1), (256, 3), (257, 2), (3, 384), (400, 260), (9, 9)] * 4
    ):
        pixels = bytes(rng.choices([0, 199, 200, 255], k=width * height * 3))
        data = rng.choice([pixels] * 4 + [pixels + b"\xff" * 7, pixels[:-1], None])
        ts = START + timedelta(
            microseconds=rng.choice([-1, 0, 66_666, 66_667, 133_333, 133_334, 200_000])
        )
        frame_key = {"camera_id": rng.choice(CAMERAS[:2]), "frame_no": frame_no}
        rows.append(
            {**frame_key, "ts": ts, "width": width, "height": height, "data": data}
        )
    return rows


def _generate_video(rng):
    """Generate clips for two cameras of a boat entering and leaving the inner basin, with some corrupt frames and labels."""
    positions = [[(abs(x) + 190, 100)] for x in range(-80, 81, 10)] + [[]] * 12
    frames = clip(positions, "cam_a", (400, 130)) + clip(
        positions, "cam_lost", (400, 130)
    )
    for row in rng.sample(frames, 6):
        row["data"] = rng.choice([None, row["data"][:-9], b""])
    labels = (
        label_rows(positions, "cam_a", "train")
        + label_rows(positions, "cam_lost", "test")
        + label_rows(positions[:1], "cam_new", None)
    )
    for row in rng.sample(labels, 9):
        row["boxes"] = rng.choice(
            [None, [None], [{"label": "boat", "x1": 5, "y1": 5, "x2": 5, "y2": 9}]]
        )
    return {"video_frames": frames, "frame_labels": labels}


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    points = [
        ("mouth", 250.0, 0.0),
        ("inner", 230.0, 260.0),
        ("inner", NAN, 1.0),
        (None, 9.0, None),
    ]
    calibration = [
        None,
        *({"expected_zone": zone, "x": x, "y": y} for zone, x, y in points),
    ]
    return {
        "harbors": [
            harbor(
                "hb_main",
                "Alder Quay",
                timezone="Europe/Madrid",
                ship_topic="alder-ships",
            ),
            harbor(
                "hb_2",
                LOCATIONS[4],
                timezone="Asia/Kathmandu",
                weather_topic="sur-weather",
            ),
            harbor(
                "hb_3", LOCATIONS[4], timezone="America/St_Johns", ship_topic="retired"
            ),
            harbor("hb_4", "Idle Basin"),
        ],
        "cameras": [
            {"camera_id": "cam_a", "harbor_id": None, "calibration": calibration},
            {
                "camera_id": "cam_b",
                "harbor_id": "",
                "calibration": calibration[1:2] * 2,
            },
            {
                "camera_id": "cam_c",
                "harbor_id": "hb_2",
                "location": "Cove",
                "calibration": [],
            },
            {"camera_id": "cam_lost", "harbor_id": "hb_gone", "location": "Cove"},
        ],
        "zones": _generate_zones(),
        "frames": _generate_frames(rng),
        **_generate_camera_output(rng),
        "ship_events": _generate_archive(rng, _random_ship_event),
        "weather_readings": _generate_archive(rng, _random_reading),
        "ship_log": _generate_log(rng, _random_ship_event, "track_id"),
        "weather_log": _generate_log(rng, _random_reading, "weather_code"),
        "weather_responses": _generate_responses(rng),
        **_generate_video(rng),
    }
