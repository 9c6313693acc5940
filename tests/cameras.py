"""Test data for scripted boat tracks, seen by a camera with the inner basin on the left and the mouth next to it.

A script has one character per frame: `M` in the mouth, `I` in the inner basin, `U` in neither, `-` not detected.
"""

import re

from tests.support import at, harbor, table
from wakeline.jobs.crossings import Site

_FOOT_POINTS = {"I": (95, 95), "M": (105, 95), "U": (100, 105)}


def rectangular_zone(camera_id, zone, left, right):
    corners = [(left, 0), (right, 0), (right, 100), (left, 100)]
    return {
        "camera_id": camera_id,
        "zone": zone,
        "vertices": [{"x": x, "y": y} for x, y in corners],
    }


def site_rows(camera_ids=("cam",)):
    """Build rows for the zones, cameras and harbors tables. Only the first camera is registered."""
    x_ranges = {"inner": (0, 100), "mouth": (100, 200)}
    return {
        "zones": [
            rectangular_zone(camera_id, zone, *x_ranges[zone])
            for camera_id in camera_ids
            for zone in x_ranges
        ],
        "cameras": [
            {
                "camera_id": camera_ids[0],
                "calibration": [{"expected_zone": "mouth", "x": 5.0, "y": 5.0}],
            }
        ],
        "harbors": [harbor("hb_main", "Cove", ship_topic="cove-ships")],
    }


def make_site(spark, camera_ids=("cam",)):
    return Site(
        **{
            name: table(spark, name, rows)
            for name, rows in site_rows(camera_ids).items()
        }
    )


def tick_rows(ticks, camera_id="cam", failed=()):
    frame = {"camera_id": camera_id, "width": 640, "height": 360}
    return [
        {
            **frame,
            "tick": n,
            "ts": at(seconds=n / 10),
            "error": "timeout" if n in failed else None,
        }
        for n in ticks
    ]


def detection(det_id, tick, corners, score=0.9, camera_id="cam"):
    box = dict(zip(("x1", "y1", "x2", "y2"), map(float, corners), strict=True))
    metadata = {
        "det_id": det_id,
        "camera_id": camera_id,
        "tick": tick,
        "tile_x": 0,
        "tile_y": 0,
    }
    return {**metadata, **box, "score": score, "class_id": 8}


def box_rows(scripts, camera_id="cam", tick_step=1, first_id=0):
    """Build `track_boxes` rows with one track per script. Rows from a single script are also valid `detections`."""
    rows = []
    for track_id, script in enumerate(scripts):
        for frame, zone_code in enumerate(script):
            if zone_code in _FOOT_POINTS:
                x, y = _FOOT_POINTS[zone_code]
                box = detection(
                    first_id + len(rows),
                    frame * tick_step,
                    (x - 30, y - 60, x + 30, y),
                    0.9,
                    camera_id,
                )
                rows.append(box | {"track_id": track_id})
    return rows


def expected_events(scripts):
    """Return the expected `(frame, track_id, event)` tuples by pattern matching on scripts of equal length."""
    events = []
    for track_id, script in enumerate(scripts):
        events += [
            (match.end() - 1, track_id, "enter")
            for match in re.finditer(r"(?<![MIU])U*M[MU]*I", script)
        ]
        events += [
            (match.end(), track_id, "exit")
            for match in re.finditer(r"IU*M[MU]*(?=-)", script)
        ]
    return sorted(events)
