"""Synthetic video clips of compressed frames. A clip is defined by the top-left corners of its boats in each frame."""

import zlib

import numpy as np

from tests.support import at

BOAT_WIDTH, BOAT_HEIGHT = 40, 16
WHITE = (230, 230, 230)
RED = (40, 40, 190)
WATER = (130, 90, 40)


def clip(boat_positions, camera_id="cam", size=(640, 360), hull=WHITE, water=WATER):
    """Build `video_frames` rows at five frames per second."""
    rows = []
    for frame_no, corners in enumerate(boat_positions):
        image = np.full((size[1], size[0], 3), water, np.uint8)
        for x, y in corners:
            image[y : y + BOAT_HEIGHT, x : x + BOAT_WIDTH] = hull
        frame = {
            "camera_id": camera_id,
            "frame_no": frame_no,
            "ts": at(seconds=frame_no / 5),
        }
        rows.append(
            {
                **frame,
                "width": size[0],
                "height": size[1],
                "data": zlib.compress(image.tobytes(), 1),
            }
        )
    return rows


def label_rows(boat_positions, camera_id="cam", split="train"):
    """Build `frame_labels` rows with a bounding box for each boat."""

    def make_box(x, y):
        return {
            "label": "boat",
            "x1": x,
            "y1": y,
            "x2": x + BOAT_WIDTH,
            "y2": y + BOAT_HEIGHT,
        }

    return [
        {
            "camera_id": camera_id,
            "frame_no": frame_no,
            "split": split,
            "boxes": [make_box(*xy) for xy in corners],
        }
        for frame_no, corners in enumerate(boat_positions)
    ]
