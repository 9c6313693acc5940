"""A colour-histogram boat detector trained on ground-truth bounding boxes."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, percentile

from wakeline.functions.columns import sums
from wakeline.functions.geometry import area
from wakeline.ml.detectors import NoPositiveExamplesError, find_connected_regions
from wakeline.operators.detections import BOAT_CLASS
from wakeline.operators.pictures import Box, map_images
from wakeline.sources import files

_LEVELS = 16
_COLOURS = _LEVELS**3
_BLUR_LEVELS = 0.5
# Minimum region size, as a fraction of the 5th-percentile ground-truth box area.
_MIN_FILL_RATIO = 0.2


def _quantize_colours(picture: np.ndarray) -> np.ndarray:
    levels = (picture // (256 // _LEVELS)).astype(np.uint16)
    return (levels[..., 0] * _LEVELS + levels[..., 1]) * _LEVELS + levels[..., 2]


def _count_colours(
    picture: np.ndarray, boats: list[dict]
) -> Iterator[tuple[int, int, int]]:
    """Yield (colour, pixels inside ground-truth boxes, total pixels) for each quantized colour in the image."""
    colours = _quantize_colours(picture)
    boat_mask = np.zeros(picture.shape[:2], bool)
    for boat in boats:
        boat_mask[
            max(boat["y1"], 0) : max(boat["y2"], 0),
            max(boat["x1"], 0) : max(boat["x2"], 0),
        ] = True
    boat_counts, total_counts = (
        np.bincount(pixels, minlength=_COLOURS)
        for pixels in (colours[boat_mask], colours.ravel())
    )
    return (
        (colour, boat_counts[colour], total_counts[colour])
        for colour in np.flatnonzero(total_counts)
    )


def _smooth_histogram(counts: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing so that unseen colours are scored like the nearest observed ones."""
    levels = np.arange(_LEVELS)
    kernel = np.exp(-0.5 * ((levels[:, None] - levels) / _BLUR_LEVELS) ** 2)
    return np.einsum(
        "ai,bj,ck,ijk->abc",
        kernel,
        kernel,
        kernel,
        counts.reshape([_LEVELS] * 3),
        optimize=True,
    ).ravel()


@dataclass(frozen=True)
class ColourDetector:
    """Detects connected regions of at least `min_pixels` whose colours occur mostly inside boat boxes.

    `percentages` holds each colour's boat probability in percent. A box's score is the mean probability of its
    boat-coloured pixels.
    """

    percentages: bytes
    min_pixels: int

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "ColourDetector":
        """Train on all pixels of valid packed frames with ground-truth `boats`.

        Raises `NoPositiveExamplesError` if no valid frame contains an annotated boat.
        """
        schema = "colour int, inside bigint, pixels bigint"
        counts_df = map_images(
            labelled_df, _count_colours, schema, packed=True, given=["boats"]
        ).filter("refusal IS NULL")
        counts = np.zeros((2, _COLOURS))
        for colour, *totals in (
            counts_df.groupBy("colour").agg(*sums("inside", "pixels")).collect()
        ):
            counts[:, colour] = totals
        if not counts[0].any():
            raise NoPositiveExamplesError(
                "No boat is drawn on any valid training frame"
            )
        probabilities = _smooth_histogram(counts[0]) / np.maximum(
            _smooth_histogram(counts[1]), np.finfo(float).tiny
        )
        p5_area = (
            labelled_df.select(explode("boats").alias("boat"))
            .agg(percentile(area("boat"), 0.05))
            .first()[0]
        )
        return cls(
            np.rint(100 * probabilities).astype(np.uint8).tobytes(),
            max(int(_MIN_FILL_RATIO * p5_area), 1),
        )

    def __call__(self, tile: np.ndarray) -> Iterator[Box]:
        percentages = np.frombuffer(self.percentages, np.uint8).take(
            _quantize_colours(tile)
        )
        for x1, y1, x2, y2, _ in find_connected_regions(
            percentages > 50, self.min_pixels
        ):
            box_percentages = percentages[y1:y2, x1:x2]
            yield x1, y1, x2, y2, box_percentages[
                box_percentages > 50
            ].mean() / 100, BOAT_CLASS

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, overwriting any existing file."""
        payload = {"percentages": list(self.percentages), "min_pixels": self.min_pixels}
        files.write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ColourDetector":
        payload = json.loads(files.read_text(spark, path))
        return cls(bytes(payload["percentages"]), payload["min_pixels"])
