"""Boat detectors for `wakeline.operators.pictures.detect_objects`. Any callable with the same signature works."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from wakeline.operators.detections import BOAT_CLASS
from wakeline.operators.pictures import Box, Tiling, map_images
from wakeline.plans.graphs import merge_component_labels
from wakeline.plans.scratch import materialize

BRIGHT_LEVEL = 200

_LEVEL_STEP = 8
_STEPS = 256 // _LEVEL_STEP
_MIN_CONTRAST = 24


class NoPositiveExamplesError(ValueError):
    """Raised when the training data contains no boats."""


def _whiteness(tile: np.ndarray) -> np.ndarray:
    """Return each pixel's minimum channel value, which is high for a white hull but not for coloured water."""
    return np.minimum(np.minimum(tile[..., 0], tile[..., 1]), tile[..., 2])


def bright_box(tile: np.ndarray) -> Iterator[Box]:
    """Baseline detector: yield one bounding box around all bright pixels, scored by its fill ratio."""
    bright_mask = _whiteness(tile) >= BRIGHT_LEVEL
    rows = np.flatnonzero(bright_mask.any(axis=1))
    columns = np.flatnonzero(bright_mask.any(axis=0))
    if rows.size:
        x1 = columns[0]
        y1 = rows[0]
        x2 = columns[-1] + 1
        y2 = rows[-1] + 1
        yield x1, y1, x2, y2, np.count_nonzero(bright_mask) / (
            (x2 - x1) * (y2 - y1)
        ), BOAT_CLASS


def find_connected_regions(
    mask: np.ndarray, min_pixels: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the bounding box and pixel count of each 4-connected component of `mask` with at least `min_pixels`."""
    if np.count_nonzero(mask) < min_pixels:
        return
    stride = mask.shape[1] + 1
    starts, stops = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    # Runs in adjacent rows are connected if the start of one, shifted up or down a row, falls within the other.
    shifted_starts = np.concatenate([starts - stride, starts + stride])
    candidate_runs = stops.searchsorted(shifted_starts, "right").clip(
        max=len(stops) - 1
    )
    connected = np.flatnonzero(
        (starts[candidate_runs] <= shifted_starts)
        & (shifted_starts < stops[candidate_runs])
    )
    labels = merge_component_labels(
        np.arange(len(starts)), connected % len(starts), candidate_runs[connected]
    )
    sizes = np.bincount(labels, stops - starts).astype(int)
    for label in np.flatnonzero(sizes >= min_pixels):
        (rows, lefts), rights = (
            np.divmod(starts[labels == label], stride),
            stops[labels == label] % stride,
        )
        yield lefts.min(), rows[0], rights.max(), rows[-1] + 1, sizes[label]


def bright_patches(tile: np.ndarray, min_pixels: int = 50) -> Iterator[Box]:
    """Like `bright_box`, but yield one box per connected bright region. `min_pixels` filters out sea foam."""
    # Images are mostly water, so crop first: excluding whole rows and columns is far cheaper than splitting channels.
    rows = np.flatnonzero(tile.max(axis=(1, 2), initial=0) >= BRIGHT_LEVEL)
    if not rows.size:
        return
    top, crop = rows[0], tile[rows[0] : rows[-1] + 1]
    left, right = np.nonzero(crop.max(axis=0) >= BRIGHT_LEVEL)[0][[0, -1]]
    for x1, y1, x2, y2, n_pixels in find_connected_regions(
        _whiteness(crop[:, left : right + 1]) >= BRIGHT_LEVEL, min_pixels
    ):
        yield left + x1, top + y1, left + x2, top + y2, n_pixels / (
            (x2 - x1) * (y2 - y1)
        ), BOAT_CLASS


def _pixel_features(picture: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the denoised whiteness of each pixel (`solid`) and the background whiteness of each row (`water`).

    Denoising is a 2 x 2 morphological opening, which preserves hulls and removes glints. The background is estimated
    per row because the shade of the water changes with distance.
    """
    whiteness = _whiteness(picture)
    vertical_min = np.minimum(whiteness[:-1], whiteness[1:])
    eroded = np.pad(np.minimum(vertical_min[:, :-1], vertical_min[:, 1:]), 1)
    vertical_max = np.maximum(eroded[:-1], eroded[1:])
    quartile_index = whiteness.shape[1] // 4
    return (
        np.maximum(vertical_max[:, :-1], vertical_max[:, 1:]),
        np.sort(whiteness, kind="stable")[:, quartile_index, None],
    )


def _feature_histogram(picture: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield (solid, water, pixel count) for each non-empty bin of `_pixel_features`, with bin width `_LEVEL_STEP`."""
    solid, water = (
        feature.astype(np.uint16) // _LEVEL_STEP for feature in _pixel_features(picture)
    )
    counts = np.bincount((solid * _STEPS + water).ravel())
    for bin_index in np.flatnonzero(counts).tolist():
        yield bin_index // _STEPS * _LEVEL_STEP, bin_index % _STEPS * _LEVEL_STEP, int(
            counts[bin_index]
        )


def _otsu_contrast_threshold(pixels_by_contrast: dict[int, int]) -> float:
    """Return the contrast threshold from Otsu's method (1979), with a lower bound of `_MIN_CONTRAST`.

    Raises `NoPositiveExamplesError` if the contrast is uniform or never exceeds that bound.
    """
    contrasts, counts = (
        np.array(sorted(pixels_by_contrast.items()), float).reshape(-1, 2).T
    )
    if len(contrasts) < 2 or contrasts[-1] <= _MIN_CONTRAST:
        raise NoPositiveExamplesError(
            "Nothing in these frames is lighter than the water around it"
        )
    cum_counts = np.cumsum(counts)[:-1]
    cum_sums = np.cumsum(counts * contrasts)[:-1]
    low_means = cum_sums / cum_counts
    high_means = (counts @ contrasts - cum_sums) / (counts.sum() - cum_counts)
    best_split = np.argmax(
        cum_counts * (counts.sum() - cum_counts) * (high_means - low_means) ** 2
    )
    return max(float(low_means[best_split] + high_means[best_split]) / 2, _MIN_CONTRAST)


def _find_blob_boxes(
    mask: np.ndarray, x: int = 0, y: int = 0
) -> Iterator[tuple[int, int, int, int]]:
    """Yield blob bounding boxes by recursively splitting `mask` at empty rows and columns (XY-cut)."""
    rows, columns = (
        np.flatnonzero(
            np.diff(mask.any(axis=axis), prepend=False, append=False)
        ).reshape(-1, 2)
        for axis in (1, 0)
    )
    if len(rows) > 1:
        for top, bottom in rows:
            yield from _find_blob_boxes(mask[top:bottom], x, y + top)
    elif len(columns) > 1:
        for left, right in columns:
            yield from _find_blob_boxes(mask[:, left:right], x + left, y)
    elif len(rows):
        yield x + columns[0, 0], y + rows[0, 0], x + columns[0, 1], y + rows[0, 1]


@dataclass(frozen=True)
class PixelDetector:
    """Classifies pixels as hull or water by logistic regression. A box's score is its hull pixels' mean probability."""

    solid_weight: float
    water_weight: float
    intercept: float
    min_pixels: int = 9

    @classmethod
    def fit(
        cls, frames_df: DataFrame, exposures: Sequence[float] = (1.0, 0.7, 0.5)
    ) -> "PixelDetector":
        """Train on all pixels of unlabelled frames, or raise `NoPositiveExamplesError` if no hull pixels are found.

        Pixels are pseudo-labelled as hull if their denoised contrast with the water exceeds the Otsu threshold. The
        examples are augmented with lower `exposures` so that the model also detects dimmer boats.
        """
        histograms_df = map_images(
            frames_df.select("width", "height", "data"),
            _feature_histogram,
            "solid int, water int, n long",
        )
        counts_df = materialize(
            histograms_df.groupBy("solid", "water")
            .agg(F.sum("n").alias("n"))
            .coalesce(1)
        )
        contrast = expr("greatest(solid - water, 0)")
        is_hull = contrast > _otsu_contrast_threshold(
            dict(counts_df.groupBy(contrast).agg(F.sum("n")).collect())
        )
        class_counts = dict(counts_df.groupBy(is_hull).agg(F.sum("n")).collect())

        train_df = counts_df.withColumn(
            "exposure", explode(lit(list(exposures)))
        ).select(
            array_to_vector(expr("array(solid * exposure, water * exposure)")).alias(
                "features"
            ),
            is_hull.cast("double").alias("label"),
            (
                col("n")
                / when(is_hull, class_counts[True]).otherwise(class_counts[False])
            ).alias("share_of_class"),
        )
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="share_of_class", regParam=1.0, tol=0.01
        )
        model = regression.fit(train_df)
        return cls(
            *model.coefficients.toArray().round(6).tolist(), round(model.intercept, 6)
        )

    def __call__(self, tile: np.ndarray) -> Iterator[Box]:
        solid, water = _pixel_features(tile)
        logits = solid * np.float32(self.solid_weight) + (
            water * np.float32(self.water_weight) + self.intercept
        )
        for x1, y1, x2, y2 in _find_blob_boxes(logits > 0):
            box_logits = logits[y1:y2, x1:x2]
            hull_logits = box_logits[box_logits > 0]
            if hull_logits.size >= self.min_pixels:
                yield x1, y1, x2, y2, np.mean(
                    1 / (1 + np.exp(-hull_logits))
                ), BOAT_CLASS


class OnnxDetector:
    """Runs a trained ONNX model, loaded once per task from a path that every executor can read.

    The model takes RGB values in [0, 1] with shape (1, 3, size, size) and returns shape (1, 4 + classes, boxes):
    centre, width and height in pixels, then one score per class. Non-maximum suppression is left to
    `suppress_overlapping_boxes`.
    """

    def __init__(
        self, path: str, size: int = Tiling.size, min_score: float = 0.1
    ) -> None:
        self.path = path
        self.size = size
        self.min_score = min_score
        self._session = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_session": None}

    def __call__(self, tile: np.ndarray) -> Iterator[Box]:
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(self.path, options)
        height, width = tile.shape[:2]
        padded = np.zeros((1, 3, self.size, self.size), np.float32)
        padded[0, :, :height, :width] = tile[..., ::-1].transpose(2, 0, 1) / 255
        candidates = self._session.run(
            None, {self._session.get_inputs()[0].name: padded}
        )[0][0].T
        for candidate in candidates[candidates[:, 4:].max(axis=1) >= self.min_score]:
            centre = candidate[:2]
            half_size = candidate[2:4] / 2
            scores = candidate[4:]
            corners = np.clip(
                [*(centre - half_size), *(centre + half_size)], 0, [width, height] * 2
            )
            yield *corners, scores.max(), scores.argmax()
