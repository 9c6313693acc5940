"""Feature preparation and train/test splitting for the suitability model."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.functions.columns import nan_to_null
from wakeline.operators.suitability import MEASUREMENTS
from wakeline.plans.ordered import SlicedWindow, earlier

FEATURES = (*MEASUREMENTS, "weather_code", "is_day")
LABEL = "rule_suitable"
SEED = 42
TEST_FRACTION = Decimal("0.25")

# The suitability rule treats missing measurements as passing, so impute them with values for a calm, clear night.
CALM_WEATHER_DEFAULTS = {
    "wave_height": 0.0,
    "wind_speed_10m": 0.0,
    "wind_gusts_10m": 0.0,
    "visibility": 50_000.0,
    "precipitation": 0.0,
    "temperature_2m": 15.0,
    "weather_code": 0.0,
    "is_day": 0.0,
}

_DRAW_SLICE_BITS = 12


def require_features(df: DataFrame, features: Sequence[str] = FEATURES) -> None:
    """Raise a `ValueError` listing any missing feature columns."""
    if missing := [name for name in features if name not in df.columns]:
        raise ValueError(f"The weather lacks the feature columns {', '.join(missing)}")


def labelled_examples(hours: DataFrame) -> DataFrame:
    """Return labelled hours with features cast to double. NaN is converted to null; nulls are not imputed."""
    require_features(hours)
    features = (nan_to_null(name).alias(name) for name in FEATURES)
    return hours.filter(isnotnull(LABEL)).select("hour", "location", *features, LABEL)


def draw(seed: int = SEED) -> Column:
    """Return a seeded pseudo-random hash of hour and location, independent of row order and partitioning."""
    return xxhash64(lit(seed), "hour", "location")


def stratified_split(
    examples: DataFrame, test_fraction: Decimal = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` column: `test` for exactly `test_fraction` of each label's rows (rounded up), otherwise `train`.

    Rows are ranked by their `draw` hash within each label. Hash ranges form the slices that distribute the ranking.
    """
    rank_window = SlicedWindow([LABEL], "slice", ["draw", "hour", "location"])
    hashed = examples.withColumns(
        {"draw": draw(seed), "slice": shiftright(draw(seed), 64 - _DRAW_SLICE_BITS)}
    )
    with_counts = rank_window.carry(
        hashed,
        rows_before=F.sum(count("*")).over(earlier(rank_window.slices)),
        label_rows=F.sum(count("*")).over(Window.partitionBy(LABEL)),
    )
    rank = row_number().over(rank_window.rows) + zeroifnull("rows_before")
    split = when(rank <= ceil(col("label_rows") * test_fraction), "test").otherwise(
        "train"
    )
    return with_counts.select(*examples.columns, split.alias("split"))


def split_sizes() -> list[Column]:
    """Return aggregate expressions for `train_size` and `test_size`."""
    return [
        count_if(col("split") == split).alias(f"{split}_size")
        for split in ("train", "test")
    ]
