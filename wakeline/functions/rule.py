"""The six-condition weather suitability rule for small craft."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, when

from wakeline.functions.columns import nan_to_null

# WMO codes for fog, freezing drizzle and rain, snow, violent showers and thunderstorms.
SEVERE_CODES = (45, 48, 56, 57, 66, 67, 71, 73, 75, 77, 82, 85, 86, 95, 96, 99)


@dataclass(frozen=True)
class SmallCraftLimits:
    """Weather thresholds in the same units as the readings (no conversion). A value equal to its threshold passes."""

    max_wave: float = 0.6
    max_wind: float = 10.0
    max_gust: float = 15.0
    min_visibility: float = 5000.0
    max_precipitation: float = 0.1
    severe_codes: tuple[int, ...] = SEVERE_CODES

    def violations(self) -> dict[str, Column]:
        """Map each checked column to its violation predicate. Null and NaN evaluate to null, so they never fail."""
        return {
            "wave_height": nan_to_null("wave_height") > self.max_wave,
            "wind_speed_10m": nan_to_null("wind_speed_10m") > self.max_wind,
            "wind_gusts_10m": nan_to_null("wind_gusts_10m") > self.max_gust,
            "visibility": nan_to_null("visibility") < self.min_visibility,
            "precipitation": nan_to_null("precipitation") > self.max_precipitation,
            "weather_code": col("weather_code").isin(*self.severe_codes),
        }

    def label(self) -> Column:
        """Return 0 if any condition is violated; otherwise 1, or null if the weather code is missing."""
        has_violation = reduce(or_, self.violations().values())
        return when(has_violation, 0).when(isnotnull("weather_code"), 1).cast("long")


DEFAULT_LIMITS = SmallCraftLimits()
