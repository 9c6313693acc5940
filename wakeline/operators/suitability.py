"""Label hours by small-craft suitability and compare the labels with departures.

Steps after `label_hours` use one row per location and hour, so per-location windows grow only with the time range.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    inline,
    lead,
    row_number,
    size,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from wakeline.functions.columns import nan_to_null, sums
from wakeline.functions.rule import DEFAULT_LIMITS, SmallCraftLimits
from wakeline.functions.times import HOUR, period_number, utc_hour
from wakeline.operators.events import filter_with_time_and_location
from wakeline.operators.traffic import HOUR_KEY, hourly_departures
from wakeline.operators.weather import weather_by_hour
from wakeline.plans.joins import skew_safe_lookup_join

MEASUREMENTS = (
    "wave_height",
    "wind_speed_10m",
    "wind_gusts_10m",
    "visibility",
    "precipitation",
    "temperature_2m",
)
HOUR_WEATHER = (*MEASUREMENTS, "weather_code", "day_or_night")
DEPARTURE_COLUMNS = ("ts", "location", "track_id", "zone_from", "zone_to")
DEPARTURE_WEATHER = tuple(name for name in HOUR_WEATHER if name != "temperature_2m")


def label_readings(
    readings: DataFrame, limits: SmallCraftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add `is_day` and the rule-based label `rule_suitable`."""
    return readings.withColumns(
        {
            "is_day": expr("bigint(day_or_night <=> 'day')"),
            "rule_suitable": limits.label(),
        }
    )


def label_hours(
    readings: DataFrame, limits: SmallCraftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Label each hour and location using its latest reading."""
    return label_readings(
        weather_by_hour(readings, HOUR_WEATHER).drop("seq", "ts"), limits
    )


def with_traffic(hours: DataFrame, events: DataFrame) -> DataFrame:
    """Left join `departures` and `arrivals` onto hourly weather. Traffic in hours without weather is dropped."""
    return hours.join(hourly_departures(events), HOUR_KEY, "left").fillna(
        0, ["departures", "arrivals"]
    )


def observed_hours(
    readings: DataFrame, events: DataFrame, limits: SmallCraftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the input for the reports below: labeled hours with a non-null time and location, plus traffic counts."""
    return with_traffic(
        label_hours(filter_with_time_and_location(readings), limits), events
    )


def suitable_hours(hours: DataFrame, label_col: str = "rule_suitable") -> DataFrame:
    """Filter to hours marked suitable in `label_col`, which holds the rule-based label or a model prediction."""
    return hours.filter(col(label_col) == 1)


def suitable_departures(
    events: DataFrame,
    hours: DataFrame,
    label_col: str = "rule_suitable",
    add_weather: bool = False,
) -> DataFrame:
    """Return exit events in suitable hours, keeping their existing weather columns.

    If `add_weather` is set, missing weather columns are joined from `hours`.
    """
    missing_cols = [
        name for name in DEPARTURE_WEATHER if add_weather and name not in events.columns
    ]
    exits = events.filter("event = 'exit'").withColumn("hour", utc_hour())
    matched = skew_safe_lookup_join(
        exits,
        suitable_hours(hours, label_col).select(*HOUR_KEY, *missing_cols),
        HOUR_KEY,
        "inner",
    )
    return matched.select(
        *(
            name
            for name in DEPARTURE_COLUMNS + DEPARTURE_WEATHER
            if name in matched.columns
        )
    )


def suitability_summary(
    hours: DataFrame, label_col: str = "rule_suitable"
) -> DataFrame:
    """Summarize suitable and unsuitable hours per location, with their departure rates and the rate ratio (`lift`)."""
    is_suitable = col(label_col) == 1
    summary = hours.groupBy("location").agg(
        count("*").alias("hours"),
        count_if(is_suitable).alias("suitable_hours"),
        count_if(~is_suitable).alias("unsuitable_hours"),
        avg(when(is_suitable, col("departures"))).alias("suitable_rate"),
        avg(when(~is_suitable, col("departures"))).alias("unsuitable_rate"),
    )
    return summary.selectExpr(
        "location",
        "hours",
        "suitable_hours",
        "unsuitable_hours",
        "least(suitable_hours, 1) + least(unsuitable_hours, 1) AS labels",
        "suitable_rate",
        "unsuitable_rate",
        "try_divide(suitable_rate, unsuitable_rate) AS lift",
    )


def unsuitable_causes(
    hours: DataFrame, limits: SmallCraftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count hours and departures per location and rule violation; `sole_hours` counts hours with no other violation."""
    causes = array(
        *(
            when(is_violated, cause)
            for cause, is_violated in limits.violations().items()
        )
    )
    return (
        hours.withColumn("causes", array_compact(causes))
        .withColumn("cause", explode("causes"))
        .groupBy("location", "cause")
        .agg(
            count("*").alias("hours"),
            count_if(size("causes") == 1).alias("sole_hours"),
            *sums("departures"),
        )
    )


def suitable_spells(hours: DataFrame) -> DataFrame:
    """Find runs of consecutive suitable hours; `ended_by` is `weather` if the next is unsuitable, else `no_data`."""
    hour_window = Window.partitionBy("location").orderBy("hour_no")
    return (
        hours.withColumn("hour_no", period_number(HOUR, "hour"))
        .withColumn(
            "next_bad_no",
            lead(expr("if(rule_suitable = 0, hour_no, NULL)")).over(hour_window),
        )
        .filter("rule_suitable = 1")
        .withColumn("spell", col("hour_no") - row_number().over(hour_window))
        .groupBy("location", "spell")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("hours"),
            F.sum("is_day").alias("daylight_hours"),
            F.sum("departures").alias("departures"),
            expr(
                "if(bool_or(next_bad_no = hour_no + 1), 'weather', 'no_data') AS ended_by"
            ),
        )
        .drop("spell")
    )


def sweep_limits(
    hours: DataFrame,
    wave_limits_cm: Sequence[int] = (40, 60, 80, 100, 120),
    wind_limits: Sequence[int] = (8, 10, 12, 14),
    limits: SmallCraftLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count suitable hours and their departures over a grid of wave and wind limits, scaling the gust limit with wind.

    The wave and wind limits are checked independently, so all combinations are counted in a single pass.
    """
    gust_ratio = limits.max_gust / limits.max_wind
    waves_only = replace(limits, max_wind=inf, max_gust=inf)
    wind_only = replace(limits, max_wave=inf)
    rules = {
        f"wave_{cm}": replace(waves_only, max_wave=cm / 100) for cm in wave_limits_cm
    }
    rules |= {
        f"wind_{wind}": replace(wind_only, max_wind=wind, max_gust=gust_ratio * wind)
        for wind in wind_limits
    }
    counts_by_labels = (
        hours.withColumns({name: rule.label() for name, rule in rules.items()})
        .groupBy(*rules)
        .agg(count("*").alias("hours"), *sums("departures"))
    )
    grid_aggs = (expr(f"""struct(
                {cm} AS wave_limit_cm,
                {wind} AS wind_limit,
                coalesce(sum(hours * wave_{cm} * wind_{wind}), 0) AS suitable_hours,
                coalesce(sum(departures * wave_{cm} * wind_{wind}), 0) AS departures
            )""") for cm, wind in product(wave_limits_cm, wind_limits))
    return (
        counts_by_labels.agg(
            array(*grid_aggs).alias("settings"),
            F.sum("departures").alias("all_departures"),
        )
        .select(inline("settings"), "all_departures")
        .withColumn("departure_share", try_divide("departures", "all_departures"))
        .drop("all_departures")
    )


def weather_traffic_correlation(hours: DataFrame) -> DataFrame:
    """Compute each measurement's Pearson correlation with hourly departures and least-squares slope, per location."""
    both_have_variance = expr("min(x) < max(x) AND min(y) < max(y)")
    covariance = when(both_have_variance, covar_pop("x", "y"))
    return (
        hours.unpivot(
            ["location", "departures"], list(MEASUREMENTS), "measure", "value"
        )
        .withColumn("x", nan_to_null("value"))
        .withColumn("y", expr("if(x IS NULL, NULL, departures)"))
        .groupBy("location", "measure")
        .agg(
            count("x").alias("hours"),
            try_divide(covariance, stddev_pop("x") * stddev_pop("y")).alias(
                "correlation"
            ),
            try_divide(covariance, var_pop("x")).alias("slope"),
        )
    )
