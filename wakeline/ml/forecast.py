"""Hourly departure forecasting.

Expected departures are a location's hour-of-day baseline multiplied by weather and weekend factors. The baseline
is an aggregate, so it scales with the number of locations. The factors are shared by all locations and come from
a Poisson regression with the log of the baseline as its offset.
"""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    expr,
    lit,
    log,
    map_from_entries,
    struct,
    transform_values,
    unix_micros,
    when,
)

from wakeline.functions.times import DAY, micros, utc_timestamp_ntz
from wakeline.plans.scratch import materialize

# Indicator features for the regression. They are always 0 or 1, so missing measurements need no imputation.
_INDICATORS = {
    "suitable": "rule_suitable <=> 1",
    "unsuitable": "rule_suitable <=> 0",
    "weekend": "weekday(clock) >= 5",
    "daylight": "day_or_night <=> 'day'",
}

# Baseline smoothing: the weight of each adjacent hour, and the prior weight (in hours) of the location mean.
_NEIGHBOUR_WEIGHT = 0.5
_PRIOR_HOURS = 0.5


def _fit_hourly_baseline(train_df: DataFrame) -> DataFrame:
    """Compute each location's mean departures (`baseline`) and a map of hour of day to smoothed mean (`by_hour`)."""

    def smoothed_mean(_: Column, totals: Column) -> Column:
        return (totals["departures"] + col("baseline") * _PRIOR_HOURS) / (
            totals["hours"] + _PRIOR_HOURS
        )

    weight = when(col("shift") == 0, 1.0).otherwise(_NEIGHBOUR_WEIGHT)
    totals_by_hour = map_from_entries(
        collect_list(struct("hour_of_day", struct("departures", "hours")))
    )
    return (
        train_df.withColumn("shift", expr("explode(array(-1, 0, 1))"))
        .groupBy("location", expr("pmod(hour(clock) + shift, 24) AS hour_of_day"))
        .agg(
            F.sum(weight * col("departures")).alias("departures"),
            F.sum(weight).alias("hours"),
        )
        .groupBy("location")
        .agg(
            (F.sum("departures") / F.sum("hours")).alias("baseline"),
            totals_by_hour.alias("slots"),
        )
        .select(
            "location",
            "baseline",
            transform_values("slots", smoothed_mean).alias("by_hour"),
        )
    )


def _fit_poisson_factor(train_df: DataFrame) -> Column:
    """Fit a Poisson regression on the indicators and return the multiplier for the hourly baseline (`usual`).

    Sums per indicator combination are sufficient statistics, so the model is fitted on those few aggregated rows.
    """
    totals = train_df.groupBy(*_INDICATORS).agg(
        F.sum("departures").alias("label"), F.sum("usual").alias("usual")
    )
    valid_totals = materialize(totals.filter("usual > 0").coalesce(1))
    if valid_totals.isEmpty():
        return lit(1.0)
    examples = valid_totals.withColumns(
        {"features": array_to_vector(array(*_INDICATORS)), "offset": log("usual")}
    )
    model = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", regParam=1e-4, tol=1e-4
    ).fit(examples)
    # Round away floating-point summation noise so that predictions are deterministic.
    weights = dict(
        zip(_INDICATORS, model.coefficients.toArray().round(4).tolist(), strict=True)
    )
    return exp(
        sum(
            (col(name) * weight for name, weight in weights.items()),
            lit(round(model.intercept, 4)),
        )
    )


def forecast_departures(hours: DataFrame, horizon: timedelta = 3 * DAY) -> DataFrame:
    """Hold out the last `horizon` of `observed_hours`, train on the rest and predict the held-out hours.

    Returns the actual `departures`, the location's training mean as `baseline`, and `predicted`.
    """
    indicators = (
        expr(condition).cast("int").alias(name)
        for name, condition in _INDICATORS.items()
    )
    with_utc_time = hours.withColumn("clock", utc_timestamp_ntz("hour"))
    hours = materialize(
        with_utc_time.select("hour", "location", "departures", "clock", *indicators)
    )
    latest_micros = hours.agg(F.max(unix_micros("hour"))).first()[0] or 0
    is_training = unix_micros("hour") <= latest_micros - micros(horizon)

    with_baseline = (
        hours.join(
            materialize(_fit_hourly_baseline(hours.filter(is_training))),
            "location",
            "left",
        )
        .fillna({"baseline": 0.0})
        .withColumn(
            "usual", expr("coalesce(try_element_at(by_hour, hour(clock)), baseline)")
        )
    )
    predicted = col("usual") * _fit_poisson_factor(with_baseline.filter(is_training))
    test_df = with_baseline.filter(~is_training)
    return test_df.select(
        "hour", "location", "departures", "baseline", predicted.alias("predicted")
    )
