"""Reports on camera activity and detector performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    percentile_approx,
)

from wakeline.functions.columns import sums
from wakeline.functions.times import MINUTE, period_start, utc_day, utc_hour
from wakeline.operators.detections import extract_boat_boxes
from wakeline.operators.episodes import with_episode
from wakeline.operators.pictures import FRAMES_PER_SECOND
from wakeline.operators.registry import with_camera_locations
from wakeline.operators.ticks import FRAME_KEY
from wakeline.operators.traffic import HOUR_KEY, direction_counts
from wakeline.operators.zones import ZONES
from wakeline.plans.joins import skew_safe_lookup_join


def zone_headcounts(
    points: DataFrame, ticks: DataFrame, track_boxes: DataFrame
) -> DataFrame:
    """Compute the mean and maximum boats per frame in each zone, by minute, for each camera that runs a tracker."""
    minute = period_start(MINUTE).alias("minute")
    counts = points.groupBy(*FRAME_KEY, minute).agg(
        *(count_if(col("zone") == zone).alias(zone) for zone in ZONES)
    )
    valid_frames = ticks.filter("error IS NULL").select(
        "camera_id", minute, lit(True).alias("is_frame")
    )
    aggregates = [count("is_frame").alias("frames")]
    for zone in ZONES:
        aggregates += [
            (F.sum(zone) / count("is_frame")).alias(f"mean_{zone}"),
            F.max(zone).alias(f"max_{zone}"),
        ]
    combined = valid_frames.unionByName(counts, allowMissingColumns=True).fillna(
        0, ZONES
    )
    minute_stats = combined.groupBy("camera_id", "minute").agg(*aggregates)
    return skew_safe_lookup_join(
        minute_stats, track_boxes.select("camera_id").distinct(), ["camera_id"], "inner"
    )


def track_heatmap(points: DataFrame, cell_pixels: int = 32) -> DataFrame:
    """Count total points, points outside all zones and distinct episodes per camera and grid cell."""
    cell_cols = {
        f"cell_{axis}": floor(col(f"foot_{axis}") / cell_pixels).cast("int")
        for axis in "xy"
    }
    return (
        with_episode(points.withColumns(cell_cols), [*cell_cols, "zone"])
        .groupBy("camera_id", *cell_cols, "track_id", "first_tick")
        .agg(
            count("*").alias("points"),
            count_if(col("zone") == "unknown").alias("unzoned_points"),
        )
        .groupBy("camera_id", *cell_cols)
        .agg(*sums("points", "unzoned_points"), count("*").alias("episodes"))
    )


def crossings_by_weather(
    events: DataFrame, resolved_cameras: DataFrame, hours: DataFrame
) -> DataFrame:
    """Count arrivals and departures per camera and weather label in `hours` (`suitable`, `unsuitable`, `unknown`)."""
    hourly = events.groupBy("camera_id", utc_hour().alias("hour")).agg(
        *direction_counts()
    )
    weather = expr(
        "CASE rule_suitable WHEN 1 THEN 'suitable' WHEN 0 THEN 'unsuitable' ELSE 'unknown' END AS weather"
    )
    return (
        skew_safe_lookup_join(
            with_camera_locations(hourly, resolved_cameras),
            hours.select(*HOUR_KEY, "rule_suitable"),
            HOUR_KEY,
        )
        .groupBy("camera_id", weather, "location")
        .agg(
            F.sum("enters").alias("arrivals"),
            F.sum("exits").alias("departures"),
            count("*").alias("hours"),
        )
    )


def detector_health(
    ticks: DataFrame,
    detections: DataFrame,
    track_boxes: DataFrame,
    fps: int = FRAMES_PER_SECOND,
) -> DataFrame:
    """Count frames that failed, contained no boats or were too slow for the frame rate, per camera and UTC day."""
    boat_frames = (
        extract_boat_boxes(detections)
        .select(*FRAME_KEY)
        .union(track_boxes.select(*FRAME_KEY))
        .distinct()
    )
    return (
        ticks.join(boat_frames.withColumn("has_boat", lit(True)), FRAME_KEY, "left")
        .groupBy("camera_id", utc_day().alias("day"))
        .agg(
            count("*").alias("frames"),
            count("error").alias("failed_frames"),
            count_if(isnull("error") & isnull("has_boat")).alias("empty_frames"),
            count_if(col("inference_ms") > 1000 / fps).alias("slow_frames"),
            avg("inference_ms").alias("mean_ms"),
            F.max("inference_ms").alias("max_ms"),
        )
    )


def latency_quantiles(ticks: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute approximate detector latency quantiles per frame size, by UTC day and overall (null `day`).

    The relative rank error is at most `1 / accuracy`.
    """
    size_cols = ["width", "height"]
    quantiles = percentile_approx("inference_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        ticks.filter("inference_ms IS NOT NULL")
        .withColumn("day", utc_day())
        .groupingSets([[*size_cols, "day"], size_cols], *size_cols, "day")
        .agg(
            count("*").alias("n"),
            quantiles.alias("q"),
            F.max("inference_ms").alias("max_ms"),
        )
        .selectExpr(
            *size_cols,
            "day",
            "n",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
            "max_ms",
        )
    )
