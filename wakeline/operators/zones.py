"""Point-in-polygon classification against each camera's zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, coalesce, expr, first, lit, posexplode, when

from wakeline.functions.geometry import polygon_contains, polygon_outline
from wakeline.plans.joins import skew_safe_lookup_join

# Gate zones in priority order; where they overlap, the first match takes precedence.
ZONES = ["mouth", "inner"]


def classify_zones(
    points: DataFrame, zones: DataFrame, x_col: str = "foot_x", y_col: str = "foot_y"
) -> DataFrame:
    """Add each point's `zone`: `mouth`, `inner` or `unknown`. Points on a polygon's boundary count as inside.

    Polygons are pivoted to one row per camera, so the join does not duplicate points and no re-aggregation is needed.
    """
    polygons = (
        zones.groupBy("camera_id")
        .pivot("zone", ZONES)
        .agg(first("vertices"))
        .withColumns({zone: polygon_outline(zone) for zone in ZONES})
    )
    zone_expr = coalesce(
        *(when(polygon_contains(zone, x_col, y_col), zone) for zone in ZONES),
        lit("unknown")
    )
    return skew_safe_lookup_join(points, polygons, ["camera_id"]).select(
        *points.columns, zone_expr.alias("zone")
    )


def validate_zones(cameras: DataFrame, zones: DataFrame) -> DataFrame:
    """Validate each calibration point against its camera's polygons; `camera_ok` is true if all of them pass."""
    calibration_points = cameras.select("camera_id", posexplode("calibration"))
    return (
        classify_zones(
            calibration_points.selectExpr("camera_id", "pos + 1 AS point_no", "col.*"),
            zones,
            "x",
            "y",
        )
        .withColumn("ok", expr("zone <=> expected_zone"))
        .withColumn("camera_ok", bool_and("ok").over(Window.partitionBy("camera_id")))
    )
