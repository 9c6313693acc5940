"""Stitch together episodes of the same boat that were split by an occlusion, a failed frame or a new track id."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    struct,
)

from wakeline.functions.times import (
    SECOND,
    micros,
    micros_between,
    period_number,
    utc_day,
)
from wakeline.operators.episodes import (
    first_point_measures,
    last_point_measures,
    episodes,
)
from wakeline.plans.graphs import resolve_chains
from wakeline.plans.grid import CELL_KEY, cell_index, explode_to_cells
from wakeline.plans.joins import select_best_matches
from wakeline.plans.scratch import materialize

_FOOT_POINT_MEASURES = first_point_measures(
    first_x="foot_x", first_y="foot_y"
) | last_point_measures(last_x="foot_x", last_y="foot_y")


def _deduplicate_endpoints(
    episode_nodes: DataFrame, prefix: str, alias: str
) -> DataFrame:
    """Deduplicate episode start or end points by time and position, since only the tie-break winner can be matched."""
    endpoint_cols = [f"{prefix}_{column}" for column in ("tick", "ts", "x", "y")]
    return episode_nodes.groupBy(*endpoint_cols, "camera_id").agg(
        F.min(struct("first_tick", "track_id", "node")).alias(alias)
    )


def _find_continuation_candidates(
    episode_nodes: DataFrame, max_gap: timedelta, max_distance: float
) -> DataFrame:
    """Pair `earlier` and `later` episodes within `max_gap` and `max_distance`, joining on time bucket and grid cell."""
    bucket_size = 4 * max_gap
    search_bounds = (
        f"last_{axis} {sign} {max_distance}" for sign in "-+" for axis in "xy"
    )
    search_buckets = sequence(
        period_number(bucket_size, "last_ts"),
        period_number(bucket_size, "last_ts", shift=max_gap),
    )
    ends = explode_to_cells(
        _deduplicate_endpoints(episode_nodes, "last", "earlier"), *search_bounds
    )
    starts = _deduplicate_endpoints(episode_nodes, "first", "later").withColumns(
        {
            "slot": period_number(bucket_size, "first_ts"),
            "cell_x": cell_index("first_x"),
            "cell_y": cell_index("first_y"),
        }
    )
    return (
        ends.withColumn("slot", explode(search_buckets))
        .join(starts, ["slot", "camera_id", *CELL_KEY])
        .filter("first_tick > last_tick")
        .filter(micros_between("last_ts", "first_ts").between(0, micros(max_gap)))
        .withColumn(
            "squared_distance",
            expr("pow(first_x - last_x, 2) + pow(first_y - last_y, 2)"),
        )
        .filter(col("squared_distance") <= max_distance**2)
        .selectExpr(
            "squared_distance",
            "earlier",
            "later",
            "earlier.node AS parent",
            "later.node AS node",
        )
    )


def stitch_tracks(
    points: DataFrame, max_gap: timedelta = 3 * SECOND, max_distance: float = 60
) -> DataFrame:
    """Chain consecutive episodes by mutual nearest-neighbor matching.

    A continuation must start within `max_gap` and `max_distance` pixels of the previous episode's end. Returns each
    episode with the root episode of its chain and its 1-based position in that chain (`piece_no`).
    """
    endpoints = episodes(points, _FOOT_POINT_MEASURES).drop(
        "points", "closing_tick", "closing_ts"
    )
    episode_nodes = materialize(
        endpoints.withColumn("node", monotonically_increasing_id())
    )
    matches = select_best_matches(
        _find_continuation_candidates(episode_nodes, max_gap, max_distance),
        own_key=["node"],
        own_order=["squared_distance", "earlier"],
        partner_key=["parent"],
        partner_order=["squared_distance", "later"],
    )
    nodes = episode_nodes.select(
        "node", "camera_id", "track_id", "first_tick", utc_day("first_ts").alias("day")
    )
    linked_nodes = nodes.join(
        matches.filter("is_mutual").select("node", "parent"), "node", "left"
    )
    roots = episode_nodes.selectExpr(
        "node AS root", "track_id AS root_track_id", "first_tick AS root_first_tick"
    )
    return (
        resolve_chains(linked_nodes, ["camera_id", "day"], ["first_tick"])
        .join(roots, "root")
        .selectExpr(
            "camera_id",
            "track_id",
            "first_tick",
            "root_track_id",
            "root_first_tick",
            "depth + 1 AS piece_no",
        )
    )
