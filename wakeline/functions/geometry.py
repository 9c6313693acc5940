"""Bounding box and polygon geometry in image coordinates, where y points down.

A box is referenced by the name of a struct column or DataFrame alias that has the four `CORNERS` fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

CORNERS = ("x1", "y1", "x2", "y2")


def has_area() -> Column:
    """Return whether the row's box has a positive width and height."""
    return expr("x2 > x1 AND y2 > y1")


def area(box: str) -> Column:
    """Return the area of a box as width times height."""
    return expr(f"(double({box}.x2) - {box}.x1) * (double({box}.y2) - {box}.y1)")


def intersection_area(a: str, b: str) -> Column:
    """Return the intersection area of two boxes, or 0 if either has no area."""
    width = expr(
        f"greatest(double(least({a}.x2, {b}.x2)) - greatest({a}.x1, {b}.x1), 0)"
    )
    height = expr(
        f"greatest(double(least({a}.y2, {b}.y2)) - greatest({a}.y1, {b}.y1), 0)"
    )
    return width * height


def intersection_over_union(a: str, b: str) -> Column:
    """Return the intersection over union (IoU) of two boxes."""
    intersection = intersection_area(a, b)
    return try_divide(intersection, area(a) + area(b) - intersection)


def polygon_outline(vertices: str) -> Column:
    """Return a polygon's bounding box and its `edges` from `(xa, ya)` to `(xb, yb)`, including the closing edge."""
    next_vertex = f"{vertices}[(i + 1) % size({vertices})]"
    return expr(f"""struct(
            array_min({vertices}.x) AS x1, array_min({vertices}.y) AS y1,
            array_max({vertices}.x) AS x2, array_max({vertices}.y) AS y2,
            transform({vertices}, (v, i) -> struct(
                double(v.x) AS xa, double(v.y) AS ya, double({next_vertex}.x) AS xb, double({next_vertex}.y) AS yb
            )) AS edges
        )""")


def polygon_contains(outline: str, x: str, y: str) -> Column:
    """Return whether a point is inside a `polygon_outline` or on its boundary, using ray casting (even-odd rule).

    The accumulator over the edges is 0 outside, 1 inside, and stays 2 once the point is found on an edge. It toggles
    between 0 and 1 at each edge crossed by a ray cast to the right of the point.
    """
    cross_product = f"((e.xb - e.xa) * ({y} - e.ya) - (e.yb - e.ya) * ({x} - e.xa))"
    return expr(
        f"""{x} >= {outline}.x1 AND {x} <= {outline}.x2 AND {y} >= {outline}.y1 AND {y} <= {outline}.y2
        AND aggregate({outline}.edges, 0, (state, e) -> CASE
            WHEN ({y} - e.ya) * ({y} - e.yb) > 0 OR state = 2 THEN state
            WHEN ({x} - e.xa) * ({x} - e.xb) <= 0 AND {cross_product} = 0 THEN 2
            WHEN (e.ya > {y}) != (e.yb > {y}) AND {cross_product} * (e.yb - e.ya) > 0 THEN 1 - state
            ELSE state
        END) > 0"""
    )
