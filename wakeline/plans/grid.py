"""Grid-based spatial joins that compare each box with its neighbours instead of every box in the frame.

The joins alias their sides as `a` and `b` and emit each pair once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    log2,
    sequence,
    signum,
    when,
)

from wakeline.functions.columns import all_not_null

CELL_PIXELS = 256
UNIFORM_CELLS = 32
CELL_KEY = ("cell_x", "cell_y")


def cell_index(coordinate_expr: str) -> Column:
    """Return the grid cell index of a coordinate given as a SQL expression.

    Beyond `UNIFORM_CELLS`, successive cells double in size, so an outlier coordinate adds only a few rows.
    """
    linear_index = expr(f"({coordinate_expr}) / {CELL_PIXELS}D")
    log_index = signum(linear_index) * (
        UNIFORM_CELLS + log2(F.abs(linear_index) / UNIFORM_CELLS)
    )
    return (
        when(F.abs(linear_index) <= UNIFORM_CELLS, linear_index)
        .otherwise(log_index)
        .cast("int")
    )


def explode_to_cells(
    df: DataFrame, x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2"
) -> DataFrame:
    """Explode each row into one row per grid cell that its bounding box intersects."""
    exploded_x = df.withColumn(
        "cell_x", explode(sequence(cell_index(x1), cell_index(x2)))
    )
    return exploded_x.withColumn(
        "cell_y", explode(sequence(cell_index(y1), cell_index(y2)))
    )


def _join_cells(
    a: DataFrame, b: DataFrame, keys: Sequence[str], condition: Column, how: str
) -> DataFrame:
    same_cell = expr(
        " AND ".join(f"a.{name} = b.{name}" for name in (*keys, *CELL_KEY))
    )
    a, b = (explode_to_cells(side.filter(all_not_null(*keys))) for side in (a, b))
    # `coalesce` prevents predicate pushdown to either side, so a self-join can reuse a single shuffle.
    return a.alias("a").join(
        b.alias("b"), same_cell & coalesce(condition, lit(False)), how
    )


def _is_cell_of(x_expr: str, y_expr: str) -> Column:
    return (col("a.cell_x") == cell_index(x_expr)) & (
        col("a.cell_y") == cell_index(y_expr)
    )


def _is_centre_cell() -> Column:
    return _is_cell_of("a.x1 / 2 + a.x2 / 2", "a.y1 / 2 + a.y2 / 2")


def filter_uncovered_boxes(
    boxes: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the boxes `a` for which no box `b` satisfies `condition`.

    The condition must imply that `b` covers the centre of `a`, for example by covering at least half of it.
    """
    # Copies of a box outside its centre cell always match themselves, so the anti join removes them.
    return _join_cells(boxes, boxes, keys, ~_is_centre_cell() | condition, "anti").drop(
        *CELL_KEY
    )


def left_join_overlapping(
    a: DataFrame, b: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Left join boxes on `condition`, which must imply that they overlap. Every `a` is preserved.

    Each pair is emitted only in the cell containing the top-left corner of its intersection. An `a` with no match in
    the cell of its own top-left corner is emitted there with a null `b`, even if it has matches in other cells.
    """
    is_reference_cell = _is_cell_of("greatest(a.x1, b.x1)", "greatest(a.y1, b.y1)")
    joined = _join_cells(a, b, keys, is_reference_cell & condition, "left")
    return joined.filter(isnotnull("b.cell_x") | _is_cell_of("a.x1", "a.y1"))
