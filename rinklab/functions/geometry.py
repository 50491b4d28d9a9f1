"""Rink geometry: attacked net, distance and signed angle to it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_X = 90
NET_Y = 0


def finite_positive(x: Column) -> Column:
    """``x > 0`` with NaN treated as missing (false), as a spreadsheet would."""
    return (x > 0) & ~F.isnan(x)


def net_from_deciding_shot(zone: Column, x: Column, net_x: int = NET_X) -> Column:
    """Attacked net from the deciding shot's zone and x; +net_x when there is none.

    O with x > 0 gives +net_x, O otherwise -net_x; D with x > 0 gives -net_x, D otherwise +net_x.
    """
    pos = finite_positive(x)
    return (
        F.when(zone == "O", F.when(pos, F.lit(net_x)).otherwise(F.lit(-net_x)))
        .when(zone == "D", F.when(pos, F.lit(-net_x)).otherwise(F.lit(net_x)))
        .otherwise(F.lit(net_x))
        .cast("int")
    )


def distance_to_net(x: Column, y: Column, net_x: Column, net_y: Column | None = None) -> Column:
    """Euclidean distance from (x, y) to the net; null when a coordinate is null."""
    ny = F.lit(NET_Y) if net_y is None else net_y
    return F.sqrt(F.pow(x - net_x, 2) + F.pow(y - ny, 2))


def signed_angle(x: Column, y: Column, net_x: Column) -> Column:
    """``degrees(atan2(|y|, |x - net_x|))``, negated when (y < 0, net_x > 0) or (y > 0, net_x < 0).

    Shots from behind the net fold back into [-90, 90].
    """
    angle = F.degrees(F.atan2(F.abs(y), F.abs(x - net_x)))
    flip = ((y < 0) & (net_x > 0)) | ((y > 0) & (net_x < 0))
    return F.when(flip, -angle).otherwise(angle) + F.lit(0.0)


# SQL text forms, used where whole projections are written as SQL.


def net_sql(zone: str, x: str, net_x: int = NET_X) -> str:
    pos = f"({x} > 0 AND NOT isnan({x}))"
    return (
        f"CAST(CASE WHEN {zone} = 'O' THEN CASE WHEN {pos} THEN {net_x} ELSE {-net_x} END "
        f"WHEN {zone} = 'D' THEN CASE WHEN {pos} THEN {-net_x} ELSE {net_x} END ELSE {net_x} END AS INT)"
    )


def distance_sql(x: str, y: str, net_x: str, net_y: str = str(NET_Y)) -> str:
    return f"sqrt(pow({x} - {net_x}, 2) + pow({y} - {net_y}, 2))"


def angle_sql(x: str, y: str, net_x: str) -> str:
    a = f"degrees(atan2(abs({y}), abs({x} - {net_x})))"
    flip = f"(({y} < 0 AND {net_x} > 0) OR ({y} > 0 AND {net_x} < 0))"
    return f"(CASE WHEN {flip} THEN -{a} ELSE {a} END + CAST(0 AS DOUBLE))"
