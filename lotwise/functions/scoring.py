"""Resale score from 0 to 100, split into named components so that buyers can audit it."""

from __future__ import annotations

from functools import cache, reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, rint, when

# The localities in which the buyer is willing to purchase.
TARGET_LOCALITIES = ("chapinero", "usaquen")
# Ratios scored linearly: (ratio cap, maximum points).
RATIO_POINTS = {"descuento_mercado": (0.25, 25.0), "margen_sobre_compra": (0.40, 25.0)}
# Points for each criterion: (met, failed, unknown).
CRITERION_POINTS = {
    "ubicacion_objetivo": (15.0, 0.0, 0.0),
    "alcobas_adecuadas": (5.0, 1.0, 2.5),
    "antiguedad_adecuada": (5.0, 0.0, 2.5),
    "ascensor_confirmado": (6.0, 0.0, 3.0),
    "administracion_baja": (4.0, 1.0, 2.0),
    "exterior_confirmado": (2.0, 0.0, 1.0),
    "vista_confirmada": (1.0, 0.0, 0.5),
}
HIGH_FLOOR = 5
# Counts scored by threshold: ({minimum count: points}, default points for lower or null counts).
STEP_POINTS = {
    "parqueaderos": ({1: 7.0, 2: 10.0}, 0.0),
    "piso": ({HIGH_FLOOR: 2.0}, 1.0),
}
# Score components in summation order, mapped to their input columns.
SCORE_PARTS = {
    "discount_points": ("descuento_mercado",),
    "margin_points": ("margen_sobre_compra",),
    "location_points": ("ubicacion_objetivo",),
    "parking_points": ("parqueaderos",),
    "bedroom_points": ("alcobas_adecuadas",),
    "age_points": ("antiguedad_adecuada",),
    "quality_points": (
        "ascensor_confirmado",
        "administracion_baja",
        "exterior_confirmado",
        "vista_confirmada",
        "piso",
    ),
}


def get_max_points() -> dict[str, float]:
    """Return the maximum points for each input column. The values sum to 100."""
    return {
        **{name: points for name, (_, points) in RATIO_POINTS.items()},
        **{name: max(points) for name, points in CRITERION_POINTS.items()},
        **{name: max(steps.values()) for name, (steps, _) in STEP_POINTS.items()},
    }


def points_for(name: str) -> Column:
    """Compute the points for one input column. The result is null only for a null ratio."""
    value = col(name)
    if name in RATIO_POINTS:
        max_ratio, max_points = RATIO_POINTS[name]
        clipped = (
            when(value < 0, 0.0).when(value > max_ratio, max_ratio).otherwise(value)
        )
        return clipped / max_ratio * max_points
    if name in STEP_POINTS:
        steps, default_points = STEP_POINTS[name]
        return greatest(
            lit(default_points), *(when(value >= n, steps[n]) for n in steps)
        )
    met, failed, unknown = CRITERION_POINTS[name]
    return when(value, met).when(~value, failed).otherwise(unknown)


@cache
def score_parts(missing_parking_points: float = 0.0) -> dict[str, Column]:
    """Return the expression for each score component, keyed by name.

    A null parking count scores ``missing_parking_points``, by default the same as no parking.
    """
    parts = {
        part: reduce(add, map(points_for, columns))
        for part, columns in SCORE_PARTS.items()
    }
    when_parking_null = when(
        col("parqueaderos").isNull(), float(missing_parking_points)
    )
    return {
        **parts,
        "parking_points": when_parking_null.otherwise(parts["parking_points"]),
    }


def total_score() -> Column:
    """The sum of the part columns, halves going to even; 0 for a flat without comparables."""
    return coalesce(rint(reduce(add, map(col, SCORE_PARTS))), lit(0.0)).cast("int")


def confidence(comparables: Column) -> Column:
    """Map the number of comparables to a valuation confidence level, or null if there are none."""
    return (
        when(comparables >= 10, "alta")
        .when(comparables >= 5, "media")
        .when(comparables >= 1, "baja")
    )
