"""Subsidence rate expressions: unit conversion, direction, severity buckets and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundshift.functions.text import is_finite

CM_PER_INCH = 2.54
DAYS_PER_YEAR = 365.25
# Rates below this magnitude (cm/year) count as stable ground.
STABLE_BELOW = 0.2
# Lower edges of the severity buckets 1, 2 and 3 in cm/year; bucket 0 starts at STABLE_BELOW.
SEVERITY_EDGES = (2.0, 7.0, 15.0)


def signed_rate_cm(value: Column, unit: Column) -> Column:
    """A published rate as downward cm/year: inch units (any unit containing 'in') times 2.54, then -|x|.

    Published rates are magnitudes, so the input sign is ignored; non-finite input gives NULL.
    """
    inch = F.coalesce(F.lower(unit).contains("in"), F.lit(False))
    cm = -F.abs(value * F.when(inch, F.lit(CM_PER_INCH)).otherwise(F.lit(1.0)))
    return F.when(is_finite(cm), cm)


def interval_rate_cm(value_mm: Column, baseline_days: Column) -> Column:
    """Millimetres over a pair's interval as signed cm/year; NULL for a missing or zero baseline."""
    rate = value_mm / F.lit(10.0) * F.lit(DAYS_PER_YEAR) / F.nullif(baseline_days, F.lit(0.0))
    return F.when(is_finite(rate), rate)


def direction(cm: Column) -> Column:
    return (
        F.when(F.abs(cm) < F.lit(STABLE_BELOW), F.lit("stable"))
        .when(cm < 0, F.lit("subsidence"))
        .when(cm.isNotNull(), F.lit("uplift"))
    )


def severity_bucket(cm: Column) -> Column:
    """NULL when stable; 0 for [0.2, 2), 1 for [2, 7), 2 for [7, 15), 3 from 15; edges go to the upper bucket."""
    m = F.abs(cm)
    b1, b2, b3 = SEVERITY_EDGES
    return (
        F.when(m < F.lit(STABLE_BELOW), F.lit(None).cast("int"))
        .when(m < F.lit(b1), F.lit(0))
        .when(m < F.lit(b2), F.lit(1))
        .when(m < F.lit(b3), F.lit(2))
        .when(m >= F.lit(b3), F.lit(3))
    )


def rate_text(cm: Column, unit: str = "cm") -> Column:
    """'+1.5 cm/yr' style text: sign from the unrounded value, one decimal rounded half away from zero.

    ``round`` rounds the number's decimal text, so -3.4499999999999997 gives 3.4; multiplying by ten first
    would round the product up to exactly 34.5 and give 3.5.
    """
    if unit not in ("cm", "in"):
        raise ValueError(f"unit must be 'cm' or 'in', not {unit!r}")
    v = cm / F.lit(CM_PER_INCH) if unit == "in" else cm
    magnitude = F.round(F.abs(v), 1)
    sign = F.when(v > 0, F.lit("+")).when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.format_string("%.1f", magnitude), F.lit(f" {unit}/yr"))
