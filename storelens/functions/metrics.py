"""Exact ratios, percentage changes and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio_sql(
    numerator: str,
    denominator: str,
    numerator_scale: int = 2,
    denominator_scale: int = 0,
    scale: int = 2,
) -> str:
    """SQL for ``round_ratio`` over the SQL text of its two inputs."""
    whole = "DECIMAL(38,0)"
    shift = scale + denominator_scale - numerator_scale
    n = f"CAST(({numerator}) * {10**numerator_scale} AS {whole})"
    d = f"CAST(({denominator}) * {10**denominator_scale} AS {whole})"
    a = f"CAST(2 * abs({n}) * {10 ** max(shift, 0)} + abs({d}) * {10 ** max(-shift, 0)} AS {whole})"
    b = f"CAST(2 * abs({d}) * {10 ** max(-shift, 0)} AS {whole})"
    # A decimal quotient is rounded at its result scale, which can lift a
    # value just below an integer onto it; the product check corrects that.
    q0 = f"CAST(floor({a} / {b}) AS {whole})"
    q = f"(CASE WHEN {q0} * {b} > {a} THEN {q0} - 1 ELSE {q0} END)"
    signed = f"(CASE WHEN sign({n}) * sign({d}) < 0 THEN -{q} ELSE {q} END)"
    out = f"CAST(CAST({signed} AS {whole}) / {10**scale} AS DECIMAL(18,{scale}))"
    return f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN CAST(NULL AS DECIMAL(18,{scale})) ELSE {out} END)"


def round_ratio(
    numerator: str,
    denominator: str,
    numerator_scale: int = 2,
    denominator_scale: int = 0,
    scale: int = 2,
) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale``
    places, computed exactly on integer units; NULL when the denominator is
    0 or NULL.

    Inputs are SQL text (column names or expressions); ``numerator_scale``
    and ``denominator_scale`` are their decimal places (2 for money, 0 for
    counts). Built as one SQL expression, parsed once by Spark.
    """
    if not (isinstance(numerator, str) and isinstance(denominator, str)):
        raise TypeError("pass numerator and denominator as SQL text")
    return F.expr(round_ratio_sql(numerator, denominator, numerator_scale, denominator_scale, scale))


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) / previous * 100`` as a double; NULL when the
    previous value is 0 or NULL."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    change = F.try_divide((cur - prev) * F.lit(100.0), prev)
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(change)


def share_of(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a double fraction; NULL when the whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
