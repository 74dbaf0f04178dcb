"""Numeric helpers for reports and type conforming."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def rounding_constants(digits: int = 3) -> tuple[Column, Column]:
    """(10^digits, 0.5) as decimal literals, for `round_half_up`."""
    return F.lit(Decimal(10**digits)), F.lit(Decimal("0.5"))


def round_half_up(col: Column, digits: int = 3, constants: tuple[Column, Column] | None = None) -> Column:
    """Round to `digits` decimals with halves up: floor(v * 10^d + 0.5) / 10^d.

    The constants are decimals, so a decimal input is rounded exactly and a
    double input is rounded in double arithmetic. Pass `rounding_constants()`
    when rounding many columns, to build the literals once.
    """
    scale, half = constants or rounding_constants(digits)
    return F.floor(col * scale + half) / scale


def exact_int(col: Column) -> Column:
    """A double as int when it is a whole number in int range; NULL for NaN, infinities and fractions.

    NaN compares greater than every number, so the range test already excludes it.
    """
    in_range = (col >= -2147483648.0) & (col <= 2147483647.0)
    return F.when(in_range & (col == F.floor(col)), col.cast("int"))


def parse_decimal_text(col: Column) -> Column:
    """Text read as a number after trimming spaces; NULL unless it is a plain decimal such as ' 2.50'."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.cast("double"))


def min_max_scale(value: Column, lo: Column, hi: Column, span: float = 30.0) -> Column:
    """(value - lo) / (hi - lo) * span, or 0 when hi equals lo; NULL when value is NULL."""
    return F.when(value.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (value - lo).cast("double") / (hi - lo).cast("double") * span
    )
