"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitpay.schema import FEE_TYPE


def ratio_half_up(amount: Column, count: Column) -> Column:
    """``amount / count`` rounded half away from zero to cents, exactly.

    Works on whole cents with integral division, so no intermediate rounding
    can tip a result that lies just below a half cent.
    """
    cents = (amount * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(cents) * 2 + n
    denominator = n * 2
    # Exact integral division: subtract the remainder, then divide.
    whole = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when(n > 0, (signed / 100).cast(FEE_TYPE))
