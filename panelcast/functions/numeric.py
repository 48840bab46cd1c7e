"""Numeric column expressions: prices, log transforms, rounding, errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_price(amount: Column, units: Column) -> Column:
    """Money per unit; null when units are 0 or the amount is missing."""
    return F.try_divide(amount.cast("double"), F.nullif(units, F.lit(0)).cast("double"))


def log_demand(demand: Column) -> Column:
    """ln(1 + demand)."""
    return F.log1p(demand.cast("double"))


def inverse_log_demand(pred: Column, clamp: bool = True) -> Column:
    """exp(p) - 1, with p first clamped at 0 when ``clamp``.

    ``greatest`` would turn a missing prediction into 0, so a null stays null.
    """
    p = pred.cast("double")
    if clamp:
        p = F.when(p.isNull(), F.lit(None)).otherwise(F.greatest(p, F.lit(0.0)))
    return F.expm1(p)


def floor_at_zero(value: Column) -> Column:
    """Negative values become 0; null stays null."""
    return F.when(value.isNull(), F.lit(None)).otherwise(F.greatest(value, F.lit(0.0)))


def round_demand(value: Column) -> Column:
    """Round half to even, then to an integer (0.5 -> 0, 1.5 -> 2, 2.5 -> 2)."""
    return F.bround(value.cast("double"), 0).cast("int")


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def squared_log_error(pred: Column, actual: Column) -> Column:
    """(ln(1 + p) - ln(1 + a))^2 for forecasts in demand units."""
    return F.pow(F.log1p(pred.cast("double")) - F.log1p(actual.cast("double")), 2)


def rmsle(pred: Column, actual: Column) -> Column:
    """Aggregate: root mean squared log error of demand-unit forecasts."""
    return F.sqrt(F.avg(squared_log_error(pred, actual)))


def log_space_rmse(pred: Column, label: Column, clamp: bool = True) -> Column:
    """Aggregate: RMSE of log-space predictions, p clamped at 0 when ``clamp``; 0 when empty."""
    p = F.greatest(pred, F.lit(0.0)) if clamp else pred
    return F.coalesce(F.sqrt(F.avg(F.pow(p - label, 2))), F.lit(0.0))
