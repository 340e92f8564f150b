"""Arithmetic on report measures. Division by zero never fails a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, signum, try_divide, when


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(measure: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return or_zero(F.sum(measure))


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an integer percentage of `total`, or null if `total` is zero.

    Halves round away from zero. Division precedes scaling to match the warehouse, so 29 out of
    200 gives 14 rather than 15.
    """
    return F.round(try_divide(part, total) * 100).try_cast("bigint")


def relative_change(value: Column | str, baseline: Column | str) -> Column:
    """Return the fractional change from `baseline`, or null if the baseline is null or 0."""
    return try_divide(value, baseline) - 1


def growth(value: Column, previous: Column) -> Column:
    """Return the non-null period-over-period growth rate shown in dashboards.

    The first value in a series and a change from 0 to 0 return 0. Any other change from 0 returns
    signed infinity.
    """
    return (
        when(previous.isNull() | (value == previous), 0.0)
        .when(previous == 0, signum(value) * math.inf)
        .otherwise(relative_change(value, previous))
    )


def truncate_to_integer(estimate: Column) -> Column:
    """Truncate an estimate toward zero."""
    return estimate.try_cast("bigint")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(value, lit(None))
