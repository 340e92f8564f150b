"""Expression helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    explode,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Catalyst pushes a predicate through a projection by inlining the expression, but never past
    the generator that produces the column. Use as a top-level `select` or `withColumn` expression.
    """
    return explode(array(value))


def first_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching `predicate`, or null if there is none."""
    return get(F.filter(items, predicate), 0)


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching `predicate`, returning 0 for a null array."""
    return coalesce(array_size(F.filter(items, predicate)), lit(0)).cast("bigint")


def array_sum(values: Column, result_type: str) -> Column:
    """Sum a numeric array that contains no nulls."""
    return aggregate(values, lit(0).cast(result_type), lambda acc, x: acc + x)


def deduplicate_by_key(items: Column, key: str) -> Column:
    """Deduplicate and sort an array of structs by field `key`, keeping the last occurrence."""

    def keep_last(structs: Column) -> Column:
        positions = transform(
            structs[key],
            lambda key_value, i: struct(key_value.alias("key"), i.alias("at")),
        )
        return transform(
            let(sort_array(positions), _run_end_positions),
            lambda entry: structs[entry["at"]],
        )

    return let(items, keep_last)


def _run_end_positions(places: Column) -> Column:
    def is_run_end(entry: Column, index: Column) -> Column:
        next_entry = get(places, index + 1)
        return next_entry.isNull() | ~entry["key"].eqNullSafe(next_entry["key"])

    return F.filter(places, is_run_end)


def array_median(values: Column) -> Column:
    """Return the exact median of a numeric array without nulls, or null if it is empty."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower = get(sorted_values, shiftright(size - 1, 1)).cast("double")
        return (lower + get(sorted_values, shiftright(size, 1))) / 2

    return let(sort_array(values), compute_median)
