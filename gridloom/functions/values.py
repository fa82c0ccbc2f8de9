"""Column helpers for numeric values, keys and comparisons."""

import math
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MWH_PER_GWH = 1000


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark sorts NaN above all numbers, so it must not propagate downstream."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def finite_columns(names: Iterable[str]) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces non-finite values in the named columns with null."""
    return {name: finite_or_null(name) for name in names}


def to_gwh(mwh: Column | str) -> Column:
    return as_column(mwh) / MWH_PER_GWH


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in names)


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Check for null-safe inequality, treating two nulls as equal."""
    return ~as_column(left).eqNullSafe(as_column(right))


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that checks for multiple distinct values. It is exact, unlike comparing the variance to 0."""
    return F.min(value) < F.max(value)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def unique_id() -> Column:
    """Concatenate the date and sub-area code into a row id unique within its parent. Return null if either is null."""
    return F.concat(F.col("period").cast("string"), "subba").alias("unique_id")


def quote_series_code(code: Column | str) -> Column:
    """Wrap a sub-area code in double quotes to match the series format of the forecast tables."""
    return F.concat(F.lit('"'), code, F.lit('"'))


def unquote_series_code(series: Column | str) -> Column:
    """Extract the sub-area code from a forecast table's series column, which may be a string or a variant."""
    return F.replace(as_column(series).cast("string"), F.lit('"'))
