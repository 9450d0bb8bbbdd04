"""Helpers for building expressions over columns that are only known at runtime."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are no conditions."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def optimizer_barrier(column: Column) -> Column:
    """Wrap ``column`` so that the optimiser cannot inline its expression.

    Without a barrier, a predicate pushed down through chained projections doubles in size at each.
    """
    return F.explode(F.array(column))
