"""Column helpers for flags, labels and sort keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def first_match(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first label whose condition is true, or `default`. Null counts as false."""
    (label, condition), *rest = cases.items()
    result = F.when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(default)


def nulls_last(*columns: str) -> list[Column | str]:
    """Return struct fields that sort by the given columns in ascending order, nulls last."""
    return [field for name in columns for field in (F.isnull(name), name)]
