"""Predicates and conditional expressions over multiple columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def all_not_null(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()],
        lit(default),
    )
