"""Missing-value checks shared by all jobs. Null, empty strings, NaN and infinities count as missing."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, nullif


def is_present(text: Column | str) -> Column:
    """Return true if a string is neither null nor empty. The result is never null."""
    return coalesce(text, lit("")) != ""


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_finite(number: Column | str) -> Column:
    """Return true if a number is not null, NaN or infinite. The result is never null."""
    return isnotnull(number) & (F.abs(number) < float("inf"))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_present(columns: Iterable[str]) -> Column:
    """Return true if all the given string columns are non-null and non-empty."""
    return all_of(is_present(name) for name in columns)
