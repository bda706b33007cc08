"""Opening-hours lists such as ``['Friday 11:30-22:0', 'Saturday 18:0-2:0']``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    pmod,
    regexp_extract_all,
    regexp_like,
    split,
    struct,
    transform,
)

SPAN_PATTERN = r"'[A-Za-z]+day \d\d?:\d\d?-\d\d?:\d\d?'"
CLOCK_FIELDS = ("open_hour", "open_minute", "close_hour", "close_minute")
MINUTES_PER_DAY = 24 * 60


def has_valid_span(hours: Column | str) -> Column:
    """Return true if the list contains at least one well-formed span."""
    return regexp_like(hours, lit(SPAN_PATTERN))


def parse_opening_spans(hours: Column | str) -> Column:
    """Parse the well-formed spans into structs of ``day_name`` and ``CLOCK_FIELDS``, preserving their order."""

    def to_struct(parts: Column) -> Column:
        clock_columns = [
            parts[index].cast("int").alias(name)
            for index, name in enumerate(CLOCK_FIELDS, start=2)
        ]
        return struct(parts[1].alias("day_name"), *clock_columns)

    spans = regexp_extract_all(hours, lit(SPAN_PATTERN), 0)
    return transform(transform(spans, lambda span: split(span, "[' :-]")), to_struct)


def clock_gap_minutes(span: Column) -> Column:
    """Return the absolute hour difference plus the absolute minute difference, in minutes.

    This does not wrap around midnight, so 18:0-2:0 counts as 16 hours.
    """
    return 60 * F.abs(span.close_hour - span.open_hour) + F.abs(
        span.close_minute - span.open_minute
    )


def elapsed_minutes(span: Column) -> Column:
    """Return the elapsed minutes (1 to 1440), wrapping around midnight: 18:0-2:0 is 8 hours and 0:0-0:0 is 24."""
    difference = (
        60 * (span.close_hour - span.open_hour) + span.close_minute - span.open_minute
    )
    return pmod(difference - 1, lit(MINUTES_PER_DAY)) + 1


def total_hours(
    spans: Column | str, minutes_fn: Callable[[Column], Column] = clock_gap_minutes
) -> Column:
    """Return the total hours of all spans. Summing integer minutes makes the result independent of span order."""
    return (
        aggregate(
            spans, lit(0).cast("bigint"), lambda total, span: total + minutes_fn(span)
        )
        / 60
    )
