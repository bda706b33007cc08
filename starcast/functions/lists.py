"""List-valued strings such as ``['Pizza', 'Restaurants']``: entries, categories, check-ins and profile counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    lit,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from starcast.functions.missing import blank_to_null, is_present

# Categories too generic to identify the type of business, listed in removal order.
GENERIC_CATEGORY_PATTERNS = (
    r"\s+Restaurants",
    r"Restaurants\s+",
    r"\s+Food",
    r"Food\s+",
)

# Sentinel entry that the source data uses for an empty list.
PLACEHOLDER = "None"


def strip_list_syntax(listed: Column | str) -> Column:
    """Remove square brackets and single quotes from a list string."""
    return regexp_replace(listed, r"[\[\]']", "")


def list_entries(listed: Column | str) -> Column:
    """Split a list string into its trimmed, non-empty entries, preserving their order."""
    return array_remove(
        transform(split(strip_list_syntax(listed), ","), lambda entry: trim(entry)), ""
    )


def remove_first_match(text: Column, pattern: str) -> Column:
    """Remove only the first match of a pattern; a plain ``regexp_replace`` would remove all matches."""
    return regexp_replace(text, rf"(?s)\A(.*?){pattern}", "$1")


def primary_category(categories: Column | str) -> Column:
    """One category per business: ``['Restaurants', 'Pizza']`` gives ``Pizza``. Null if nothing is left."""
    category = regexp_replace(ltrim(strip_list_syntax(categories)), ", *", " ")
    for pattern in GENERIC_CATEGORY_PATTERNS:
        category = remove_first_match(category, pattern)
    return blank_to_null(category)


def parse_checkin_counts(time_slots: Column | str) -> Column:
    """Parse the counts from a list like ``['Fri-0:2', 'Sat-13:1']``.

    A malformed count becomes a null element, and a missing list returns null.
    """

    def parse_count(slot: Column) -> Column:
        return regexp_extract(
            substring_index(slot, ":", -1), r"\A *([0-9]{1,9}) *\z", 1
        ).try_cast("bigint")

    stripped = strip_list_syntax(time_slots)
    counts = when(stripped == "", array()).otherwise(
        transform(split(stripped, ","), parse_count)
    )
    return when(is_present(time_slots), counts)


def checkin_total(counts: Column | str, offset: int = 1) -> Column:
    """Sum ``count - offset`` over the time slots, returning null if any count is null.

    The default offset excludes the first check-in of each slot.
    """
    return aggregate(
        counts, lit(0).cast("bigint"), lambda total, count: total + count - offset
    )


def count_list_entries(listed: Column | str) -> Column:
    """Count the list entries, excluding ``PLACEHOLDER``."""
    return array_size(array_remove(list_entries(listed), PLACEHOLDER))


def count_elite_years(elite: Column | str, parsed: bool = False) -> Column:
    """Count elite years as occurrences of ``20`` (so 2020 counts twice) or, if ``parsed``, as list entries."""
    return count_list_entries(elite) if parsed else regexp_count(elite, lit("20"))


def count_friends(friends: Column | str, parsed: bool = False) -> Column:
    """Count friends as pairs of quotes (which includes the placeholder) or, if ``parsed``, as list entries."""
    return (
        count_list_entries(friends).cast("double")
        if parsed
        else regexp_count(friends, lit("'")) / 2
    )
