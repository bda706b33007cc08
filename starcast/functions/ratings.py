"""Column expressions for review star labels and vote flags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, signum

STAR_CLASSES = (1, 2, 3, 4, 5)
VOTE_COLUMNS = ("cool", "useful")


def has_valid_stars() -> Column:
    """Return true if ``stars`` is a valid label (1 to 5); exported data also contains 0 and null."""
    return col("stars").between(STAR_CLASSES[0], STAR_CLASSES[-1])


def vote_sign(votes: Column | str) -> Column:
    """Return the sign of a vote count (-1, 0 or 1), treating null as 0."""
    return coalesce(signum(votes).cast("int"), lit(0))
