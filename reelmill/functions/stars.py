"""Rating validation, parsing and averaging that doesn't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from reelmill.functions.text import as_column

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2

# Match numbers in [0.5, 5] and [4, 5] respectively. A regex is evaluated once per row, whereas a
# range check would evaluate the parsed value once for each bound.
VALID_RATING_PATTERN = r"^ *\+?0*(0\.[5-9][0-9]*|[1-4](\.[0-9]+)?|5(\.0+)?) *\z"
LIKED_RATING_PATTERN = r"^ *\+?0*(4(\.[0-9]+)?|5(\.0+)?) *\z"

POINTS_PER_STAR = 1e6


def is_valid_rating(text: Column | str) -> Column:
    """Check whether the text is a number from 0.5 to 5."""
    return as_column(text).rlike(VALID_RATING_PATTERN)


def is_liked_rating(text: Column | str) -> Column:
    """Check whether the text is a number from 4 to 5."""
    return as_column(text).rlike(LIKED_RATING_PATTERN)


def parse_rating(text: Column | str) -> Column:
    """Parse a rating from 0.5 to 5 as a double, or return null if it is invalid."""
    return when(is_valid_rating(text), as_column(text).try_cast("double"))


def to_points(rating: Column | str) -> Column:
    """Convert a rating to fixed-point units of one millionth of a star ("points").

    Points are integer-valued doubles. Their sums are exact for up to a billion ratings, so equal
    means compare equal regardless of partitioning. Larger sums lose precision but can't overflow.
    """
    return rint(as_column(rating) * POINTS_PER_STAR)


def mean_stars(total_points: Column | str, count: Column | str) -> Column:
    """Compute the mean rating from a sum of points, or return null if the count is zero."""
    return try_divide(total_points, as_column(count) * POINTS_PER_STAR)


def clip_stars(rating: Column) -> Column:
    """Clamp a predicted rating to the valid rating range."""
    return greatest(lit(MIN_RATING), least(lit(MAX_RATING), rating))


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Round `total / count` to two decimals, half away from zero; null if the count is zero.

    Uses integer division so the quotient is rounded only once, with no intermediate double.
    """
    total = as_column(total).cast("decimal(31,6)")
    count = as_column(count)
    hundredths = call_function("div", F.abs(total) * 200 + count, count * 2)
    return when(count > 0, when(total < 0, -hundredths).otherwise(hundredths) / 100)


def recency(seconds: Column | str, rating: Column | str) -> Column:
    """Build a numeric sort key that orders valid ratings by timestamp, breaking ties by rating.

    Unlike a struct key, it lets `max_by` run as a hash aggregate instead of a sort aggregate.
    """
    return as_column(seconds) * int(10 * POINTS_PER_STAR) + to_points(rating).cast(
        "bigint"
    )
