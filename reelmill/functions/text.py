"""Parse numbers, dates and words from unvalidated strings.

Spark's casts are more lenient than these parsers (accepting 'NaN', '1e1', or '1999' as a date) and
raise on invalid input in ANSI mode. Each value is therefore validated with a regex before it is
cast, so results don't depend on the session configuration.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
    trim,
    upper,
    when,
)

NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return isnull(text) | (trim(text) == "")


def number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a signed decimal, ignoring surrounding spaces; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def whole_number(text: Column | str) -> Column:
    """Parse a 64-bit integer with no decimal point; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def whole_part(text: Column | str) -> Column:
    """Parse a number and truncate it toward zero to a 32-bit int; null if invalid or out of range."""
    text = as_column(text)
    return when(
        text.rlike(NUMBER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, else null. The catalog uses zero for unknown amounts."""
    return when(value > 0, value)


def valid_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date in the years 0001 to 9999; null if invalid."""
    text = as_column(text)
    return when(text.rlike(DATE), text.try_cast("date"))


def has_letter(text: Column | str) -> Column:
    return as_column(text).rlike(r"\p{L}")


def words(text: Column | str) -> Column:
    """Tokenize text into case-folded runs of Unicode letters and digits; null for null input."""
    # Uppercase first so U+00DF (sharp s) matches 'SS'. The trim stops Spark optimizing that away.
    return regexp_extract_all(lower(trim(upper(text))), lit(WORD_PATTERN), 0)
