"""Distinct title counts and release counts for the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmill.functions.text import valid_date
from reelmill.reports.names import DEFAULT_NOUN, ReportNames


def distinct_titles(films: DataFrame) -> DataFrame:
    """Return distinct (title, id) pairs. Nulls compare equal, and pairs containing a null are kept."""
    return films.select("title", "id").distinct()


def distinct_title_count(films: DataFrame, noun: str = DEFAULT_NOUN) -> DataFrame:
    """Count distinct (title, id) pairs, including those with nulls, which `count_distinct` skips."""
    return distinct_titles(films).agg(count("*").alias(ReportNames(noun).title_count))


def releases_by_date(films: DataFrame, noun: str = DEFAULT_NOUN) -> DataFrame:
    """Count rows with a non-null id per raw `release_date`; malformed dates form their own groups."""
    return films.groupBy("release_date").agg(
        count("id").alias(ReportNames(noun).released_column)
    )


def releases_by_year(films: DataFrame, noun: str = DEFAULT_NOUN) -> DataFrame:
    """Count rows with a non-null id per calendar year; missing or invalid dates get a null year."""
    year = F.year(valid_date("release_date")).alias("release_year")
    return films.groupBy(year).agg(count("id").alias(ReportNames(noun).released_column))
