"""Checks for missing values, duplicates, late arrivals and unmatched keys in the raw tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    exists,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    struct,
    trim,
    unix_seconds,
    when,
)

from reelmill.functions.list_cells import genre_names
from reelmill.functions.stars import rounded_mean
from reelmill.functions.text import is_blank, number, whole_part
from reelmill.functions.times import parse_unix_seconds, utc_day
from reelmill.operators.joins import lookup_join
from reelmill.plans.typed_loads import rating_validation_error
from reelmill.sources.columns import RATING_COLUMNS
from reelmill.views import drop_null_ids


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, maximum length and mode.

    All columns are counted in a single pass, grouped by column and value to avoid skew.
    """
    unpivoted = df.unpivot([], df.columns, "column_name", "value")
    placeholder_rows = df.sparkSession.range(1).select(
        explode(lit(df.columns)), lit(None).cast("string"), lit(0)
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value").count().union(placeholder_rows)
    )

    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("minus"), value))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.sum(when(trim(value) == "", count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["minus"], lit(0)).alias("top_count"),
    )


def find_duplicate_ids(films: DataFrame) -> DataFrame:
    """Return duplicate catalog ids with their row count, version count and differing columns."""
    films = drop_null_ids(films)
    duplicate_ids = (
        films.groupBy("id").agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )
    versions = lookup_join(films, duplicate_ids, "id", weight="row_count").distinct()

    def name_if_differing(name: str):
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    differing_columns = concat_ws(
        ",", *(name_if_differing(name) for name in films.columns)
    )
    return versions.groupBy("id", "row_count").agg(
        F.count("*").alias("version_count"),
        differing_columns.alias("differing_columns"),
    )


def genre_cell_audit(films: DataFrame) -> DataFrame:
    """Count catalog rows and list elements by the validation state of the `genres` value.

    The genre reports skip the rows that are 'missing', 'unreadable' or 'empty', and overcount
    those that are 'nameless' or 'repeated'.
    """
    names = col("names")
    state = (
        when(col("blank"), "missing")
        .when(names.isNull(), "unreadable")
        .when(array_size(names) == 0, "empty")
        .when(exists(names, isnull), "nameless")
        .when(array_size(array_distinct(names)) < array_size(names), "repeated")
        .otherwise("ok")
    )
    parsed_genres = films.select(
        is_blank("genres").alias("blank"), genre_names().alias("names")
    )
    return parsed_genres.groupBy(state.alias("state")).agg(
        F.count("*").alias("row_count"),
        coalesce(F.sum(array_size(names)), lit(0)).alias("element_count"),
    )


def find_unmatched_ids(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ids found in only one input, flagging matches apart from spaces or leading zeros."""
    all_ids = films.select("id", lit(True).alias("listed")).union(
        ratings.select("movieId", lit(False))
    )
    counts = (
        drop_null_ids(all_ids)
        .groupBy("id")
        .agg(
            count_if("listed").alias("listings"),
            count_if(~col("listed")).alias("ratings"),
        )
    )
    in_catalog = col("listings") > 0
    in_ratings = col("ratings") > 0
    normalized_id_window = Window.partitionBy(regexp_replace(trim("id"), "^0+", ""))
    in_both_inputs = F.max(in_catalog).over(normalized_id_window) & F.max(
        in_ratings
    ).over(normalized_id_window)
    return (
        counts.withColumn("near_match", in_both_inputs)
        .filter(in_catalog != in_ratings)
        .select(
            "id",
            when(in_catalog, "never_rated")
            .otherwise("not_in_catalog")
            .alias("problem"),
            (col("listings") + col("ratings")).alias("row_count"),
            "near_match",
        )
    )


def truncation_loss(ratings: DataFrame) -> DataFrame:
    """Return each film's average of truncated ratings, its exact average and the difference."""
    parsed_ratings = ratings.select(
        "movieId",
        whole_part("rating").alias("cut"),
        number("rating", "decimal(18,6)").alias("kept"),
    )
    return (
        parsed_ratings.filter(col("cut").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count("*").alias("rating_count"),
            rounded_mean(F.sum("cut"), F.count("*")).alias("avg_rating"),
            rounded_mean(F.sum("kept"), F.count("*")).alias("exact_rating"),
        )
        .withColumn(
            "understated_by", F.round(col("exact_rating") - col("avg_rating"), 2)
        )
    )


def feed_health(feed: DataFrame, late_after_seconds: int = 3_600) -> DataFrame:
    """Count invalid, duplicate, late and early records per UTC arrival date.

    A valid record is late if it arrived more than `late_after_seconds` after its event time, and
    early if it arrived before it. Among identical valid records, all but the first are duplicates.
    """
    arrival_seconds = unix_seconds("received_at")
    is_valid = col("is_sound")
    validated = feed.withColumns(
        {
            "day": utc_day(arrival_seconds),
            "is_sound": rating_validation_error().isNull(),
        }
    )
    delay = when(is_valid, arrival_seconds - parse_unix_seconds("timestamp"))
    daily_stats = validated.groupBy("day").agg(
        F.count("*").alias("delivery_count"),
        count_if(~is_valid).alias("faulty_count"),
        count_if(delay > late_after_seconds).alias("late_count"),
        count_if(delay < 0).alias("early_count"),
        F.max(delay).alias("longest_delay"),
    )
    first_arrivals = (
        validated.filter(is_valid)
        .groupBy(*RATING_COLUMNS)
        .agg(F.min("day").alias("day"))
    )
    valid_count = col("delivery_count") - col("faulty_count")
    return daily_stats.join(
        first_arrivals.groupBy("day").count(), "day", "left"
    ).select(
        *daily_stats.columns,
        (valid_count - coalesce("count", lit(0))).alias("sent_again_count"),
    )
