"""Reports that aggregate the catalog by its nested genre lists.

These reports count list elements, not distinct films: duplicate catalog rows and duplicate genres
within a list count each time, and elements with a null name form their own group.
"""

import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
)

from reelmill.functions.list_cells import parse_genres, genre_names
from reelmill.operators.sizing import collect_pivot_values
from reelmill.reports.names import DEFAULT_NOUN
from reelmill.sources.columns import require_columns
from reelmill.sources.literals import empty_table

# Placeholder used in column names for a null genre.
NULL_GENRE_LABEL = "null"


def explode_genres(films: DataFrame) -> DataFrame:
    """Return one row per genre list element, with the film's `id`, `genre_id` and `genre`."""
    exploded = films.select("id", explode(parse_genres()).alias("element"))
    return exploded.select(
        "id", col("element.id").alias("genre_id"), col("element.name").alias("genre")
    )


def genre_counts(films: DataFrame) -> DataFrame:
    """Return `movie_count` per `genre`, grouping on the exact, case-sensitive name."""
    film_genres = require_columns(films, ["genres"], "catalog").select(
        explode(genre_names()).alias("genre")
    )
    return film_genres.groupBy("genre").agg(count("*").alias("movie_count"))


def genre_counts_wide(
    films: DataFrame, labels: Sequence[str] | None = None, noun: str = DEFAULT_NOUN
) -> DataFrame:
    """Pivot genre counts into one row, with columns named by genre and `noun`, e.g. `drama films`.

    Genres that differ only in case share a column, and columns are ordered by the spelling that
    sorts first. Pass `labels` to specify the columns explicitly. If there are no genres, the
    result has no rows or columns.
    """
    totals = dict.fromkeys((label.lower() for label in labels or ()), 0)
    counts = genre_counts(films).withColumn(
        "label", lower(coalesce("genre", lit(NULL_GENRE_LABEL)))
    )
    counts = (
        counts if labels is None else counts.filter(col("label").isin(list(totals)))
    )
    for row in sorted(
        collect_pivot_values(counts), key=lambda row: (row.genre is not None, row.genre)
    ):
        totals[row.label] = totals.get(row.label, 0) + row.movie_count
    if not totals:
        return films.sparkSession.range(0).select()
    count_columns = (lit(total).cast("bigint") for total in totals.values())
    single_row_df = films.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(*count_columns).toDF(
        *(f"{label} {noun}" for label in totals)
    )


def unpivot_report(wide_df: DataFrame) -> DataFrame:
    """Unpivot a single-row report into `column_position`, `column_name` and `total`."""
    schema = "column_position int, column_name string, total bigint"
    if not wide_df.columns:
        return empty_table(wide_df.sparkSession, schema)
    structs = [
        struct(
            lit(position).alias("column_position"),
            lit(name).alias("column_name"),
            col(f"c{position}").alias("total"),
        )
        for position, name in enumerate(wide_df.columns, 1)
    ]
    renamed_df = wide_df.toDF(
        *(f"c{position}" for position in range(1, len(structs) + 1))
    )
    return renamed_df.select(inline(array(*structs)))


def _make_column_names(labels: Sequence[str | None]) -> list[str]:
    name_counts = Counter(
        name.casefold()
        for name in (
            "id",
            "",
            *(NULL_GENRE_LABEL if label is None else label for label in labels),
        )
    )

    def to_column_name(label: str | None) -> str:
        if label is None:
            return NULL_GENRE_LABEL
        return (
            label
            if name_counts[label.casefold()] == 1
            else f"{label}_{zlib.crc32(label.encode()):08x}"
        )

    return list(map(to_column_name, labels))


def build_genre_matrix(
    films: DataFrame, labels: Sequence[str | None] | None = None
) -> DataFrame:
    """Return one row per id that lists a genre, with a count column per label (zero if absent).

    Without `labels`, an extra pass collects every genre name in the catalog, in sorted order.
    Elements with a null name are counted under `null`. Spark column names are case-insensitive, so
    a name that is empty or collides with `id` or another column is suffixed with an underscore and
    its CRC-32 in hexadecimal.
    """
    film_genres = films.select("id", explode(genre_names()).alias("genre"))
    if labels is None:
        labels = [
            row.genre
            for row in collect_pivot_values(
                film_genres.select("genre").distinct().orderBy("genre")
            )
        ]
    labels = list(dict.fromkeys(labels))
    if not labels:
        return film_genres.select("id").distinct()
    count_columns = (count_if(col("genre").eqNullSafe(label)) for label in labels)
    return (
        film_genres.groupBy("id")
        .agg(*count_columns)
        .toDF("id", *_make_column_names(labels))
    )
