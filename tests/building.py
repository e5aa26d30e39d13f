"""Helpers for building test DataFrames from literal rows."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.columns import CATALOG_COLUMNS, RATING_COLUMNS


def make_string_df(spark: SparkSession, columns, rows) -> DataFrame:
    """Build a DataFrame of string columns, padding short rows with nulls."""
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def make_ratings_df(spark: SparkSession, rows) -> DataFrame:
    return make_string_df(spark, RATING_COLUMNS, rows)


def make_films_df(spark: SparkSession, films: list[dict]) -> DataFrame:
    rows = [[film.get(name) for name in CATALOG_COLUMNS] for film in films]
    return make_string_df(spark, CATALOG_COLUMNS, rows)


def make_genre_cell(*names: str) -> str:
    """Serialize genre names in the catalog's list-of-dicts format."""
    return str([{"id": genre_id, "name": name} for genre_id, name in enumerate(names)])
