"""Normalize the catalog and its nested lists into relational tables."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, lit, struct, when

from reelmill import views
from reelmill.functions.list_cells import parse_list_cell
from reelmill.operators.joins import lookup_join
from reelmill.sources.columns import require_columns
from reelmill.sources.folders import join_path
from reelmill.sources.parallel import run_concurrently
from reelmill.sources.scratch import materialize, scratch_scope, store

FILM_TABLE = "films"


class DimensionSpec(NamedTuple):
    """A dimension with its source list column (`cell`), key field (`code`) and output `table`."""

    name: str
    table: str
    cell: str
    code: str
    code_type: str

    @property
    def link_table(self) -> str:
        return f"film_{self.table}"


DIMENSIONS = (
    DimensionSpec("genre", "genres", "genres", "id", "int"),
    DimensionSpec("company", "companies", "production_companies", "id", "bigint"),
    DimensionSpec(
        "country", "countries", "production_countries", "iso_3166_1", "string"
    ),
    DimensionSpec("language", "languages", "spoken_languages", "iso_639_1", "string"),
)


def _extract_dimension_refs(films_df: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Explode the dimension's list column into distinct rows of film `id`, `code` and `name`."""
    elements = parse_list_cell(dim.cell, f"{dim.code} {dim.code_type}, name string")
    exploded_df = views.drop_null_ids(films_df).select(
        col("id").alias("film"), inline(elements)
    )
    return exploded_df.toDF("id", "code", "name").filter(isnotnull("code")).distinct()


def _build_dimension_table(refs_df: DataFrame) -> DataFrame:
    """Return one row per `code` with its most frequent `name` and its reference count, `mentions`."""
    name_counts_df = refs_df.groupBy("code", "name").count()
    most_frequent = F.min(when(isnotnull("name"), struct(-col("count"), "name")))
    return name_counts_df.groupBy("code").agg(
        most_frequent["name"].alias("name"), F.sum("count").alias("mentions")
    )


def load_relational(films_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the film, dimension and link tables, and return a join of the written tables.

    Each dimension has a dimension table, such as `genres`, and a link table, such as `film_genres`.
    Members are keyed by `code`, and list elements without one are dropped. The result has one row per
    film and dimension member, or a single row with nulls for a film with no members.
    """
    films_df = require_columns(
        films_df, ["id", "title", *(dim.cell for dim in DIMENSIONS)], "catalog"
    )
    with scratch_scope(films_df.sparkSession):
        tables = {FILM_TABLE: views.aggregate_per_film(films_df, views.min_title())}
        for dim in DIMENSIONS:
            refs_df = materialize(_extract_dimension_refs(films_df, dim))
            tables[dim.table] = _build_dimension_table(refs_df)
            tables[dim.link_table] = refs_df.select("id", "code").distinct()
        write_tasks = (
            partial(store, df, join_path(output_path, name))
            for name, df in tables.items()
        )
        written = dict(zip(tables, run_concurrently(write_tasks)))

    def join_dimension(dim: DimensionSpec) -> DataFrame:
        links_df = lookup_join(
            written[dim.link_table], written[dim.table], "code", weight="mentions"
        )
        return links_df.select(
            "id", lit(dim.name).alias("kind"), col("code").cast("string"), "name"
        )

    return written[FILM_TABLE].join(
        reduce(DataFrame.union, map(join_dimension, DIMENSIONS)), "id", "left"
    )
