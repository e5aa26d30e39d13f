"""Catalog aggregations by company, collection, country and language."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from reelmill import views
from reelmill.functions.list_cells import (
    collection_id,
    parse_companies,
    parse_list_cell,
)
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import add_row_number, add_lead_columns


def company_scorecard(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate films, revenue and ratings per company. Co-productions count in full for each."""
    film_companies = (
        views.drop_null_ids(films)
        .select("id", explode(parse_companies()).alias("company"))
        .filter(col("company.id").isNotNull())
        .groupBy("id", col("company.id").alias("company_id"))
        .agg(F.min("company.name").alias("company_name"))
    )
    film_metrics = views.aggregate_per_film(films, views.max_amount("revenue")).join(
        views.film_rating_totals(ratings), "id", "left"
    )
    revenue = coalesce("revenue", lit(0)).cast("decimal(38,0)")
    return (
        lookup_join(film_companies, film_metrics, "id")
        .groupBy("company_id")
        .agg(
            F.min("company_name").alias("company_name"),
            count("*").alias("film_count"),
            F.sum(revenue).alias("total_revenue"),
            views.pooled_count(),
            views.pooled_mean(),
        )
    )


def collection_sequels(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number each collection's films by release date, with their own and the previous mean rating."""
    collection_films = (
        films.select(collection_id().alias("collection_id"), "id").dropna().distinct()
    )
    film_details = (
        views.aggregate_per_film(films, views.earliest_release_date())
        .join(views.film_rating_totals(ratings), "id", "left")
        .select("id", "release_date", views.mean_from_totals().alias("mean_rating"))
    )
    release_order = [asc_nulls_last("release_date"), asc("id")]
    episodes = add_row_number(
        lookup_join(collection_films, film_details, "id"),
        ["collection_id"],
        release_order,
        "episode",
    )
    with_previous_mean = add_lead_columns(
        episodes, ["collection_id"], "episode", -1, previous_mean="mean_rating"
    )
    return with_previous_mean.select(
        "collection_id",
        "id",
        col("episode").cast("int"),
        "release_date",
        "mean_rating",
        "previous_mean",
    )


def _facet_struct(facet: str, column: str, code_field: str) -> Column:
    elements = parse_list_cell(column, f"{code_field} string, name string")
    return struct(
        lit(facet).alias("facet"),
        elements.cast("array<struct<code: string, name: string>>").alias("elements"),
    )


def country_language_counts(films: DataFrame) -> DataFrame:
    """Count films per production country and spoken language, and those that list only that one."""
    facets = array(
        _facet_struct("country", "production_countries", "iso_3166_1"),
        _facet_struct("language", "spoken_languages", "iso_639_1"),
    )
    film_facets = (
        views.drop_null_ids(films)
        .select("id", inline(facets))
        .select("id", "facet", inline("elements"))
        .filter(col("code").isNotNull())
        .groupBy("id", "facet", "code")
        .agg(F.min("name").alias("name"))
        .withColumn("codes", count("*").over(Window.partitionBy("id", "facet")))
    )
    return film_facets.groupBy("facet", "code").agg(
        F.min("name").alias("name"),
        count("*").alias("film_count"),
        count_if(col("codes") == 1).alias("sole_count"),
    )
