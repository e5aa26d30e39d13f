"""Genre-level aggregations. A film is counted once in each of its genres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from reelmill import views
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import exact_median
from reelmill.sources.scratch import materialize


def genre_rating_summary(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return film, rating and distinct rater counts, mean rating and mean of film means per genre.

    Each user's genres are exploded only after the shuffle. The collected set is bounded by the
    number of genre combinations in the catalog, however many ratings the user has.
    """
    film_totals = views.film_rating_totals(ratings).withColumnRenamed("id", "movieId")
    # Keep rated films that have no genre, so the lookup join below has their key frequencies.
    totals_with_genres = materialize(
        views.genre_sets(films).join(film_totals, "movieId", "full")
    )
    genre_stats = (
        totals_with_genres.withColumn("genre", explode("genres"))
        .groupBy("genre")
        .agg(
            count("*").alias("film_count"),
            count("rating_count").alias("rated_film_count"),
            views.pooled_count(),
            views.pooled_mean(),
            avg(views.mean_from_totals()).alias("mean_of_films"),
        )
    )
    user_films = views.drop_null_rating_keys(views.scored(ratings)).select(
        "userId", "movieId"
    )
    rater_counts = (
        lookup_join(
            user_films,
            totals_with_genres.drop("points"),
            "movieId",
            weight="rating_count",
        )
        .groupBy("userId")
        .agg(collect_set("genres").alias("combinations"))
        .select(explode(array_distinct(flatten("combinations"))).alias("genre"))
        .groupBy("genre")
        .agg(count("*").alias("rater_count"))
    )
    return genre_stats.join(rater_counts, "genre", "left").select(
        "genre",
        "film_count",
        "rated_film_count",
        "rating_count",
        coalesce("rater_count", lit(0)).alias("rater_count"),
        "mean_rating",
        "mean_of_films",
    )


def genre_year_cube(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate films and ratings by release year and genre, with subtotals and a grand total.

    A plain cube over one row per film and genre would double-count multi-genre films in the totals,
    so each film is exploded into its grouping keys explicitly.
    """
    year = F.year("release_date")
    null_year = lit(None)
    null_genre = lit(None)

    def build_key(level: str, release_year: Column, genre: Column) -> Column:
        return struct(
            lit(level).alias("level"),
            release_year.cast("int").alias("release_year"),
            genre.cast("string").alias("genre"),
        )

    genres = when(size("genres") > 0, col("genres")).otherwise(array(null_genre))
    grouping_keys = concat(
        transform(genres, lambda genre: build_key("year_genre", year, genre)),
        transform(genres, lambda genre: build_key("genre", null_year, genre)),
        array(
            build_key("year", year, null_genre), build_key("all", null_year, null_genre)
        ),
    )
    return (
        views.aggregate_per_film_with_genres(films, views.earliest_release_date())
        .join(views.film_rating_totals(ratings), "id", "left")
        .select(inline(grouping_keys), "rating_count", "points")
        .groupBy("level", "release_year", "genre")
        .agg(count("*").alias("film_count"), views.pooled_count(), views.pooled_mean())
    )


def genre_pairs(films: DataFrame) -> DataFrame:
    """Return each genre pair's co-occurrence count and `lift` (observed over expected count).

    Films are pre-aggregated by genre set, so pairs are generated once per distinct combination.
    """
    genre_set_counts = materialize(views.genre_sets(films).groupBy("genres").count())
    total_films = genre_set_counts.agg(F.sum("count").cast("double")).scalar()
    exploded = genre_set_counts.select(
        posexplode("genres").alias("index", "genre_a"), "genres", "count"
    )
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("count").alias("films_a"))

    remaining_genres = F.slice("genres", col("index") + 2, size("genres"))
    pair_counts = (
        exploded.withColumn("genre_b", explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("film_count"))
    )
    lift = (
        col("film_count")
        * total_films
        / (col("films_a").cast("double") * col("films_b"))
    )
    return (
        pair_counts.join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "films_b"), "genre_b")
        .select(
            "genre_a", "genre_b", "film_count", "films_a", "films_b", lift.alias("lift")
        )
    )


def genre_box_office(films: DataFrame) -> DataFrame:
    """Compute total budget, total revenue and median return per genre, for films with both amounts."""
    budget = col("budget")
    revenue = col("revenue")
    film_financials = views.aggregate_per_film_with_genres(
        films, views.max_amount("budget"), views.max_amount("revenue")
    )
    genre_financials = materialize(
        film_financials.dropna(subset=["budget", "revenue"]).select(
            explode("genres").alias("genre"),
            budget,
            revenue,
            (revenue / budget).alias("ratio"),
        )
    )
    totals = genre_financials.groupBy("genre").agg(
        count("*").alias("film_count"),
        F.sum(budget.cast("decimal(38,0)")).alias("total_budget"),
        F.sum(revenue.cast("decimal(38,0)")).alias("total_revenue"),
        count_if(revenue > budget).alias("profitable_count"),
    )
    return totals.join(
        exact_median(genre_financials, "genre", "ratio", "median_return"), "genre"
    )
