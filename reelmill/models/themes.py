"""Topic modelling of film overviews by spectral clustering of the film-word matrix.

Overviews are short, so latent Dirichlet allocation has little co-occurrence signal within a document.
The embedding pools each word's occurrences across the whole corpus before a film is assigned a theme.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    exp,
    explode,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from reelmill import views
from reelmill.functions.vectors import dot
from reelmill.models.clustering import embed, fit_clusters
from reelmill.operators.ordering import top_k_per_group
from reelmill.operators.sizing import spread
from reelmill.sources.literals import empty_table
from reelmill.sources.scratch import materialize, materialized

THEME_SCHEMA = "id string, theme int, theme_words string, mix array<double>"

WORDS_PER_THEME = 8

# Controls how fast a theme's softmax weight decays with the film's squared distance to its centroid.
INVERSE_TEMPERATURE = 5.0


def _centroid_affinities(embedding_col: str, centroids: list) -> Column:
    """Return exp(-INVERSE_TEMPERATURE * squared distance) per centroid, up to a common factor."""

    def compute_affinity(centroid: Column) -> Column:
        return exp(
            INVERSE_TEMPERATURE
            * (2 * dot(embedding_col, centroid) - dot(centroid, centroid))
        )

    return transform(array(*map(lit, centroids)), compute_affinity)


def _top_theme_words(film_words: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each `theme`'s most overrepresented words, relative to the count expected for its size."""
    words_with_theme = film_words.join(assignments.select("id", "theme"), "id")
    counts = materialize(words_with_theme.groupBy("word", "theme").count())
    theme_totals = counts.groupBy("theme").agg(F.sum("count").alias("theme_uses"))
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("word_uses"))
    expected = col("word_uses") * (
        col("theme_uses") / counts.agg(F.sum("count")).scalar()
    )
    residual = (col("count") - expected) / sqrt(expected + 1)
    joined = counts.join(word_totals, "word").join(broadcast(theme_totals), "theme")
    top_words = top_k_per_group(
        joined.withColumn("excess", residual),
        ["theme"],
        [desc("excess"), "word"],
        WORDS_PER_THEME,
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("theme").agg(
        array_join(sorted_words, " ").alias("theme_words")
    )


@materialized
def find_themes(films: DataFrame, k: int = 24, iterations: int = 4) -> DataFrame:
    """Assign each film with an overview to one of up to `k` themes, with that theme's top words.

    `mix` is the film's theme distribution: one share per theme, in `theme` order, summing to 1.
    """
    tokenized = spread(views.tokenize_overviews(films), "id")
    film_words = materialize(
        tokenized.select("id", explode(array_distinct("words")).alias("word"))
    )
    if film_words.isEmpty():
        return empty_table(films.sparkSession, THEME_SCHEMA)
    embeddings = embed(film_words, "id", "word", k, iterations)
    model = fit_clusters(embeddings, k, "theme")

    assignments = materialize(
        model.transform(embeddings)
        .withColumn("point", vector_to_array(col("point")))
        .select(
            "id",
            "theme",
            _centroid_affinities("point", model.clusterCenters()).alias("pulls"),
        )
    )
    theme_words = _top_theme_words(film_words, assignments)
    total = aggregate("pulls", lit(0.0), lambda acc, affinity: acc + affinity)
    mix = transform("pulls", lambda affinity: affinity / col("total"))
    return (
        assignments.withColumn("total", total)
        .join(broadcast(theme_words), "theme")
        .select("id", "theme", "theme_words", mix.alias("mix"))
    )
