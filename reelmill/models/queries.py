"""Jobs that train and apply the models on the tables in a data directory.

Side outputs are written under `store_path`, or to the scratch directory if it is not set.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmill import views
from reelmill.models import (
    debuts,
    genre_classifier,
    offsets,
    overviews,
    recommendations,
    segments,
    themes,
)
from reelmill.models.tastes import RatingModel
from reelmill.sources.folders import join_path
from reelmill.sources.scratch import new_scratch_path, store
from reelmill.sources.tables import films, rating_feed, ratings

log = logging.getLogger(__name__)


def debiased_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average film ratings corrected for user bias."""
    return offsets.debiased_film_ratings(ratings(spark, data_dir))


def rating_prediction(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Train and save a model on historical ratings, then predict a rating for each feed delivery."""
    model = RatingModel.train(
        ratings(spark, data_dir), store_path or new_scratch_path(spark, "model")
    )
    deliveries = views.drop_null_rating_keys(rating_feed(spark, data_dir))
    return model.predict(deliveries.select("delivery_id", "userId", "movieId"))


def film_recommendations(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Recommend ten unrated films per user, saving them to `lists` and their feed hit counts to `hits`."""
    store_path = store_path or new_scratch_path(spark, "recommendations")
    recommended = recommendations.recommend_films(
        films(spark, data_dir), ratings(spark, data_dir)
    )
    recommended = store(recommended, join_path(store_path, "lists"))
    hits = recommendations.count_hits(recommended, rating_feed(spark, data_dir))
    log.info(
        "recommendations: %s",
        store(hits, join_path(store_path, "hits")).first().asDict(),
    )
    return recommended


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the text of each film that is recent, undated or missing a genre."""
    return genre_classifier.predict_genres(films(spark, data_dir))


def new_film_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the average rating of each recent film from its catalog metadata alone."""
    return debuts.predict_debuts(films(spark, data_dir), ratings(spark, data_dir))


def similar_films_by_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's five nearest neighbours by overview similarity."""
    return overviews.similar_overviews(films(spark, data_dir))


def rater_segments(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Cluster active users into eight segments by genre, saving their sizes and profiles to `segments`."""
    store_path = store_path or new_scratch_path(spark, "audience")
    segmented = segments.segment_raters(
        films(spark, data_dir), ratings(spark, data_dir)
    )
    store(segments.describe_segments(segmented), join_path(store_path, "segments"))
    return segmented.select("userId", "film_count", "segment")


def overview_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from the overviews and return each film's theme distribution."""
    return themes.find_themes(films(spark, data_dir))
