"""Predict a new film's mean rating by ridge regression on its catalog features.

Only features known before release are used, which excludes votes, popularity and revenue.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    log2,
    stddev_pop,
    transform,
    when,
    year,
)

from reelmill import views
from reelmill.functions.list_cells import (
    collection_id,
    parse_companies,
    genre_names,
    parse_list_cell,
)
from reelmill.functions.stars import RATING_MIDPOINT, clip_stars
from reelmill.functions.text import number, positive_or_null, whole_number
from reelmill.sources.scratch import materialize, materialized

# Feature hashing keeps the model size independent of the catalog size.
NUM_FEATURE_BUCKETS = 1 << 18

# A film with this many ratings gets a sample weight of 0.5, as its mean is then about half noise.
HALF_WEIGHT_RATINGS = 4

# L2 regularization strength, in units of fully weighted training examples.
REG_PARAM = 10.0

RUNTIME_BUCKET_MINUTES = 20


def _catalog_features() -> Column:
    """Return a catalog row's features as an array of strings such as 'genre=Farce' and 'runtime=4'."""

    def encode_feature(name: str, values: Column) -> Column:
        non_null_values = array_compact(coalesce(values.cast("array<string>"), array()))
        return transform(non_null_values, lambda value: concat(lit(f"{name}="), value))

    budget = positive_or_null(whole_number("budget"))
    runtime = positive_or_null(number("runtime"))
    return concat(
        encode_feature("genre", genre_names()),
        encode_feature("company", parse_companies()["id"]),
        encode_feature(
            "country",
            parse_list_cell("production_countries", "iso_3166_1 string")["iso_3166_1"],
        ),
        encode_feature("language", array("original_language")),
        encode_feature("sequel", array(collection_id().isNotNull())),
        encode_feature("budget", array(floor(log2(budget)))),
        encode_feature("runtime", array(floor(runtime / RUNTIME_BUCKET_MINUTES))),
    )


def _build_examples(
    films: DataFrame, ratings: DataFrame, first_new_year: int
) -> DataFrame:
    """Return the films to score (`is_new`), plus earlier rated films with a `label` and `weight`.

    Films without a release date are dropped.
    """
    is_new = year("release_date") >= first_new_year
    rating_count = col("rating_count")
    return (
        views.aggregate_per_film(films, views.earliest_release_date())
        .join(views.film_rating_totals(ratings), "id", "left")
        .filter(is_new | (~is_new & rating_count.isNotNull()))
        .select(
            "id",
            is_new.alias("is_new"),
            when(~is_new, views.mean_from_totals()).alias("label"),
            when(~is_new, rating_count / (rating_count + HALF_WEIGHT_RATINGS)).alias(
                "weight"
            ),
        )
    )


@materialized
def predict_debuts(
    films: DataFrame, ratings: DataFrame, first_new_year: int = 2015
) -> DataFrame:
    """Train on rated films from before `first_new_year`, and return `predicted_mean` for newer films.

    All features are used. Regularization shrinks the coefficients of rare ones.
    """
    is_new = col("is_new")
    exploded_features = views.drop_null_ids(films).select(
        "id", explode(_catalog_features()).alias("trait")
    )
    film_features = exploded_features.groupBy("id").agg(
        collect_set("trait").alias("traits")
    )
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_FEATURE_BUCKETS,
        binary=True,
    )
    examples = _build_examples(films, ratings, first_new_year).join(film_features, "id")
    encoded = materialize(hashing_tf.transform(examples).drop("traits"))
    total_weight, label_stddev = encoded.agg(
        F.sum("weight"), stddev_pop("label")
    ).first()
    if not total_weight:
        return encoded.filter(is_new).select(
            "id", lit(float(RATING_MIDPOINT)).alias("predicted_mean")
        )
    # MLlib divides the penalty by the label standard deviation, and the loss by the total weight.
    scaled_reg_param = REG_PARAM * label_stddev / total_weight
    ridge = LinearRegression(
        weightCol="weight",
        solver="l-bfgs",
        standardization=False,
        regParam=scaled_reg_param,
    )
    predictions = ridge.fit(encoded.filter(~is_new)).transform(encoded.filter(is_new))
    return predictions.select(
        "id", clip_stars(col("prediction")).alias("predicted_mean")
    )
