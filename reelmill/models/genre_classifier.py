"""Predict a film's genre from its text alone, using multinomial naive Bayes.

The model is a DataFrame with one row per word, listing the genres it occurs in. Films are scored by
joining against it, so neither the vocabulary nor the set of genres has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    first,
    inline,
    lit,
    log,
    log1p,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from reelmill import views
from reelmill.functions.text import words
from reelmill.operators.joins import lookup_join, selective_join
from reelmill.sources.scratch import materialize, materialized

TEXT_COLUMNS = ("title", "tagline", "overview")

SMOOTHING = 0.03


def _build_examples(films: DataFrame, first_new_year: int) -> DataFrame:
    """Return each film's `id` and `genres`, with `is_lesson` flagging the training examples."""
    is_train = (year("release_date") < first_new_year) & (size("genres") > 0)
    per_film = views.aggregate_per_film_with_genres(
        films, views.earliest_release_date()
    )
    return per_film.select("id", "genres", is_train.eqNullSafe(True).alias("is_lesson"))


def _compute_tfidf_weights(
    films: DataFrame, examples: DataFrame, train_count: int
) -> DataFrame:
    """Compute the TF-IDF `weight` of each training-vocabulary word across a film's distinct texts.

    Weights are L2-normalized per film, so that long texts don't produce overconfident predictions.
    """
    texts = views.drop_null_ids(films).select(
        "id", explode(array(*TEXT_COLUMNS)).alias("text")
    )
    term_counts = (
        texts.distinct()
        .select("id", explode(words("text")).alias("word"))
        .groupBy("id", "word")
        .count()
    )
    film_terms = materialize(lookup_join(term_counts, examples, "id"))
    doc_freqs = film_terms.groupBy("word").agg(
        count_if("is_lesson").alias("lessons"), count("*").alias("films")
    )
    in_vocab_terms = selective_join(
        film_terms, doc_freqs, "word", col("lessons") > 0, weight="films"
    )
    tfidf = col("count") * log((train_count + 1) / (col("lessons") + 1))
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("id")))
    weighted_terms = in_vocab_terms.withColumn(
        "weight", try_divide(tfidf, l2_norm)
    ).withColumn("film_weight", F.sum("weight").over(Window.partitionBy("id")))
    return weighted_terms.filter(col("weight") > 0).drop("count", "lessons")


def _per_genre(train_df: DataFrame, weight: Column, *keys: str) -> DataFrame:
    """Sum `weight` by genre and `keys`, splitting each film's weight evenly across its genres."""
    shares = train_df.select(
        *keys,
        (weight / size("genres")).alias("share"),
        explode("genres").alias("genre")
    )
    return shares.groupBy("genre", *keys).agg(F.sum("share").alias("weight"))


def _build_model(priors: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Build one row per `word`, with an entry for each genre it occurs in.

    An entry's `lift` is the word's log-likelihood ratio relative to an `unseen` word in that genre.
    """
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    unseen_log_prob = log(SMOOTHING / (col("total") + SMOOTHING * vocab_size))
    genre_stats = (
        word_counts.groupBy("genre")
        .agg(F.sum("weight").alias("total"), count("*").alias("words"))
        .join(priors, "genre")
        .select(
            "genre",
            "words",
            log("weight").alias("prior"),
            unseen_log_prob.alias("unseen"),
        )
    )
    entry = struct(
        "genre", "prior", "unseen", log1p(col("weight") / SMOOTHING).alias("lift")
    )
    entries = lookup_join(word_counts, genre_stats, "genre", weight="words")
    return entries.groupBy("word").agg(collect_list(entry).alias("entries"))


@materialized
def predict_genres(films: DataFrame, first_new_year: int = 2015) -> DataFrame:
    """Train on labeled films from before `first_new_year`, and return `predicted_genre` for the rest.

    A film's candidate genres are those that share a word with it, and `confidence` is the top genre's
    probability among them. A film with no in-vocabulary words falls back to the most common genre and
    its prior probability. Both columns are null if there is no training data.
    """
    examples = materialize(_build_examples(films, first_new_year))
    train_count = examples.filter("is_lesson").count()
    priors = materialize(_per_genre(examples.filter("is_lesson"), lit(1.0)))
    default_genre, default_weight = priors.orderBy(desc("weight"), "genre").first() or (
        None,
        None,
    )

    weighted_terms = materialize(_compute_tfidf_weights(films, examples, train_count))
    word_counts = materialize(
        _per_genre(weighted_terms.filter("is_lesson"), col("weight"), "word")
    )
    terms_to_score = weighted_terms.filter(~col("is_lesson")).select(
        "id", "word", "weight", "film_weight"
    )
    all_unseen_score = first("prior") + first("film_weight") * first("unseen")
    score = all_unseen_score + F.sum(col("weight") * col("lift"))
    scores = (
        lookup_join(terms_to_score, _build_model(priors, word_counts), "word")
        .select("id", "weight", "film_weight", inline("entries"))
        .groupBy("id", "genre")
        .agg(score.alias("score"))
        .withColumn(
            "behind",
            F.round(F.max("score").over(Window.partitionBy("id")) - col("score"), 9),
        )
    )
    predictions = scores.groupBy("id").agg(
        F.min(when(col("behind") == 0, col("genre"))).alias("genre"),
        (1 / F.sum(exp(-col("behind")))).alias("confidence"),
    )
    default_confidence = lit(
        default_weight and min(default_weight / train_count, 1.0)
    ).cast("double")
    return (
        examples.filter(~col("is_lesson"))
        .join(predictions, "id", "left")
        .select(
            "id",
            coalesce("genre", lit(default_genre)).alias("predicted_genre"),
            coalesce("confidence", default_confidence).alias("confidence"),
        )
    )
