"""Model tests: held-out accuracy, brute-force comparisons and output completeness on edge cases."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size
from reelmill.models import (
    debuts,
    genre_classifier,
    overviews,
    queries,
    recommendations,
    segments,
    themes,
)
from reelmill.models.tastes import RatingModel
from reelmill.sources import tables
from tests.building import make_films_df, make_genre_cell, make_ratings_df
from tests.comparing import assert_rows_equal, select
from tests.conftest import sample_dir

NON_NULL_IDS_FILTER = "userId IS NOT NULL AND movieId IS NOT NULL"


def group_by_key(pairs) -> dict[str, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def load_film_genres(data_dir: str) -> dict[str, set]:
    return group_by_key(select(data_dir, "SELECT id, genre FROM film_genres"))


def genre_agreement(pairs, genres: dict[str, set]) -> float:
    return statistics.mean(
        bool(genres[a] & genres[b]) for a, b in pairs if a in genres and b in genres
    )


def test_saved_rating_model_beats_mean_baseline_on_feed(spark, medium_dir, tmp_path):
    predictions = queries.rating_prediction(spark, medium_dir, str(tmp_path))
    labels = dict(
        select(
            medium_dir,
            f"SELECT delivery_id, stars FROM feed WHERE {NON_NULL_IDS_FILTER}",
        )
    )
    ((mean,),) = select(
        medium_dir, f"SELECT avg(stars) FROM votes WHERE {NON_NULL_IDS_FILTER}"
    )
    rows = predictions.collect()
    assert sorted(row.delivery_id for row in rows) == sorted(labels)
    eval_pairs = [
        (labels[row.delivery_id], row.predicted_rating)
        for row in rows
        if labels[row.delivery_id]
    ]
    actual, predicted = np.array(eval_pairs).T
    assert np.linalg.norm(actual - predicted) <= 0.8 * np.linalg.norm(actual - mean)

    model = RatingModel.load(spark, str(tmp_path))
    assert_rows_equal(model.predict(predictions.drop("predicted_rating")), rows)
    metrics = model.errors(tables.rating_feed(spark, medium_dir)).first()
    assert metrics.rmse <= 0.8 * metrics.baseline_rmse


def test_rating_model_learns_interactions_beyond_bias_terms(
    spark, tmp_path, without_broadcasts
):
    pairs = list(itertools.product(range(60), range(60)))
    random.Random(1).shuffle(pairs)
    rows = [
        (str(user), str(film), "5" if user % 2 == film % 2 else "1")
        for user, film in pairs
    ]
    model = RatingModel.train(make_ratings_df(spark, rows[600:]), str(tmp_path))
    metrics = model.errors(make_ratings_df(spark, rows[:600])).first()
    assert metrics.rmse < 0.2 * metrics.baseline_rmse
    cold_start_rows = model.predict(
        make_ratings_df(spark, [("new", "new"), (None, None)])
    ).collect()
    assert [row.predicted_rating for row in cold_start_rows] == [model.mean] * 2


def test_recommendations_match_brute_force(spark, odd_dir, without_broadcasts):
    seen = group_by_key(
        select(
            odd_dir, f"SELECT userId, movieId FROM history WHERE {NON_NULL_IDS_FILTER}"
        )
    )
    rated = group_by_key(
        select(
            odd_dir, f"SELECT userId, movieId FROM votes WHERE {NON_NULL_IDS_FILTER}"
        )
    )
    catalog_ids = {film for (film,) in select(odd_dir, "SELECT id FROM film")}
    genres = load_film_genres(odd_dir)
    rater_counts = Counter(
        film for films in rated.values() for film in films & catalog_ids
    )

    def sum_genre_weights(films) -> Counter:
        film_weights = (
            Counter(dict.fromkeys(genres[f], 1 / len(genres[f])))
            for f in films
            if f in genres
        )
        return sum(film_weights, Counter())

    global_weights = sum_genre_weights(rater_counts.elements())
    rows = queries.film_recommendations(spark, odd_dir).collect()
    recs_by_user = group_by_key((row.userId, row[1:]) for row in rows)
    assert set(recs_by_user) <= set(rated)
    for user, films in rated.items():
        scores = {
            film: float(count)
            for film, count in rater_counts.items()
            if film not in seen[user]
        }
        ranked_genres = sorted(
            sum_genre_weights(films).items(),
            key=lambda item: (-round(item[1], 6), item[0]),
        )
        for genre, weight in ranked_genres[:1]:
            boost = 1 + weight / (
                recommendations.PRIOR_FILM_COUNT
                * global_weights[genre]
                / rater_counts.total()
            )
            for film in (film for film in scores if genre in genres.get(film, ())):
                scores[film] *= max(1, boost / len(genres[film]))
        top_scores = sorted(scores.values(), reverse=True)[:10]
        ranked_recs = sorted(recs_by_user.get(user, ()))
        assert [rank for rank, _, _ in ranked_recs] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({film for _, film, _ in ranked_recs}) == len(top_scores)
        assert [score for _, _, score in ranked_recs] == pytest.approx(
            top_scores, rel=1e-5
        )
        assert [scores[film] for _, film, _ in ranked_recs] == pytest.approx(
            top_scores, rel=1e-5
        )


def test_recommendations_beat_popularity_baseline(spark, medium_dir, tmp_path):
    recs_df = queries.film_recommendations(spark, medium_dir, str(tmp_path))
    rec_pairs = {(row.userId, row.movieId) for row in recs_df.collect()}
    holdout = set(select(medium_dir, "SELECT userId, movieId FROM feed"))
    seen = group_by_key(select(medium_dir, "SELECT userId, movieId FROM history"))
    popular_films = select(
        medium_dir,
        "SELECT list(id ORDER BY raters DESC, id) FROM "
        "(SELECT id, count(DISTINCT userId) AS raters FROM votes JOIN film ON id = movieId GROUP BY id)",
    )[0][0]
    baseline = {
        (user, film)
        for user in group_by_key(rec_pairs)
        for film in itertools.islice(
            (film for film in popular_films if film not in seen[user]), 10
        )
    }
    distinct_films = len({film for _, film in rec_pairs})
    assert len(rec_pairs & holdout) >= len(baseline & holdout)
    assert distinct_films > len({film for _, film in baseline})
    hits_df = spark.read.parquet(f"{tmp_path}/hits")
    assert_rows_equal(
        hits_df, [(len(baseline), len(rec_pairs & holdout), distinct_films)]
    )


def test_genre_classifier_beats_majority_class_baseline(spark, medium_dir):
    genres = load_film_genres(medium_dir)
    train_ids = {
        film
        for (film,) in select(
            medium_dir, "SELECT id FROM film WHERE year(released) < 2015"
        )
    }
    ((majority_genre, _),) = Counter(
        g for film in train_ids & set(genres) for g in genres[film]
    ).most_common(1)
    eval_rows = [
        row
        for row in queries.genre_prediction(spark, medium_dir).collect()
        if row.id in genres
    ]
    num_correct = sum(row.predicted_genre in genres[row.id] for row in eval_rows)
    assert num_correct >= 1.8 * sum(
        majority_genre in genres[row.id] for row in eval_rows
    )


def test_genre_classifier_returns_row_without_text_or_training_data(spark):
    train_film = {
        "id": "old",
        "release_date": "2000-01-01",
        "genres": make_genre_cell("Farce"),
    }
    untrained_predictions = genre_classifier.predict_genres(
        make_films_df(spark, [{"id": "new"}, {}])
    )
    assert_rows_equal(untrained_predictions, [("new", None, None)])
    trained_predictions = genre_classifier.predict_genres(
        make_films_df(spark, [{"id": "new"}, train_film])
    )
    assert_rows_equal(trained_predictions, [("new", "Farce", 1.0)])


def test_new_film_predictions_beat_mean_baseline_without_target_leakage(
    spark, medium_dir
):
    film_means = select(
        medium_dir,
        "SELECT id, year(released) >= 2015, avg(stars) FROM film JOIN votes ON id = movieId "
        "WHERE released IS NOT NULL GROUP BY ALL HAVING count(*) >= 10",
    )
    baseline = statistics.mean(mean for _, is_new, mean in film_means if not is_new)
    predictions = dict(queries.new_film_rating_prediction(spark, medium_dir).collect())
    actual, predicted = np.array(
        [(mean, predictions[film]) for film, is_new, mean in film_means if is_new]
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.95 * np.linalg.norm(
        actual - baseline
    )

    films = tables.films(spark, medium_dir).drop(
        "vote_average", "vote_count", "popularity", "revenue"
    )
    ratings = tables.ratings(spark, medium_dir).filter(
        ~col("movieId").isin(list(predictions))
    )
    assert dict(debuts.predict_debuts(films, ratings).collect()) == pytest.approx(
        predictions
    )


def test_similar_overviews_share_genres(spark, medium_dir):
    genres = load_film_genres(medium_dir)
    pairs = (
        queries.similar_films_by_overview(spark, medium_dir)
        .select("id", "similar_id")
        .collect()
    )
    random_baseline = genre_agreement(itertools.combinations(genres, 2), genres)
    assert genre_agreement(pairs, genres) >= 1.5 * random_baseline


@pytest.mark.parametrize("drawer_size", [24, 256])
def test_overview_scores_match_full_text_cosine_similarity(
    spark, monkeypatch, drawer_size
):
    monkeypatch.setattr(overviews, "WORDS_AT_ONCE", 7)
    rng = random.Random(1)
    docs = {
        f"f{n}": {f"w{word}" for word in rng.sample(range(40), 9)} for n in range(40)
    }
    docs |= {f"copy{n}": docs["f0"] for n in range(20)}
    films = [
        {"id": film, "overview": "and " * 3000 + " ".join(words)}
        for film, words in docs.items()
    ]
    doc_freqs = Counter(word for words in docs.values() for word in words)
    squared_idf = {
        word: math.log((len(docs) + 1) / (count + 1)) ** 2
        for word, count in doc_freqs.items()
    }

    def dot_product(a, b):
        return sum(squared_idf[word] for word in docs[a] & docs[b])

    def cosine(a, b):
        return dot_product(a, b) / math.sqrt(dot_product(a, a) * dot_product(b, b))

    neighbors = overviews.similar_overviews(
        make_films_df(spark, films), drawer_size=drawer_size
    ).collect()
    assert Counter(row.id for row in neighbors) == dict.fromkeys(docs, 5)
    for film, rank, neighbor, score in neighbors:
        assert neighbor != film and score == pytest.approx(
            cosine(film, neighbor), abs=1e-8
        )
        exact_scores = sorted(
            (cosine(film, other) for other in docs if other != film), reverse=True
        )
        assert score == pytest.approx(exact_scores[rank - 1], abs=1e-8)


def sorted_cosine_similarities(films) -> dict[str, np.ndarray]:
    """Return each film's cosine similarities to all other films, in descending order."""
    vectors = overviews.compute_tfidf_vectors(films).collect()
    term_index = {
        term: i
        for i, term in enumerate({term for row in vectors for term in row.terms})
    }
    matrix = np.zeros((len(vectors), len(term_index)))
    for i, row in enumerate(vectors):
        matrix[i, [term_index[term] for term in row.terms]] = row.weights
    similarities = matrix @ matrix.T - 2 * np.eye(len(vectors))
    return dict(zip((row.id for row in vectors), -np.sort(-similarities)))


def test_overview_nearest_neighbors_match_brute_force(spark, medium_dir):
    exact_scores = sorted_cosine_similarities(tables.films(spark, medium_dir))
    for film, rank, _, score in queries.similar_films_by_overview(
        spark, medium_dir
    ).collect():
        assert score == pytest.approx(exact_scores[film][rank - 1], abs=1e-8)


def test_low_overview_recall_is_measured_and_increases_postings_budget(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(overviews, "PROBE_BLOCK_WORDS", 15_000)
    films = tables.films(spark, medium_dir)
    exact_scores = sorted_cosine_similarities(films)

    def compute_exact_recall(neighbors_df) -> float:
        return np.mean(
            [
                row.score > exact_scores[row.id][4] - 1e-8
                for row in neighbors_df.collect()
            ]
        )

    low_recall_df = overviews.similar_overviews(films, postings_per_word=1)
    estimated_recall = overviews.estimate_overview_recall(
        films, low_recall_df, probes=len(exact_scores)
    )
    assert (
        estimated_recall == pytest.approx(compute_exact_recall(low_recall_df))
        and estimated_recall < 0.9
    )
    high_recall_df = overviews.similar_overviews(
        films, postings_per_word=1, least_recall=0.95
    )
    assert (
        high_recall_df.count() == 5 * len(exact_scores)
        and compute_exact_recall(high_recall_df) >= 0.93
    )


def test_raises_when_overview_recall_is_unreachable_at_max_budget(spark, medium_dir):
    options = {"postings_per_word": 1, "most_postings_per_word": 1, "least_recall": 1.0}
    with pytest.raises(ValueError, match="most_postings_per_word"):
        overviews.similar_overviews(tables.films(spark, medium_dir), **options)
    assert overviews.similar_overviews(make_films_df(spark, []), **options).isEmpty()


def test_candidate_pairs_scale_roughly_linearly_with_overview_count(
    spark, medium_dir, monkeypatch
):
    pair_counts = []
    posting_counts = []
    real_matches = overviews._matches
    real_shortlists = overviews._shortlists

    def spy_matches(tiles, k):
        pair_counts[-1] += tiles.agg(F.sum(size("asking") * size("offered"))).first()[0]
        return real_matches(tiles, k)

    def spy_shortlists(postings, length):
        posting_counts.append(postings.agg(F.sum(size("postings.film"))).first()[0])
        return real_shortlists(postings, length)

    monkeypatch.setattr(overviews, "_matches", spy_matches)
    monkeypatch.setattr(overviews, "_shortlists", spy_shortlists)
    for data_dir in (medium_dir, sample_dir("sf0.1")):
        pair_counts.append(0)
        neighbors = queries.similar_films_by_overview(spark, data_dir).collect()
    assert (
        pair_counts[1] < 12 * pair_counts[0]
        and posting_counts[1] < 15 * posting_counts[0]
    )

    vectors = overviews.compute_tfidf_vectors(tables.films(spark, data_dir)).collect()
    doc_indices = np.repeat(
        np.arange(len(vectors)), [len(row.terms) for row in vectors]
    )
    terms, weights = (
        np.concatenate([row[name] for row in vectors]) for name in ("terms", "weights")
    )
    top5_cutoffs = {}
    for i in range(0, len(vectors), 20):
        query_vector = np.bincount(
            vectors[i].terms, vectors[i].weights, overviews.NUM_HASH_BUCKETS
        )
        similarities = np.delete(
            np.bincount(doc_indices, query_vector[terms] * weights), i
        )
        top5_cutoffs[vectors[i].id] = np.sort(similarities)[-5]
    hits = [
        row.score > top5_cutoffs[row.id] - 1e-8
        for row in neighbors
        if row.id in top5_cutoffs
    ]
    assert len(hits) == 5 * len(top5_cutoffs) and np.mean(hits) >= 0.9


def test_rare_feature_affects_prediction(spark):
    def make_film(film_id: str, year: int, company: int) -> dict:
        companies = str([{"id": company, "name": "studio"}])
        return {
            "id": film_id,
            "release_date": f"{year}-01-01",
            "production_companies": companies,
        }

    common = [
        make_film(f"{company}-{n}", 2000, company)
        for company in range(300)
        for n in range(6)
    ]
    rare = [make_film(f"rare-{n}", 2000, 999) for n in range(4)]
    ratings = [("u", f["id"], "5" if f in rare else "3") for f in common + rare] * 8
    films = make_films_df(
        spark,
        [
            *common,
            *rare,
            make_film("plain", 2020, 1),
            make_film("promising", 2020, 999),
        ],
    )
    predictions = dict(
        debuts.predict_debuts(films, make_ratings_df(spark, ratings)).collect()
    )
    assert predictions["promising"] > predictions["plain"] + 0.3


def test_models_handle_high_cardinality_noisy_labels(spark):
    def make_film(film_id: str, genre: str, text: str) -> dict:
        return {
            "id": film_id,
            "release_date": "2000-01-01",
            "genres": make_genre_cell(genre),
            "overview": text,
        }

    noisy_films = [
        make_film(f"j{n}", f"Company {n}", f"the word{n}") for n in range(20_000)
    ]
    farces = [make_film(f"f{n}", "Farce", "the slamming doors") for n in range(30)]
    unlabeled_films = [
        {"id": "new", "overview": "an unheard of and rather long text"},
        {"id": "new", "title": "Doors"},
    ]
    films = make_films_df(
        spark,
        [
            *noisy_films,
            *farces,
            *unlabeled_films,
            {"id": "odd", "overview": "word19999"},
        ],
    )
    predictions = {
        row.id: row for row in genre_classifier.predict_genres(films).collect()
    }
    assert (predictions["new"].predicted_genre, predictions["new"].confidence) == (
        "Farce",
        1.0,
    )
    assert predictions["odd"].predicted_genre == "Company 19999"
    ratings = [(f"u{n % 100}", f["id"], "3") for n, f in enumerate(noisy_films)]
    assert (
        segments.segment_raters(films, make_ratings_df(spark, ratings)).count() == 100
    )


def test_segments_have_low_within_cluster_variance_and_correct_summaries(
    spark, medium_dir, tmp_path
):
    raters = queries.rater_segments(spark, medium_dir, str(tmp_path)).collect()
    genres = load_film_genres(medium_dir)
    rated = group_by_key(
        select(
            medium_dir,
            f"SELECT userId, movieId FROM history WHERE {NON_NULL_IDS_FILTER}",
        )
    )
    film_counts = {user: len(films & genres.keys()) for user, films in rated.items()}
    active_users = {user: count for user, count in film_counts.items() if count >= 10}
    assert {row.userId: row.film_count for row in raters} == active_users

    genre_names = sorted(set().union(*genres.values()))
    films_per_user = [rated[row.userId] for row in raters]
    genre_counts = [
        Counter(genre for film in films for genre in genres.get(film, ()))
        for films in films_per_user
    ]
    profiles = np.array(
        [
            [counts[name] / counts.total() for name in genre_names]
            for counts in genre_counts
        ]
    )
    segment_ids = np.array([row.segment for row in raters])
    within_cluster_sse = 0
    summaries = spark.read.parquet(f"{tmp_path}/segments").collect()
    assert sorted(row.segment for row in summaries) == list(range(8))
    for segment, user_count, mean_profile in summaries:
        members = profiles[segment_ids == segment]
        assert user_count == len(members)
        assert [mean_profile.get(name, 0) for name in genre_names] == pytest.approx(
            members.mean(0)
        )
        within_cluster_sse += members.var(0).sum() * len(members)
    assert within_cluster_sse <= 0.65 * profiles.var(0).sum() * len(profiles)


def test_topic_model_recovers_and_labels_synthetic_topics(spark):
    rng = random.Random(1)
    stems = ["sea", "heist", "opera"]
    texts = [
        " ".join(f"{stem}{rng.randrange(15)}" for _ in range(9)) for stem in stems * 50
    ]
    films = [{"id": str(i), "overview": f"The {text}"} for i, text in enumerate(texts)]
    assignments = themes.find_themes(make_films_df(spark, films), k=3).collect()
    assert (
        len(assignments) == 150
        and len({(int(row.id) % 3, row.theme) for row in assignments}) == 3
    )
    for film, topic, top_words, topic_distribution in assignments:
        assert (
            sum(topic_distribution) == pytest.approx(1)
            and np.argmax(topic_distribution) == topic
        )
        assert all(word.startswith(stems[int(film) % 3]) for word in top_words.split())


FILMS_WITH_OVERVIEW_SQL = r"SELECT DISTINCT id FROM films WHERE id IS NOT NULL AND regexp_matches(overview, '\pL')"
OUTPUT_CHECKS = {
    queries.rating_prediction: (
        f"SELECT delivery_id FROM feed WHERE {NON_NULL_IDS_FILTER}",
        "predicted_rating BETWEEN 0.5 AND 5",
    ),
    queries.genre_prediction: (
        "SELECT id FROM film EXCEPT "
        "SELECT id FROM film JOIN film_genres USING (id) WHERE year(released) < 2015",
        "predicted_genre IS NOT NULL AND confidence BETWEEN 0 AND 1",
    ),
    queries.new_film_rating_prediction: (
        "SELECT id FROM film WHERE year(released) >= 2015",
        "predicted_mean BETWEEN 0.5 AND 5",
    ),
    queries.similar_films_by_overview: (
        f"SELECT id FROM ({FILMS_WITH_OVERVIEW_SQL}), range(5)",
        "id != similar_id AND score BETWEEN 0 AND 1",
    ),
    queries.rater_segments: (
        "SELECT userId FROM history JOIN film_genres ON id = movieId WHERE userId IS NOT NULL "
        "GROUP BY userId HAVING count(DISTINCT id) >= 10",
        "segment BETWEEN 0 AND 7",
    ),
    queries.overview_themes: (
        FILMS_WITH_OVERVIEW_SQL,
        "forall(mix, share -> share BETWEEN 0 AND 1)",
    ),
}


@pytest.mark.parametrize("query", OUTPUT_CHECKS, ids=lambda query: query.__name__)
def test_models_return_complete_valid_output_for_edge_case_rows(
    spark, odd_dir, without_broadcasts, query
):
    expected_keys_sql, validity_expr = OUTPUT_CHECKS[query]
    result = query(spark, odd_dir)
    expected = [(key, True) for (key,) in select(odd_dir, expected_keys_sql)]
    assert expected
    assert_rows_equal(result.select(result.columns[0], expr(validity_expr)), expected)
