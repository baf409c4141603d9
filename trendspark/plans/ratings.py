"""Rating histograms, ingestion, summaries and models."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.analytics import movie_affinity, ratings
from trendspark.analytics.rating_exports import EXPORT_HEADER, ExportLedger, RatingStore
from trendspark.models.rating_prediction import BiasModel, hold_out_latest
from trendspark.models.recommendation import recommend
from trendspark.models.taste import taste_clusters
from trendspark.plans.common import catch_up
from trendspark.scratch import new_folder, tidy
from trendspark.sources.lines import read_csv_with_header
from trendspark.sources.replay import export_csv
from trendspark.sources.tables import read_table, stream_table
from trendspark.streaming.genres import GenreHistogram

_CURRENT = """
latest AS (
    SELECT * FROM ratings
    WHERE COLUMNS(*) IS NOT NULL AND rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC
    )
)"""

_GENRES = """
labelled AS (
    SELECT DISTINCT *
    FROM (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)"""

_DAY = "if(rated_at BETWEEN 0 AND 9999999999, make_timestamp(rated_at * 1000000)::DATE, NULL)"


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.get_latest_ratings(read_table(spark, data_dir, "ratings"))


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings in a CSV export by rating value, in ascending order."""
    ratings_df = read_table(spark, data_dir, "ratings")
    export_path = export_csv(ratings_df, EXPORT_HEADER, new_folder(spark, "export"))
    return ratings.histogram(read_csv_with_header(spark, export_path))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""


def rating_monthly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating distribution for each month."""
    return ratings.monthly_histogram(read_table(spark, data_dir, "ratings"))


RATING_MONTHLY_HISTOGRAM_SQL = f"""
SELECT month, rating, count(*) AS rating_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM (SELECT date_trunc('month', {_DAY})::DATE AS month, rating FROM ratings)
GROUP BY month, rating
"""


def genre_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a rating histogram per genre by joining streamed ratings to the movie catalog."""
    job = GenreHistogram(_read_movies(spark, data_dir), new_folder(spark, "output"))
    return catch_up(job, stream_table(spark, data_dir, "ratings"))


GENRE_HISTOGRAM_STREAM_SQL = f"""
WITH {_GENRES}
SELECT genre, rating, count(*) AS rating_count
FROM ratings LEFT JOIN labelled USING (movie_id) GROUP BY genre, rating
"""


def rating_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rating exports into typed rows and quarantine the lines that fail validation."""
    ledger = ExportLedger(spark, new_folder(spark, "exports"))
    ledger.load(read_table(spark, data_dir, "rating_csv", spread=True))
    return ledger.report()


RATING_CSV_LOAD_SQL = r"""
WITH checked AS (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
        CASE
            WHEN line IS NULL OR trim(line, ' ') = '' THEN 'blank'
            WHEN line = 'userId,movieId,rating,timestamp' THEN 'header'
            WHEN len(fields) <> 4 THEN 'bad_shape'
            WHEN NOT regexp_full_match(fields[1] || ',' || fields[2], '\d{1,18},\d{1,18}')
                THEN 'bad_id'
            WHEN NOT regexp_full_match(fields[3], '\d+(\.\d+)?')
                OR try_cast(fields[3] AS DOUBLE) * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
                THEN 'bad_rating'
            WHEN NOT regexp_full_match(fields[4], '\d{1,10}') THEN 'bad_time'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN fields END AS valid
    FROM rating_csv
)
SELECT line_id, status, valid[1]::BIGINT AS user_id, valid[2]::BIGINT AS movie_id,
    valid[3]::DOUBLE AS rating, valid[4]::BIGINT AS rated_at
FROM checked
"""


def rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new rating exports into the stored ratings, keeping the latest per user and movie."""
    store = RatingStore(spark, new_folder(spark, "ratings"))
    store.seed(read_table(spark, data_dir, "ratings"))
    store.merge(read_table(spark, data_dir, "rating_csv", spread=True))
    return store.read()


RATING_UPSERT_SQL = f"""
WITH {_CURRENT},
contenders AS (
    SELECT * FROM latest UNION ALL BY NAME SELECT * FROM ({RATING_CSV_LOAD_SQL}) WHERE status = 'ok'
)
SELECT user_id, movie_id, rating, rated_at,
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN bool_or(line_id IS NULL) OVER pair THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM contenders
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, line_id DESC NULLS LAST) = 1
"""


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title and rating count, mean, median and standard deviation."""
    return ratings.movie_summaries(
        _current(spark, data_dir), _read_movies(spark, data_dir)
    )


MOVIE_RATING_SUMMARY_SQL = f"""
WITH {_CURRENT}
SELECT movie_id, title, count(rating) AS rating_count, avg(rating) AS mean_rating,
    median(rating) AS median_rating, stddev_samp(rating) AS rating_stddev
FROM movies FULL JOIN latest USING (movie_id) GROUP BY ALL
"""


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies in each genre, with titles."""
    return ratings.top_movies_by_genre(
        _current(spark, data_dir), _read_movies(spark, data_dir)
    )


GENRE_TOP_MOVIES_SQL = f"""
WITH {_CURRENT}, {_GENRES},
means AS (
    SELECT movie_id, count(*) AS rating_count, sum(rating) / count(*) AS mean_rating
    FROM latest GROUP BY movie_id HAVING count(*) >= 10
)
SELECT genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY mean_rating DESC, rating_count DESC, movie_id
    )::INT AS place,
    movie_id, title, rating_count, mean_rating
FROM labelled JOIN means USING (movie_id) QUALIFY place <= 10
"""


@tidy
def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity and compare their ratings with the per-movie means."""
    return ratings.user_profiles(_current(spark, data_dir))


USER_RATING_PROFILE_SQL = f"""
WITH {_CURRENT},
compared AS (
    SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean,
        count(*) OVER (PARTITION BY user_id, rating) AS uses
    FROM latest
)
SELECT user_id, count(*) AS rating_count, avg(rating) AS mean_rating,
    first(rating ORDER BY uses DESC, rating DESC) AS usual_rating, avg(movie_mean) AS crowd_mean,
    min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM compared GROUP BY user_id
"""


@tidy
def movie_rating_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rating volume and count users who rated only that movie."""
    return ratings.detect_surges(read_table(spark, data_dir, "ratings"))


MOVIE_RATING_SURGES_SQL = f"""
WITH dated AS (
    SELECT user_id, movie_id, {_DAY} AS day,
        count(DISTINCT movie_id) OVER (PARTITION BY user_id) = 1 AS devoted
    FROM ratings WHERE movie_id IS NOT NULL AND day IS NOT NULL
)
SELECT movie_id, day, count(*) AS rating_count,
    sum(count(*)) OVER (PARTITION BY movie_id ORDER BY day RANGE INTERVAL 30 DAY PRECEDING)::BIGINT
        - count(*) AS prior_count,
    count(DISTINCT user_id) FILTER (devoted) AS single_movie_users
FROM dated GROUP BY movie_id, day QUALIFY rating_count >= 10 AND 3 * rating_count >= prior_count
"""


def rating_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the number of ratings per user and per movie."""
    return ratings.activity_quantiles(read_table(spark, data_dir, "ratings"))


@tidy
def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of user ratings."""
    return movie_affinity.similar_movies(_current(spark, data_dir))


MOVIE_SIMILARITY_SQL = f"""
WITH {_CURRENT},
normed AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm FROM latest),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared_users,
        sum(a.rating * b.rating) / min(a.norm * b.norm) AS similarity
    FROM normed AS a JOIN normed AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 5
)
SELECT movie_id,
    row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id
    )::INT AS place,
    similar_id, shared_users, similarity
FROM pairs QUALIFY place <= 10
"""


@tidy
def movie_liked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of movies liked by the same users."""
    return movie_affinity.frequent_movie_sets(_current(spark, data_dir))


MOVIE_LIKED_SETS_SQL = f"""
WITH RECURSIVE {_CURRENT},
support AS (SELECT greatest(5, count(DISTINCT user_id) / 200) FROM latest WHERE rating >= 4),
likes AS MATERIALIZED (
    SELECT user_id, movie_id FROM latest WHERE rating >= 4
    QUALIFY count(*) OVER (PARTITION BY movie_id) >= (FROM support)
),
liked AS (
    SELECT user_id, [movie_id] AS ids FROM likes
    UNION ALL
    SELECT user_id, list_append(ids, movie_id) FROM liked JOIN likes USING (user_id)
    WHERE movie_id > ids[-1] QUALIFY count(*) OVER (PARTITION BY ids, movie_id) >= (FROM support)
)
SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INT AS set_size, count(*) AS user_count
FROM liked WHERE len(ids) > 1 GROUP BY ids
"""


def rating_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    return ratings.cohort_retention(read_table(spark, data_dir, "ratings"))


RATING_COHORT_RETENTION_SQL = """
WITH visits AS (
    SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM (
        SELECT DISTINCT user_id,
            date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month
        FROM ratings WHERE user_id IS NOT NULL AND rated_at BETWEEN 0 AND 9999999999
    )
),
grid AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM visits)) + 1)) AS n
    FROM visits GROUP BY cohort_month
)
SELECT grid.cohort_month, n::INT AS months_since, cohort_size, count(user_id) AS active_users,
    count(user_id) / cohort_size AS retention
FROM grid LEFT JOIN visits
    ON visits.cohort_month = grid.cohort_month AND date_diff('month', grid.cohort_month, month) = n
GROUP BY grid.cohort_month, n, cohort_size
"""


@tidy
def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bias model on past ratings and predict each active user's held-out latest rating."""
    train_df, holdout_df = hold_out_latest(_current(spark, data_dir))
    return BiasModel.fit(train_df).predict(holdout_df)


@tidy
def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated movies to each user, with each active user's latest rating held out."""
    train_df, _ = hold_out_latest(_current(spark, data_dir))
    return recommend(train_df)


@tidy
def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment active users into eight clusters by the genres they rate."""
    return taste_clusters(
        read_table(spark, data_dir, "ratings"), _read_movies(spark, data_dir)
    )
