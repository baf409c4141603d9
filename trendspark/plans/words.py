"""Word counts and vocabulary reports."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.analytics import words
from trendspark.models.topics import fit_topic_mixtures
from trendspark.plans.common import run_replay, run_stream
from trendspark.plans.shared_sql import first_fields_cte
from trendspark.scratch import new_folder, temporary_folder, tidy
from trendspark.sources.lines import read_lines
from trendspark.sources.replay import Replay, export_lines
from trendspark.sources.tables import read_table, stream_table
from trendspark.streaming.words import RunningWordCount, WordCountUpsert

_BOOK_WORDS = r"""
runs AS (
    SELECT book_id, line_id, regexp_extract_all(line, '[\pL\pM\pN]+') AS runs FROM book_lines
),
words AS (
    SELECT book_id, line_id, generate_subscripts(runs, 1) AS spot, lower(unnest(runs)) AS word
    FROM runs
)"""


def _read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines", spread=True)


def _export_book_files(spark: SparkSession, data_dir: str) -> str:
    books_df = read_table(spark, data_dir, "book_lines")
    return export_lines(books_df, "line", new_folder(spark, "books"))


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books as text files and count space-separated words."""
    return words.count_words(read_lines(spark, _export_book_files(spark, data_dir)))


WORD_COUNT_FILES_SQL = r"""
SELECT word, count(*) AS total_count
FROM (SELECT unnest(regexp_split_to_array(line, '\r\n|[ \r\n]')) AS word FROM book_lines)
GROUP BY word
"""


def word_count_first_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books as single-column CSV and count the words in each line's first field."""
    return words.count_words(
        read_lines(spark, _export_book_files(spark, data_dir), first_field=True)
    )


WORD_COUNT_FIRST_FIELD_SQL = f"""
WITH {first_fields_cte("book_lines", "line")}
SELECT word, count(*) AS total_count
FROM (SELECT unnest(string_split(field, ' ')) AS word FROM fields WHERE field <> '')
GROUP BY word
"""


def word_count_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in tweet files, splitting on non-word characters and ignoring case."""
    return words.count_ascii_words(
        read_table(spark, data_dir, "tweet_files", spread=True), "tweet"
    )


WORD_COUNT_NONWORD_SQL = r"""
SELECT lower(piece) AS word, count(*) AS count
FROM (
    SELECT unnest(string_split(regexp_replace(tweet, '\W+', ' ', 'g'), ' ')) AS piece
    FROM tweet_files
)
GROUP BY word
"""


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over a stream of book lines."""
    return run_stream(
        RunningWordCount, stream_table(spark, data_dir, "book_lines", spread=True)
    )


WORD_COUNT_STREAM_SQL = (
    f"SELECT word, total_count AS count FROM ({WORD_COUNT_FILES_SQL})"
)


def word_count_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a word count table by upserting the counts changed by each tweet file."""
    tweet_files_df = read_table(spark, data_dir, "tweet_files").drop("line_id")
    with temporary_folder(spark, "files") as folder:
        replay = Replay.by_file(tweet_files_df, "file_no", folder)
        return run_replay(WordCountUpsert, replay, replay.stream())


WORD_COUNT_UPSERT_STREAM_SQL = r"""
SELECT word, count(*) AS count, min(file_no) AS first_file, max(file_no) AS last_file
FROM (SELECT file_no, unnest(regexp_split_to_array(tweet, '\r\n|[ \r\n]')) AS word FROM tweet_files)
GROUP BY word
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute their cumulative coverage of the corpus."""
    return words.rank_vocabulary(_read_books(spark, data_dir))


WORD_RANK_COVERAGE_SQL = f"""
WITH {_BOOK_WORDS}
SELECT word, count(*) AS total_count, row_number() OVER ranking AS place,
    sum(count(*)) OVER ranking / sum(count(*)) OVER () AS coverage
FROM words GROUP BY word
WINDOW ranking AS (ORDER BY count(*) DESC, word)
"""


@tidy
def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, including those spanning lines within a book, and compute their lift."""
    return words.count_bigrams(_read_books(spark, data_dir))


WORD_PAIR_COUNT_SQL = f"""
WITH {_BOOK_WORDS},
pairs AS (
    SELECT word AS first_word,
        lead(word) OVER (PARTITION BY book_id ORDER BY line_id, spot) AS second_word
    FROM words
),
counts AS (SELECT *, count(*) AS pair_count FROM pairs WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT *,
    pair_count * sum(pair_count) OVER ()
        / sum(pair_count) OVER (PARTITION BY first_word)
        / sum(pair_count) OVER (PARTITION BY second_word) AS lift
FROM counts QUALIFY pair_count >= 3
"""


@tidy
def book_key_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words in each book by TF-IDF score."""
    return words.top_tfidf_words(_read_books(spark, data_dir))


BOOK_KEY_WORDS_SQL = f"""
WITH {_BOOK_WORDS},
counts AS (
    SELECT book_id, word, count(*) AS word_count, count(*) OVER (PARTITION BY word) AS book_count
    FROM words GROUP BY book_id, word
),
scored AS (
    SELECT *, word_count * ln((SELECT count(DISTINCT book_id) FROM words) / book_count) AS score
    FROM counts
)
SELECT book_id,
    row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word)::INT AS place,
    word, word_count, book_count, score
FROM scored WHERE score > 0 QUALIFY place <= 10
"""


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per book and across the corpus."""
    return words.vocabulary_sizes(_read_books(spark, data_dir))


@tidy
def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the corpus and return each book's topic distribution."""
    return fit_topic_mixtures(_read_books(spark, data_dir))
