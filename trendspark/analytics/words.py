"""Word counts and vocabulary statistics over lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.evaluation import evaluate_once
from trendspark.functions.text import (
    extract_first_word,
    extract_words,
    line_pieces,
    nonword_pieces,
)
from trendspark.operators.ranking import top_k_per_group, with_position
from trendspark.operators.sequence import pair_adjacent_rows, with_preceding_aggregates
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured

# 2^14 HyperLogLog registers give a standard error of about 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14


def count_words(lines: DataFrame) -> DataFrame:
    """Count raw tokens in ``line``, split on single spaces, in a batch or streaming DataFrame."""
    words = lines.select(F.explode(line_pieces(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("total_count"))


def count_ascii_words(lines: DataFrame, column: str) -> DataFrame:
    """Count lowercased words, treating runs of punctuation or non-ASCII text as delimiters."""
    tokens = lines.select(F.explode(nonword_pieces(F.col(column))).alias("piece"))
    return tokens.groupBy(F.lower("piece").alias("word")).count()


def tokenize_books(books: DataFrame) -> DataFrame:
    """Return ``book_id`` and lowercased ``word`` for each run of letters, marks and numbers."""
    tokens = books.select(
        "book_id", F.explode_outer(extract_words(F.col("line"))).alias("run")
    )
    return tokens.filter(F.col("run").isNotNull()).select(
        "book_id", F.lower("run").alias("word")
    )


def rank_vocabulary(books: DataFrame) -> DataFrame:
    """Rank words by frequency and compute the cumulative corpus coverage at each rank."""
    counts = (
        tokenize_books(books).groupBy("word").agg(F.count("*").alias("total_count"))
    )
    ordered = with_position(counts, [F.desc("total_count"), "word"], "position")
    total_tokens = ordered.agg(F.sum("total_count")).scalar()
    running_totals = with_preceding_aggregates(
        ordered.withColumn("words", F.lit(1)),
        [],
        ["position"],
        sums=["words", "total_count"],
    )
    return running_totals.select(
        "word",
        "total_count",
        (F.col("words_before") + 1).alias("place"),
        ((F.col("total_count_before") + F.col("total_count")) / total_tokens).alias(
            "coverage"
        ),
    )


def count_bigrams(books: DataFrame, min_count: int = 3) -> DataFrame:
    """Count bigrams, including those that span line breaks, and score each by lift."""
    line = F.col("line")
    lines = books.select(evaluate_once(extract_words(line)).alias("words"))
    exploded = lines.select("words", F.posexplode("words").alias("index", "after"))
    within_line_pairs = exploded.filter("index > 0").selectExpr(
        "words[index - 1] AS before", "after"
    )

    last_word = F.reverse(extract_first_word(F.reverse(line)))
    boundary_words = books.withColumns(
        {"first": extract_first_word(line), "last": last_word}
    ).filter("first != ''")
    cross_line_pairs = pair_adjacent_rows(
        boundary_words, ["book_id"], "line_id", "first", "last"
    ).drop("book_id")

    bigrams, metrics = materialize_measured(
        within_line_pairs.unionByName(cross_line_pairs)
        .groupBy(
            F.lower("before").alias("first_word"), F.lower("after").alias("second_word")
        )
        .agg(F.count("*").alias("pair_count")),
        total=F.sum("pair_count"),
    )
    unpivoted = bigrams.selectExpr(
        "stack(2, first_word, pair_count, 0L, second_word, 0L, pair_count) AS (word, starts, ends)"
    )
    marginals = materialize(
        unpivoted.groupBy("word")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .filter(F.greatest("starts", "ends") >= min_count)
    )

    scored = bigrams.filter(F.col("pair_count") >= min_count)
    for word_col, count_col in (("first_word", "starts"), ("second_word", "ends")):
        scored = lookup_join(
            scored,
            marginals.selectExpr(f"word AS {word_col}", count_col),
            word_col,
            weight=count_col,
        )
    marginal_product = F.col("starts").cast("double") * F.col("ends")
    lift = F.col("pair_count") * float(metrics["total"] or 0) / marginal_product
    return scored.select("first_word", "second_word", "pair_count", lift.alias("lift"))


def top_tfidf_words(books: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per book by TF-IDF score."""
    term_freqs = materialize(
        tokenize_books(books)
        .groupBy("book_id", "word")
        .agg(F.count("*").alias("word_count"))
    )
    total_books = term_freqs.select("book_id").distinct().count()
    doc_freqs = materialize(
        term_freqs.groupBy("word").agg(F.count("*").alias("book_count"))
    )
    scored = (
        lookup_join(term_freqs, doc_freqs, "word", weight="book_count")
        .filter(F.col("book_count") < total_books)
        .withColumn(
            "score", F.col("word_count") * F.log(total_books / F.col("book_count"))
        )
    )
    return top_k_per_group(scored, ["book_id"], [F.round("score", 6).desc(), "word"], k)


def vocabulary_sizes(books: DataFrame) -> DataFrame:
    """Compute the exact word count and approximate distinct word count per book.

    The row with a null ``book_id`` aggregates all books.
    """
    per_book = materialize(
        tokenize_books(books)
        .groupBy("book_id")
        .agg(
            F.count("*").alias("word_count"),
            F.hll_sketch_agg("word", SKETCH_BITS).alias("words"),
        )
    )
    overall = per_book.agg(
        F.zeroifnull(F.sum("word_count")).alias("word_count"),
        F.hll_union_agg("words").alias("words"),
    )
    return per_book.unionByName(overall, allowMissingColumns=True).select(
        "book_id", "word_count", F.hll_sketch_estimate("words").alias("distinct_words")
    )
