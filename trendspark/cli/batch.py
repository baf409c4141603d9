"""CLI subcommands for batch jobs."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendspark.analytics import feed, heroes, ratings, words
from trendspark.analytics.rating_exports import ExportLedger, RatingStore
from trendspark.analytics.subscriptions import route_tweets
from trendspark.cli.options import first_field, option, rows_option
from trendspark.plans.catalog import REPORTS
from trendspark.sources.lines import read_csv_with_header, read_lines
from trendspark.sources.numbering import LineStore
from trendspark.sources.tables import SCHEMAS, is_parquet, read_parquet


def rating_histogram(spark: SparkSession, args: Namespace) -> None:
    """Count the ratings of a CSV export per rating value."""
    _output_result(ratings.histogram(read_csv_with_header(spark, args.path)), args)


def popular_heroes(spark: SparkSession, args: Namespace) -> None:
    """Find the heroes with most friends, with their names."""
    graph = read_lines(spark, args.graph)
    names = read_lines(spark, args.names)
    _output_result(heroes.most_popular(graph, names, args.rows), args)


def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count every word in text files."""
    _output_result(
        words.count_words(read_lines(spark, args.path, args.first_field)), args
    )


def load_ratings(spark: SparkSession, args: Namespace) -> None:
    """Load raw rating exports as typed rows, quarantining the lines that fail validation."""
    ledger = ExportLedger(spark, args.store)
    ledger.load(_load_numbered_lines(spark, args.exports, "rating_csv", args.store))
    ledger.report().groupBy("status").count().orderBy("status").show()


def merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Merge raw rating exports into a table of the latest rating per user and movie."""
    store = RatingStore(spark, args.store)
    if args.seed:
        store.seed(read_parquet(spark, args.seed, "ratings"))
    store.merge(_load_numbered_lines(spark, args.exports, "rating_csv", args.store))
    store.read().groupBy("outcome").count().orderBy("outcome").show()


def route_feed(spark: SparkSession, args: Namespace) -> None:
    """Write the texts of a captured feed into a folder per subscription, and its rejects aside."""
    parsed = feed.parse_feed(
        _load_numbered_lines(spark, args.feed, "tweet_feed", args.output)
    )
    routed = route_tweets(
        feed.tweets(parsed), read_parquet(spark, args.filters, "feed_filters")
    )
    routed.write.parquet(f"{args.output}/subscriptions", partitionBy="filter_id")
    feed.rejects(parsed).write.parquet(f"{args.output}/rejects")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made report over a folder of stored tables."""
    _output_result(REPORTS[args.name](spark, args.tables), args)


def _load_numbered_lines(
    spark: SparkSession, path: str, table_name: str, base_dir: str
) -> DataFrame:
    """Read a table from Parquet, or ingest raw files through a ``LineStore`` under ``base_dir``."""
    if is_parquet(spark, path):
        return read_parquet(spark, path, table_name)
    store = LineStore(spark, f"{base_dir}/raw")
    store.load(path)
    return store.read().select(*StructType.fromDDL(SCHEMAS[table_name]).names)


def _output_result(result: DataFrame, args: Namespace) -> None:
    """Print the first rows of a result, and write it in full to Parquet if ``--output`` is set."""
    if args.output:
        result.persist().write.parquet(args.output)
    result.show(args.rows, truncate=False)
    result.unpersist()


def _add_report_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of those below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {REPORTS[name].__doc__.splitlines()[0]}"
        for name in sorted(REPORTS)
    )


_output_option = option("--output", help="new folder for the whole result, as parquet")
_exports_option = option(
    "exports", help="raw CSV files, or parquet of line_id, file_no and line"
)
_store_option = option(
    "--store", required=True, help="folder that the job keeps from run to run"
)

COMMANDS = {
    rating_histogram: [
        option("path", help="CSV files with a header"),
        rows_option(20),
        _output_option,
    ],
    popular_heroes: [
        option("graph", help="text files of lines like: 1 2 3"),
        option("names", help='text files of lines like: 1 "Name"'),
        rows_option(10),
        _output_option,
    ],
    word_count: [
        option("path", help="text files"),
        first_field,
        rows_option(10),
        _output_option,
    ],
    load_ratings: [_exports_option, _store_option],
    merge_ratings: [
        _exports_option,
        _store_option,
        option("--seed", help="parquet ratings to start from"),
    ],
    route_feed: [
        option(
            "feed",
            help="files of JSON lines, or parquet of line_id, received_at and line",
        ),
        option("filters", help="parquet files of filter_id, lang, track and locations"),
        option(
            "--output",
            required=True,
            help="new folder for the subscriptions and the rejects",
        ),
    ],
    report: [
        _add_report_argument,
        option("tables", help="folder with one <table>.parquet per table"),
        rows_option(20),
        _output_option,
    ],
}
