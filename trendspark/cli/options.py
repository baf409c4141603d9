"""Reusable CLI option groups, and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from trendspark.analytics.subscriptions import BoundingBox, Subscription
from trendspark.sources.broker import TWEET_TOPIC, KafkaTopic, StoredTopic, Topic

OptionGroup = Callable[[ArgumentParser], object]


def option(*names: str, **kwargs) -> OptionGroup:
    """Create a single-option group from ``ArgumentParser.add_argument`` arguments."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def rows_option(default: int) -> OptionGroup:
    """Create the ``--rows`` option, which sets the number of result rows to print."""
    return option(
        "--rows", type=int, default=default, help="rows to print (default %(default)s)"
    )


def schedule_options(
    default_interval: str | None = None, default_rows: int = 20
) -> OptionGroup:
    """Create the checkpoint, trigger and console output options for a streaming job.

    Printing rereads the job's result, so jobs with unbounded results default to printing no rows.
    """

    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--checkpoint", required=True, help="folder from which a rerun resumes"
        )
        parser.add_argument(
            "--interval",
            default=default_interval,
            help="time between batches, as in '30 seconds' (default %(default)s)",
        )
        parser.add_argument(
            "--once", action="store_true", help="stop when no input is left"
        )
        rows_option(default_rows)(parser)

    return add_options


def first_field(parser: ArgumentParser) -> None:
    """Add the ``--first-field`` flag, which reads text files as single-column CSV."""
    parser.add_argument(
        "--first-field",
        action="store_true",
        help="use only the first CSV field of each line",
    )


def line_source(parser: ArgumentParser) -> None:
    """Add options for streaming text lines from a watched directory or a TCP socket."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="folder in which text files land")
    source_group.add_argument(
        "--socket", type=_parse_address, metavar="HOST:PORT", help="server of lines"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=1,
        metavar="N",
        help="files of the folder per batch, 0 for all that are new (default %(default)s)",
    )
    first_field(parser)


def feed_source(parser: ArgumentParser) -> None:
    """Add options for streaming the raw feed from a watched directory."""
    parser.add_argument(
        "--feed", required=True, help="folder in which files of JSON lines land"
    )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="most files in a batch"
    )


def broker_topic(parser: ArgumentParser) -> None:
    """Add options for a Kafka topic or a file-backed substitute."""
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--topic-store", metavar="FOLDER", help="folder of topics, in place of Kafka"
    )
    parser.add_argument(
        "--topic", default=TWEET_TOPIC, help="tweet topic (default %(default)s)"
    )
    parser.add_argument(
        "--records-per-batch",
        type=int,
        metavar="N",
        help="most Kafka records in a batch",
    )


def topic_from_args(
    spark: SparkSession, args: Namespace, name: str | None = None
) -> Topic:
    """Build a topic from the ``broker_topic`` options; ``name`` overrides ``--topic``."""
    name = name or args.topic
    if args.brokers:
        return KafkaTopic(spark, args.brokers, name, args.records_per_batch)
    return StoredTopic(spark, f"{args.topic_store}/{name}", name)


def tweet_filter(parser: ArgumentParser) -> None:
    """Add options for filtering tweets by language, keyword and location."""
    defaults = Subscription()
    parser.add_argument(
        "--lang", default=defaults.lang, help="'' for any (default %(default)s)"
    )
    parser.add_argument(
        "--keyword", default=defaults.keyword, help="'' for any (default %(default)s)"
    )
    location_group = parser.add_mutually_exclusive_group()
    location_group.add_argument(
        "--box",
        type=float,
        nargs=4,
        action="append",
        metavar=("WEST", "SOUTH", "EAST", "NORTH"),
        help="an area in degrees; may be repeated (default India)",
    )
    location_group.add_argument(
        "--anywhere", action="store_true", help="do not filter by place"
    )


def subscription_from_args(args: Namespace) -> Subscription:
    """Build a subscription from the ``tweet_filter`` options."""
    boxes = () if args.anywhere else args.box or Subscription().boxes
    return Subscription(
        args.lang or None, args.keyword, tuple(BoundingBox(*bounds) for bounds in boxes)
    )


def _parse_address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not (host and port.isdigit()):
        raise ArgumentTypeError(f"expected HOST:PORT, not {text!r}")
    return host, int(port)
