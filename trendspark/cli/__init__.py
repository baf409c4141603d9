"""The ``trendspark`` CLI, with one subcommand per job."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence

from trendspark.cli import batch, streams
from trendspark.scratch import scratch_scope
from trendspark.session import build_session


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the subcommand's handler as ``run``."""
    parser = ArgumentParser(
        prog="trendspark", description="Run a batch or streaming job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--shuffle-partitions", type=int, metavar="N", help="width of shuffles"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, option_groups in (batch.COMMANDS | streams.COMMANDS).items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand in its own Spark session."""
    args = build_parser().parse_args(argv)
    app_name = f"trendspark {args.command}"
    spark = build_session(
        app_name, args.master, args.shuffle_partitions, dict(args.conf)
    )
    with spark, scratch_scope():
        args.run(spark, args)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
