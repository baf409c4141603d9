"""Command-line entry point for running a corpus job and writing its output."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendspark.llm import reports
from trendspark.llm.arc_conversion import convert_archives
from trendspark.scratch import scratch_scope
from trendspark.session import build_session

CONVERSION_JOB = "arc_to_warc"
REPORTS = {
    report.__name__: report
    for report in (
        reports.url_verdicts,
        reports.document_languages,
        reports.deduplicated_lines,
        reports.near_duplicates,
        reports.benchmark_leaks,
        reports.document_likelihoods,
        reports.embedding_neighbours,
        reports.formatted_chats,
        reports.packed_sequences,
        reports.training_sequences,
    )
}


def run_job(
    spark: SparkSession, job_name: str, source_path: str, output_dir: str
) -> None:
    """Run the named job on ``source_path`` and write to the new directory ``output_dir``."""
    with scratch_scope():
        if job_name == CONVERSION_JOB:
            convert_archives(spark, source_path, output_dir).write.parquet(
                f"{output_dir}/_faults"
            )
        else:
            REPORTS[job_name](spark, source_path).write.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in its own Spark session."""
    parser = ArgumentParser(
        prog="trendspark.llm", description="Run a corpus job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    descriptions = {name: report.__doc__ for name, report in REPORTS.items()}
    descriptions[CONVERSION_JOB] = (
        "Convert ARC files to WARC, listing damaged stretches in _faults."
    )
    for name, description in descriptions.items():
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument(
            "source", help="ARC files" if name == CONVERSION_JOB else "folder of tables"
        )
        job_parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    with build_session(f"trendspark {args.job}") as spark:
        run_job(spark, args.job, args.source, args.output)
