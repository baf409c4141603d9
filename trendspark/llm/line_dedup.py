"""Corpus-wide deduplication of line sequences, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.documents import document_key, join_on_document_key
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch

_LINE_PADDING = " \t\r"


def remove_repeated_lines(
    docs: DataFrame,
    window_size: int = 3,
    count_as: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove every line from ``text`` that belongs to a duplicate of an earlier window.

    A window is ``window_size`` consecutive non-blank lines, compared after trimming spaces, tabs
    and carriage returns. Occurrences are ordered by ``doc_id`` (nulls last, ties broken by text
    hash) and then by line number. All but the first are removed, even within the same document,
    along with any blank lines inside them.

    All rows and columns are preserved by default. Null texts and texts shorter than a window are
    unchanged. Rows with the same id and text count as one document and get the same result.
    ``count_as`` names an output column for the number of lines removed. ``drop_emptied`` drops
    rows that deduplication reduces to only blank lines.
    """
    duplicate_spans = find_repeated_spans(docs, window_size)
    joined = join_on_document_key(docs, duplicate_spans, "left")
    spans = duplicate_spans["spans"]
    text = F.when(spans.isNull(), docs["text"]).otherwise(
        _remove_spans(docs["text"], spans)
    )
    if drop_emptied:
        joined = joined.filter(
            spans.isNull() | (F.btrim(text, F.lit(_LINE_PADDING + "\n")) != "")
        )

    updates = {"text": text}
    if count_as:
        num_removed = F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span.end - span.start
        )
        updates[count_as] = F.zeroifnull(num_removed).cast("bigint")
    return joined.withColumns(updates).drop(duplicate_spans["document"], spans)


def find_repeated_spans(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return a materialized table of duplicate line ``spans`` for each affected ``document`` key.

    Spans are zero-based, half-open ``[start, end)`` line ranges, sorted, disjoint and non-adjacent.
    Windows are shuffled only as 128-bit hashes, and each task emits one row per distinct window.
    """
    scratch = Scratch()
    # Compute the key in a separate projection to avoid rehashing the full text for every window.
    keyed_docs = docs.select(document_key(docs).alias("document"), "text")
    windows = scratch.write(
        keyed_docs.select("document", F.inline(_windows(F.col("text"), window_size)))
    )
    position = F.struct("document", "start")
    duplicate_windows = scratch.write(
        windows.groupBy("hash", "check")
        .agg(F.min(position).alias("first_place"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .withColumnRenamed("check", "first_check")
    )
    unmerged_spans = (
        lookup_join(windows, duplicate_windows, "hash", weight="occurrences")
        .filter(
            (F.col("check") == F.col("first_check"))
            & (position != F.col("first_place"))
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    spans = scratch.write(
        unmerged_spans.withColumn("spans", _let(F.col("spans"), _merge_spans))
    )
    scratch.keep_last()
    return spans


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so Spark evaluates it once rather than for each element ``body`` visits."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _windows(text: Column, window_size: int) -> Column:
    """Return two hashes and the ``[start, end)`` line range for each sliding window."""

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        content = F.btrim(line, F.lit(_LINE_PADDING))
        return F.struct(line_number.alias("number"), content.alias("content"))

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            contents = [
                lines[index + offset]["content"] for offset in range(window_size)
            ]
            return F.struct(
                F.xxhash64(*contents).alias("hash"),
                F.xxhash64(F.lit(1), *contents).alias("check"),
                first_line["number"].alias("start"),
                (lines[index + window_size - 1]["number"] + 1).alias("end"),
            )

        first_lines = F.slice(
            lines, 1, F.greatest(F.size(lines) - window_size + 1, F.lit(0))
        )
        return F.transform(first_lines, hash_window)

    lines = F.transform(F.split(text, "\n"), to_numbered_line)
    return _let(F.filter(lines, lambda line: line["content"] != ""), build_windows)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def is_group_start(span: Column, index: Column) -> Column:
        return F.coalesce(span.start > F.get(spans, index - 1).end, F.lit(True))

    def is_group_end(span: Column, index: Column) -> Column:
        return F.coalesce(span.end < F.get(spans, index + 1).start, F.lit(True))

    return F.zip_with(
        F.filter(spans, is_group_start),
        F.filter(spans, is_group_end),
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        def slice_gap(index: Column) -> Column:
            start = F.zeroifnull(F.get(spans, index - 1).end)
            end = F.coalesce(F.get(spans, index).start, F.size(lines))
            return F.slice(lines, start + 1, end - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(spans)), slice_gap))

    return F.array_join(_let(F.split(text, "\n"), get_remaining_lines), "\n")
