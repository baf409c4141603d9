"""Round-trip audit to verify that chat formatting preserves content and masks the loss correctly."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendspark.llm.chat import ASSISTANT_TEMPLATE, ChatTemplate

_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, fault string"
)
_BATCH_ROWS = 1000


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ASSISTANT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation digests by parsing only the text that ``format_chats`` produced.

    ``turns_sha256`` hashes role, newline, text and newline for each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss, and
    ``formatted_chars`` counts all code points. Null turn numbers sort last, ties are broken by
    role and text, and rows with a null ``conv_id`` are reported as one group.

    Hashing is order-dependent, so each conversation is streamed through a single task, turn by
    turn, without being loaded into memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (
            turn
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for turn in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        conversations = groupby(turns, itemgetter("conv_id", "fault"))
        rows = (
            {
                "conv_id": conv_id,
                "fault": error,
                **_compute_digests(conv_turns, template),
            }
            for (conv_id, error), conv_turns in conversations
        )
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "segments"
    )
    return sorted_turns.select("conv_id", "fault", "segments").mapInArrow(
        audit_partition, _AUDIT_SCHEMA
    )


def _compute_digests(turns: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for segments in map(itemgetter("segments"), turns):
        formatted = "".join(segment["text"] for segment in segments)
        counts["formatted_chars"] += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_text = "".join(
            template.unescape(segment["text"])
            for segment in segments
            if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
