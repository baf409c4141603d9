"""Archive broker records by topic and day, with periodic compaction that handles late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.text import decode_utf8
from trendspark.functions.times import utc_day
from trendspark.session import temporary_settings
from trendspark.sources.batch_tables import BatchTable
from trendspark.sources.filesystem import Location
from trendspark.streaming.job import StreamJob

FILE_BYTES = 128 << 20
COMPACT_EVERY = 100

_SCHEMA = (
    "topic string, partition_no bigint, offset_no bigint, day date, sent_at timestamp, "
    "payload binary, text string"
)
_PARTITION_COLUMNS = ["topic", "day"]
_ADVISORY_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Maps (topic folder name, day folder name) to the partition's location.
_DayPartitions = dict[tuple[str, str], Location]


class TopicArchive(StreamJob):
    """Appends each batch partitioned by topic and UTC day, and compacts periodically.

    Compaction rewrites only the partitions with newly ``landed`` records, into files of about
    ``file_bytes``. It commits atomically under the ID of the last batch it covers, so an
    interrupted compaction has no effect. The archive is the union of each partition's latest
    ``compacted`` folder and the batches that have landed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        file_bytes: int = FILE_BYTES,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.landed = BatchTable(
            spark, f"{output}/landed", _SCHEMA, partition_by=_PARTITION_COLUMNS
        )
        self.compacted = BatchTable(
            spark, f"{output}/compacted", _SCHEMA, partition_by=_PARTITION_COLUMNS
        )
        self.file_bytes = file_bytes
        self.compact_every = compact_every
        self._written: set[Location] = set()
        self._superseded: set[Location] = set()

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumns(
            {"day": utc_day(F.col("sent_at")), "text": decode_utf8(F.col("payload"))}
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.landed.commit(batch, batch_id):
            self._written.add(self.landed.folder(batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Merge the uncompacted batches into their day partitions.

        Superseded folders are retained for in-flight queries until the next compaction, which
        deletes only those written by this instance.
        """
        pending_ids = range(self.compacted.next_batch_id(), self.landed.next_batch_id())
        if not pending_ids:
            return
        for folder in self._superseded & self._written:
            folder.remove()
        self._written -= self._superseded

        batches = list(map(self.landed.folder, pending_ids))
        current = self._current(pending_ids.start)
        affected = {
            current[key]
            for batch in batches
            for key in _list_day_partitions(batch)
            if key in current
        }
        records = self.compacted.read_folders(list(affected)).union(
            self.landed.read_batches(pending_ids)
        )
        with temporary_settings(
            self.landed.spark, {_ADVISORY_BYTES: str(self.file_bytes)}
        ):
            if self.compacted.commit(
                records.hint("rebalance", *_PARTITION_COLUMNS), pending_ids[-1]
            ):
                self._written.update(
                    _list_day_partitions(
                        self.compacted.folder(pending_ids[-1])
                    ).values()
                )
        self._superseded = affected.union(batches)

    def result(self) -> DataFrame:
        pending_ids = range(self.compacted.next_batch_id(), self.landed.next_batch_id())
        compacted = self.compacted.read_folders(
            list(self._current(pending_ids.start).values())
        )
        return compacted.union(self.landed.read_batches(pending_ids))

    def _current(self, before: int) -> _DayPartitions:
        batches = (
            self.compacted.folder(batch_id)
            for batch_id in self.compacted.batch_ids()
            if batch_id < before
        )
        return {
            key: folder
            for batch in batches
            for key, folder in _list_day_partitions(batch).items()
        }


def _list_day_partitions(batch_folder: Location) -> _DayPartitions:
    topics = ((topic, batch_folder / topic) for topic in batch_folder.names())
    return {
        (topic, day): folder / day for topic, folder in topics for day in folder.names()
    }
