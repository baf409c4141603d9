"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.components import component_labels, relabel
from trendspark.llm.documents import (
    document_key,
    id_of,
    join_on_document_key,
    keyed_texts,
)
from trendspark.llm.hamming_join import build_hamming_edges
from trendspark.operators.grouping import aggregate
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize, materialize_measured

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of an entire non-null text, as a signed integer.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words (or all words, if there are fewer) is joined with spaces and hashed using XXH64 with seed
    42. An output bit is set if it is set in more than half of the hashes, counting duplicates, so
    a text with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digests = [
            _fingerprint(value.as_py(), shingle_words)
            for value in texts.cast(pa.binary())
        ]
        return pa.array(np.frombuffer(b"".join(digests), np.int64))

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``document`` and ``keeper`` per row.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. ``document`` is the row's key, and ``keeper`` is the group's minimum key,
    which identifies its canonical document. ``component_id`` is that document's id: the smallest in
    the group, and null only if all ids are null. Null texts are treated as empty and grouped as
    usual. Fingerprints are deduplicated before the self-join.
    """
    fingerprint = simhash(F.col("text"), shingle_words)
    fingerprints = materialize(
        keyed_texts(docs).select("document", fingerprint.alias("code"))
    )
    codes = materialize(
        aggregate(fingerprints, ["code"], first="min(document)", copies="count(*)")
    )
    labels = component_labels(build_hamming_edges(codes, max_distance))
    labelled = relabel(codes.withColumn("label", F.col("code")), "label", labels)
    groups = aggregate(
        labelled, ["label"], keeper="min(first)", codes="count(*)", n="sum(copies)"
    )
    groups = materialize(groups.filter("n > 1"))
    canonical_keys = materialize(
        lookup_join(labelled, groups, "label", weight="codes").select(
            "code", "keeper", "copies"
        )
    )
    grouped = lookup_join(fingerprints, canonical_keys, "code", "left", weight="copies")
    return grouped.withColumn("keeper", F.coalesce("keeper", "document")).select(
        id_of("document").alias("doc_id"),
        F.col("code").alias("fingerprint"),
        id_of("keeper").alias("component_id"),
        "document",
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the canonical row, unchanged, of each group from ``near_duplicate_groups``.

    If several rows share the canonical id and text, keep the one whose JSON encoding sorts first.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys, metrics = materialize_measured(
        groups.groupBy("document", F.expr("document = keeper AS keeps"))
        .count()
        .filter("count > 1 OR NOT keeps"),
        repeated_keepers=F.count_if("keeps"),
    )
    unique_docs = join_on_document_key(docs, duplicate_keys, "left_anti")
    if not metrics["repeated_keepers"]:
        return unique_docs

    tied_rows = join_on_document_key(
        docs, duplicate_keys.filter("keeps"), "left_semi"
    ).select(document_key(docs).alias("document"), F.struct("*").alias("row"))
    first_rows = tied_rows.groupBy("document").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(first_rows.select("row.*"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))

    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return np.packbits(2 * bit_counts > num_hashes).tobytes()
