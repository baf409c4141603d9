"""Reports that run the operators on the corpus tables, each a function of ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.evaluation import nested_literal
from trendspark.llm.chat import format_chats
from trendspark.llm.decontamination import find_contamination
from trendspark.llm.documents import is_held_out
from trendspark.llm.language_id import train_filters
from trendspark.llm.language_model import score_texts, train_language_model
from trendspark.llm.line_dedup import remove_repeated_lines
from trendspark.llm.neighbours import VectorTable, nearest_neighbours
from trendspark.llm.packing import assemble_sequences, pack_documents
from trendspark.llm.simhash import near_duplicate_groups
from trendspark.llm.tables import read_corpus_table
from trendspark.llm.url_filter import classify_urls
from trendspark.scratch import tidy

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048

# Crawl policy as (host, path, verdict). The blocklist applies only when no rule matches.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# The crawl's known adult, advertising, gambling and spam sites.
BLOCKED_DOMAINS = [
    "ads-track.example.com",
    "adult-x.example.com",
    "casino-win.example.net",
    "cheap-pills.example.net",
    "free-bets.example.net",
    "spam-farm.example.org",
]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all benchmark items that appear in a document with up to 20% of their words edited."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("document")


DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM lines WHERE content != ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last_line IS NOT NULL
), repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), marked AS (
    SELECT *, EXISTS (
        FROM repeats WHERE repeats.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line
    ) AS cut
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (cut) AS lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT cut), '') AS text
    FROM marked GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans across all documents, keeping the first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, count_as="lines_removed")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT *, (
        SELECT arg_max([rules.host || rules.path, verdict], length(rules.host || rules.path))
        FROM rules
        WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ) AS winner, EXISTS (
        FROM unnest({BLOCKED_DOMAINS}) AS blocklist(domain)
        WHERE ends_with('.' || urls.host, '.' || domain)
    ) AS listed
    FROM urls
)
SELECT page_id, host, path, winner[1] AS rule,
       coalesce(winner[2], if(listed, 'block', 'allow')) AS verdict
FROM judged
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled page as allowed or blocked using the crawl rules and blocklist."""
    single_row = spark.range(1, numPartitions=1)
    rules = single_row.select(
        F.explode(nested_literal(URL_RULES, "array<array<string>>")).alias("rule")
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        rules.selectExpr("rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"),
        single_row.select(
            F.explode(nested_literal(BLOCKED_DOMAINS, "array<string>")).alias("domain")
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_filters(docs.filter(~is_held_out(5)))
    predictions = docs.select(
        "doc_id", is_held_out(5).alias("held_out"), model.identify().alias("best")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


@tidy
def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model fitted on the 90% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_texts(docs, train_language_model(docs.filter(~is_held_out(10))))
    return scores.select(
        "doc_id", is_held_out(10).alias("held_out"), *scores.columns[1:]
    )


@tidy
def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours in the full table for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0")
    return nearest_neighbours(VectorTable(embeddings), VectorTable(queries), k=20)


@tidy
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance 3."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each conversation's turn order and return the segments and loss flags per turn."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return their padded token ids."""
    pieces = _pack_with_defaults(read_corpus_table(spark, data_dir, "documents"), None)
    return assemble_sequences(pieces, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each packed piece, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return _pack_with_defaults(docs, tokenizer_dir).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def _pack_with_defaults(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
