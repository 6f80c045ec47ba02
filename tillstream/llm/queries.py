"""Queries that run each operator with default settings, given a session and a data directory.

The directory holds `documents`, `pages`, `labels` and `conversations` as `<name>.parquet`. Where a
query can be expressed in DuckDB, the equivalent SQL is defined next to it as a reference for tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillstream.llm.bpe import decode_documents, encode_documents, read_ranks
from tillstream.llm.documents import sanitize_text, resolve_tokenizer_path
from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.line_dedup import remove_duplicate_lines
from tillstream.llm.packing import pack_documents
from tillstream.llm.pii import replace_personal_data
from tillstream.llm.quality import METRIC_COLUMNS, apply_quality_rules
from tillstream.llm.quotes import link_quotations
from tillstream.llm.simhash import simhash_components
from tillstream.llm.substring_dedup import remove_repeated_substrings
from tillstream.llm.url_filter import Rule, filter_urls

SURROGATE_KEY_SETTING = "spark.tillstream.surrogates.secret"
# This key is public, so surrogates generated with it can be reversed by brute force.
DEMO_SURROGATE_KEY = "for trials only"
END_OF_DOCUMENT = 1
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a checksum of each piece's token ids."""
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    pseudonymized_df = replace_personal_data(
        read_table(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymized_df.select("doc_id", "text", "n_replaced", "kinds")


def fuzzy_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and report the removed lines for each document."""
    cleaned_df = remove_duplicate_lines(read_table(spark, data_dir))
    return cleaned_df.select("doc_id", "text", "n_removed", "removed")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the static rules, falling back to its host's path templates.

    A page inherits the labels of the document whose id ends its URL path, and is labeled bad if
    that document is low quality or toxic.
    """
    pages_df = read_table(spark, data_dir, "pages")
    url_doc_id = regexp_extract(
        "url", r"://[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    doc_labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1"
    )
    page_labels_df = pages_df.select("page_id", url_doc_id.alias("doc_id")).join(
        doc_labels_df.toDF("doc_id", "bad"), "doc_id"
    )
    return filter_urls(pages_df, page_labels_df, URL_RULES)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    decoded_df = decode_documents(
        encode_documents(read_table(spark, data_dir), ranks), ranks
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its component's minimum id (Hamming radius 3)."""
    components_df = simhash_components(read_table(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate 13-grams, and hash the remainder."""
    cleaned_df = remove_repeated_substrings(read_table(spark, data_dir))
    normalized_text = trim(regexp_replace(sanitize_text(), r"\s{2,}|[\t-\r]", " "))
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_REMOVALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS removed
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), ''))
        AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN words USING (doc_id)
LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations in reply order, with quoted text removed."""
    return link_quotations(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, quality flags and counts of source boilerplate removed."""
    return apply_quality_rules(read_table(spark, data_dir)).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    return build_training_pieces(read_table(spark, data_dir)).drop("ids")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text hash and the maximum id and size of its duplicate group."""
    docs = read_table(spark, data_dir)
    digests_df = docs.select(
        "doc_id", sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests_df, "doc_id", "left")


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
