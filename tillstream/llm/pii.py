"""PII pseudonymization with realistic surrogates, using only DataFrame operations.

Across the corpus, all mentions of an entity map to the same surrogate, distinct entities map to
distinct surrogates, and no surrogate collides with a value detected in the corpus.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.documents import annotate, evaluate_once, sanitize_text
from tillstream.llm.pii_entities import (
    ANY_ENTITY_PATTERN,
    CANDIDATE_PATTERN,
    canonicalize_mention,
    extract_mentions,
)
from tillstream.llm.pii_surrogates import match_mention_format, generate_surrogate
from tillstream.llm.staging import stage
from tillstream.operators.joins import null_safe_join

_ENTITY_KEY_COLUMNS = ["kind", "value"]


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates, and set `n_replaced` and the sorted `kinds` replaced.

    Detects names, email and IP addresses, phone, card, account and social security numbers, and
    secrets. Names preserve their script, case and apparent gender; other kinds preserve their
    format. Output is deterministic for a given corpus and key. Anyone with access to the key, or to
    the query plans in Spark's logs, can test guesses of the original values.

    Text without PII, including null or empty text, is unchanged. All rows are processed, including
    duplicates and rows with a null ID.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    text_hash = xxhash64("text")
    mentions = stage(
        _explode_mentions(docs.select("doc_id", text_hash.alias("version"), "text"))
    )
    surrogates = assign_surrogates(mentions.select(_ENTITY_KEY_COLUMNS), key)
    formatted_surrogate = match_mention_format(
        col("surrogate"), col("mention"), col("kind")
    )
    replacement = struct("start", "end", formatted_surrogate.alias("written"), "kind")
    replacements_by_doc = (
        null_safe_join(mentions, surrogates, _ENTITY_KEY_COLUMNS, "inner")
        .groupBy("doc_id", "version")
        .agg(sort_array(collect_set(replacement)).alias("changes"))
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        replacements = coalesce(annotation["changes"], array())
        return {
            "text": when(annotation.isNull(), col("text")).otherwise(
                _apply_replacements(annotation["changes"])
            ),
            "n_replaced": size(replacements).cast("long"),
            "kinds": array_sort(array_distinct(replacements["kind"])),
        }

    return annotate(docs, replacements_by_doc, build_output_columns, text_hash)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return (kind, value, surrogate) for each distinct entity.

    Each iteration generates a candidate for every unassigned entity. An entity is retried if its
    candidate collides with an original value, an assigned surrogate, or the candidate of an entity
    that sorts before it.
    """
    originals = pending = stage(entities.distinct())
    reserved = originals.select(col("value").alias("surrogate"))
    assigned = None
    for attempt in count():
        candidate = generate_surrogate(col("kind"), col("value"), key, attempt)
        accepted = stage(
            pending.groupBy(candidate.alias("surrogate"))
            .agg(F.min(struct(*_ENTITY_KEY_COLUMNS)).alias("entity"))
            .join(reserved, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        pending = stage(pending.join(accepted, _ENTITY_KEY_COLUMNS, "left_anti"))
        if pending.isEmpty():
            return assigned
        reserved = reserved.union(accepted.select("surrogate"))


def _explode_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its entity and its byte offsets in the text."""
    candidates = zip_with(
        split(sanitize_text(), CANDIDATE_PATTERN),
        extract_mentions(sanitize_text()),
        lambda gap, candidate: candidate.withField("gap", octet_length(gap)),
    )
    byte_length = octet_length("mention")
    doc_window = Window.partitionBy("doc_id", "version").orderBy("number")
    end = F.sum(col("gap") + byte_length).over(doc_window).cast("int")
    return (
        docs.filter(col("text").rlike(ANY_ENTITY_PATTERN))
        .select(
            "doc_id", "version", posexplode(candidates).alias("number", "candidate")
        )
        .select("doc_id", "version", "number", "candidate.*")
        .distinct()
        .withColumns({"start": end - byte_length, "end": end})
        .filter("kind IS NOT NULL")
        .withColumn("value", canonicalize_mention(col("mention"), col("kind")))
    )


def _apply_replacements(replacements: Column) -> Column:
    def splice(text: Column) -> Column:
        unchanged_spans = zip_with(
            array_prepend(replacements["end"], 0),
            array_append(replacements["start"], length(text)),
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        parts = zip_with(
            unchanged_spans,
            replacements["written"],
            lambda span, surrogate: concat_ws("", span, surrogate),
        )
        return array_join(parts, "")

    return evaluate_once(sanitize_text().cast("binary"), splice)
