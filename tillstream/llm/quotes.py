"""Reconstruct email or forum threads and strip quoted text, using only DataFrame operations.

Each message is split into passages by quote level, the number of leading `>` markers. Each passage
is normalized to lowercase letters and digits, then hashed both whole and per sentence, so a quote
still matches after being rewrapped or truncated. Quoted passages are joined by hash to the earliest
message in the conversation with the same unquoted text, and each is attributed to the message with
the largest overlap. A message's parent is the source of its least nested quote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.documents import evaluate_once, sanitize_text
from tillstream.llm.staging import stage
from tillstream.llm.threads import compute_thread_order
from tillstream.operators.joins import null_safe_join
from tillstream.operators.ordering import with_running_sums

_QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[ \t>]*+"
# The attribution line email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?md)^.{0,200}(?:wrote|writes|schrieb.{0,100}|a écrit|escribió) ?:\z"
)
_SENTENCE_END_PATTERN = r"[.!?]\s|[。！？]|\n\n"
_WHITESPACE = " \t\r\n"
_MESSAGE_KEY_COLUMNS = ["conv_id", "turn", "role", "digest"]


def link_quotations(messages: DataFrame) -> DataFrame:
    """Arrange (conv_id, turn, role, text) rows into conversations in reply order.

    Returns conv_id, position, turn, role, text, depth, parent_turn, n_quotes and quoted_turns. When
    sorted by the zero-based `position`, each message is followed by its replies. `text` excludes
    quotes and their attribution lines. `quoted_turns` lists the sources of the `n_quotes` quoted
    passages. A quote with no source earlier in the conversation is removed without creating a link,
    and a message with no parent is a thread root, at depth 0.

    Duplicate rows are dropped. Distinct messages with the same turn are ordered by role and then by
    text hash, and null turns sort first. A null conv_id or role is treated as a regular key value,
    and null text is treated as empty. Other columns are ignored.
    """
    parsed_df = messages.select(
        "conv_id",
        "turn",
        "role",
        xxhash64(sanitize_text()).alias("digest"),
        split_passages(sanitize_text()).alias("passages"),
    )
    unquoted_text = array_join(
        F.filter("passages", lambda passage: passage["level"] == 0)["text"], "\n\n"
    )
    hashed_df = parsed_df.withColumns(
        {"text": unquoted_text, "passages": transform("passages", _hash_passage)}
    )
    deduped_df = stage(hashed_df.dropDuplicates(_MESSAGE_KEY_COLUMNS))
    numbered_df = stage(
        with_running_sums(deduped_df.drop("text"), _MESSAGE_KEY_COLUMNS, message=lit(1))
    )
    replies_df = stage(
        numbered_df.select(
            *_MESSAGE_KEY_COLUMNS,
            "message",
            size(F.filter("passages.level", lambda level: level > 0)).alias("n_quotes"),
        ).join(_find_parent_messages(numbered_df), "message", "left")
    )
    threaded_df = replies_df.join(
        compute_thread_order(replies_df.select("conv_id", "message", "parent")),
        "message",
    )
    return null_safe_join(
        deduped_df, threaded_df, _MESSAGE_KEY_COLUMNS, "inner"
    ).select(
        "conv_id",
        "position",
        "turn",
        "role",
        "text",
        "depth",
        "parent_turn",
        "n_quotes",
        coalesce("quoted_turns", array()).alias("quoted_turns"),
    )


def split_passages(text: Column) -> Column:
    """Group consecutive lines with the same quote level into non-blank (level, text) passages."""

    def parse_line(line: Column) -> Column:
        level = length(
            translate(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), " \t", "")
        )
        quoted = struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("text"),
        )
        unquoted = struct(lit(0).alias("level"), line.alias("text"))
        return when(left(ltrim(line, lit(" \t")), lit(1)) == ">", quoted).otherwise(
            unquoted
        )

    def group_lines(lines: Column) -> Column:
        def get_level(index: Column) -> Column:
            return get(lines, index)["level"]

        def build_passage(start: Column, end: Column) -> Column:
            def strip_attribution(body: Column) -> Column:
                introduces_quote = (get_level(end) > get_level(start)) & body.endswith(
                    ":"
                )
                stripped = _trim_whitespace(
                    regexp_replace(body, _ATTRIBUTION_PATTERN, "")
                )
                return when(introduces_quote, stripped).otherwise(body)

            passage_text = _trim_whitespace(
                array_join(F.slice(lines, start + 1, end - start)["text"], "\n")
            )
            return struct(
                get_level(start).alias("level"),
                evaluate_once(passage_text, strip_attribution).alias("text"),
            )

        indices = sequence(lit(1), size(lines))
        ends = F.filter(
            indices, lambda index: ~get_level(index).eqNullSafe(get_level(index - 1))
        )
        passages = evaluate_once(
            ends, lambda ends: zip_with(array_prepend(ends, 0), ends, build_passage)
        )
        return F.filter(passages, lambda passage: passage["text"] != "")

    unix_text = replace(text, lit("\r\n"), lit("\n"))
    return evaluate_once(transform(split(unix_text, "\n"), parse_line), group_lines)


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITESPACE))


def _hash_passage(passage: Column) -> Column:
    """Return the quote level, plus the hash and length of each sentence and the whole passage."""
    sentences = transform(
        split(lower(passage["text"]), _SENTENCE_END_PATTERN),
        lambda sentence: regexp_replace(sentence, r"[^\p{L}\p{N}]++", ""),
    )
    units = evaluate_once(
        sentences, lambda parts: array_append(parts, array_join(parts, ""))
    )
    hashed_units = transform(
        array_remove(units, ""),
        lambda unit: struct(xxhash64(unit).alias("unit"), length(unit).alias("weight")),
    )
    return struct(
        passage["level"].alias("level"),
        evaluate_once(hashed_units, _mark_whole).alias("units"),
    )


def _mark_whole(units: Column) -> Column:
    # Tag whole-passage hashes so they match only other whole passages. A quoted "Yes." then resolves
    # to the message that said exactly that, rather than the first one containing it.
    def tag_hash(unit: Column, index: Column) -> Column:
        return unit.withField("unit", xxhash64(unit["unit"], index == size(units) - 1))

    return transform(units, tag_hash)


def _find_parent_messages(numbered_df: DataFrame) -> DataFrame:
    """Return (message, parent, parent_turn, quoted_turns) for messages quoting an earlier one."""
    units_df = numbered_df.select(
        "conv_id", "message", posexplode("passages").alias("number", "passage")
    ).select("conv_id", "message", "number", "passage.level", inline("passage.units"))
    first_seen_df = (
        units_df.filter("level = 0")
        .groupBy("conv_id", "unit")
        .agg(F.min("message").alias("source"))
    )
    sources_df = (
        null_safe_join(
            units_df.filter("level > 0"), first_seen_df, ["conv_id", "unit"], "inner"
        )
        .filter("source < message")
        .groupBy("message", "number", "level", "source")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("message", "number", "level")
        .agg(F.max(struct("weight", "source"))["source"].alias("source"))
    )
    turns_df = numbered_df.select(col("message").alias("source"), "turn")
    # The parent is the source of the least nested quote; ties go to the latest source.
    parent = F.max(struct(-col("level"), "source", "turn"))
    return (
        null_safe_join(sources_df, turns_df, ["source"], "inner")
        .groupBy("message")
        .agg(
            parent["source"].alias("parent"),
            parent["turn"].alias("parent_turn"),
            sort_array(collect_set("turn")).alias("quoted_turns"),
        )
    )
