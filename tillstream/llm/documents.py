"""Shared helpers for document operators: reading text and joining annotations onto documents."""

import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillstream.operators.joins import null_safe_join


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, avoiding collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if reused or read in a loop."""
    return transform(F.array(value), lambda x: func(x))[0]


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    version: Column | None = None,
) -> DataFrame:
    """Left join annotations onto documents and set the columns returned by `derive_columns`.

    `derive_columns` receives the matching annotation as a struct, or null if there is none. The
    join key is `doc_id`. If given, `version` is a row hash that must also match the annotations'
    `version` column, which distinguishes rows with a null or duplicate id.
    """
    annotation_column, version_column = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("found", "version")
    )
    join_keys = {"doc_id": col("doc_id")}
    if version is not None:
        join_keys[version_column] = col("version")
        docs = docs.withColumn(version_column, version)
    annotation_structs = annotations.select(
        *(key.alias(name) for name, key in join_keys.items()),
        struct(*annotations.drop("doc_id", "version").columns).alias(annotation_column),
    )
    joined = null_safe_join(docs, annotation_structs, list(join_keys), "left")
    return joined.withColumns(dict(derive_columns(col(annotation_column)))).drop(
        annotation_column, version_column
    )


def remove_ranges(items: Column, starts: Column, ends: Column) -> Column:
    """Remove the index ranges [start, end) from an array. Ranges must be sorted and disjoint."""

    def concat_gaps(array: Column) -> Column:
        gaps = zip_with(
            array_prepend(ends, 0),
            array_append(starts, size(array)),
            lambda start, end: F.slice(array, start + 1, greatest(end - start, lit(0))),
        )
        return flatten(gaps)

    return evaluate_once(items, concat_gaps)


def remove_lines(indices: Column) -> Column:
    """Remove lines from `text` by ascending, zero-based index. With no indices, it is unchanged."""
    lines = remove_ranges(
        split("text", "\n"), indices, transform(indices, lambda n: n + 1)
    )
    return when(size(indices) > 0, array_join(lines, "\n")).otherwise(col("text"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
