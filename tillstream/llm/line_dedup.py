"""Corpus-wide near-duplicate line removal with MinHash LSH, using only DataFrame operations.

1. Deduplicate identical lines by a 128-bit hash, with map-side partial aggregation.
2. Compute a MinHash signature over all character shingles of each distinct line and split it into
   bands. Lines that match in a band share a bucket.
3. Compare each line with its bucket's most frequent line (the pivot) by exact Jaccard similarity.
   A cluster of near duplicates therefore costs one comparison per line.
4. Check lines that do not match the pivot against the rest of their bucket using a bitmap prefilter
   with no false negatives, then verify the candidates exactly. This yields the same connected
   components as an all-pairs comparison within each bucket.
5. Find connected components with union-find and keep the first line of each.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_contains,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.components import find_roots
from tillstream.llm.documents import annotate, evaluate_once, remove_lines
from tillstream.llm.staging import stage
from tillstream.operators.joins import null_safe_join, filter_by_keys
from tillstream.session import get_shuffle_partitions

_LINE_KEY_COLUMNS = ["high", "low"]
# UTF-32 is fixed-width, so shingle offsets are known; UTF-8 would require scanning the line.
_CHAR_BYTES = 4
# Number of shingles whose minimum is computed in registers before aggregation.
_SHINGLES_PER_ROW = 16
# Expected number of hashes per line below the cutoff. Affects performance only, not results.
_EXPECTED_HASHES_BELOW_CUTOFF = 12
_MAX_HASH = 2**63 - 1
_BITMAP_WORDS = 32


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH banding parameters for near-duplicate line detection.

    With the defaults, a pair shares a bucket with probability 0.985 at the threshold and 0.9998 at
    similarity 0.9, even for short lines. Shingles are identified by their 64-bit hash. Each task
    holds about `block_lines` lines of a bucket.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    band_rows: int = 4
    block_lines: int = 256


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity | None = None
) -> DataFrame:
    """Keep only the first line, by `doc_id` and line number, in each component of similar lines.

    Sets text, n_removed and removed, which lists each removed line's zero-based number and the
    location (keep_doc_id, keep_line) of its canonical line. Lines are split on line feeds and
    compared without normalization. Lines shorter than a shingle match only exact duplicates, and
    blank lines are always kept. Duplicate rows get the same result. Rows with a null text or ID are
    unchanged.
    """
    removal = struct("line", "keep_doc_id", "keep_line")
    removals_by_doc = (
        find_duplicate_lines(docs, similarity)
        .groupBy("doc_id")
        .agg(sort_array(collect_set(removal)).alias("removed"))
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        removed = coalesce(annotation["removed"], array())
        return {
            "text": remove_lines(removed["line"]),
            "n_removed": size(removed).cast("long"),
            "removed": removed,
        }

    return annotate(docs, removals_by_doc, build_output_columns)


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity | None = None
) -> DataFrame:
    """Return (doc_id, line, keep_doc_id, keep_line) for all but each component's first line."""
    similarity = similarity or LineSimilarity()
    lines = _explode_lines(docs)
    distinct_lines = _compute_minhash_buckets(lines, docs, similarity)
    members = _bucket_members(distinct_lines)
    candidates = distinct_lines.drop("copies", "buckets").join(
        members, "node", "left_semi"
    )
    contents = stage(_join_line_content(candidates, docs))

    pivot_pairs = members.filter("node != pivot").select("node", "pivot")
    pivot_edges = _filter_similar_pairs(pivot_pairs, contents, similarity)
    non_pivot_edges = _filter_similar_pairs(
        _non_pivot_candidate_pairs(members, pivot_edges, contents, similarity),
        contents,
        similarity,
    )
    canonical_lines = _select_canonical_lines(
        distinct_lines, contents, find_roots(pivot_edges.union(non_pivot_edges))
    )

    return (
        null_safe_join(
            lines.drop("content"),
            canonical_lines.hint("shuffle_hash"),
            _LINE_KEY_COLUMNS,
            "inner",
        )
        .filter(col("place") != col("keeper"))
        .select("place.*", "keeper.*")
        .toDF("doc_id", "line", "keep_doc_id", "keep_line")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    numbered_lines = posexplode(split("text", "\n")).alias("line", "content")
    is_non_blank = (F.ascii("content") > ord(" ")) | col("content").rlike(r"\S")
    return (
        docs.select(col("doc_id").cast("long"), numbered_lines)
        .filter(col("doc_id").isNotNull() & is_non_blank)
        .select(
            xxhash64("content").alias("high"),
            xxhash64(lit(1), "content").alias("low"),
            struct("doc_id", "line").alias("place"),
            "content",
        )
    )


def _compute_minhash_buckets(
    lines: DataFrame, docs: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each distinct line's key, first location, occurrence count, LSH buckets and node ID.

    A running minimum is much cheaper when it rarely changes, so it is initialized to a cutoff that
    few hashes fall below. Lines with no hash below the cutoff for some seed (mostly repetitive
    lines) are recomputed without a cutoff, so every line gets its exact MinHash signature.
    """
    distinct_lines = (
        lines.groupBy(_LINE_KEY_COLUMNS)
        .agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            any_value("content").alias("content"),
        )
        .select(*_LINE_KEY_COLUMNS, "place.*", "copies", "content")
    )
    bucketed = _with_buckets(distinct_lines, _hash_cutoff(similarity), similarity)
    bucketed = stage(bucketed.withColumn("node", monotonically_increasing_id()))
    retry_lines = stage(bucketed.filter("at_ceiling").drop("buckets", "at_ceiling"))
    if not retry_lines.isEmpty():
        source_docs = filter_by_keys(
            docs.select("doc_id", "text"), retry_lines.select("doc_id")
        )
        recomputed = _with_buckets(
            _join_line_content(retry_lines, source_docs), lit(_MAX_HASH), similarity
        )
        bucketed = bucketed.filter("NOT at_ceiling").unionByName(stage(recomputed))
    return bucketed.drop("at_ceiling")


def _hash_cutoff(similarity: LineSimilarity) -> Column:
    """Return a cutoff with about `_EXPECTED_HASHES_BELOW_CUTOFF` hashes of `chars` below it."""
    num_shingles = length("chars") / _CHAR_BYTES - similarity.shingle_chars + 1
    fraction = _EXPECTED_HASHES_BELOW_CUTOFF / num_shingles
    cutoff = ((2 * fraction - 1) * _MAX_HASH).cast("long")
    return coalesce(
        when(num_shingles > _EXPECTED_HASHES_BELOW_CUTOFF, cutoff), lit(_MAX_HASH)
    )


def _with_buckets(
    lines: DataFrame, ceiling: Column, similarity: LineSimilarity
) -> DataFrame:
    """Replace `content` with per-band `buckets`; set `at_ceiling` if any MinHash equals `ceiling`.

    Each MinHash value rehashes the shingles with its own seed. This keeps the bands independent
    even when a line has fewer shingles than the signature has values.
    """
    shingle_bytes = similarity.shingle_chars * _CHAR_BYTES
    chars = col("chars")
    last_offset = _last_offset(chars, shingle_bytes)
    passthrough_columns = lines.drop("content").columns
    hashes = {
        f"hash_{step}": xxhash64(
            substring(
                chars,
                least(col("offset") + step * _CHAR_BYTES, last_offset),
                shingle_bytes,
            )
        )
        for step in range(_SHINGLES_PER_ROW)
    }

    def compute_minhash(seed: int) -> Column:
        seeded_hashes = ", ".join(f"xxhash64({seed}, {name})" for name in hashes)
        return expr(f"min(least(ceiling, {seeded_hashes}))")

    bands = similarity.bands
    rows = similarity.band_rows
    minhash_columns = [f"minimum_{seed}" for seed in range(bands * rows)]
    buckets = [
        xxhash64(lit(n), *minhash_columns[n * rows : (n + 1) * rows])
        for n in range(bands)
    ]
    stride = lit(_SHINGLES_PER_ROW * _CHAR_BYTES)
    return (
        lines.select(*passthrough_columns, _encode_utf32(col("content")).alias("chars"))
        .withColumn("ceiling", ceiling)
        .withColumn("offset", explode(sequence(lit(1), last_offset, stride)))
        .withColumns(hashes)
        .groupBy(*passthrough_columns, "ceiling")
        .agg(
            *(
                compute_minhash(seed).alias(name)
                for seed, name in enumerate(minhash_columns)
            )
        )
        .select(
            *passthrough_columns,
            array(buckets).alias("buckets"),
            array_contains(array(minhash_columns), col("ceiling")).alias("at_ceiling"),
        )
    )


def _bucket_members(distinct_lines: DataFrame) -> DataFrame:
    """Return (bucket, node, size, pivot) for buckets containing more than one line."""
    memberships = distinct_lines.select(
        "node", "copies", explode("buckets").alias("bucket")
    )
    # Break ties consistently across bands so that each pair of lines is compared only once.
    pivot_priority = expr("(least(copies, 1000000) << 40) + (xxhash64(node) >>> 24)")
    shared_buckets = stage(
        memberships.groupBy("bucket")
        .agg(count("*").alias("size"), max_by("node", pivot_priority).alias("pivot"))
        .filter("size > 1")
    ).hint("shuffle_hash")
    return stage(
        null_safe_join(memberships.drop("copies"), shared_buckets, ["bucket"], "inner")
    )


def _join_line_content(line_refs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `content` to each referenced line by looking up its first occurrence in `docs`."""
    refs_by_doc = line_refs.groupBy("doc_id").agg(
        collect_list(struct(*line_refs.columns)).alias("wanted")
    )

    def add_content(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("content", get(lines, ref["line"]))
        )

    matched_docs = docs.select("doc_id", "text").join(
        refs_by_doc.hint("shuffle_hash"), "doc_id"
    )
    contents = matched_docs.select(
        inline(evaluate_once(split("text", "\n"), add_content))
    )
    return contents.filter(xxhash64("content") == col("high"))


def _filter_similar_pairs(
    pairs: DataFrame, contents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the node pairs (a, b) whose shingle sets meet the Jaccard similarity threshold."""
    pairs = pairs.toDF("a", "b").distinct()
    for side in ("a", "b"):
        side_contents = contents.select("node", "content").toDF(side, f"text_{side}")
        pairs = null_safe_join(pairs, side_contents, [side], "inner")
    shingle_sets = {
        f"set_{side}": _shingles(f"text_{side}", similarity) for side in ("a", "b")
    }
    jaccard = expr(
        "size(array_intersect(set_a, set_b)) / size(array_union(set_a, set_b))"
    )
    scored_pairs = stage(
        pairs.withColumns(shingle_sets).select("a", "b", jaccard.alias("jaccard"))
    )
    return scored_pairs.filter(col("jaccard") >= similarity.threshold).drop("jaccard")


def _non_pivot_candidate_pairs(
    members: DataFrame,
    pivot_edges: DataFrame,
    contents: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return candidate pairs within each bucket for lines that did not match its pivot."""
    matched = pivot_edges.toDF("node", "pivot").withColumn("missed", lit(False))
    flagged_members = stage(
        members.filter("size > 2 AND node != pivot")
        .join(matched, ["node", "pivot"], "left")
        .fillna({"missed": True})
    )
    unresolved_buckets = flagged_members.filter("missed").select("bucket").distinct()
    candidates = null_safe_join(
        flagged_members, unresolved_buckets, ["bucket"], "left_semi"
    )
    bitmaps = _compute_shingle_bitmaps(
        contents.join(candidates, "node", "left_semi"), similarity
    )
    num_blocks = ceil(col("size") / similarity.block_lines)
    candidates = stage(
        candidates.join(bitmaps, "node").withColumn("blocks", num_blocks)
    )

    replicated_unmatched = candidates.filter("missed").withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    salted_candidates = candidates.withColumn(
        "block", pmod(xxhash64("node"), col("blocks"))
    )
    num_partitions = get_shuffle_partitions(members.sparkSession)
    xor_bit_counts = zip_with(
        "one.bits", "other.bits", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    total_shingles = col("one.shingles") + col("other.shingles")
    jaccard_upper_bound = aggregate(
        xor_bit_counts,
        lit(0),
        lambda acc, n: acc + n,
        lambda hamming: (total_shingles - hamming) / (total_shingles + hamming),
    )
    return (
        replicated_unmatched.alias("one")
        .join(
            salted_candidates.repartition(num_partitions, "bucket", "block").alias(
                "other"
            ),
            ["bucket", "block"],
        )
        .filter("NOT other.missed OR one.node < other.node")
        .filter(jaccard_upper_bound >= similarity.threshold)
        .select("one.node", "other.node")
    )


def _compute_shingle_bitmaps(
    contents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute each line's distinct shingle count (`shingles`) and XOR bitmap (`bits`).

    Each shingle flips one bit. Shared shingles cancel out, so the Hamming distance between two
    bitmaps is a lower bound on the number of shingles in which the lines differ.
    """
    # Projecting the set as its own column lets generated code build and explode it. Use
    # explode_outer because explode would add an empty-set filter that recomputes each set.
    shingle_set = array_distinct(_shingles("content", similarity)).alias("shingle_set")
    word_index = pmod(shiftright("shingle", 6), lit(_BITMAP_WORDS)).alias("word")
    bitmap_words = [
        expr(f"bit_xor(if(word = {n}, flips, 0))") for n in range(_BITMAP_WORDS)
    ]
    return (
        contents.select("node", "content")
        .distinct()
        .select("node", shingle_set)
        .select("node", explode_outer("shingle_set").alias("shingle"))
        .groupBy("node", word_index)
        .agg(
            count("*").alias("shingles"),
            expr("bit_xor(1L << int(shingle & 63)) AS flips"),
        )
        .groupBy("node")
        .agg(F.sum("shingles").alias("shingles"), array(bitmap_words).alias("bits"))
    )


def _select_canonical_lines(
    distinct_lines: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Map each line with exact or near duplicates to the location of its canonical line."""
    location = struct("doc_id", "line")
    with_roots = candidates.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    first_locations = with_roots.groupBy("root").agg(F.min(location).alias("keeper"))
    return (
        null_safe_join(with_roots, first_locations, ["root"], "inner")
        .filter(location != col("keeper"))
        .select(*_LINE_KEY_COLUMNS, "keeper")
        .union(distinct_lines.filter("copies > 1").select(*_LINE_KEY_COLUMNS, location))
        .groupBy(_LINE_KEY_COLUMNS)
        .agg(F.min("keeper").alias("keeper"))
    )


def _shingles(column: str, similarity: LineSimilarity) -> Column:
    shingle_bytes = similarity.shingle_chars * _CHAR_BYTES

    def hash_shingles(chars: Column) -> Column:
        offsets = sequence(lit(1), _last_offset(chars, shingle_bytes), lit(_CHAR_BYTES))
        return transform(
            offsets, lambda offset: xxhash64(substring(chars, offset, shingle_bytes))
        )

    return evaluate_once(_encode_utf32(col(column)), hash_shingles)


def _encode_utf32(text: Column) -> Column:
    return encode(text, "UTF-32")


def _last_offset(chars: Column, shingle_bytes: int) -> Column:
    return greatest(length(chars) - shingle_bytes + 1, lit(1))
