"""SimHash near-duplicate detection using an exact, tiled Hamming distance search.

The Hamming distance between two fingerprints is at least the difference of their popcounts. This
lower bound also holds for each part of the 64 bits, and the per-part bounds add up. Fingerprints
are therefore bucketed into tiles by per-part popcount, and two tiles are compared (XOR and
popcount) only if the total difference is within the radius. Larger corpora use more parts, which
keeps tiles full while pruning a growing fraction of tile pairs. Pruning never drops a match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.components import find_roots, map_to_roots
from tillstream.llm.documents import select_id_and_text
from tillstream.llm.staging import stage
from tillstream.llm.words import (
    Words,
    hash_values,
    lengths_to_parent_indices,
    expand_ranges,
    split_batches,
)
from tillstream.operators.joins import null_safe_join
from tillstream.session import get_shuffle_partitions

SHINGLE_SEED = 42
_MAX_PARTS = 16
_MAX_STEPS = 4096
_CACHE_BLOCK_ROWS = 32
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_TILE = ["cell", "slot"]
_OTHER_TILE = ["other_cell", "other_slot"]


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 2048
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (its connected component's minimum id).

    Fingerprints are connected if their Hamming distance is at most `radius`. Texts without words get
    fingerprint zero, which is matched like any other. Duplicate rows get the same result, and a row
    with a null id has no edges and a null component.
    """
    fingerprints_df = stage(compute_fingerprints(docs, shingle_words))
    has_id = col("doc_id").isNotNull()
    nodes_df = stage(
        fingerprints_df.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    roots = find_roots(_find_near_duplicate_edges(nodes_df, radius, tile_size))
    return null_safe_join(
        fingerprints_df, map_to_roots(nodes_df, "node", roots), ["fingerprint"], "left"
    ).select("doc_id", "fingerprint", when(has_id, col("node")).alias("component_id"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's 64-bit `fingerprint`: the bits set in over half of its shingle hashes.

    Only ASCII letters are lowercased, every occurrence of a shingle counts, and a text with fewer
    than `shingle_words` words forms a single shingle.
    """
    fingerprint_fn = partial(_fingerprint_batches, size=shingle_words)
    return select_id_and_text(docs).mapInArrow(
        fingerprint_fn, "doc_id long, fingerprint long"
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        widths = np.minimum(words.counts(), size)
        shingle_counts = np.where(widths > 0, words.counts() - widths + 1, 0)
        doc_indices = lengths_to_parent_indices(shingle_counts)
        shingles = words.phrases(
            expand_ranges(words.bounds[:-1], shingle_counts), widths[doc_indices]
        )
        hash_bytes = hash_values(shingles, SHINGLE_SEED).view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(doc_indices * 256 + byte, None, 256 * len(batch))
            for byte in hash_bytes
        )
        votes = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        bits = np.packbits(2 * votes > shingle_counts[:, None], bitorder="little")
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)}
        )


class CountGrid:
    """Grid that buckets fingerprints into cells by their per-part popcounts.

    A cell id encodes those popcounts as digits, so neighboring cells are at fixed id offsets.
    """

    def __init__(self, n_parts: int, radius: int):
        self.spans = list(pairwise(64 * part // n_parts for part in range(n_parts + 1)))
        self.base = math.ceil(64 / n_parts) + radius + 1
        search_states = [(0, radius)]
        for _ in self.spans:
            search_states = [
                (offset * self.base + delta, remaining_radius - abs(delta))
                for offset, remaining_radius in search_states
                for delta in range(-remaining_radius, remaining_radius + 1)
            ]
        self.steps = sorted({offset for offset, _ in search_states if offset >= 0})

    @classmethod
    def fitting(
        cls, n_fingerprints: int, radius: int, min_cell_size: float
    ) -> "CountGrid":
        """Return the finest grid with an expected cell size of at least `min_cell_size`."""
        grid = cls(1, radius)
        for n_parts in range(2, _MAX_PARTS + 1):
            candidate = cls(n_parts, radius)
            widths = [high - low for low, high in candidate.spans]
            collision_prob = math.prod(
                math.comb(2 * width, width) / 4**width for width in widths
            )
            if (
                n_fingerprints * collision_prob < min_cell_size
                or len(candidate.steps) > _MAX_STEPS
            ):
                break
            grid = candidate
        return grid

    def cell(self, fingerprint_col: str) -> Column:
        cell_id = lit(0).cast("long")
        for low, high in self.spans:
            part = shiftrightunsigned(
                shiftleft(fingerprint_col, 64 - high), 64 - high + low
            )
            cell_id = cell_id * self.base + bit_count(part)
        return cell_id


def _find_near_duplicate_edges(
    nodes_df: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    grid = CountGrid.fitting(nodes_df.count(), radius, tile_size / 4)
    tiles_df = _build_tiles(
        nodes_df.withColumn("cell", grid.cell("fingerprint")), tile_size
    )
    other_tiles_df = tiles_df.toDF(*(f"other_{name}" for name in tiles_df.columns))
    candidate_pairs_df = (
        tiles_df.select(
            *_TILE, explode(lit(np.array(grid.steps, np.int64))).alias("step")
        )
        .withColumn("other_cell", col("cell") + col("step"))
        .join(other_tiles_df.select(_OTHER_TILE), "other_cell")
        .filter("step > 0 OR slot <= other_slot")
        .repartition(get_shuffle_partitions(tiles_df.sparkSession), *_TILE)
    )
    return (
        candidate_pairs_df.join(tiles_df, _TILE)
        .join(other_tiles_df, _OTHER_TILE)
        .select("prints", "nodes", "other_prints", "other_nodes")
        .mapInArrow(partial(_compare_tiles, radius=radius), "a long, b long")
    )


def _build_tiles(nodes_df: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per tile, hash-partitioning oversized cells into as many tiles as needed."""
    tile_counts_df = nodes_df.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("slots")
    )
    members = collect_list(struct("fingerprint", "node"))
    return stage(
        null_safe_join(nodes_df, tile_counts_df, ["cell"], "inner")
        .groupBy("cell", pmod(xxhash64("fingerprint"), col("slots")).alias("slot"))
        .agg(members["fingerprint"].alias("prints"), members["node"].alias("nodes"))
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "prints", 1 << 18):
        edges = [np.empty((2, 0), np.int64)]
        for pair in zip(*batch.columns, strict=True):
            fingerprints, nodes, other_fingerprints, other_nodes = (
                tile.values.to_numpy() for tile in pair
            )
            within_radius = np.empty((len(fingerprints), len(other_fingerprints)), bool)
            for start in range(0, len(fingerprints), _CACHE_BLOCK_ROWS):
                rows = slice(start, start + _CACHE_BLOCK_ROWS)
                # View as unsigned, since NumPy counts the bits of a signed integer's absolute value.
                xor_bits = (fingerprints[rows, None] ^ other_fingerprints).view(
                    np.uint64
                )
                within_radius[rows] = np.bitwise_count(xor_bits) <= radius
            indices, other_indices = np.divmod(
                np.flatnonzero(within_radius), len(other_fingerprints)
            )
            if len(indices):
                edges.append(
                    _spanning_forest_edges(nodes[indices], other_nodes[other_indices])
                )
        yield pa.record_batch(list(np.hstack(edges)), names=["a", "b"])


def _spanning_forest_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Reduce the edges to one per non-root node while preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes[root], nodes])[:, nodes[root] != nodes]
