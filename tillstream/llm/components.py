"""Connected components of an edge list, using union-find built only from DataFrame operations.

Each iteration attaches every root to its smallest adjacent root (union), halves paths until every
node points to its root (find), and contracts the edges onto the remaining roots. The number of
these roots halves at least every two iterations. To handle skew, high-degree nodes are only
aggregated, with a map-side combine, or looked up in joins that adaptive query execution can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tillstream.llm.staging import stage
from tillstream.operators.joins import null_safe_join


def find_roots(edges: DataFrame, existing_roots: DataFrame | None = None) -> DataFrame:
    """Return (node, root) for every non-root node, given edges (a, b).

    The root is the smallest node in its component. Pass a previous result as `existing_roots` to
    update it incrementally with the new edges.
    """
    edges = _contract_edges(edges, existing_roots)
    roots = existing_roots
    while not edges.isEmpty():
        new_roots = _compress_paths(
            edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
        )
        roots = (
            new_roots
            if roots is None
            else stage(map_to_roots(roots, "root", new_roots).union(new_roots))
        )
        edges = _contract_edges(edges, new_roots)
    return edges.toDF("node", "root") if roots is None else roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined = null_safe_join(df, roots.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _contract_edges(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is not None:
        edges = map_to_roots(map_to_roots(edges, "a", roots), "b", roots)
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return stage(canonical_edges.filter("a < b").distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        parents = stage(parents)
        non_root_nodes = parents.select(col("node").alias("root"))
        if null_safe_join(parents, non_root_nodes, ["root"], "left_semi").isEmpty():
            return parents
        parents = map_to_roots(parents, "root", parents)
