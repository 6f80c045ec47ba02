import random
from itertools import pairwise

from tillstream.llm.components import find_roots


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_finds_roots_for_shuffled_chain_and_star_with_incremental_edges(spark):
    chain = random.Random(1).sample(range(-20, 40), 60)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 200)), (7, 7)]
    new_edges = [(150, 900), (900, 50)]
    initial_roots = find_roots(spark.createDataFrame(edges, "a long, b long"))
    roots = find_roots(
        spark.createDataFrame(new_edges, "a long, b long"), initial_roots
    )
    expected = reference_component_roots(
        {node for edge in edges + new_edges for node in edge}, edges + new_edges
    )
    assert sorted(roots.collect()) == sorted(
        (n, root) for n, root in expected.items() if n > root
    )
