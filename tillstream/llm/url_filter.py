"""URL filtering with static rules and a tree of path templates learned per host.

Clearly variable segments, such as numbers and ids, are first normalized to wildcards, and pages are
counted by host and normalized path (shape). Each host's tree is then built one level at a time. A
branch keeps its segment only if its bad-page rate differs significantly from its siblings'. All
other branches are merged, with their subtrees, into a wildcard branch that pools their labels.

A template's purity is the bad-page rate of its labelled pages, smoothed with the parent's purity as
a prior worth a few labels. Hosts use the corpus-wide rate as their prior. This keeps a few labels
from blocking a template, and a template with no labels inherits its parent's purity.

Only DataFrame operations are used. Skewed hosts appear only in aggregations, which combine map side
first, and in joins that adaptive query execution can split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from tillstream.llm.staging import stage
from tillstream.operators.joins import null_safe_join

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ID_PATTERN = r"(?<![\w-])(?=[a-fA-F-]*+\d)[\p{XDigit}-]{16,}+(?!\w)"
_COUNT_COLUMNS = ("labelled", "bad")
_NODE_KEY_COLUMNS = ["host", "template"]


class Rule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and applying the template tree.

    A branch is kept separate if it has at least `min_labelled` labelled pages and differs from its
    siblings by at least `z_score` standard errors. `smoothing` is the weight of the parent's purity,
    in labels. Templates with a purity of at least `reject_purity` are blocked. Segments beyond
    `depth` are collapsed into one final level.
    """

    min_labelled: int = 5
    z_score: float = 2.58
    smoothing: float = 8.0
    reject_purity: float = 0.6
    depth: int = 6


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings | None = None,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, template and purity for each (page_id, url) row.

    `labels` holds (page_id, bad) for any subset of the pages. A page is bad if any of its labels is
    true, and null labels are ignored. The longest matching rule applies, with block rules winning
    ties. If no rule matches, `rule` is null and the template determines the verdict.

    Null URLs and URLs without `://` get an empty host and path. Duplicate rows are each classified
    but count once in training. Rows with a null id are treated as unlabelled.
    """
    settings = settings or TemplateSettings()
    parsed_urls = stage(_parse_urls(pages))
    templates = learn_templates(_count_labels_by_shape(parsed_urls, labels), settings)
    rule = _match_rule(rules)
    template_verdict = when(col("purity") >= settings.reject_purity, "block").otherwise(
        "allow"
    )
    return null_safe_join(parsed_urls, templates, ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        rule[0].alias("rule"),
        coalesce(rule[1], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def learn_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the template and its purity for each row of (host, shape, labelled, bad)."""
    segments = split("shape", "(?=/)", settings.depth + 1)
    shapes = stage(shapes.withColumn("segments", array_remove(segments, "")))
    num_bad, num_labelled, num_levels = shapes.select(
        F.sum("bad"), F.sum("labelled"), F.max(size("segments"))
    ).first()
    global_rate = lit(num_bad / num_labelled if num_labelled else 0.0)
    hosts = _aggregate_counts(shapes, "host").select(
        "host", _smoothed_bad_rate(global_rate, settings).alias("purity")
    )
    tree = null_safe_join(shapes, hosts, ["host"], "inner").withColumn(
        "template", lit("")
    )
    for level in range(num_levels or 0):
        tree = stage(tree.withColumn("segment", get("segments", level)))
        next_level = _grow_tree_level(tree.filter("segment IS NOT NULL"), settings)
        tree = tree.filter("segment IS NULL").unionByName(next_level)
    return tree.select("host", "shape", "template", "purity")


def _grow_tree_level(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign each shape to a child of its current node, based on its next path segment."""
    branches = _aggregate_counts(shapes, *_NODE_KEY_COLUMNS, "segment")
    nodes = _aggregate_counts(branches, *_NODE_KEY_COLUMNS).toDF(
        *_NODE_KEY_COLUMNS, "all_labelled", "all_bad", "branches"
    )
    keep_segment = (col("branches") == 1) | _differs_from_siblings(settings)
    child = when(keep_segment, col("segment")).otherwise("/*")
    assigned = stage(
        null_safe_join(branches, nodes, _NODE_KEY_COLUMNS, "inner").withColumn(
            "child", child
        )
    )
    children = _aggregate_counts(assigned, *_NODE_KEY_COLUMNS, "child").select(
        *_NODE_KEY_COLUMNS, "child", struct(*_COUNT_COLUMNS).alias("pooled")
    )
    child_lookup = null_safe_join(
        assigned.select(*_NODE_KEY_COLUMNS, "segment", "child"),
        children,
        [*_NODE_KEY_COLUMNS, "child"],
        "inner",
    )
    updates = {
        "template": concat("template", "child"),
        "purity": _smoothed_bad_rate(col("purity"), settings, "pooled."),
    }
    joined = null_safe_join(
        shapes, child_lookup, [*_NODE_KEY_COLUMNS, "segment"], "inner"
    )
    return joined.withColumns(updates).select(shapes.columns)


def _differs_from_siblings(settings: TemplateSettings) -> Column:
    """Compare a branch with its combined siblings using a two-proportion z-test."""
    labelled, bad = col("labelled"), col("bad")
    sibling_labelled = col("all_labelled") - labelled
    sibling_bad = col("all_bad") - bad
    pooled_rate = try_divide("all_bad", "all_labelled")
    rate_diff = try_divide(bad, labelled) - try_divide(sibling_bad, sibling_labelled)
    variance = try_divide(
        pooled_rate * (1 - pooled_rate) * col("all_labelled"),
        labelled * 1.0 * sibling_labelled,
    )
    is_significant = try_divide(rate_diff * rate_diff, variance) >= settings.z_score**2
    return (labelled >= settings.min_labelled) & is_significant


def _smoothed_bad_rate(
    prior: Column, settings: TemplateSettings, prefix: str = ""
) -> Column:
    labelled, bad = (col(prefix + name) for name in _COUNT_COLUMNS)
    return (bad + settings.smoothing * prior) / (labelled + settings.smoothing)


def _aggregate_counts(df: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return df.groupBy(*keys).agg(*sums, count("*").alias("rows"))


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    shape = regexp_replace(regexp_replace(path, _ID_PATTERN, "{id}"), r"\d+", "{n}")
    return pages.select(
        "page_id",
        translate(host, _UPPER, _UPPER.lower()).alias("host"),
        path.alias("path"),
        shape.alias("shape"),
    )


def _count_labels_by_shape(parsed_urls: DataFrame, labels: DataFrame) -> DataFrame:
    page_labels = labels.groupBy("page_id").agg(
        bool_or(col("bad").cast("boolean")).alias("is_bad")
    )
    return (
        parsed_urls.select("page_id", "host", "shape")
        .join(page_labels, "page_id", "left")
        .distinct()
        .groupBy("host", "shape")
        .agg(count("is_bad").alias("labelled"), count_if("is_bad").alias("bad"))
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return [name, verdict] for the highest-priority matching rule, or null if none matches."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in ranked
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))
