"""URL classification using explicit rules, falling back to a per-host tree of path templates.

1. Variable segments become wildcards: numbers and identifiers by pattern, and other segments if
   they are rare for their host and depth.
2. From the root down, sibling branches with statistically similar labels are merged, so that their
   subtrees pool their labels.
3. A template is blocked if its smoothed rate of unwanted pages is high.

Only built-in DataFrame functions are used. Pages are pre-aggregated by normalized path before the
shuffle, and joins on a host's paths are salted, so a very large host does not end up in one task.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.frames import unique_column_name, expand_struct
from chartlake.operators.skew import salted_join
from chartlake.sources.scratch import materialize

_COUNT_COLUMNS = ("pages", "labelled", "unwanted")


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A segment needs at least ``min_pages`` pages to stay literal. Branches with at least
    ``min_labelled`` labels are compared, and merged if within ``max_deviation`` standard errors.
    A template's unwanted rate is smoothed with ``smoothing`` pseudo-counts at the ``prior`` rate,
    and the template is blocked if the result is at least ``purity``.
    """

    min_pages: int = 5
    min_labelled: int = 10
    max_deviation: float = 2.0
    smoothing: float = 4.0
    prior: float = 0.25
    purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_unwanted: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` for each ``url``.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased, and the
    path continues to "?" or "#". The longest matching rule sets the verdict, "allow" or "block";
    ties go to the longer host, then to the blocking rule. If no rule matches, the page's template
    sets the verdict. ``is_unwanted`` provides the tree's training labels and is null for unlabelled
    pages. A rule's verdict overrides that label.

    A null URL or one without "://" has an empty host and path. Duplicate rows are each counted, and
    a template without labels is allowed. All rows are preserved, as are input columns unless an
    output column overwrites them.
    """
    label_col, shape_col, score_col = (
        unique_column_name(prefix, pages) for prefix in ("label", "shape", "judged")
    )
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({label_col: is_unwanted, "host": host, "path": path})
    with_rules = expand_struct(parsed, _match_rule(rules)).withColumn(
        shape_col, _normalize_path(F.col("path"))
    )

    effective_label = F.coalesce(
        F.col("verdict") == "block", F.col(label_col).cast("boolean")
    ).alias("known")
    path_counts = (
        with_rules.select("host", F.col(shape_col).alias("shape"), effective_label)
        .groupBy("host", "shape")
        .agg(F.count("*"), F.count("known"), F.count_if("known"))
        .toDF("host", "shape", *_COUNT_COLUMNS)
    )
    templates = _build_templates(materialize(path_counts), settings).toDF(
        "host", shape_col, score_col
    )

    joined = salted_join(
        with_rules.drop(label_col),
        templates,
        ["host", shape_col],
        "left",
        spread_by=["url"],
    )
    template_verdict = F.when(F.col("purity") >= settings.purity, "block").otherwise(
        "allow"
    )
    scored = expand_struct(joined, F.col(score_col))
    classified = scored.withColumn("verdict", F.coalesce("verdict", template_verdict))
    return classified.drop(shape_col, score_col)


def is_junk_page(html: Column) -> Column:
    """Flag pages whose visible text is at least 5% symbols or has a word five times in a row.

    This is a weak label, and is null for pages without visible text.
    """
    text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;", " "
    )
    symbol_count = F.length(text) - F.length(F.regexp_replace(text, r"[!#$%&*|]++", ""))
    has_repeated_word = text.rlike(r"(?<!\S)(\S++)(?: \1){4}(?!\S)")
    return F.when(
        text.rlike(r"\S"), (20 * symbol_count >= F.length(text)) | has_repeated_word
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            (
                (F.col("host") == host.lower())
                | F.col("host").endswith(f".{host.lower()}")
            )
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            reverse=True,
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_path(path: Column) -> Column:
    """Replace identifiers and numbers in a path with wildcards. A literal "<" is URL-encoded."""
    uuid_pattern = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
    id_pattern = rf"(?<!\p{{Alnum}})(?:{uuid_pattern}|(?!\d++(?!\p{{Alnum}}))\p{{XDigit}}{{12,}}+)"
    escaped = F.replace(path, F.lit("<"), F.lit("%3C"))
    without_ids = F.regexp_replace(escaped, rf"{id_pattern}(?!\p{{Alnum}})", "<id>")
    return F.regexp_replace(without_ids, r"\d+", "<num>")


def _build_templates(path_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return a struct of ``template`` and smoothed ``purity`` for each host and normalized path."""
    masked = materialize(_mask_rare_segments(path_counts, settings.min_pages))
    routes = _totals(masked, "host", "route").withColumn(
        "segments", F.split("route", "/")
    )
    routes = materialize(routes)
    for depth in _find_branching_depths(routes, settings.min_labelled):
        routes = materialize(_merge_siblings(routes, depth, settings))

    with_templates = routes.withColumn("template", F.array_join("segments", "/"))
    smoothed_rate = (F.col("unwanted") + settings.smoothing * settings.prior) / (
        F.col("labelled") + settings.smoothing
    )
    purity = F.when(F.col("labelled") > 0, smoothed_rate).alias("purity")
    purities = _totals(with_templates, "host", "template").select(
        "host", "template", purity
    )
    scored_routes = salted_join(
        with_templates.select("host", "route", "template"),
        purities,
        ["host", "template"],
    )
    scored_paths = salted_join(
        masked.select("host", "shape", "route"), scored_routes, ["host", "route"]
    )
    return scored_paths.select("host", "shape", F.struct("template", "purity"))


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _mask_rare_segments(path_counts: DataFrame, min_pages: int) -> DataFrame:
    """Add ``route``: the ``shape`` with a wildcard for each segment that is rare at its depth."""
    node_keys = ["host", "depth", "segment"]
    segments = F.split("shape", "/")
    keyed = path_counts.withColumn("leaf", F.unhex(F.sha2("shape", 256)))
    exploded = keyed.select(
        "host", "leaf", *_COUNT_COLUMNS, F.posexplode(segments).alias(*node_keys[1:])
    )
    frequent_segments = (
        _totals(exploded, *node_keys)
        .filter(F.col("pages") >= min_pages)
        .select(*node_keys)
    )
    grouped = salted_join(exploded, frequent_segments, node_keys).groupBy(
        "host", "leaf"
    )
    literal_depths = grouped.agg(F.collect_list("depth").alias("literal"))

    def mask_segment(segment: Column, depth: Column) -> Column:
        is_literal = (segment == "") | F.array_contains("literal", depth)
        return F.when(is_literal, segment).otherwise("<any>")

    route = F.array_join(F.transform(segments, mask_segment), "/").alias("route")
    return keyed.join(literal_depths, ["host", "leaf"], "left").select(
        *path_counts.columns, route
    )


def _find_branching_depths(routes: DataFrame, min_labelled: int) -> list[int]:
    """Return the depths at which any host has multiple segments with enough labels to compare."""
    exploded = routes.select(
        "host", *_COUNT_COLUMNS, F.posexplode("segments").alias("depth", "segment")
    )
    nodes = _totals(exploded, "host", "depth", "segment").filter(
        F.col("labelled") >= min_labelled
    )
    branch_points = nodes.groupBy("host", "depth").count().filter("count > 1")
    return sorted(
        row.depth for row in branch_points.select("depth").distinct().collect()
    )


def _merge_siblings(routes: DataFrame, depth: int, settings: TreeSettings) -> DataFrame:
    """Merge sibling branches whose unwanted rate is within tolerance of their pooled rate.

    A parent's mostly wanted and mostly unwanted branches are pooled separately, so that one
    unwanted branch does not make all the wanted ones look like outliers.
    """
    node_keys = ["host", "parent", "segment"]
    keyed = routes.withColumns(
        {
            "parent": F.array_join(F.slice("segments", 1, depth), "/"),
            "segment": F.get("segments", depth),
        }
    )
    majority_label = F.when(
        2 * F.col("unwanted") > F.col("labelled"), "<unwanted>"
    ).otherwise("<wanted>")
    branches = _totals(keyed.filter("segment IS NOT NULL"), *node_keys).withColumn(
        "pool", majority_label
    )
    branches = branches.filter(F.col("labelled") >= settings.min_labelled)
    pools = branches.groupBy("host", "parent", "pool").agg(
        (F.sum("unwanted") / F.sum("labelled")).alias("share"),
        F.count("*").alias("branches"),
    )
    expected = F.col("labelled") * F.col("share")
    tolerance = settings.max_deviation * F.sqrt(expected * (1 - F.col("share")))
    candidates = salted_join(
        branches, pools.filter("branches > 1"), ["host", "parent", "pool"]
    )
    mergeable = candidates.filter(
        F.abs(F.col("unwanted") - expected) <= tolerance
    ).select(*node_keys, "pool")

    def relabel_segment(segment: Column, index: Column) -> Column:
        return F.coalesce(F.when(index == depth, F.col("pool")), segment)

    merged = salted_join(keyed, mergeable, node_keys, "left")
    return merged.withColumn(
        "segments", F.transform("segments", relabel_segment)
    ).select(*routes.columns)
