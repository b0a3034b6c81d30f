"""Rule-based URL filtering, falling back to a per-host path template tree when no rule matches.

The tree is built one path segment at a time, after replacing numbers and ids with placeholders.
A branch becomes a wildcard if it is rare or its label distribution resembles its siblings'. Other
branches are merged if their distributions are similar. A template is rejected if nearly all its
labelled URLs are blocked.

Only DataFrame expressions are used. To handle host skew, URLs are pre-aggregated by path shape
before any shuffle, and lookups are broadcast if their measured size is small and salted otherwise.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    asin,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from shoptrail.llm.batches import sanitize_text, unique_column_name
from shoptrail.operators.joins import join_lookup
from shoptrail.session import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, pornography, pill-selling and spam URLs.
UNWANTED_WORDS = (
    "betting bets casino jackpot poker adult porn xxx pills viagra spam warez".split()
)

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
_ID_PATTERN = (
    "(?i)(?<![a-z0-9])(?=[a-f]{0,31}[0-9])[0-9a-f]{8}[0-9a-f-]{8,}+(?![a-z0-9])"
)
_COUNT_COLUMNS = "urls", "blocked", "allowed"
_NODE_KEYS = ["host", "node"]
_PARENT_KEYS = [*_NODE_KEYS, "level"]
_BRANCH_KEYS = [*_PARENT_KEYS, "segment"]
_WILDCARD = "*"
_CHI_SQUARE_AT_5_PERCENT = 3.841
_BUCKETS_PER_RADIAN = 4


class UrlRule(NamedTuple):
    """Allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for building and scoring the template tree.

    Each path segment is a tree level, with no depth limit. A branch with fewer than ``min_urls``
    URLs becomes a wildcard. Purity is the blocked fraction of a template's labelled URLs after
    adding ``smoothing`` pseudo-counts, half of them blocked. A template is rejected if its purity
    is at least ``min_purity`` and at least ``min_labelled_share`` of its URLs are labelled.
    """

    min_urls: int = 3
    smoothing: float = 2.0
    min_purity: float = 0.8
    min_labelled_share: float = 0.1


def label_by_keywords(keywords: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Build a label column for ``judge_urls``: block if the host or path contains a keyword."""
    pattern = f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
    return when(concat("host", "path").rlike(pattern), BLOCK)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching a row's host and path, or null."""
    host = concat(lit("."), "host")
    path = col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def _shape(path: Column) -> Column:
    """Replace ids and numbers with placeholders and drop empty path segments."""
    masked = regexp_replace(regexp_replace(path, _ID_PATTERN, "<id>"), "[0-9]+", "<n>")
    return array_join(array_remove(split(masked, "/"), ""), "/")


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _differs_from_siblings(outcome: str) -> Column:
    """Compare a branch's ``outcome`` rate with its siblings' using Pearson's chi-square test."""
    hits, urls, all_hits, all_urls = (
        col(name).cast("double")
        for name in (outcome, "urls", f"all_{outcome}", "all_urls")
    )
    margins = urls * (all_urls - urls) * all_hits * (all_urls - all_hits)
    return (
        all_urls * (hits * all_urls - urls * all_hits) ** 2
        > _CHI_SQUARE_AT_5_PERCENT * margins
    )


def _outcome_rate_bucket(outcome: str) -> Column:
    """Bucket a branch's ``outcome`` rate on the variance-stabilising arcsine scale."""
    return F.round(asin(sqrt(col(outcome) / col("urls"))) * _BUCKETS_PER_RADIAN).cast(
        "int"
    )


def _assign_children(shapes: DataFrame, min_urls: int) -> DataFrame:
    """Assign a ``child`` to each segment per ``level`` below a node, assuming no earlier split."""
    segments = shapes.select(
        *_NODE_KEYS, *_COUNT_COLUMNS, posexplode("rest").alias("level", "segment")
    )
    branches = materialize(segments.groupBy(*_BRANCH_KEYS).agg(*_sum_counts()))
    parents = materialize(branches.groupBy(*_PARENT_KEYS).agg(*_sum_counts("all_")))
    is_significant = _differs_from_siblings("blocked") | _differs_from_siblings(
        "allowed"
    )
    is_literal = (col("urls") >= min_urls) & (
        is_significant | (col("urls") == col("all_urls"))
    )
    bucket_key = concat_ws(
        ":", _outcome_rate_bucket("blocked"), _outcome_rate_bucket("allowed")
    )
    child = when(is_literal, bucket_key).otherwise(_WILDCARD).alias("child")
    return materialize(
        join_lookup(branches, parents, _PARENT_KEYS).select(*_BRANCH_KEYS, child)
    )


def _find_common_prefixes(children: DataFrame) -> DataFrame:
    """Find each node's first branching (or else last) ``level`` and its prefix, ``trunk``."""
    levels = children.groupBy(*_PARENT_KEYS).agg(
        F.min("child").alias("child"), (F.min("child") != F.max("child")).alias("forks")
    )
    nodes = levels.groupBy(*_NODE_KEYS).agg(
        coalesce(F.min(when(col("forks"), col("level"))), F.max("level")).alias(
            "level"
        ),
        sort_array(collect_list(struct("level", "child")))["child"].alias("trunk"),
    )
    return materialize(nodes.withColumn("trunk", F.slice("trunk", 1, col("level"))))


def _descend(shapes: DataFrame, min_urls: int) -> DataFrame:
    """Advance each shape through its ``rest`` segments, past the next split below its ``node``.

    Non-branching levels are consumed in the same pass, so depth alone adds no iterations.
    """
    children = _assign_children(shapes, min_urls)
    joined = join_lookup(shapes, _find_common_prefixes(children), _NODE_KEYS)
    joined = joined.withColumn("segment", get("rest", col("level")))
    joined = join_lookup(
        joined, children.filter(col("child") != _WILDCARD), _BRANCH_KEYS, "left"
    )
    child_path = F.slice(
        array_append("trunk", coalesce("child", lit(_WILDCARD))), 1, size("rest")
    )
    template_segments = transform(
        child_path,
        lambda child, idx: when(child == _WILDCARD, child).otherwise(get("rest", idx)),
    )
    updated_columns = {
        "node": sha2(concat_ws("/", "node", child_path), 256),
        "template": concat_ws("/", "template", template_segments),
        "rest": F.slice("rest", col("level") + 2, size("rest")),
    }
    return materialize(joined.withColumns(updated_columns).select(*shapes.columns))


def learn_templates(
    urls: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Assign each host and path ``shape`` in ``urls`` (host, path, label) to a template tree node.

    ``template`` is the generalised path. Merged templates have the same ``node`` and share their
    ``purity`` and ``rejected`` values.
    """
    shapes = urls.groupBy("host", _shape(col("path")).alias("shape")).agg(
        count("*").alias("urls"),
        count_if(col("label") == BLOCK).alias("blocked"),
        count_if(col("label") == ALLOW).alias("allowed"),
    )
    segments = array_remove(split("shape", "/"), "")
    has_remaining = size("rest") > 0
    root_columns = {"node": lit(""), "template": lit(""), "rest": segments}
    shapes = materialize(shapes.withColumns(root_columns))
    completed = []
    while not shapes.filter(has_remaining).isEmpty():
        completed.append(shapes.filter(~has_remaining))
        shapes = _descend(shapes.filter(has_remaining), tree.min_urls)
    shapes = reduce(DataFrame.union, completed, shapes).drop("rest")
    labelled = col("blocked") + col("allowed")
    purity = try_divide(col("blocked") + tree.smoothing / 2, labelled + tree.smoothing)
    rejected = (purity >= tree.min_purity) & (
        labelled >= tree.min_labelled_share * col("urls")
    )
    nodes = shapes.groupBy("host", "node").agg(*_sum_counts())
    nodes = nodes.select(
        "host", "node", purity.alias("purity"), rejected.alias("rejected")
    )
    return materialize(join_lookup(shapes, materialize(nodes), ["host", "node"]))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    label: Column | None = None,
    url: str = "url",
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the URL's ``template`` and its ``purity``.

    The host follows the first ``://`` and is ASCII-lowercased. The path ends at ``?`` or ``#``.
    Both are empty if the URL is null or lacks ``://``. The longest matching rule applies, and block
    rules win ties. An unmatched URL is blocked if its template is rejected. Templates are learned
    from rule verdicts, falling back to ``label``, which is allow, block or null.

    Duplicate rows are each counted and get the same verdict. Empty input returns empty output.
    """
    host, path = (
        regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    rule = _longest_matching_rule(rules)
    known_label = rule[1] if label is None else coalesce(rule[1], label)
    templates = learn_templates(
        parsed.select("host", "path", known_label.alias("label")), tree
    )

    join_key = unique_column_name(parsed, "_shape")
    leaf_col = unique_column_name(parsed, "_leaf")
    leaf_struct = struct("template", "purity", "rejected")
    leaves = templates.select(
        concat_ws("/", "host", "shape").alias(join_key), leaf_struct.alias(leaf_col)
    )
    keyed = parsed.withColumn(join_key, concat_ws("/", "host", _shape(col("path"))))
    output_columns = {
        "rule": rule[0],
        "verdict": coalesce(rule[1], when(col(leaf_col).rejected, BLOCK), lit(ALLOW)),
        "template": col(leaf_col).template,
        "purity": col(leaf_col).purity,
    }
    return (
        join_lookup(keyed, leaves, [join_key], "left")
        .withColumns(output_columns)
        .drop(join_key, leaf_col)
    )
