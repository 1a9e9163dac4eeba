"""Classify URLs with rules and a per-host tree of path templates, using only built-in DataFrame operations."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from flightstate.cluster import checkpoint
from flightstate.llm.frames import join_lookup, materialize_lookup, text_or_empty

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
IDENTIFIER_PATTERN = r"(?<=/)[0-9a-fA-F-]{16,}+(?![^/.])"
COUNT_COLUMNS = ("pages", "labelled", "bad")
# Keywords common in the URLs of advertising, gambling, adult, drug-selling and piracy sites.
SPAM_WORDS = tuple(
    """ads adserver adult bet bets betting casino casinos cialis escort escorts gambling jackpot keygen payday pills
    poker porn slots spam viagra warez xxx""".split()
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the prefix `path` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring URL templates."""

    min_pages: int = (
        3  # segments with fewer pages for a given host and depth become wildcards
    )
    min_branches: int = (
        3  # minimum number of similar labelled siblings required to merge branches
    )
    max_z_score: float = (
        1.96  # branches whose bad-page rate deviates more from their siblings' are not merged
    )
    depth: int = 12  # deeper segments collapse into a single wildcard
    smoothing: float = (
        1.0  # pseudocount added to both the good and bad page counts of each template
    )
    block_purity: float = (
        0.8  # templates are blocked at or above this smoothed bad-page rate
    )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    is_bad: Column | None = None,
    bad_words: Iterable[str] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `template`, `purity` and `verdict` for each row's `url`.

    The longest matching rule applies, with ties resolved in favour of `block`. If no rule matches, the URL is blocked
    when its template's `purity` (smoothed bad-page rate) reaches the threshold. Templates are learned from all rows.
    Labels come from, in order of precedence: a non-null `is_bad`, the matching rule, and whether the host or path
    contains any of `bad_words`, if provided. Keywords only supply labels: a single casino article on a news site is
    allowed, while a harmless-looking URL is blocked if most URLs with the same template contain a keyword.

    Null URLs and URLs without `://` get an empty host and path. Unlabelled templates have a purity of 0.5.
    Every row, including duplicates, is classified and counted in training. IDs are ignored.
    """
    url = text_or_empty("url")
    host = translate(
        regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    url_parts = {"host": host, "path": regexp_extract(url, HOST_AND_PATH_PATTERN, 2)}
    matched_rule = _match_best_rule(rules)
    outline = _build_url_outline(settings.depth)

    explicit_label = lit(None) if is_bad is None else is_bad
    examples = pages.select(
        *(part.alias(name) for name, part in url_parts.items()),
        explicit_label.cast("boolean").alias("bad"),
    )
    label = coalesce(
        "bad", matched_rule["verdict"] == BLOCK, _contains_any_word(bad_words)
    )
    labelled = examples.select(outline.alias("outline"), label.alias("bad"))
    pages_with_rule = pages.withColumns(url_parts).withColumn(
        "rule", matched_rule["name"]
    )
    template_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce(matched_rule["verdict"], template_verdict)
    return join_lookup(
        pages_with_rule, outline, _learn_templates(labelled, settings)
    ).withColumn("verdict", verdict)


def _match_best_rule(rules: Iterable[Rule]) -> Column:
    """Return the `name` and `verdict` of the highest-priority rule matching `host` and `path`, or null."""
    candidates = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != BLOCK,
                rule.host,
            ),
        )
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def _contains_any_word(words: Iterable[str]) -> Column:
    """Check whether any whole run of letters in `host` or `path` is in `words`, ignoring case. Null if `words` is empty."""
    if not (keywords := [word.lower() for word in words]):
        return lit(None).cast("boolean")
    return arrays_overlap(
        split(lower(concat("host", "path")), r"\P{L}+"), lit(keywords)
    )


def _build_url_outline(max_depth: int) -> Column:
    """Concatenate `host` and `path`, replacing path IDs, numbers and segments beyond `max_depth` with wildcards."""
    path = regexp_replace("path", rf"(?s)^((?:/[^/]*+){{{max_depth}}})/.*", "$1/**")
    return concat(
        "host",
        regexp_replace(
            regexp_replace(path, IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
        ),
    )


def _learn_templates(examples: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the `template` and its `purity` for each `outline`. Examples with a null `bad` are unlabelled."""
    outlines = examples.groupBy("outline").agg(
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    outlines = checkpoint(outlines.withColumn("template", col("outline")))
    outlines = _with_wildcards(outlines, _find_rare_segments(outlines, settings))
    outlines = _with_wildcards(outlines, _find_similar_branches(outlines, settings))
    purity = try_divide(
        F.sum("bad") + settings.smoothing, F.sum("labelled") + 2 * settings.smoothing
    ).alias("purity")
    return join_lookup(
        outlines.select("outline", "template"),
        col("template"),
        outlines.groupBy("template").agg(purity),
    )


def _explode_tree_nodes(outlines: DataFrame) -> DataFrame:
    """Explode each template into one row per tree node on its path. The host is the root, at depth 0."""
    nodes = outlines.select(
        "*", posexplode(split("template", "/")).alias("depth", "segment")
    )
    parent = expr("substring_index(template, '/', depth)")
    return nodes.withColumns(
        {"host": substring_index("template", "/", 1), "parent": parent}
    )


def _with_wildcards(outlines: DataFrame, wildcard_nodes: DataFrame) -> DataFrame:
    """Replace template segments with `*` where they match a row of `wildcard_nodes` on all its columns."""
    nodes = _explode_tree_nodes(outlines).join(
        materialize_lookup(wildcard_nodes.withColumn("wildcard", lit("*"))),
        wildcard_nodes.columns,
        "left",
    )
    sorted_nodes = array_sort(
        collect_list(struct("depth", coalesce("wildcard", "segment").alias("segment")))
    )
    return checkpoint(
        nodes.groupBy("outline", *COUNT_COLUMNS).agg(
            array_join(sorted_nodes["segment"], "/").alias("template")
        )
    )


def _find_rare_segments(outlines: DataFrame, settings: TreeSettings) -> DataFrame:
    """Find low-frequency segments, such as titles and usernames, that identify pages rather than site sections."""
    nodes = _explode_tree_nodes(outlines).filter(col("depth") > 0)
    segment_counts = nodes.groupBy("host", "depth", "segment").agg(
        F.sum("pages").alias("pages")
    )
    return segment_counts.filter(col("pages") < settings.min_pages).drop("pages")


def _find_similar_branches(outlines: DataFrame, settings: TreeSettings) -> DataFrame:
    """Find branches whose bad-page rate does not differ significantly from their siblings' (two-proportion z-test).

    If enough labelled siblings are similar, the segment is uninformative, so unlabelled siblings are merged too.
    """
    nodes = _explode_tree_nodes(outlines).filter(col("depth") > 0)
    sums = F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    branches = checkpoint(nodes.groupBy("parent", "segment").agg(*sums))
    parent_totals = (
        branches.groupBy("parent").agg(*sums).toDF("parent", "all_labelled", "all_bad")
    )
    pooled_rate = try_divide("all_bad", "all_labelled")
    labelled_count = col("labelled")
    variance = (
        labelled_count
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - try_divide(labelled_count, "all_labelled"))
    )
    is_similar = F.abs(
        col("bad") - labelled_count * pooled_rate
    ) <= settings.max_z_score * sqrt(variance)
    similar_branches = branches.join(
        materialize_lookup(parent_totals.filter(col("all_labelled") > 0)), "parent"
    ).filter(is_similar)
    mergeable_parents = (
        similar_branches.filter(labelled_count > 0)
        .groupBy("parent")
        .count()
        .filter(col("count") >= settings.min_branches)
    )
    return similar_branches.join(
        materialize_lookup(mergeable_parents), "parent", "left_semi"
    ).select("parent", "segment")
