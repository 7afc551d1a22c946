"""Classify URLs by explicit rules, falling back to path templates learned from labelled URLs.

Each host's paths form a tree. Numbers and ids in segments are first replaced with placeholders.
Then, level by level, a branch keeps its name only if its bad-page rate differs significantly from
that of its siblings. Rare or similar branches merge into the wildcard ``*``, along with their
subtrees. A leaf is a template such as ``/tag/*``, blocked if its smoothed bad-page rate is high.

Only built-in DataFrame operations are used. A host's URLs are counted but never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.corpus import join_materialized
from triplemill.operators.joins import join_on
from triplemill.scratch import materialize, release

MIN_BRANCH_LABELS = 5
MIN_Z_SCORE = 3.0
PRIOR_WEIGHT = 5.0
BLOCK_PURITY = 0.6
MIN_PAGE_LETTERS = 200
MIN_LETTER_SHARE = 0.6

_SIBLING_KEYS = ("host", "above", "level")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = "(?<![0-9A-Za-z])(?=[a-fA-F-]{0,64}[0-9])[0-9a-fA-F-]{16,}+"
# HTML comments, non-content elements, tags and entities. Unclosed markup matches to end of input.
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)|<(title|script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)"
    r"|<[a-z/!][^>]*+>?|&#?\w{1,10}+;"
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks paths starting with ``path`` on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTree:
    """Materialized tables of named branches by depth, template purity and host purity."""

    branches: dict[int, DataFrame]
    templates: DataFrame
    hosts: DataFrame


def label_pages(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    min_letters: int = MIN_PAGE_LETTERS,
    min_letter_share: float = MIN_LETTER_SHARE,
) -> DataFrame:
    """Label an unreviewed crawl, returning ``url, is_bad`` for each ``url, html`` row.

    A matching rule determines the label. Otherwise a page is bad if its visible text has fewer than
    ``min_letters`` letters, or if letters are less than ``min_letter_share`` of its non-whitespace
    characters. Null ``html`` with no matching rule gives a null label. Duplicate rows are kept, and
    other columns are ignored.
    """
    visible_text = F.regexp_replace(
        F.col("html").cast("string"), rf"{_MARKUP}|\s++", ""
    )
    parsed = pages.select(
        "url", *_extract_host_and_path(), visible_text.alias("visible")
    )
    n_letters = F.length(F.regexp_replace("visible", r"[^\p{L}\p{M}]++", ""))
    is_low_quality = n_letters < F.greatest(
        F.lit(min_letters), min_letter_share * F.length("visible")
    )
    is_bad = F.coalesce(_match_best_rule(rules).verdict == "block", is_low_quality)
    return parsed.select("url", is_bad.alias("is_bad"))


def learn_templates(
    labelled: DataFrame,
    min_branch_labels: int = MIN_BRANCH_LABELS,
    min_z_score: float = MIN_Z_SCORE,
    prior_weight: float = PRIOR_WEIGHT,
) -> TemplateTree:
    """Learn path templates from all rows of ``url`` and boolean ``is_bad``, including duplicates.

    Rows without a label or host are ignored, and paths may have any depth. Purity is the bad-page
    rate smoothed with ``prior_weight`` pseudo-counts. A template's prior is the purity of the rest
    of its host, and a host's prior is the global purity.
    """
    parsed = labelled.select(*_extract_host_and_path(), F.col("is_bad").cast("boolean"))
    paths = materialize(
        parsed.where("host != ''")
        .groupBy("host", _split_path_segments())
        .agg(F.count("is_bad").alias("n"), F.count_if("is_bad").alias("n_bad"))
        .where("n > 0")
    )
    n, n_bad = paths.select(*_label_count_aggs()).first()
    branches = _learn_branches(paths, min_branch_labels, min_z_score)

    def build_purity_sql(n_bad: str, n: str, prior: str | float) -> str:
        return f"({n_bad} + {prior_weight}D * {prior}) / ({n} + {prior_weight}D)"

    global_prior = n_bad / (n + prior_weight) if n else 0.0
    host_counts = (
        paths.groupBy("host")
        .agg(*_label_count_aggs())
        .toDF("host", "host_n", "host_bad")
    )
    host_purity = F.expr(build_purity_sql("host_bad", "host_n", global_prior))
    hosts = materialize(host_counts.withColumn("host_purity", host_purity))
    template_prior = build_purity_sql("host_bad - n_bad", "host_n - n", global_prior)
    purity = F.expr(build_purity_sql("n_bad", "n", template_prior)).alias("purity")
    leaves = (
        _add_template_steps(paths, branches)
        .groupBy("host", _template_column())
        .agg(*_label_count_aggs())
    )
    templates = materialize(
        join_materialized(leaves, hosts, "host").select(*leaves.columns, purity)
    )
    release(paths)
    return TemplateTree(branches, templates, hosts)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    block_purity: float = BLOCK_PURITY,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` per ``page_id, url`` row.

    The host follows the first ``://``, with ASCII letters lowercased; the path ends before ``?`` or
    ``#``. Both are empty if the URL is null or lacks ``://``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when its purity is at least ``block_purity``. Unseen templates fall back to the host's
    purity, and unseen hosts are allowed. Duplicate rows and null ids are classified normally, other
    columns are ignored, and empty input returns no rows.
    """
    parsed = pages.select("page_id", *_extract_host_and_path())
    with_steps = _add_template_steps(
        parsed.select("*", _split_path_segments()), tree.branches
    )
    with_template = with_steps.select("page_id", "host", "path", _template_column())
    with_purity = join_materialized(
        with_template, tree.templates.drop("n", "n_bad"), ["host", "template"], "left"
    )
    scored = join_materialized(with_purity, tree.hosts, "host", "left").withColumn(
        "fit", _match_best_rule(rules)
    )

    purity = F.coalesce("purity", "host_purity")
    learned_verdict = F.when(purity >= block_purity, "block").otherwise("allow")
    verdict = F.coalesce("fit.verdict", learned_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict,
        "template",
        purity.alias("purity"),
    )


def _extract_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, _HOST_AND_PATH, 1), _UPPER, _UPPER.lower())
    return host.alias("host"), F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path")


def _split_path_segments() -> Column:
    normalized_path = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.split(F.btrim(normalized_path, F.lit("/")), "/+")
    return F.array_remove(segments, "").alias("segments")


def _branch_columns(level: int) -> tuple[Column, Column]:
    """Return the parent template path and the segment at ``level``."""
    parent = F.array_join(F.slice("steps", 1, level), "/")
    return parent.alias("parent"), F.get("segments", level).alias("segment")


def _template_column() -> Column:
    return F.concat(F.lit("/"), F.array_join("steps", "/")).alias("template")


def _label_count_aggs() -> tuple[Column, Column]:
    return F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")


def _add_template_steps(paths: DataFrame, branches: dict[int, DataFrame]) -> DataFrame:
    """Add ``steps``: the path segments, with ``*`` replacing any that is not a named branch."""
    columns = paths.columns
    paths = paths.withColumn("steps", F.array_repeat(F.lit("*"), F.size("segments")))
    for level, level_branches in sorted(branches.items()):
        joined = join_materialized(
            paths.select("*", *_branch_columns(level)),
            level_branches.withColumn(
                "name", F.replace("segment", F.lit("*"), F.lit("%2A"))
            ),
            ["host", "parent", "segment"],
            "left",
        )
        step_lambda = f"(step, i) -> if(i = {level}, coalesce(name, step), step)"
        paths = joined.selectExpr(*columns, f"transform(steps, {step_lambda}) AS steps")
    return paths


def _learn_branches(
    paths: DataFrame, min_labels: int, min_z_score: float
) -> dict[int, DataFrame]:
    """Learn the named branches and return them keyed by level.

    Each pass tests all remaining levels at once, assuming the levels in between are wildcards. This
    holds down to the first level with a significant branch, so one pass is needed per such level,
    regardless of path depth.
    """
    branches: dict[int, DataFrame] = {}
    start_level = 0
    while True:
        with_steps = _add_template_steps(
            paths.where(F.size("segments") > start_level), branches
        )
        prefix = F.slice("steps", 1, start_level).alias("above")
        exploded_segments = F.posexplode("segments").alias("level", "segment")
        segment_rows = with_steps.select(
            "host", prefix, "segments", "n", "n_bad"
        ).select("*", exploded_segments)
        grouped = segment_rows.where(F.col("level") >= start_level).groupBy(
            *_SIBLING_KEYS, "segment"
        )
        significant = materialize(
            _find_significant_branches(
                grouped.agg(*_label_count_aggs()), min_labels, min_z_score
            )
        )
        level = significant.select(F.min("level")).first()[0]
        if level is None:
            release(significant)
            return branches
        steps = F.concat("above", F.array_repeat(F.lit("*"), level - start_level))
        level_branches = significant.where(F.col("level") == level)
        branches[level] = level_branches.select(
            "host", F.array_join(steps, "/").alias("parent"), "segment"
        )
        start_level = level + 1


def _find_significant_branches(
    branch_counts: DataFrame, min_labels: int, min_z_score: float
) -> DataFrame:
    """Return the branches that differ from their pooled siblings in a two-proportion z-test."""
    sibling_stats = branch_counts.groupBy(*_SIBLING_KEYS).agg(*_label_count_aggs())
    sibling_stats = sibling_stats.selectExpr(
        *_SIBLING_KEYS, "n AS n_family", "n_bad / n AS share"
    )
    residual = F.expr("n_bad - n * share")
    variance = F.expr("n * share * (1 - share) * (1 - n / n_family)")
    is_significant = (variance > 0) & (residual * residual >= min_z_score**2 * variance)
    candidates = join_on(
        branch_counts.where(F.col("n") >= min_labels), sibling_stats, _SIBLING_KEYS
    )
    return candidates.where(is_significant).select(*_SIBLING_KEYS, "segment")


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    """Return a ``rule, verdict`` struct for the highest-priority matching rule, or null."""
    matches = [F.lit(None).cast("struct<rule string, verdict string>")]
    dotted_host = F.concat(F.lit("."), "host")
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host)
    ):
        is_match = dotted_host.endswith(f".{rule.host.lower()}") & F.col(
            "path"
        ).startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        matches.append(
            F.when(is_match, F.struct(name.alias("rule"), verdict.alias("verdict")))
        )
    return F.coalesce(*matches)
