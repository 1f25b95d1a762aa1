"""Apply the evidence rules to fetched pages."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.columns import NAME, PAGE
from stepfree.functions import evidence
from stepfree.functions.findings import has_scraped_status, violation_type
from stepfree.operators.fetches import (
    get_latest_fetches,
    latest_per_page,
    explode_per_fetch,
    filter_successful_fetches,
)
from stepfree.operators.page_history import named_findings

# Rules that detect violations. The other rules only locate related markup.
DETECTORS = ("image-alt", "button-name", "link-name")


def rule_snippets(
    fetches: DataFrame,
    rules: Sequence[str],
    max_snippets: int = evidence.MAX_SNIPPETS,
    max_length: int = evidence.SNIPPET_LENGTH,
) -> DataFrame:
    """Return the first ``max_snippets`` candidates and the candidate count per fetch and rule."""
    matches = _evaluate_rules(fetches, rules, max_snippets, max_length)
    exploded = matches.select(
        "fetch_id", "label", "candidates", F.posexplode("snippets")
    )
    return exploded.select(
        "fetch_id", "label", *_numbered_snippet(), "candidates"
    ).distinct()


def audit(fetches: DataFrame) -> DataFrame:
    """Return the candidate count and first snippet for each fetch and matching rule."""
    matches = _evaluate_rules(fetches, evidence.RULES, 1, evidence.SNIPPET_LENGTH)
    name = F.col("label").alias(NAME)
    snippet = F.get("snippets", 0).alias("snippet")
    return matches.select("fetch_id", PAGE, name, "candidates", snippet).distinct()


def duplicate_ids(fetches: DataFrame) -> DataFrame:
    """Return the duplicate HTML ids in each fetch, in order of first occurrence."""
    duplicates = explode_per_fetch(fetches, evidence.find_duplicate_ids(F.col("html")))
    return duplicates.select("fetch_id", "id_value", "occurrences", "position")


def recorded_type_snippets(violations: DataFrame, fetches: DataFrame) -> DataFrame:
    """Extract snippets from each page's latest fetch for its recorded violation types.

    Types with no rule or no candidates fall back to the page's first tags and set ``is_fallback``.
    Each required rule is evaluated once per page, regardless of how many types map to it.
    """
    page_types = named_findings(violations).distinct()
    recorded = page_types.withColumn(
        "rule", evidence.get_rule_for_violation(F.col(NAME))
    )
    page_rules = recorded.groupBy(PAGE).agg(F.collect_set("rule").alias("rules"))
    rule_entries = F.explode(evidence.snippets_by_rule(F.col("html"), F.col("rules")))
    pages = get_latest_fetches(fetches).join(page_rules, PAGE)
    snippets = pages.select(PAGE, "fetch_id", rule_entries.alias("rule", "shown"))
    exploded = recorded.join(snippets, [PAGE, "rule"]).select(
        "*", F.posexplode("shown.snippets")
    )
    return exploded.select(
        PAGE, NAME, *_numbered_snippet(), "shown.is_fallback", "fetch_id"
    )


def agreement_with_scanner(fetches: DataFrame, violations: DataFrame) -> DataFrame:
    """Build each detector's confusion matrix against the scanner, using the latest fetches."""
    detected_flags = F.array(
        *[
            F.size(evidence.find_candidates(F.col("html"), rule)) > 0
            for rule in DETECTORS
        ]
    )
    detector_results = filter_successful_fetches(fetches).select(
        PAGE, "fetched_at", "fetch_id", detected_flags.alias("detected")
    )
    recorded_flags = F.array(*[F.bool_or(F.col(NAME) == rule) for rule in DETECTORS])
    scanned = violations.filter(has_scraped_status()).select(
        PAGE, violation_type().alias(NAME)
    )
    scanner_results = scanned.groupBy(PAGE).agg(recorded_flags.alias("recorded"))
    pages = latest_per_page(detector_results).join(scanner_results, PAGE)

    def build_confusion_matrix(index: int, rule: str) -> Column:
        detected = F.col("detected")[index]
        recorded = F.col("recorded")[index]
        return F.struct(
            F.lit(rule).alias("label"),
            F.count_if(detected & recorded).alias("detected_and_recorded"),
            F.count_if(detected & ~recorded).alias("detected_only"),
            F.count_if(~detected & recorded).alias("recorded_only"),
            F.count_if(~detected & ~recorded).alias("neither"),
        )

    matrices = F.array(
        *[build_confusion_matrix(index, rule) for index, rule in enumerate(DETECTORS)]
    )
    return pages.agg(matrices.alias("tallies")).select(F.inline("tallies"))


def _evaluate_rules(
    fetches: DataFrame, rules: Sequence[str], max_snippets: int, max_length: int
) -> DataFrame:
    """Return a row per fetch and matching rule, with ``label``, ``candidates`` and ``snippets``."""
    labels_by_rule = defaultdict(list)
    for rule in rules:
        labels_by_rule[evidence.RULE_ALIASES.get(rule, rule)].append(rule)
    candidates = F.array(
        *[evidence.find_candidates(F.col("html"), rule) for rule in labels_by_rule]
    )
    return (
        filter_successful_fetches(fetches)
        .withColumn("searches", candidates)
        .select("*", F.posexplode_outer("searches").alias("rule", "found"))
        .filter(F.size("found") > 0)
        .select(
            *fetches.columns,
            F.explode(F.get(F.lit(list(labels_by_rule.values())), "rule")).alias(
                "label"
            ),
            F.size("found").alias("candidates"),
            evidence.format_snippets(F.col("found"), max_snippets, max_length).alias(
                "snippets"
            ),
        )
    )


def _numbered_snippet() -> tuple[Column, Column]:
    return (F.col("pos") + 1).alias("position"), F.col("col").alias("snippet")
