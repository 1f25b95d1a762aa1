"""Heuristic rules that locate the markup associated with a violation type.

The rules search the raw HTML, including comments and scripts. A match is a candidate for review,
not a confirmed violation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.arrays import grouped_by_key, let, extract_matches
from stepfree.functions.text import truncate_text, collapsed, trimmed

MAX_SNIPPETS = 2
SNIPPET_LENGTH = 240

# Patterns are case-insensitive and Unicode-aware, and '.' matches line breaks.
FLAGS = "(?isU)"

# Regex patterns per rule. For a rule with two patterns, matches are returned in pattern order.
PATTERNS = {
    "aria-*": [r"""aria-[a-zA-Z-]+\s*=\s*["'][^"']*["']"""],
    "button-name": [r"<button\b[^>]*>.*?</button>"],
    "color-contrast": [r"""style\s*=\s*["'][^"']*(color|background-color)[^"']*["']"""],
    "color-contrast-enhanced": [
        r"""style\s*=\s*["'][^"']*(color|background-color)[^"']*["']"""
    ],
    "frame-title": [r"<iframe\b[^>]*>"],
    "heading-order": [r"<h[1-6]\b[^>]*>.*?</h[1-6]>"],
    "html-has-lang": [r"<html\b[^>]*>"],
    "image-alt": [r"<img\b[^>]*>"],
    "landmark-one-main": [r"<main\b[^>]*>", r"""role\s*=\s*["']main["']"""],
    "landmark-unique": [
        r"""role\s*=\s*["'](main|navigation|banner|contentinfo|complementary)["']"""
    ],
    "lang-mismatch": [r"""lang\s*=\s*["'][^"']+["']"""],
    "link-name": [r"<a\b[^>]*>.*?</a>"],
    "list": [r"<ul\b[^>]*>.*?</ul>", r"<ol\b[^>]*>.*?</ol>"],
    "listitem": [r"<li\b[^>]*>.*?</li>"],
    "meta-viewport": [r"""<meta\b[^>]*name\s*=\s*["']viewport["'][^>]*>"""],
    "nested-interactive": [r"<button\b[^>]*>.*?<a\b", r"<a\b[^>]*>.*?<button\b"],
    "page-has-heading-one": [r"<h1\b[^>]*>.*?</h1>"],
    "region": [
        r"""role\s*=\s*["'](region|main|navigation|banner|contentinfo|complementary)["']"""
    ],
    "skip-link": [r"""<a\b[^>]*href\s*=\s*["']#"""],
    "tabindex": [r"""tabindex\s*=\s*["']-?\d+["']"""],
}
ANY_TAG = r"<[^>]+>"
ALT_VALUE = r"""alt\s*=\s*["']([^"']*)["']"""
ID_VALUE = r"""id\s*=\s*["']([^"']+)["']"""
TAG_WITH_ID = r"""<[^>]+id\s*=\s*["']%s["'][^>]*>"""
_BEFORE_VALUE = r"""\s*=\s*["']"""

# Rules that cover every violation type whose name starts with the prefix.
RULES_BY_PREFIX = {"aria-": "aria-*", "duplicate-id": "duplicate-id"}

RULES = tuple(sorted([*PATTERNS, "duplicate-id"]))

# Rules with the same patterns as another rule, aliased so they share one search.
RULE_ALIASES = {"color-contrast-enhanced": "color-contrast"}
_CANONICAL_RULES = tuple(rule for rule in RULES if rule not in RULE_ALIASES)


def find_candidates(html: Column, rule: str) -> Column:
    """Return all fragments of ``html`` that match ``rule``."""
    if rule == "duplicate-id":
        return _find_duplicate_id_tags(html)
    matches = F.concat(*[_search(html, pattern) for pattern in PATTERNS[rule]])
    if rule == "image-alt":
        return F.filter(matches, _lacks_alt)
    if rule in ("button-name", "link-name"):
        return F.filter(matches, _lacks_name)
    return matches


def get_rule_for_violation(violation_name: Column) -> Column:
    """Return the rule that covers a violation type, or an empty string if there is none."""
    rule = F.when(violation_name.isin(*_CANONICAL_RULES), violation_name)
    for alias, canonical_rule in RULE_ALIASES.items():
        rule = rule.when(violation_name == alias, canonical_rule)
    for prefix, prefix_rule in RULES_BY_PREFIX.items():
        rule = rule.when(violation_name.startswith(prefix), prefix_rule)
    return rule.otherwise("")


def snippets_by_rule(
    html: Column,
    rules: Column,
    max_snippets: int = MAX_SNIPPETS,
    max_length: int = SNIPPET_LENGTH,
) -> Column:
    """Map each rule in ``rules``, an array of distinct names, to ``(snippets, is_fallback)``.

    Only those rules are evaluated. A rule with no matches falls back to the page's first tags.
    """
    html_prefix = F.regexp_extract(
        html, rf"\A(?:(?:[^<]+|<>)*+{ANY_TAG}){{0,{max_snippets}}}+", 0
    )

    def evaluate_rule(rule: Column) -> Column:
        matches = F.when(rule == "", F.array())
        for name in _CANONICAL_RULES:
            matches = matches.when(rule == name, find_candidates(html, name))
        return let(matches, format_with_fallback)

    def format_with_fallback(matches: Column) -> Column:
        is_fallback = F.size(matches) == 0
        candidates = F.when(is_fallback, _search(html_prefix, ANY_TAG)).otherwise(
            matches
        )
        snippets = format_snippets(candidates, max_snippets, max_length)
        return F.struct(snippets.alias("snippets"), is_fallback.alias("is_fallback"))

    return F.map_from_arrays(rules, F.transform(rules, evaluate_rule))


def format_snippets(
    candidates: Column,
    max_snippets: int = MAX_SNIPPETS,
    max_length: int = SNIPPET_LENGTH,
) -> Column:
    """Format the first ``max_snippets`` candidates as truncated single-line snippets."""
    return F.transform(
        F.slice(candidates, 1, max_snippets),
        lambda text: truncate_text(collapsed(text), max_length),
    )


def find_duplicate_ids(html: Column) -> Column:
    """Return ``(first, id_value, occurrences)`` per duplicate id, ordered by first occurrence."""
    occurrences = F.transform(
        extract_matches(html, FLAGS + ID_VALUE, 1),
        lambda value, index: F.struct(value.alias("key"), index.alias("index")),
    )
    duplicates = F.transform(
        F.filter(grouped_by_key(occurrences), lambda group: F.size(group) > 1),
        lambda group: F.struct(
            group[0]["index"].alias("first"),
            group[0]["key"].alias("id_value"),
            F.size(group).alias("occurrences"),
        ),
    )
    return F.sort_array(duplicates)


def _search(html: Column, pattern: str) -> Column:
    """Find all matches of ``pattern``, avoiding quadratic time on unclosed elements.

    If an opening tag has no closing tag, no later one does; if a match fails within a tag, so does
    any other that starts before the next '>'. A second regex alternative consumes that span.
    """
    if not pattern.startswith("<"):
        return _search_attribute(html, pattern)
    pattern_body = pattern.removeprefix("<")
    tag_prefix = pattern_body.partition("[^>]")[0]
    skip_pattern = ".*" if ".*?" in pattern_body else "[^>]*"
    # Java scans for a leading literal twice as fast when it is outside all groups and flags.
    matches = extract_matches(
        html, f"<{FLAGS}(?={tag_prefix})(?:({pattern_body})|{skip_pattern})", 1
    )
    return F.transform(
        F.array_remove(matches, ""), lambda text: F.concat(F.lit("<"), text)
    )


def _search_attribute(html: Column, pattern: str) -> Column:
    """Find attribute matches, skipping unclosed values and failed names to avoid quadratic time."""
    name, _, value = pattern.partition(_BEFORE_VALUE)
    guarded_pattern = f"""{name}{_BEFORE_VALUE}(?=[^"']*+["']){value}"""
    if not name.endswith("+"):
        return extract_matches(html, FLAGS + guarded_pattern)
    return F.array_remove(
        extract_matches(html, f"{FLAGS}({guarded_pattern})|{name}", 1), ""
    )


def _lacks_alt(image: Column) -> Column:
    return trimmed(F.regexp_extract(image, FLAGS + ALT_VALUE, 1)) == ""


def _lacks_name(control: Column) -> Column:
    content = F.regexp_extract(control, r"(?s)>(.*)</", 1)
    return content.rlike(rf"(?U)\A(?:\s|{ANY_TAG})*+\z") & ~control.rlike(
        "(?i)aria-label"
    )


def _find_duplicate_id_tags(html: Column) -> Column:
    """Return the tags for each duplicate id in order, matching ids case-insensitively.

    Tags are joined to ids by sorting, which avoids rescanning the page for each id. Only an id
    containing '>' spans tags and needs a separate search.
    """

    def build_entry(value: Column, order: Column, tag: Column) -> Column:
        key = F.lower(value).alias("key")
        return F.struct(key, order.alias("order"), tag.alias("tag"))

    def build_tag_entries(tag: Column, index: Column) -> Column:
        tag_ids = extract_matches(
            F.lower(F.substr(tag, F.lit(3))), f"{FLAGS}(?={ID_VALUE})", 1
        )
        return F.transform(
            F.array_distinct(tag_ids), lambda value: build_entry(value, index, tag)
        )

    def collect_group_tags(group: Column) -> Column:
        key = group[0]["key"]
        pattern = F.format_string(
            FLAGS + TAG_WITH_ID, F.regexp_replace(key, r"\p{Punct}", r"\\$0")
        )
        tags = F.when(
            key.contains(">"), F.regexp_extract_all(html, pattern, 0)
        ).otherwise(F.array_compact(group["tag"]))
        id_entries = F.filter(group, lambda entry: entry["tag"].isNull())
        return F.transform(
            id_entries, lambda entry: F.struct(entry["order"], tags.alias("tags"))
        )

    def join_ids_to_tags(duplicate_ids: Column) -> Column:
        null_tag = F.lit(None).cast("string")
        id_entries = F.transform(
            duplicate_ids,
            lambda dup: build_entry(dup["id_value"], dup["first"], null_tag),
        )
        tags = F.filter(_search(html, ANY_TAG), lambda tag: tag.contains("="))
        tag_entries = F.flatten(F.transform(tags, build_tag_entries))
        tags_per_id = F.flatten(
            F.transform(
                grouped_by_key(F.concat(id_entries, tag_entries)), collect_group_tags
            )
        )
        sorted_tags = F.flatten(F.sort_array(tags_per_id)["tags"])
        return F.when(F.size(duplicate_ids) == 0, F.array()).otherwise(sorted_tags)

    return let(find_duplicate_ids(html), join_ids_to_tags)
