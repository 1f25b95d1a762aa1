"""Per-page reference for markup processing, built on ``html.parser`` and ``re``."""

import re
from collections import Counter
from html.parser import HTMLParser

FEATURE_ATTRIBUTES = {
    "role",
    "alt",
    "title",
    "name",
    "id",
    "class",
    "href",
    "type",
    "for",
    "style",
}

# Intentionally duplicates the library's evidence patterns so that tests catch mistakes in them.
RULE_PATTERNS = {
    "aria-*": [r"""aria-[a-zA-Z-]+\s*=\s*["'][^"']*["']"""],
    "color-contrast": [r"""style\s*=\s*["'][^"']*(color|background-color)[^"']*["']"""],
    "color-contrast-enhanced": [
        r"""style\s*=\s*["'][^"']*(color|background-color)[^"']*["']"""
    ],
    "frame-title": [r"<iframe\b[^>]*>"],
    "heading-order": [r"<h[1-6]\b[^>]*>.*?</h[1-6]>"],
    "html-has-lang": [r"<html\b[^>]*>"],
    "landmark-one-main": [r"<main\b[^>]*>", r"""role\s*=\s*["']main["']"""],
    "landmark-unique": [
        r"""role\s*=\s*["'](main|navigation|banner|contentinfo|complementary)["']"""
    ],
    "lang-mismatch": [r"""lang\s*=\s*["'][^"']+["']"""],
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
ALT_VALUE = r"""alt\s*=\s*["']([^"']*)["']"""
ID_VALUE = r"""id\s*=\s*["']([^"']+)["']"""
TAG_WITH_ID = r"""<[^>]+id\s*=\s*["']%s["'][^>]*>"""


def parse_events(html: str) -> list[tuple]:
    """Return ``(tag, attributes)`` for each start tag and ``(None, text)`` for each text node."""
    events = []
    parser = HTMLParser()
    parser.handle_starttag = lambda tag, attrs: events.append((tag, attrs))
    parser.handle_data = lambda text: events.append((None, text))
    parser.feed(html)
    return events


def start_tags(html: str) -> list[tuple[str, dict]]:
    """Return each start tag and its attributes, keeping the first value of duplicate attributes."""
    tags = [(tag, attrs) for tag, attrs in parse_events(html) if tag]
    return [
        (tag, {key: value or "" for key, value in reversed(attrs)})
        for tag, attrs in tags
    ]


def tokens(html: str) -> list[tuple[str, str]]:
    result = []
    for tag, content in parse_events(html):
        if tag:
            attrs = [
                pair
                for pair in content
                if pair[0] in FEATURE_ATTRIBUTES or pair[0].startswith("aria-")
            ]
            result += [
                ("tag", f"tag={tag}"),
                *[("attr", f"{k}={v or ''}") for k, v in attrs],
            ]
        elif content.split():
            result.append(("text", " ".join(content.split())))
    return result


def feature_text(html: str, max_length: int = 500_000) -> str:
    return " ".join(
        [html[:max_length], *[token for _, token in tokens(html[:max_length])]]
    ).strip()


def decode_file(content: bytes) -> str:
    return content.decode("utf-8", "ignore").replace("\r\n", "\n").replace("\r", "\n")


def find_matches(pattern: str, text: str) -> list[str]:
    return re.findall(pattern, text, re.IGNORECASE | re.DOTALL)


def duplicate_ids(html: str) -> list[tuple[str, int]]:
    return [
        (value, count)
        for value, count in Counter(find_matches(ID_VALUE, html)).items()
        if count > 1
    ]


def candidates(html: str, rule: str) -> list[str]:
    if rule == "duplicate-id":
        values = [re.escape(value) for value, _ in duplicate_ids(html)]
        return [
            tag for value in values for tag in find_matches(TAG_WITH_ID % value, html)
        ]
    if rule == "image-alt":
        images = find_matches(r"<img\b[^>]*>", html)
        return [
            tag
            for tag in images
            if not "".join(find_matches(ALT_VALUE, tag)[:1]).strip()
        ]
    if element := {"button-name": "button", "link-name": "a"}.get(rule):
        controls = find_matches(rf"(<{element}\b[^>]*>(.*?)</{element}>)", html)
        blank = [
            outer
            for outer, inner in controls
            if not re.sub("<[^>]+>", "", inner).strip()
        ]
        return [outer for outer in blank if "aria-label" not in outer.lower()]
    searches = [
        re.finditer(f"(?is){pattern}", html) for pattern in RULE_PATTERNS.get(rule, [])
    ]
    return [match[0] for search in searches for match in search]


def format_snippet(candidate: str, max_length: int = 240) -> str:
    text = " ".join(candidate.split())
    return text if len(text) <= max_length else f"{text[: max_length - 3]}..."


def candidates_for_type(html: str, name: str) -> list[str]:
    rule = re.sub(
        r"(?s)^(duplicate-id).*", r"\1", re.sub(r"(?s)^aria-.*", "aria-*", name)
    )
    return candidates(html, rule)


def snippets(
    html: str, name: str, max_snippets: int = 2, max_length: int = 240
) -> list[str]:
    matches = candidates_for_type(html, name) or find_matches("<[^>]+>", html)
    return [
        format_snippet(candidate, max_length) for candidate in matches[:max_snippets]
    ]


def distinct_pages(fetches: list[dict]) -> dict[int, str]:
    return {row["fetch_id"]: row["html"] for row in fetches if row["html"] is not None}


def latest_fetches(fetches: list[dict]) -> dict[int, dict]:
    valid_rows = [
        row
        for row in fetches
        if row["html"] is not None and row["web_url_id"] is not None
    ]
    valid_rows.sort(key=lambda row: (row["fetched_at"], row["fetch_id"]))
    return {row["web_url_id"]: row for row in valid_rows}
