"""Tokenize HTML into tags, attributes and text.

The patterns never backtrack into an attribute, and an unterminated construct consumes the rest of
the page, so parsing time is linear in the page length even for malformed markup.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.arrays import let, extract_matches
from stepfree.functions.entities import unescaped
from stepfree.functions.text import collapsed, trimmed

# Default limit on the number of characters per page used as model input.
MAX_CHARS = 500_000

# Accessibility-related attributes, in addition to those prefixed with 'aria-'.
ACCESSIBILITY_ATTRIBUTES = "role alt title name id class href type for style".split()

# Start tag components, following the HTML standard.
_TAG_NAME = r"(?>[a-zA-Z][^\t\n\f\r />]*)"
_ATTRIBUTE_NAME = r"(?>[^\t\n\f\r />][^\t\n\f\r />=]*)"
_ATTRIBUTE_SEPARATOR = r"[\t\n\f\r /]*"
_UNQUOTED_VALUE = r"[^\t\n\f\r >]*"
_VALUE = rf"""(?>\s*=\s*+(?:"[^"]*"|'[^']*'|(?!["']){_UNQUOTED_VALUE})|(?!\s*=))"""
_ATTRIBUTES = rf"(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE_NAME}{_VALUE})*+"

# Patterns for each type of HTML fragment.
_TEXT_RUN = r"(?:[^<]+|<(?=[^a-zA-Z/!?]))++"
_START_TAG = rf"<{_TAG_NAME}{_ATTRIBUTES}{_ATTRIBUTE_SEPARATOR}>"
_END_TAG = r"</[a-zA-Z][^>]*>"
_CODE_START = rf"<(?<code>(?i:script|style))(?=[\s/>]){_ATTRIBUTES}\s*>"
_CODE_END = r"</(?i:\k<code>)\s*>"
_CODE_BLOCK = rf"{_CODE_START}.*?(?:{_CODE_END}|\z)"
_INDENTATION = r"\s++(?=<[a-zA-Z/])"
_COMMENT = r"<!--.*?(?:-->|\z)"
_DECLARATION = r"<!\[CDATA\[.*?(?:\]\]>|\z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*>"

# Matches successive attributes of a complete start tag. Groups: 1 = name, 2 = unquoted value.
_NEXT_ATTRIBUTE = (
    rf"\G(?:\A<{_TAG_NAME})?+{_ATTRIBUTE_SEPARATOR}({_ATTRIBUTE_NAME})"
    rf"""(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|{_UNQUOTED_VALUE})["']?)?"""
)


def split_html(
    html: Column | str, *, text: bool = False, end_tags: bool = False
) -> Column:
    """Split HTML into raw start tags, and optionally text runs and end tags, in document order.

    A script or style element forms a single fragment, including its body. Comments, declarations,
    indentation between tags and an unterminated final tag are dropped.
    """
    patterns = {
        _TEXT_RUN: text,
        _END_TAG: end_tags,
        _CODE_BLOCK: True,
        _START_TAG: True,
    }
    patterns |= dict.fromkeys([_INDENTATION, _COMMENT, _DECLARATION], False)
    included = "|".join(pattern for pattern, include in patterns.items() if include)
    excluded = "|".join(pattern for pattern, include in patterns.items() if not include)
    return F.array_remove(
        extract_matches(html, f"(?s)(?:{excluded})*+(?:({included})|.*)", 1), ""
    )


def is_start_tag(fragment: Column) -> Column:
    prefix = F.substring(fragment, 1, 2)
    return prefix.between("<a", "<z") | prefix.between("<A", "<Z")


def tag_name(fragment: Column | str) -> Column:
    """Return the lowercase tag name, prefixed with '/' for an end tag; empty for text."""
    return F.lower(F.regexp_extract(fragment, rf"\A<(/?{_TAG_NAME})", 1))


def attribute_names(tag: Column | str) -> Column:
    """Return the lowercase attribute names of a start tag, including duplicates."""
    return F.transform(
        extract_matches(tag, _NEXT_ATTRIBUTE, 1), lambda name: F.lower(name)
    )


def attributes(tag: Column | str) -> Column:
    """Parse a start tag's ``(name, value)`` attributes. Values are decoded, or empty if absent."""
    return _map_attributes(
        tag, lambda name, value: F.struct(name.alias("name"), value.alias("value"))
    )


def first_value(attribute_list: Column, name: str) -> Column:
    """Return the value of the first attribute called ``name``, or null if there is none."""
    return F.get(F.filter(attribute_list, lambda attr: attr["name"] == name), 0)[
        "value"
    ]


def extract_code_body(fragment: Column | str) -> Column:
    """Extract the body of a closed script or style element; empty for any other fragment."""
    return F.regexp_extract(fragment, rf"(?s)\A{_CODE_START}(.*){_CODE_END}\z", 2)


def is_accessibility_attribute(name: Column) -> Column:
    return name.isin(ACCESSIBILITY_ATTRIBUTES) | name.startswith("aria-")


def tokens(html: Column | str) -> Column:
    """Return ``(kind, token)`` per tag, accessibility attribute and text run, in document order."""

    def with_kind(kind: str, texts: Column) -> Column:
        return F.transform(
            texts, lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("token"))
        )

    def tokenize_fragment(fragment: Column) -> Column:
        text, tag, attrs, body = _token_texts(fragment)
        tag_tokens = (
            with_kind("tag", F.array(tag)),
            with_kind("attr", attrs),
            with_kind("text", body),
        )
        text_tokens = with_kind("text", F.array(text))
        return F.when(is_start_tag(fragment), F.concat(*tag_tokens)).otherwise(
            text_tokens
        )

    all_tokens = F.flatten(F.transform(split_html(html, text=True), tokenize_fragment))
    return F.filter(all_tokens, lambda entry: entry["token"] != "")


def feature_text(html: Column | str, max_chars: int = MAX_CHARS) -> Column:
    """Build the model input: the HTML truncated to ``max_chars``, followed by its tokens."""

    def to_token_text(fragment: Column) -> Column:
        text, *tag_tokens = _token_texts(fragment)
        return F.when(is_start_tag(fragment), F.concat_ws(" ", *tag_tokens)).otherwise(
            text
        )

    def append_tokens(markup: Column) -> Column:
        token_texts = F.array_remove(
            F.transform(split_html(markup, text=True), to_token_text), ""
        )
        return F.concat(markup, F.lit(" "), F.array_join(token_texts, " "))

    return trimmed(let(F.substring(html, 1, max_chars), append_tokens))


def _token_texts(fragment: Column) -> tuple[Column, Column, Column, Column]:
    """Return ``(text, tag, attributes, body)`` tokens: the first for text, the rest for tags."""

    def format_attribute(name: Column, value: Column) -> Column:
        return F.when(
            is_accessibility_attribute(name), F.concat(name, F.lit("="), value)
        )

    body = F.array_remove(F.array(collapsed(extract_code_body(fragment))), "")
    return (
        collapsed(unescaped(fragment)),
        F.concat(F.lit("tag="), tag_name(fragment)),
        _map_attributes(fragment, format_attribute),
        F.when(fragment.contains("</"), body).otherwise(F.array()),
    )


def _map_attributes(
    tag: Column | str, combine: Callable[[Column, Column], Column]
) -> Column:
    values = extract_matches(tag, _NEXT_ATTRIBUTE, 2)
    return F.zip_with(
        attribute_names(tag), values, lambda name, raw: combine(name, unescaped(raw))
    )
