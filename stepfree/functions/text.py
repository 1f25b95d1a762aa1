"""Unicode-aware text handling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters to escape in HTML output. The ampersand comes first to avoid double escaping.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

# Well-formed UTF-8 multi-byte sequences (RFC 3629), with each byte decoded as one character.
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)

ELLIPSIS = "..."


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_blank(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def normalize_keyword(text: Column | str) -> Column:
    """Trim and lowercase the text so that manually entered values can be compared."""
    return F.lower(trimmed(text))


def is_one_of(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether ``normalize_keyword(text)`` is in the ASCII ``keywords`` in one cheap regex."""
    return text.rlike(rf"\A(?U:\s)*(?i:{'|'.join(keywords)})(?U:\s)*\z")


def collapsed(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def truncate_text(text: Column, max_length: int) -> Column:
    """Limit the text to ``max_length`` code points, ending with an ellipsis if truncated."""
    prefix_len = max_length - len(ELLIPSIS)
    return F.regexp_replace(
        text, rf"(?s)\A(.{{{prefix_len}}}).{{{len(ELLIPSIS)}}}.+", f"$1{ELLIPSIS}"
    )


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed items, keeping empty items and duplicates."""
    return F.transform(F.split(text, ","), lambda item: trimmed(item))


def html_escaped(text: Column | str) -> Column:
    """Escape the text for use in HTML content or a quoted attribute."""
    for character, escape in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def valid_utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes. A correctly encoded U+FFFD is preserved."""
    raw_text = content.cast("string")
    latin1_text = F.decode(content, "ISO-8859-1")
    valid = F.regexp_replace(latin1_text, rf"({_UTF8_SEQUENCE})|[\x80-\xFF]", "$1")
    repaired = F.encode(valid, "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(raw_text), raw_text).otherwise(repaired)


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def decode_file_content(content: Column) -> Column:
    """Decode file content as UTF-8, dropping invalid bytes and normalizing line endings."""
    return normalize_newlines(valid_utf8_text(content))
