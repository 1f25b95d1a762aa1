"""Decoding HTML character references such as ``&amp;``, ``&#233;`` and ``&copy``."""

import json
from collections.abc import Callable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.arrays import let

# Spark map lookups are linear scans, so put the common HTML 4 entities first.
_NAMES = sorted(
    (name for name in html5 if name.endswith(";")),
    key=lambda name: name[:-1] not in name2codepoint,
)
# Legacy entities that need no semicolon, sorted so the longest match takes precedence.
_BARE_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# HTML interprets numeric references 128 to 159 as Windows-1252.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}
_INVALID_CHARS = r"[\x01-\x08\x0B\x0E-\x1F\x7F\p{IsNoncharacter_Code_Point}]"


def unescaped(text: Column) -> Column:
    """Decode character references in ``text`` in one pass, leaving unknown ones unchanged."""
    parts = F.transform(F.split(text, "(?=&)"), _decode_leading_entity)
    return F.when(text.contains("&"), F.array_join(parts, "")).otherwise(text)


def _decode_leading_entity(part: Column) -> Column:
    def try_decode(pattern: str, decode: Callable[[Column], Column]) -> Column:
        return let(
            F.regexp_extract(part, rf"\A&(?:{pattern})", 0),
            lambda found: F.when(
                found != "",
                F.concat(decode(found), F.substr(part, F.length(found) + 1)),
            ),
        )

    return F.coalesce(
        try_decode(r"\w++;", _build_entity_lookup(_NAMES)),
        try_decode(r"#(?:\d++|[xX]\p{XDigit}++);?", _decode_numeric_entity),
        try_decode("|".join(_BARE_NAMES), _build_entity_lookup(_BARE_NAMES)),
        part,
    )


def _build_entity_lookup(names: list[str]) -> Callable[[Column], Column]:
    lookup_json = json.dumps(
        {f"&{name}": html5[name] for name in names}, ensure_ascii=False
    )
    return lambda found: F.from_json(F.lit(lookup_json), "map<string, string>")[found]


def _decode_numeric_entity(found: Column) -> Column:
    decimal = F.regexp_extract(found, r"#(\d+)", 1)
    hexadecimal = F.conv(
        F.regexp_extract(found, r"[xX]0*(\p{XDigit}{1,6})\b", 1), 16, 10
    )
    code_point = let(
        F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int")),
        lambda n: F.when(
            n.between(1, 0xD7FF) | n.between(0xE000, 0x10FFFF), n
        ).otherwise(0xFFFD),
    )
    character = F.decode(F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32")
    remapped = F.translate(
        character, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    return F.regexp_replace(remapped, _INVALID_CHARS, "")
