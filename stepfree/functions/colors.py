"""CSS color parsing and WCAG 2 contrast ratios. Colors are encoded as 0xRRGGBB integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.arrays import let, extract_matches
from stepfree.functions.text import normalize_keyword

# Minimum contrast ratios for normal text at levels AA and AAA.
WCAG_AA_RATIO = 4.5
WCAG_AAA_RATIO = 7.0

# Relative luminance weights of the red, green and blue channels.
LUMINANCE_WEIGHTS = (0.2126, 0.7152, 0.0722)

_CHANNEL = r"\s*0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\s*"


def parse_declarations(style: Column | str) -> Column:
    """Parse a declaration list into trimmed, lowercase ``(property, value)`` pairs."""
    return F.transform(
        F.filter(F.split(style, ";"), lambda text: text.contains(":")),
        lambda text: F.struct(
            normalize_keyword(F.substring_index(text, ":", 1)).alias("property"),
            normalize_keyword(F.substr(text, F.instr(text, ":") + 1)).alias("value"),
        ),
    )


def get_last_declared_value(declarations: Column, name: str) -> Column:
    """Return the last value declared for a property, or null if there is none."""
    matches = F.filter(
        declarations, lambda declaration: declaration["property"] == name
    )
    return F.try_element_at(matches, F.lit(-1))["value"]


def parse_numeric_color(value: Column) -> Column:
    """Parse a lowercase ``#rgb``, ``#rrggbb`` or ``rgb(r, g, b)`` color; otherwise return null."""

    def parse(text: Column) -> Column:
        digits = F.regexp_replace(
            F.substr(text, F.lit(2)), r"\A(.)(.)(.)\z", "$1$1$2$2$3$3"
        )
        channels = extract_matches(text, "[0-9]+").cast("array<int>")
        return F.when(
            text.rlike(r"\A#(?:[0-9a-f]{3}){1,2}\z"), F.conv(digits, 16, 10).cast("int")
        ).when(
            text.rlike(rf"(?U)\Argb\({_CHANNEL},{_CHANNEL},{_CHANNEL}\)\z"),
            F.aggregate(channels, F.lit(0), lambda acc, channel: acc * 256 + channel),
        )

    return let(value, parse)


def luminance(color: Column) -> Column:
    total = F.lit(0.0)
    for shift, weight in zip((16, 8, 0), LUMINANCE_WEIGHTS):
        srgb = F.shiftright(color, shift) % 256 / 255
        linear = F.when(srgb <= 0.04045, srgb / 12.92).otherwise(
            ((srgb + 0.055) / 1.055) ** 2.4
        )
        total += weight * linear
    return total


def contrast_ratio(foreground: Column, background: Column) -> Column:
    """Return the contrast ratio, from 1 (equal) to 21 (black on white); null if either is null."""
    return let(
        F.transform(
            F.array(foreground, background), lambda color: luminance(color) + 0.05
        ),
        lambda pair: F.greatest(pair[0] / pair[1], pair[1] / pair[0]),
    )


def format_hex_color(color: Column | str) -> Column:
    """Format a color as a hex string such as '#1a2b3c'."""
    return F.concat(F.lit("#"), F.lpad(F.lower(F.hex(color)), 6, "0"))
