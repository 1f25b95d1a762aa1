"""Finding passwords, keys and tokens in texts, with built-in functions and without a shuffle.

Patterns find the secrets that announce themselves. Others show as strings too random to be words:
a window slides over each run of a character class, and its Shannon entropy is kept up to date from
the counts of the one character that enters and the one that leaves.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.functions.arrays import let, extract_matches
from stepfree.llm.documents import sanitize_text, with_struct_fields

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
LONG_HEX = "[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``alphabet`` is a secret if some ``window`` of it has ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.05
    ),
)

# Runs that may look random and are no secrets. Each pattern is searched for in the run.
ALLOW_LIST = (
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[+/_-]++|$))++$",  # words, numbers, paths
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*+$",  # names in camel case
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity hashes of scripts and packages
    r"(?i)example|sample|placeholder|changeme|dummy|xxxxx|0123456789|abcdefgh",  # stand-ins
)

_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string>>"


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) found in the whole text, by start and then by kind.

    Positions count code points from 0 and the end is exclusive. Spans of one kind never overlap;
    those of different kinds may. The allow-list suppresses only what entropy found. Null and empty
    texts have no spans. Every row is handled alone, repeated or not. A column of that name is
    replaced.
    """

    def has_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS

    def is_random(chars: CharacterClass) -> Callable[[Column], Column]:
        allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        return lambda run: ~run.rlike(allowed) & (
            peak_entropy(run, chars) >= chars.min_bits
        )

    rules = [
        ("assign", ASSIGNMENT, has_value),
        ("access", ACCESS_KEY, F.isnotnull),
        ("hex", LONG_HEX, F.isnotnull),
        *(
            (c.kind, f"[{re.escape(c.alphabet)}]{{{c.window},}}", is_random(c))
            for c in classes
        ),
    ]

    def scan(text: Column) -> Column:
        found = F.concat(
            *(_find_spans(text, rank, *rule) for rank, rule in enumerate(rules))
        )
        return F.transform(
            F.sort_array(found),
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    return with_struct_fields(
        docs, F.struct(let(sanitize_text(), scan).alias("secrets"))
    )


def peak_entropy(run: Column, chars: CharacterClass) -> Column:
    """The highest entropy, in bits per character, of any window of a run at least that long.

    With counts ``c`` the entropy is ``log2(window) - sum(c * log2(c)) / window``. A step changes
    two counts, so it changes two terms of that sum.
    """
    terms = [count * math.log2(count or 1) for count in range(chars.window + 1)]
    growth = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def state(counts: Column, total: Column, least: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide(symbols: Column) -> Column:
        def move(symbol: Column, index: Column) -> Column:
            return F.struct(
                symbol.alias("enters"),
                F.coalesce(F.get(symbols, index - chars.window), F.lit(-1)).alias(
                    "leaves"
                ),
                (index >= chars.window - 1).alias("is_full"),
            )

        def step(before: Column, change: Column) -> Column:
            enters = change["enters"]
            leaves = change["leaves"]
            old = before["counts"]

            def recount(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == enters).cast("int")
                    - (symbol == leaves).cast("int")
                )

            counts = F.transform(old, recount)
            lost = F.coalesce(F.get(growth, F.get(old, leaves) - 1), F.lit(0.0))
            gained = F.get(growth, F.get(old, enters) - (enters == leaves).cast("int"))
            total = before["total"] - lost + gained
            return state(
                counts,
                total,
                F.least(before["least"], F.when(change["is_full"], total)),
            )

        empty = state(
            F.array_repeat(F.lit(0), len(chars.alphabet)), F.lit(0.0), F.lit(math.inf)
        )
        return F.aggregate(F.transform(symbols, move), empty, step)["least"]

    symbols = F.transform(
        F.split(run, ""), lambda char: F.instr(F.lit(chars.alphabet), char) - 1
    )
    return math.log2(chars.window) - let(symbols, slide) / chars.window


def _find_spans(
    text: Column, rank: int, kind: str, pattern: str, accept: Callable[[Column], Column]
) -> Column:
    """The accepted matches of ``pattern``, placed by adding up the matches and the gaps before."""

    def measure(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), accept(match).alias("accepted")
        )

    def span(match: Column, end: Column) -> Column:
        return F.when(
            match["accepted"],
            F.struct(end - match["length"], F.lit(rank), end, F.lit(kind)),
        )

    def place(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        strides = F.zip_with(
            gaps, found, lambda gap, match: F.length(gap) + match["length"]
        )
        spans = F.array_compact(
            F.zip_with(found, let(strides, _running_sums), span)
        ).cast(_SPANS_SCHEMA)
        return F.when(F.array_contains(found["accepted"], True), spans).otherwise(
            F.array()
        )

    return let(F.transform(extract_matches(text, pattern), measure), place)


def _running_sums(values: Column) -> Column:
    """By doubling strides; appending to an array would take quadratic time on many matches."""

    def widen(sums: Column, level: Column) -> Column:
        stride = F.pow(2.0, level).cast("int")
        return F.transform(
            sums, lambda own, at: own + F.coalesce(F.get(sums, at - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, widen
    )
