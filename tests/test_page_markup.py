import html
import random
import re
from collections import Counter
from html.entities import html5

import pytest

from stepfree.functions import markup as markup_functions
from stepfree.functions.entities import unescaped
from stepfree.operators import page_markup
from stepfree.plans import markup
from tests.support import plain_markup as plain
from tests.support.plain_model import normalize_domain
from tests.support.tables import assert_same_rows, evaluate, load, make_pages, rows


@pytest.fixture(scope="module")
def fetched(any_dir) -> dict[int, str]:
    return plain.distinct_pages(load(any_dir, "page_fetches"))


def test_tokens_match_stdlib_parser(spark, any_dir, fetched):
    expected = [
        (fetch_id, position, *token)
        for fetch_id, page in fetched.items()
        for position, token in enumerate(plain.tokens(page[:500_000]), start=1)
    ]
    assert_same_rows(markup.page_tokens(spark, any_dir), expected)


def test_feature_text_concatenates_markup_and_tokens(spark, any_dir, fetched):
    expected = [
        (fetch_id, plain.feature_text(page), len(page) > 500_000)
        for fetch_id, page in fetched.items()
    ]
    assert_same_rows(markup.page_feature_text(spark, any_dir), expected)


def test_max_chars_counts_code_points_and_can_truncate_mid_tag(spark):
    texts_df = page_markup.feature_texts(
        make_pages(spark, ["\U0001f33f<b>x<i>", "<b>xyzw"]), max_chars=7
    )
    expected = [
        (0, "\U0001f33f<b>x<i \U0001f33f tag=b x", True),
        (1, "<b>xyzw tag=b xyzw", False),
    ]
    assert_same_rows(texts_df, expected)


def test_tokenizer_edge_cases(spark):
    cases = {
        "<IMG ALT='a&amp;b' DISABLED data-x=1>": ["tag=img", "alt=a&b"],
        "<a title id = x class=' a  b 'href=>": [
            "tag=a",
            "title=",
            "id=x",
            "class= a  b ",
            "href=",
        ],
        "<a href=it's title=\"'\">z": ["tag=a", "href=it's", "title='", "z"],
        "<script src=x />a<b>": ["tag=script", "a", "tag=b"],
        "<scripted>&lt;</scripted>": ["tag=scripted", "<"],
        "<script type='a>b'>x  &lt; y</SCRIPT >": [
            "tag=script",
            "type=a>b",
            "x &lt; y",
        ],
        "1 < 2 <3 &amp;amp;": ["1 < 2 <3 &amp;"],
        "a<!-- -->b<": ["a", "b"],
        "<![CDATA[ a > b ]]>c": ["c"],
        "ends in AT&T": ["ends in AT&T"],
        "<p>&nbsp;</p>": ["tag=p"],
    }
    actual = evaluate(
        spark, lambda page: markup_functions.tokens(page)["token"], list(cases)
    )
    assert dict(zip(cases, actual)) == cases


def test_random_well_formed_attributes_match_reference(spark):
    rng = random.Random(9)

    def random_attribute() -> str:
        quote = rng.choice(['"', "'", ""])
        alphabet = "ab/=&;#é" + ("<> \n\"'".replace(quote, "") if quote else "")
        value = "v" + "".join(rng.choices(alphabet, k=rng.randrange(6)))
        assignment = rng.choice(["=", " = ", "\n=\t"]) + quote + value + quote
        name = rng.choice(["id", "ALT", "aria-x", "data-id", "ids", "Style"])
        return (
            rng.choice([" ", "\r\n"]) + name + rng.choice([assignment, assignment, ""])
        )

    def random_tag() -> str:
        attrs = "".join(random_attribute() for _ in range(rng.randrange(5)))
        return f"<{rng.choice(['a', 'H1', 'x-y'])}{attrs}{rng.choice(['>', ' >', '/>'])}text"

    sources = [random_tag() + random_tag() for _ in range(2000)]
    actual = evaluate(spark, markup_functions.feature_text, sources)
    assert actual == [plain.feature_text(source) for source in sources]


def test_character_reference_decoding_matches_stdlib(spark):
    code_points = [
        *range(300),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F33F,
        0x10FFFF,
        0x110000,
    ]
    texts = [
        *[f"a&{name}z;" for name in html5],
        *[
            f"&#{code};|&#x{code:x}|&#X000{code:X};&#{code}x1"
            for code in [*code_points, 10**30]
        ],
        *[
            "&",
            "&&amp;&",
            "&#;",
            "&#x;",
            "&ampamp;",
            "&amp;lt;",
            "&AMP",
            "&Amp;",
            "é&éa;",
            "",
        ],
    ]
    assert evaluate(spark, unescaped, texts) == [html.unescape(text) for text in texts]


def expected_structure_metrics(page: str) -> tuple:
    tags = plain.start_tags(page)
    levels = [int(tag[1]) for tag, _ in tags if re.fullmatch("h[1-6]", tag)]
    landmark_roles = "region main navigation banner contentinfo complementary".split()
    alt_texts = [attrs.get("alt", "").strip() for tag, attrs in tags if tag == "img"]
    excluded_input_types = "hidden submit reset button image".split()
    fields = [
        attrs
        for tag, attrs in tags
        if tag in ("select", "textarea")
        or (
            tag == "input" and attrs.get("type", "").lower() not in excluded_input_types
        )
    ]
    label_targets = {attrs.get("for") for tag, attrs in tags if tag == "label"} - {
        "",
        None,
    }
    return (
        len(levels),
        max(levels, default=0),
        sum(current > previous + 1 for previous, current in zip(levels, levels[1:])),
        sum(
            tag in "main nav header footer aside".split()
            or attrs.get("role", "").lower() in landmark_roles
            for tag, attrs in tags
        ),
        len(alt_texts),
        sum(map(bool, alt_texts)),
        len(fields),
        sum(
            bool(
                (attrs.get("aria-label", "") + attrs.get("aria-labelledby", "")).strip()
            )
            or attrs.get("id") in label_targets
            for attrs in fields
        ),
    )


def test_page_structure_features(spark, any_dir, fetched):
    expected = [
        (fetch_id, *expected_structure_metrics(page))
        for fetch_id, page in fetched.items()
    ]
    assert_same_rows(markup.page_structure_features(spark, any_dir), expected)


def parse_rgb(value: str) -> bytes | None:
    if re.fullmatch("#([0-9a-f]{3}){1,2}", value):
        return bytes.fromhex(
            value[1:] if len(value) == 7 else "".join(2 * c for c in value[1:])
        )
    match = re.fullmatch(r"rgb\((\d+),(\d+),(\d+)\)", value.replace(" ", ""))
    channels = [int(channel) for channel in match.groups()] if match else [256]
    return bytes(channels) if max(channels) < 256 else None


def contrast_ratio(*colors: bytes) -> float:
    def linearize(channel: float) -> float:
        return (
            channel / 12.92
            if channel <= 0.04045
            else ((channel + 0.055) / 1.055) ** 2.4
        )

    offset_luminances = [
        0.2126 * linearize(r / 255)
        + 0.7152 * linearize(g / 255)
        + 0.0722 * linearize(b / 255)
        + 0.05
        for r, g, b in colors
    ]
    return max(offset_luminances) / min(offset_luminances)


def test_inline_contrast(spark, any_dir, fetched):
    expected = []
    for fetch_id, page in fetched.items():
        color_pairs = []
        for _, attrs in plain.start_tags(page):
            declarations = [
                text.partition(":")
                for text in attrs.get("style", "").lower().split(";")
            ]
            style = {
                name.strip(): value.strip()
                for name, colon, value in declarations
                if colon
            }
            color_pairs.append(
                [
                    parse_rgb(style.get(name, ""))
                    for name in ("color", "background-color")
                ]
            )
        for position, (foreground, background) in enumerate(
            filter(all, color_pairs), start=1
        ):
            ratio = contrast_ratio(foreground, background)
            colors = f"#{foreground.hex()}", f"#{background.hex()}"
            expected.append(
                (fetch_id, position, *colors, ratio, ratio < 4.5, ratio < 7)
            )
    assert_same_rows(markup.inline_contrast_ratios(spark, any_dir), expected)


def test_usage_by_domain(spark, any_dir):
    occurrences = Counter()
    page_counts = Counter()
    domain_totals = Counter()
    for row in plain.latest_fetches(load(any_dir, "page_fetches")).values():
        if normalize_domain(row) is not None:
            usage_keys = [
                (normalize_domain(row), kind, token.split("=")[kind == "tag"])
                for kind, token in plain.tokens(row["html"])
                if kind != "text"
            ]
            occurrences.update(usage_keys)
            page_counts.update(set(usage_keys))
            domain_totals[normalize_domain(row)] += 1
    expected = [
        (*key, n, page_counts[key], page_counts[key] / domain_totals[key[0]])
        for key, n in occurrences.items()
    ]
    assert_same_rows(markup.markup_usage_by_domain(spark, any_dir), expected)


def test_large_malformed_pages_do_not_overflow_stack_or_hang(spark):
    # Synthetic inputs designed to trigger backtracking and deep recursion.
    cases = {
        "<a " + "x='1' " * 80_000 + ">": 1,
        "<a x=" * 100_000: 0,
        "<!--" * 100_000: 0,
        "<script>" * 60_000: 1,
        "< " * 200_000: 1,
        "</" * 200_000: 0,
        "<a" + " " * 400_000 + ">": 1,
        "&a" * 200_000: 1,
    }
    token_counts = dict(
        rows(
            page_markup.tokens(make_pages(spark, list(cases)))
            .groupBy("fetch_id")
            .count()
        )
    )
    assert [token_counts.get(fetch_id, 0) for fetch_id in range(len(cases))] == list(
        cases.values()
    )
