"""Compute text contrast after resolving style sheets, inline styles and inheritance."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.functions import css, markup
from stepfree.functions.arrays import let, prevent_inlining
from stepfree.functions.css_colors import INHERIT, UNKNOWN
from stepfree.functions.entities import unescaped
from stepfree.functions.text import truncate_text, collapsed
from stepfree.operators.fetches import explode_per_fetch, filter_successful_fetches
from stepfree.operators.page_markup import with_contrast

# Browser defaults, used when a page sets no colours.
DEFAULT_TEXT, DEFAULT_FILL = 0x000000, 0xFFFFFF
DEFAULT_LINK_STYLE = "color: #0000ee"

EXCERPT_LENGTH = 80

# Elements whose text is not rendered.
NON_RENDERED_TAGS = ("title", "template", "noscript", "iframe")

# Parsing rules from the HTML standard: elements with no child markup, elements that stay open to
# the end of the page, and open elements that a start tag implicitly closes.
VOID_TAGS = set(
    "area base br col embed hr img input link meta script source style track wbr".split()
)
IGNORED_END_TAGS = ("/html", "/body")
BLOCK_TAGS = (
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul"
).split()
IMPLIED_END_TAGS = dict.fromkeys(BLOCK_TAGS, ("p",)) | {
    "html": ("body", "html"),
    "body": ("head", "body"),
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}

# Node 0 is a sentinel root for the canvas: it is not an element and is its own parent.
_DOCUMENT_PREFIX = "</canvas><html><body>"


def effective_contrast(fetches: DataFrame) -> DataFrame:
    """Return one row per fetch and visible text run, with its computed colours and contrast.

    Colours, ratio and pass/fail flags are null when a colour cannot be resolved from the page
    alone, as with images, variables, translucent colours and conditional rules. Supports any
    nesting depth and does not shuffle pages.
    """
    tokens = markup.split_html(
        F.concat(F.lit(_DOCUMENT_PREFIX), "html"), text=True, end_tags=True
    )
    nesting_udf = F.arrow_udf(
        _compute_nesting, "struct<parents: array<int>, depth: int>"
    )
    elements = F.col("nodes.element")
    selector_keys = F.array_distinct(F.flatten(F.array_compact(elements["traits"])))
    rules = let(
        selector_keys,
        lambda keys: css.parse_rules(F.array_compact(elements["sheet"]), keys),
    )
    styled = (
        filter_successful_fetches(fetches)
        .withColumn("nodes", prevent_inlining(F.transform(tokens, _parse_node)))
        .withColumn("tree", prevent_inlining(nesting_udf(F.col("nodes.event"))))
        .withColumn(
            "own",
            prevent_inlining(
                F.transform(
                    F.aggregate(rules, elements["claims"], _apply_css_rule),
                    _declared_style,
                )
            ),
        )
    )
    for prop in ("text", "fill", "unseen"):
        styled = styled.withColumn(
            f"{prop}_from",
            prevent_inlining(_nearest_ancestor_index(F.col("own")[prop])),
        )
    return with_contrast(
        explode_per_fetch(styled, F.array_compact(F.transform("nodes", _text_run)))
    )


def parents_and_depth(events: list[str]) -> tuple[list[int], int]:
    """Return the parent index of each event ('div', '/div' or '' for text) and the tree depth."""
    parents = []
    stack = [0]
    depth = 1
    open_counts = Counter()
    for index, event in enumerate(events):
        if event.startswith("/") and event not in IGNORED_END_TAGS:
            initial_count = open_counts[event[1:]]
            while 0 < open_counts[event[1:]] == initial_count:
                open_counts[events[stack.pop()]] -= 1
        while events[stack[-1]] in IMPLIED_END_TAGS.get(event, ()):
            open_counts[events[stack.pop()]] -= 1
        parents.append(stack[-1])
        if event and not event.startswith("/") and event not in VOID_TAGS:
            stack.append(index)
            open_counts[event] += 1
            depth = max(depth, len(stack))
    return parents, depth


def _compute_nesting(pages: pa.Array) -> pa.Array:
    result_type = pa.struct({"parents": pa.list_(pa.int32()), "depth": pa.int32()})
    return pa.array(
        [parents_and_depth(events.as_py()) for events in pages], result_type
    )


def _parse_node(piece: Column) -> Column:
    def build_element(tag: Column) -> Column:
        name, attrs = tag["name"], tag["attributes"]
        is_hidden = name.isin(*NON_RENDERED_TAGS) | F.array_contains(
            attrs["name"], "hidden"
        )
        user_agent_style = F.when(is_hidden, "display: none").when(
            css.is_link(name, attrs), DEFAULT_LINK_STYLE
        )
        candidates = F.zip_with(
            F.array(user_agent_style, markup.first_value(attrs, "style")),
            F.lit([css.USER_AGENT_SPECIFICITY, css.INLINE]),
            lambda style, specificity: css.build_cascade_candidates(
                style, specificity, F.lit(0), F.lit(True)
            ),
        )
        stylesheet_fields = (
            markup.first_value(attrs, "media").alias("media"),
            markup.extract_code_body(piece).alias("text"),
        )
        return F.struct(
            css.build_selector_keys(name, attrs).alias("traits"),
            let(candidates, lambda pair: css.stronger(pair[0], pair[1])).alias(
                "claims"
            ),
            F.when(name == "style", F.struct(*stylesheet_fields)).alias("sheet"),
        )

    def build_node(name: Column) -> Column:
        parsed_tag = F.struct(
            name.alias("name"), markup.attributes(piece).alias("attributes")
        )
        return F.struct(
            name.alias("event"),
            F.when(markup.is_start_tag(piece), let(parsed_tag, build_element)).alias(
                "element"
            ),
            F.when(name == "", collapsed(unescaped(piece))).alias("text"),
        )

    return let(markup.tag_name(piece), build_node)


def _nearest_ancestor_index(values: Column) -> Column:
    """Return the index of each node's nearest ancestor-or-self with a non-null value, or 0.

    Uses pointer jumping, so the cost is O(nodes * log(depth)).
    """
    parents = F.col("tree.parents")
    pointers = F.transform(
        values, lambda value, i: F.when(value.isNull(), parents[i]).otherwise(i)
    )
    iterations = F.sequence(F.lit(0), F.log2("tree.depth").cast("int"))
    return F.aggregate(
        iterations, pointers, lambda acc, _: F.transform(acc, lambda ptr: acc[ptr])
    )


def _apply_css_rule(claims: Column, rule: Column) -> Column:
    """Merge a CSS rule into the cascade candidates (``claims``) of each matching node.

    The selector is evaluated against all nodes, one compound selector at a time.
    """

    def match_step(prev_matches: Column, step: Column) -> Column:
        def match_children(is_eligible_parent: Column) -> Column:
            return F.zip_with(
                "nodes",
                "tree.parents",
                lambda node, parent: F.when(
                    (prev_matches.isNull() | is_eligible_parent[parent])
                    & node["element"].isNotNull()
                    & css.contains_all(node["element"]["traits"], step["needs"]),
                    True,
                ),
            )

        in_matched_subtree = F.transform(
            _nearest_ancestor_index(prev_matches), lambda i: i > 0
        )
        return let(
            F.when(step["child"], prev_matches).otherwise(in_matched_subtree),
            match_children,
        )

    matches = F.aggregate(rule["steps"], F.lit(None).cast("array<boolean>"), match_step)
    return F.zip_with(
        claims,
        matches,
        lambda current, is_match: F.when(
            is_match, css.stronger(current, rule["claims"])
        ).otherwise(current),
    )


def _declared_style(claims: Column) -> Column:
    """Return an element's declared style, with null for properties taken from its parent."""
    cascaded = {
        prop: claims[index]["value"] for index, prop in enumerate(css.STYLE_PROPERTIES)
    }
    background = F.when(cascaded["has_image"] == 1, UNKNOWN).when(
        cascaded["fill"] != INHERIT, cascaded["fill"]
    )
    return F.struct(
        F.when(cascaded["text"] != INHERIT, cascaded["text"]).alias("text"),
        background.alias("fill"),
        F.when(cascaded["undisplayed"] == 1, True).alias("unseen"),
    )


def _text_run(node: Column, index: Column) -> Column:
    def resolve_color(prop: str, default: int) -> Column:
        color = F.coalesce(
            F.col("own")[F.col(f"{prop}_from")[index]][prop], F.lit(default)
        )
        return F.when(color != UNKNOWN, color).alias(prop)

    run = F.struct(
        F.col("nodes")[F.col("tree.parents")[index]]["event"].alias("element"),
        truncate_text(node["text"], EXCERPT_LENGTH).alias("excerpt"),
        resolve_color("text", DEFAULT_TEXT),
        resolve_color("fill", DEFAULT_FILL),
    )
    return F.when((node["text"] != "") & (F.col("unseen_from")[index] == 0), run)
