"""CSS selector parsing and cascade resolution for on-screen text in its default state.

An element is described by its selector keys: its tag name, '#id', each '.class', '[name]' and
'[name=value]' for each attribute, ':root' and ':link'. Selectors built from these and '*', joined
by descendant and child combinators, are matched exactly. A rule that depends on anything else, such
as an element's siblings or the viewport width, yields an unknown color wherever it might apply.
Rules for print, for states like ':hover' and for generated content are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.arrays import let, extract_matches
from stepfree.functions.colors import parse_declarations
from stepfree.functions.css_colors import (
    UNKNOWN,
    parse_background_color,
    has_image,
    parse_text_color,
)
from stepfree.functions.markup import first_value

# Properties the cascade resolves for each element: two colors and two 0/1 flags.
STYLE_PROPERTIES = ("text", "fill", "has_image", "undisplayed")

# Specificity encoded as one number: an id outranks all classes, and an inline style all selectors.
_TYPE, _CLASS, _ID, INLINE = (1000**power for power in range(4))
USER_AGENT_SPECIFICITY = -1

# Whether a stylesheet block applies.
_NEVER, _PERHAPS, _SURELY = range(3)

_COMMENT = r"(?s)/\*.*?(?:\*/|\z)|<!--|-->"
_STATEMENT = r"""(?:[^{};"'(]++|"[^"\n]*+"?|'[^'\n]*+'?|\([^(){}]*+\)?)*+[{};]?"""
_PROPERTY = r"(?i)\A\s*+(?:color|background(?:-color|-image)?|display)\s*+:"
_IMPORTANT = r"\s*!\s*important\z"

_ARGUMENTS = r"\((?:[^()]++|\([^()]*+\))*+\)?"
_BRACKETS = r"\[[^\]]*+\]?"
_SELECTOR = rf"(?:[^,(\[]++|{_ARGUMENTS}|{_BRACKETS})++"
_COMPOUND_SELECTOR = rf"(?:[>+~]\s*+)?(?:[^\s>+~(\[]++|{_ARGUMENTS}|{_BRACKETS})++"
_SIMPLE_SELECTOR = rf"(?U){_BRACKETS}|::?[\w-]++(?:{_ARGUMENTS})?|[.#]?(?:[\w-]|\\.)++"
_PLAIN_ATTRIBUTE = r"""\[\s*+[\w-]++\s*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\]"""
_SUPPORTED_SELECTOR = rf"\A(?:[^:\[]|(?i::root|:link)\z|{_PLAIN_ATTRIBUTE})"
_STATE_OR_PSEUDO_ELEMENT = r"(?i)\A::?(?:hover|focus|active|visited|target|before|after|placeholder|selection|marker|-)"


def build_selector_keys(tag_name: Column, attributes: Column) -> Column:
    """Build the array of keys that selectors can match on an element."""
    classes = extract_matches(
        F.coalesce(first_value(attributes, "class"), F.lit("")), r"\S+"
    )
    base_keys = F.array(
        tag_name,
        F.concat(F.lit("#"), first_value(attributes, "id")),
        F.when(tag_name == "html", ":root"),
        F.when(is_link(tag_name, attributes), ":link"),
    )
    return F.concat(
        F.array_compact(base_keys),
        F.transform(classes, lambda class_name: F.concat(F.lit("."), class_name)),
        F.transform(
            attributes, lambda attr: F.concat(F.lit("["), attr["name"], F.lit("]"))
        ),
        F.transform(
            attributes,
            lambda attr: F.concat(
                F.lit("["), attr["name"], F.lit("="), attr["value"], F.lit("]")
            ),
        ),
    )


def is_link(tag_name: Column, attributes: Column) -> Column:
    return (tag_name == "a") & F.array_contains(attributes["name"], "href")


def build_cascade_candidates(
    style: Column, specificity: Column, order: Column, is_certain: Column
) -> Column:
    """Return the highest-precedence candidate in ``style`` for each style property, or null.

    A candidate is a struct whose last field is ``value``; the greatest struct wins the cascade. A
    candidate that might not apply makes the color unknown, and never hides text or an image.
    """

    def to_candidates(declaration: Column, index: Column) -> Column:
        name = declaration["property"]
        value = F.regexp_replace(declaration["value"], _IMPORTANT, "")
        image_flag = F.when(has_image(value), 1).when(is_certain, 0)
        values = F.array(
            F.when(
                name == "color",
                F.when(is_certain, parse_text_color(value)).otherwise(UNKNOWN),
            ),
            F.when(
                name.isin("background", "background-color"),
                F.when(is_certain, parse_background_color(value)).otherwise(UNKNOWN),
            ),
            F.when(name.isin("background", "background-image"), image_flag),
            F.when(name == "display", (is_certain & (value == "none")).cast("int")),
        )
        precedence = (
            declaration["value"].rlike(_IMPORTANT).alias("important"),
            specificity.cast("bigint").alias("specificity"),
            order.alias("order"),
            index.alias("index"),
        )
        return F.transform(
            values,
            lambda v: F.when(v.isNotNull(), F.struct(*precedence, v.alias("value"))),
        )

    per_declaration = F.transform(parse_declarations(style), to_candidates)
    return let(
        per_declaration,
        lambda candidates: F.aggregate(candidates, F.get(candidates, 0), stronger),
    )


def stronger(left: Column, right: Column) -> Column:
    """Merge two nullable candidate arrays, keeping the higher-precedence entry per property."""
    return F.coalesce(
        F.zip_with(left, right, lambda a, b: F.greatest(a, b)), left, right
    )


def parse_rules(sheets: Column, page_keys: Column) -> Column:
    """Parse ``(media, text)`` stylesheets into ``(steps, claims)`` per selector and declaration.

    Most rules in a real stylesheet require a key missing from ``page_keys`` and are pruned early.
    """

    def build_rules(declaration: Column, order: Column) -> Column:
        def build_rule(selector: Column) -> Column:
            is_certain = (declaration["applies"] == _SURELY) & selector["is_exact"]
            candidates = build_cascade_candidates(
                declaration["style"], selector["specificity"], order, is_certain
            )
            can_match = selector["at_rest"] & contains_all(
                page_keys, F.flatten(selector["steps"]["needs"])
            )
            return F.when(
                can_match,
                F.struct(selector["steps"].alias("steps"), candidates.alias("claims")),
            )

        return F.transform(
            F.transform(
                extract_matches(declaration["selectors"], _SELECTOR), _parse_selector
            ),
            build_rule,
        )

    declarations = F.flatten(F.transform(sheets, _extract_active_declarations))
    return F.array_compact(F.flatten(F.transform(declarations, build_rules)))


def contains_all(available: Column, required: Column) -> Column:
    return F.forall(required, lambda key: F.array_contains(available, key))


def _extract_active_declarations(sheet: Column) -> Column:
    """Extract ``(selectors, applies, style)`` per relevant declaration, using a block stack."""
    block_fields = "selectors: string, applies: int"

    def build_state(stack: Column, declarations: Column) -> Column:
        schema = f"struct<blocks: array<struct<{block_fields}>>, found: array<struct<{block_fields}, style: string>>>"
        return F.struct(stack, declarations).cast(schema)

    def parse_statement(state: Column, statement: Column) -> Column:
        stack = state["blocks"]
        declarations = state["found"]
        block = state["blocks"][0]
        text = F.btrim(statement, F.lit("{}; \t\r\n\f"))
        is_relevant = (
            text.rlike(_PROPERTY)
            & (block["selectors"] != "")
            & (block["applies"] != _NEVER)
        )
        closes_block = statement.endswith("}") & (F.size(stack) > 1)
        pushed_state = build_state(
            F.array_prepend(stack, _parse_block_prelude(text, block)), declarations
        )
        return F.when(statement.endswith("{"), pushed_state).otherwise(
            build_state(
                F.when(closes_block, F.slice(stack, 2, F.size(stack))).otherwise(stack),
                F.when(
                    is_relevant,
                    F.array_append(declarations, block.withField("style", text)),
                ).otherwise(declarations),
            )
        )

    statements = extract_matches(
        F.regexp_replace(sheet["text"], _COMMENT, " "), _STATEMENT
    )
    initial_stack = F.array(F.struct(F.lit(""), _evaluate_screen_media(sheet["media"])))
    return F.aggregate(
        statements, build_state(initial_stack, F.array()), parse_statement
    )["found"]


def _parse_block_prelude(prelude: Column, parent: Column) -> Column:
    applies = (
        F.when(
            prelude.ilike("@media%"),
            _evaluate_screen_media(F.substr(prelude, F.lit(7))),
        )
        .when(prelude.rlike(r"(?i)\A@(?:supports|layer|container|scope)"), _PERHAPS)
        .when(prelude.startswith("@"), _NEVER)
        .when(parent["selectors"] != "", _PERHAPS)
        .otherwise(_SURELY)
    )
    selectors = F.when(prelude.startswith("@"), parent["selectors"]).otherwise(prelude)
    return F.struct(
        selectors.alias("selectors"),
        F.least(applies, parent["applies"]).alias("applies"),
    )


def _evaluate_screen_media(media: Column) -> Column:
    def evaluate_query(query: Column) -> Column:
        return (
            F.when(
                query.rlike(
                    r"(?i)\A\s*+(?:(?:only\s++)?(?:screen|all)|not\s++print)?\s*+\z"
                ),
                _SURELY,
            )
            .when(query.rlike(r"(?i)\A\s*+(?:only\s++)?(?:print|speech)\b"), _NEVER)
            .otherwise(_PERHAPS)
        )

    return F.array_max(
        F.transform(F.split(F.coalesce(media, F.lit("")), ","), evaluate_query)
    )


def _parse_selector(text: Column) -> Column:
    """Parse a selector into ``steps`` and metadata; omitting unsupported parts widens the match."""

    def parse_compound(compound: Column) -> Column:
        combinator = F.regexp_extract(compound, r"\A[>+~]?", 0)
        return F.struct(
            combinator.alias("sign"),
            extract_matches(compound, _SIMPLE_SELECTOR).alias("tests"),
        )

    def build_step(compound: Column) -> Column:
        required_keys = F.transform(
            F.filter(compound["tests"], lambda test: test.rlike(_SUPPORTED_SELECTOR)),
            _to_selector_key,
        )
        return F.struct(
            (compound["sign"] == ">").alias("child"), required_keys.alias("needs")
        )

    def add_specificity(total: Column, test: Column) -> Column:
        # For selectors with arguments, such as ':not', use an upper bound: one id per '#' plus
        # one class per identifier.
        id_count, name_count = (
            F.regexp_count(test, F.lit(pattern)).cast("bigint")
            for pattern in ("#", r"[\w-]+")
        )
        base_specificity = (
            F.when(test.startswith("#"), _ID)
            .when(test.rlike(r"\A[.:\[]"), _CLASS)
            .otherwise(_TYPE)
        )
        return total + F.when(
            test.endswith(")"), id_count * _ID + name_count * _CLASS
        ).otherwise(base_specificity)

    def build_selector(compounds: Column) -> Column:
        tests = F.flatten(compounds["tests"])
        ancestor_chain = F.filter(
            compounds,
            lambda _, index: ~F.get(compounds, index + 1)["sign"]
            .isin("+", "~")
            .eqNullSafe(True),
        )
        all_supported = F.forall(tests, lambda test: test.rlike(_SUPPORTED_SELECTOR))
        return F.struct(
            F.transform(ancestor_chain, build_step).alias("steps"),
            F.aggregate(tests, F.lit(0).cast("bigint"), add_specificity).alias(
                "specificity"
            ),
            (all_supported & (F.size(ancestor_chain) == F.size(compounds))).alias(
                "is_exact"
            ),
            (
                (F.size(compounds) > 0)
                & ~F.exists(tests, lambda t: t.rlike(_STATE_OR_PSEUDO_ELEMENT))
            ).alias("at_rest"),
        )

    return let(
        F.transform(extract_matches(text, _COMPOUND_SELECTOR), parse_compound),
        build_selector,
    )


def _to_selector_key(test: Column) -> Column:
    name = F.lower(F.regexp_extract(test, r"[\w-]++", 0))
    value = F.regexp_replace(
        test, r"""(?s)\A[^=]*+(?:(=)\s*+["']?(.*?)["']?\s*+\])?\z""", "$1$2"
    )
    return (
        F.when(test.startswith("["), F.concat(F.lit("["), name, value, F.lit("]")))
        .when(test.rlike(r"\A[.#]"), F.regexp_replace(test, r"\\(.)", "$1"))
        .otherwise(F.lower(test))
    )
