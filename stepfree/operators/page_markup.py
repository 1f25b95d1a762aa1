"""Extract tokens, structure metrics, inline contrast and markup usage from page HTML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.columns import DOMAIN
from stepfree.functions import colors, markup
from stepfree.functions.arrays import grouped_by_key, let, prevent_inlining
from stepfree.functions.text import trimmed
from stepfree.operators.cleaning import filter_known_domains
from stepfree.operators.fetches import (
    latest_per_page,
    deduplicate_by_fetch,
    explode_per_fetch,
    filter_successful_fetches,
)
from stepfree.operators.joins import deduplicate_wide_rows

LANDMARK_TAGS = ("main", "nav", "header", "footer", "aside")
LANDMARK_ROLES = (
    "region",
    "main",
    "navigation",
    "banner",
    "contentinfo",
    "complementary",
)

# Input types that do not need a label.
NON_FIELD_INPUT_TYPES = ("hidden", "submit", "reset", "button", "image")


def tokens(fetches: DataFrame, max_chars: int = markup.MAX_CHARS) -> DataFrame:
    """Return one row per tag, accessibility attribute and text run in each fetch's model input."""
    token_entries = F.posexplode(markup.tokens(F.substring("html", 1, max_chars)))
    exploded = _deduplicate_fetches(fetches).select("fetch_id", token_entries)
    return exploded.select("fetch_id", (F.col("pos") + 1).alias("position"), "col.*")


def feature_texts(fetches: DataFrame, max_chars: int = markup.MAX_CHARS) -> DataFrame:
    """Return each fetch's model input text and whether the HTML was truncated."""
    return _deduplicate_fetches(fetches).select(
        "fetch_id",
        markup.feature_text("html", max_chars).alias("feature_text"),
        (F.length("html") > max_chars).alias("truncated"),
    )


def structure_metrics(fetches: DataFrame) -> DataFrame:
    """Compute heading, landmark, image alt text and form label metrics for each fetch."""
    tags = F.transform(markup.split_html("html"), _tag_features)
    metrics = F.inline(F.array(let(tags, _page_metrics)))
    return deduplicate_by_fetch(
        filter_successful_fetches(fetches).select("fetch_id", metrics)
    )


def inline_contrast(fetches: DataFrame) -> DataFrame:
    """Compute contrast for tags whose inline style sets numeric text and background colors."""

    def parse_inline_colors(tag: Column) -> Column:
        return let(
            colors.parse_declarations(
                markup.first_value(markup.attributes(tag), "style")
            ),
            lambda declarations: F.struct(
                colors.parse_numeric_color(
                    colors.get_last_declared_value(declarations, "color")
                ).alias("text"),
                colors.parse_numeric_color(
                    colors.get_last_declared_value(declarations, "background-color")
                ).alias("fill"),
            ),
        )

    styled_tags = F.filter(
        markup.split_html("html"), lambda tag: tag.rlike("(?i)style")
    )
    color_pairs = F.filter(
        F.transform(styled_tags, parse_inline_colors),
        lambda pair: pair["text"].isNotNull() & pair["fill"].isNotNull(),
    )
    return with_contrast(explode_per_fetch(fetches, color_pairs))


def with_contrast(df: DataFrame) -> DataFrame:
    """Replace ``text`` and ``fill`` with hex colors, a contrast ratio and WCAG failure flags."""
    ratio = F.col("ratio")
    with_ratio = df.withColumns(
        {
            "foreground": colors.format_hex_color("text"),
            "background": colors.format_hex_color("fill"),
            "ratio": colors.contrast_ratio(F.col("text"), F.col("fill")),
        }
    )
    return with_ratio.drop("text", "fill").withColumns(
        {
            "fails_basic": ratio < colors.WCAG_AA_RATIO,
            "fails_enhanced": ratio < colors.WCAG_AAA_RATIO,
        }
    )


def usage_by_domain(fetches: DataFrame) -> DataFrame:
    """Compute tag and attribute counts and page shares per domain, using the latest fetches."""

    def make_entry(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), name.alias("name"))

    def extract_entries(tag: Column) -> Column:
        names = F.filter(markup.attribute_names(tag), markup.is_accessibility_attribute)
        attribute_entries = F.transform(names, lambda name: make_entry("attr", name))
        return F.array_append(
            attribute_entries, make_entry("tag", markup.tag_name(tag))
        )

    # Add a sentinel entry per page to count pages in the same pass, including those with no tags.
    entries = F.array_append(
        F.flatten(F.transform(markup.split_html("html"), extract_entries)),
        make_entry("page", F.lit("")),
    )
    entry_counts = F.transform(
        grouped_by_key(
            F.transform(entries, lambda entry: F.struct(entry.alias("key")))
        ),
        lambda group: group[0]["key"].withField("count", F.size(group)),
    )
    counts = (
        filter_known_domains(
            latest_per_page(
                filter_successful_fetches(fetches).withColumn(
                    "tallies", prevent_inlining(entry_counts)
                )
            )
        )
        .select(DOMAIN, F.inline("tallies"))
        .groupBy(DOMAIN, "kind", "name")
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("pages"))
        .transform(storage.compute_once)
    )
    page_totals = counts.groupBy(DOMAIN).agg(F.max("pages").alias("all_pages"))
    return (
        counts.join(page_totals, DOMAIN)
        .filter(F.col("kind") != "page")
        .select(
            *counts.columns, (F.col("pages") / F.col("all_pages")).alias("page_share")
        )
    )


def _deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches before parsing; cheaper when the output is larger than the HTML."""
    return deduplicate_wide_rows(
        filter_successful_fetches(fetches).select("fetch_id", "html"),
        "fetch_id",
        fetches,
    )


def _tag_features(tag: Column) -> Column:
    def extract_features(parsed: Column) -> Column:
        name = parsed["name"]

        def get_attr(attribute: str) -> Column:
            return F.coalesce(
                markup.first_value(parsed["attributes"], attribute), F.lit("")
            )

        is_landmark = name.isin(*LANDMARK_TAGS) | F.lower(get_attr("role")).isin(
            *LANDMARK_ROLES
        )
        is_input = (name == "input") & ~F.lower(get_attr("type")).isin(
            *NON_FIELD_INPUT_TYPES
        )
        aria_label = F.concat(get_attr("aria-label"), get_attr("aria-labelledby"))
        return F.struct(
            F.when(
                name.rlike(r"\Ah[1-6]\z"), F.substring(name, 2, 1).cast("int")
            ).alias("level"),
            F.when(is_landmark, True).alias("landmark"),
            F.when(name == "img", trimmed(get_attr("alt")) != "").alias("has_alt"),
            F.when(name == "label", get_attr("for")).alias("target"),
            F.when(
                is_input | name.isin("select", "textarea"),
                F.struct(
                    (trimmed(aria_label) != "").alias("named"),
                    get_attr("id").alias("id"),
                ),
            ).alias("field"),
        )

    parts = markup.tag_name(tag).alias("name"), markup.attributes(tag).alias(
        "attributes"
    )
    return let(F.struct(*parts), extract_features)


def _page_metrics(tags: Column) -> Column:
    def compute_metrics(page: Column) -> Column:
        levels = page["level"]
        alt_flags = page["has_alt"]
        fields = page["field"]
        heading_jumps = F.filter(
            levels, lambda level, index: level > F.get(levels, index - 1) + 1
        )
        labelled_fields = F.filter(
            fields,
            lambda f: f["named"]
            | ((f["id"] != "") & F.array_contains(page["target"], f["id"])),
        )
        return F.struct(
            F.size(levels).alias("headings"),
            F.coalesce(F.array_max(levels), F.lit(0)).alias("deepest_heading"),
            F.size(heading_jumps).alias("heading_jumps"),
            F.size(page["landmark"]).alias("landmarks"),
            F.size(alt_flags).alias("images"),
            F.size(F.array_remove(alt_flags, False)).alias("images_with_alt"),
            F.size(fields).alias("fields"),
            F.size(labelled_fields).alias("labelled_fields"),
        )

    feature_names = ("level", "landmark", "has_alt", "target", "field")
    return let(
        F.struct(*[F.array_compact(tags[name]).alias(name) for name in feature_names]),
        compute_metrics,
    )
