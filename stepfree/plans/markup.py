"""Rule-based markup analysis jobs for fetched pages. No trained model is required."""

from pyspark.sql import DataFrame, SparkSession

from stepfree import storage
from stepfree.operators import page_evidence, page_markup, sketches, stylesheets
from stepfree.sources.sinks import write_table
from stepfree.sources.tables import read_rebalanced_fetches, read_table


def page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each page into tags, accessibility attributes and text, in document order."""
    return page_markup.tokens(read_table(spark, data_dir, "page_fetches"))


def page_feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input text for each page."""
    return page_markup.feature_texts(read_table(spark, data_dir, "page_fetches"))


def page_structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-page metrics for headings, landmarks, and alt text and form label coverage."""
    return page_markup.structure_metrics(read_rebalanced_fetches(spark, data_dir))


def markup_usage_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tag and accessibility attribute usage by domain category."""
    return page_markup.usage_by_domain(read_table(spark, data_dir, "page_fetches"))


def inline_contrast_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contrast ratios for elements that set both text and background colours inline."""
    return page_markup.inline_contrast(read_rebalanced_fetches(spark, data_dir))


def stylesheet_contrast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contrast for all visible text, applying embedded style sheets and inheritance."""
    return stylesheets.effective_contrast(read_rebalanced_fetches(spark, data_dir))


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page size quantiles to help assess the inspection character limit."""
    return sketches.size_quantiles(read_table(spark, data_dir, "page_fetches"))


def audit_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of candidate violations per fetch and evidence rule."""
    output_path = storage.output_folder(spark, output_dir, "audit")
    return write_table(
        page_evidence.audit(read_rebalanced_fetches(spark, data_dir)),
        f"{output_path}/findings",
    )


def recorded_violation_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to two snippets per recorded violation type from each page's latest fetch."""
    violations = read_table(spark, data_dir, "violations")
    return page_evidence.recorded_type_snippets(
        violations, read_table(spark, data_dir, "page_fetches")
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure page-level agreement of the image, button and link heuristics with the scanner."""
    violations = read_table(spark, data_dir, "violations")
    return page_evidence.agreement_with_scanner(
        read_rebalanced_fetches(spark, data_dir), violations
    )


def duplicate_element_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate element ids within each page."""
    return page_evidence.duplicate_ids(read_rebalanced_fetches(spark, data_dir))


def duplicate_id_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snippets of tags that share an id."""
    return _extract_rule_snippets(spark, data_dir, "duplicate-id")


def image_alt_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snippets of images without alt text."""
    return _extract_rule_snippets(spark, data_dir, "image-alt")


def unnamed_control_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snippets of buttons and links without an accessible name."""
    return _extract_rule_snippets(spark, data_dir, "button-name", "link-name")


def contrast_style_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract inline colour styles to check for contrast."""
    return _extract_rule_snippets(
        spark, data_dir, "color-contrast", "color-contrast-enhanced"
    )


def landmark_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snippets for region and landmark findings."""
    return _extract_rule_snippets(
        spark, data_dir, "region", "landmark-unique", "landmark-one-main"
    )


def heading_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snippets for top-level heading and heading order findings."""
    return _extract_rule_snippets(
        spark, data_dir, "page-has-heading-one", "heading-order"
    )


def aria_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract attribute snippets for ARIA findings."""
    return _extract_rule_snippets(spark, data_dir, "aria-*")


def document_setup_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract viewport, language and frame snippets for document-level findings."""
    rules = "meta-viewport", "html-has-lang", "lang-mismatch", "frame-title"
    return _extract_rule_snippets(spark, data_dir, *rules)


def list_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snippets for list and list item findings."""
    return _extract_rule_snippets(spark, data_dir, "list", "listitem")


def keyboard_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tab order, skip link and nested control snippets for keyboard findings."""
    return _extract_rule_snippets(
        spark, data_dir, "tabindex", "skip-link", "nested-interactive"
    )


def _extract_rule_snippets(
    spark: SparkSession, data_dir: str, *rules: str
) -> DataFrame:
    return page_evidence.rule_snippets(read_rebalanced_fetches(spark, data_dir), rules)


JOBS = (
    page_tokens,
    page_feature_text,
    page_structure_features,
    markup_usage_by_domain,
    inline_contrast_ratios,
    stylesheet_contrast_audit,
    approx_page_size_quantiles,
    audit_pages,
    recorded_violation_evidence,
    detector_agreement,
    duplicate_element_ids,
    duplicate_id_evidence,
    image_alt_evidence,
    unnamed_control_evidence,
    contrast_style_evidence,
    landmark_evidence,
    heading_evidence,
    aria_evidence,
    document_setup_evidence,
    list_evidence,
    keyboard_evidence,
)
