"""Column expressions for scanner findings: status, domain, violation type, severity and harm."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.numbers import to_decimal
from stepfree.functions.text import is_one_of, trimmed

# Values of scrape_status that indicate a successful scan.
SUCCESS_STATUSES = ("scraped", "success", "successful", "true", "1", "yes")

# Maps the scanner's domain names to the canonical names used in reports.
DOMAIN_ALIASES = {
    "Ecommerce": "E-commerce",
    "TechnologyScienceResearch": "Technology Science and Research",
}

UNKNOWN_CATEGORY = "Unknown"

# Impact levels in ascending order of severity.
IMPACT_LEVELS = ("minor", "moderate", "serious", "critical")

# Harm score weights by impact. Critical findings have no weight; they are ranked separately.
HARM_WEIGHTS = {"minor": 1, "moderate": 2, "serious": 3}

# A finding is high severity if it has one of these impacts or at least this score.
HIGH_IMPACTS = ("critical", "serious")
HIGH_SCORE = 4


def scan_succeeded() -> Column:
    """Check whether the normalized ``scrape_status`` is one of ``SUCCESS_STATUSES``."""
    return is_one_of(F.col("scrape_status"), SUCCESS_STATUSES)


def has_scraped_status() -> Column:
    """Check that the status is exactly 'scraped'. User-group metrics use this stricter check."""
    return F.col("scrape_status") == "scraped"


def domain() -> Column:
    """Return ``domain_category`` with aliases mapped to their canonical names."""
    raw_domain = resolved = F.col("domain_category")
    for alias, canonical_name in DOMAIN_ALIASES.items():
        resolved = F.when(raw_domain == alias, canonical_name).otherwise(resolved)
    return resolved


def violation_type() -> Column:
    """Return the trimmed ``violation_name``, or an empty string if it is null."""
    return F.coalesce(trimmed("violation_name"), F.lit(""))


def extract_host(url_column: str = "web_url") -> Column:
    """Extract the lowercase host from a URL; empty or null if there is no host."""
    return F.lower(F.regexp_extract(url_column, r"://([^/:?#]*)", 1))


def score() -> Column:
    """Parse ``violation_score`` as a number. Works on both raw and cleaned tables."""
    return to_decimal(F.col("violation_score").cast("string"))


def is_high_score(violation_score: Column) -> Column:
    """Flag high severity by score alone, as in the cleaned table. Never null."""
    return F.coalesce(violation_score >= HIGH_SCORE, F.lit(False))


def is_high_severity() -> Column:
    """Flag high severity by impact or score, for training and inspection. Never null."""
    is_high_impact = F.coalesce(
        is_one_of(F.col("violation_impact"), HIGH_IMPACTS), F.lit(False)
    )
    return is_high_impact | is_high_score(score())


def impact_rank(impact: Column) -> Column:
    """Map an impact level to its rank: 1 (minor) to 4 (critical), or 0 if unrecognized."""
    return F.array_position(F.lit(list(IMPACT_LEVELS)), impact)


def impact_level(rank: Column) -> Column:
    """Map a rank to its impact level, or null if the rank is out of range."""
    return F.get(F.lit(list(IMPACT_LEVELS)), (rank - 1).cast("int"))


def harm_score(weights: Mapping[str, float] = HARM_WEIGHTS) -> Column:
    """Compute violating element count * score * impact weight. Expects a cleaned table."""
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    return (
        F.col("violation_count")
        * F.col("violation_score")
        * weight_map[F.col("violation_impact")]
    )
