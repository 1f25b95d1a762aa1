"""Clean raw scanner findings for downstream analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.functions import findings
from stepfree.sources.tables import SCHEMAS

CLEAN_SCHEMA = (
    SCHEMAS["violations"].replace("violation_score string", "violation_score double")
    + ", high_severity boolean"
)


def clean(violations: DataFrame) -> DataFrame:
    """Fill missing categories, normalize domain names, parse scores and flag high severity.

    This is idempotent, drops no rows and supports streaming DataFrames.
    """
    return violations.withColumns(
        {
            "domain_category": findings.domain(),
            "violation_category": F.coalesce(
                "violation_category", F.lit(findings.UNKNOWN_CATEGORY)
            ),
            "violation_score": findings.score(),
        }
    ).withColumn("high_severity", findings.is_high_score(F.col("violation_score")))


def filter_missing_category(violations: DataFrame) -> DataFrame:
    """Return the raw rows with a null category, which ``clean`` fills in."""
    return violations.filter(F.col("violation_category").isNull())


def filter_known_domains(df: DataFrame) -> DataFrame:
    """Keep findings or fetches with a non-null domain and normalize the domain name."""
    filtered = df.filter(F.col("domain_category").isNotNull())
    return filtered.withColumn("domain_category", findings.domain())
