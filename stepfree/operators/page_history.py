"""Page- and site-level rollups of findings, and changes between scans.

Partial aggregation reduces frequently scanned pages before any shuffle by page.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfree.columns import NAME, PAGE, TIME
from stepfree.functions import findings
from stepfree.functions.advice import topics_raised
from stepfree.functions.numbers import total
from stepfree.functions.text import normalize_keyword
from stepfree.operators.frequencies import top_n_by_rank


def successful_findings(violations: DataFrame) -> DataFrame:
    """Return rows from successful scans with trimmed violation names (empty if missing)."""
    return violations.filter(findings.scan_succeeded()).withColumn(
        NAME, findings.violation_type()
    )


def named_findings(violations: DataFrame) -> DataFrame:
    """Return the page and trimmed violation name of rows that have one, regardless of status."""
    return violations.select(PAGE, findings.violation_type().alias(NAME)).filter(
        F.col(NAME) != ""
    )


def barrier_profile(violations: DataFrame) -> DataFrame:
    """Summarize each page's scans, type and violation counts, top type and worst impact."""
    subtotals = (
        successful_findings(violations)
        .withColumn(
            "level", findings.impact_rank(normalize_keyword("violation_impact"))
        )
        .groupingSets([(PAGE, TIME), (PAGE, NAME)], PAGE, TIME, NAME)
        .agg(
            F.count("*").alias("rows"),
            F.sum("violation_count").alias("elements"),
            F.max("level").alias("level"),
        )
    )
    has_type = F.col(NAME) != ""
    top_violation = F.min(F.when(has_type, F.struct(-F.col("rows"), NAME)))[NAME]
    return subtotals.groupBy(PAGE).agg(
        F.count(TIME).alias("scans"),
        F.max(TIME).alias("last_scraped_at"),
        F.count_if(has_type).alias("violation_types"),
        top_violation.alias("top_violation"),
        total(F.when(F.col(NAME).isNull(), F.col("elements"))).alias(
            "total_violations"
        ),
        findings.impact_level(F.max("level")).alias("worst_impact"),
    )


def changes_since_last_scan(violations: DataFrame) -> DataFrame:
    """Count the pages where each type is new, fixed or persisting between the last two scans."""
    scan_types = successful_findings(violations).select(PAGE, TIME, NAME).distinct()
    last_two_scans = top_n_by_rank(
        scan_types.select(PAGE, TIME).distinct(), 2, F.desc(TIME), within=[PAGE]
    )
    with_scan_count = last_two_scans.withColumn(
        "scans", F.count("*").over(Window.partitionBy(PAGE))
    )
    presence = (
        scan_types.join(with_scan_count.filter("scans = 2"), [PAGE, TIME])
        .filter(F.col(NAME) != "")
        .groupBy(PAGE, NAME)
        .agg((F.min("rank") == 1).alias("now"), (F.max("rank") == 2).alias("before"))
    )
    in_latest = F.col("now")
    in_previous = F.col("before")
    return presence.groupBy(NAME).agg(
        F.count_if(in_latest & ~in_previous).alias("new_pages"),
        F.count_if(in_previous & ~in_latest).alias("fixed_pages"),
        F.count_if(in_latest & in_previous).alias("persisting_pages"),
    )


def recommendations(violations: DataFrame, n: int = 10) -> DataFrame:
    """Return deduplicated advice for each page's top ``n`` types, ordered by first occurrence."""
    counts = named_findings(violations).groupBy(PAGE, NAME).count()
    top = top_n_by_rank(counts, n, F.desc("count"), NAME, within=[PAGE])
    topics = top.select(PAGE, "rank", NAME, F.posexplode(topics_raised(F.col(NAME))))
    first_occurrences = topics.groupBy(PAGE, "col.topic", "col.advice").agg(
        F.min(F.struct("rank", "pos", NAME)).alias("first")
    )
    return first_occurrences.select(
        PAGE,
        "topic",
        F.row_number()
        .over(Window.partitionBy(PAGE).orderBy("first"))
        .alias("position"),
        F.col("first")[NAME].alias("raised_by"),
        "advice",
    )


def site_priorities(violations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` high-severity violation types per host by affected page count."""
    high_severity = (
        successful_findings(violations.filter(findings.is_high_severity()))
        .withColumn("host", findings.extract_host())
        .filter((F.col("host") != "") & (F.col(NAME) != ""))
    )
    totals = high_severity.groupBy("host", NAME).agg(
        F.count_distinct(PAGE).alias("pages"),
        total("violation_count").alias("total_violations"),
    )
    top = top_n_by_rank(
        totals, n, F.desc("pages"), F.desc("total_violations"), NAME, within=["host"]
    )
    return top.select("host", NAME, "rank", "pages", "total_violations")
