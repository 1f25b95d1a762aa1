"""Write one HTML and one JSON audit report per site, covering the latest fetch of each page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.columns import PAGE
from stepfree.functions import findings, reports
from stepfree.operators.fetches import latest_per_page
from stepfree.plans.inspection import full_severity_inspector
from stepfree.sources.files import write_files
from stepfree.sources.report_folders import REPORT_NAME
from stepfree.sources.tables import read_rebalanced_fetches

UNKNOWN_HOST = "unknown"
RISK_LEVELS = ("high", "medium", "low")

_DNS_LABEL = r"[a-z0-9](?:[a-z0-9-]{0,61}[a-z0-9])?"
_DNS_NAME = rf"\A(?=.{{1,253}}\z){_DNS_LABEL}(?:\.{_DNS_LABEL})*\.?\z"


def publish_site_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report directory per host covering each page's latest fetch, highest risk first.

    Returns each host's directory, its fetch ids in report order and its page count per risk level.
    Pages are inspected and rendered within their partitions; only the rendered text is shuffled
    to assemble each host's files.
    """
    fetches = read_rebalanced_fetches(spark, data_dir).filter(F.col(PAGE).isNotNull())
    inspected = full_severity_inspector(spark, data_dir).records(
        fetches, keep=latest_per_page
    )
    host = F.coalesce(
        F.nullif(findings.extract_host("record.source.value"), F.lit("")),
        F.lit(UNKNOWN_HOST),
    )
    sort_key = F.struct(
        (-F.col("record.analysis.high_severity_count")).alias("mildness"), "fetch_id"
    )
    pages = storage.materialize(
        inspected.withColumns({"host": host, "place": sort_key}), "site-pages"
    )
    risk_counts = (
        F.count_if(F.col("record.risk_level") == level).alias(f"{level}_pages")
        for level in RISK_LEVELS
    )
    sorted_ids = F.sort_array(F.collect_list("place"))["fetch_id"].alias("fetch_ids")
    sites = pages.groupBy("host", _host_folder_name().alias("folder")).agg(
        sorted_ids, *risk_counts
    )
    sites = storage.materialize(sites, "sites")
    output_path = storage.output_folder(spark, output_dir, "site-reports")
    write_files(_file_parts(sites, pages), output_path, "part", "place")
    return sites


def _host_folder_name() -> Column:
    """Return the host's directory name, hashing invalid DNS names as they may be unsafe paths."""
    host = F.col("host")
    return F.when(host.rlike(_DNS_NAME), host).otherwise(
        F.concat(F.lit("host_"), F.sha1(host))
    )


def _file_parts(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """Build each file's header (``part`` 0), page sections (1, sorted by ``place``) and footer (2)."""

    def build_fragments(part: int, html: Column, json: Column) -> Column:
        def build_fragment(extension: str, content: Column) -> Column:
            path = F.concat("folder", F.lit(f"/{REPORT_NAME}.{extension}")).alias(
                "path"
            )
            return F.struct(path, F.lit(part).alias("part"), content.alias("content"))

        return F.array(build_fragment("html", html), build_fragment("json", json))

    header_and_footer = F.concat(
        build_fragments(0, F.lit(reports.HTML_START), F.lit("[")),
        build_fragments(2, F.lit(reports.HTML_END), F.lit("\n]\n")),
    )
    first_fetches = sites.select("host", "folder", F.col("fetch_ids")[0].alias("first"))
    separator = F.when(F.col("fetch_id") == F.col("first"), "\n  ").otherwise(",\n  ")
    record = F.col("record")
    body = build_fragments(
        1,
        reports.html_section(record),
        F.concat(separator, reports.as_indented_json(record, 1)),
    )
    body_df = pages.join(first_fetches, "host").select("place", F.inline(body))
    return body_df.unionByName(
        sites.select(F.inline(header_and_footer)), allowMissingColumns=True
    )


JOBS = (publish_site_reports,)
