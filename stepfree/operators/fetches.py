"""Filter out failed fetches, redelivered duplicates and older fetches of the same page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.operators.frequencies import top_n_by_rank


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Keep fetches with non-null HTML."""
    return fetches.filter(F.col("html").isNotNull())


def deduplicate_by_fetch(results: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows by ``fetch_id``.

    Call this after reducing each page to its result, to avoid shuffling the HTML.
    """
    return results.dropDuplicates(["fetch_id"])


def explode_per_fetch(fetches: DataFrame, entries: Column) -> DataFrame:
    """Explode ``entries`` to one row per distinct fetch and struct, with a 1-based ``position``."""
    results = deduplicate_by_fetch(
        filter_successful_fetches(fetches).select("fetch_id", entries.alias("entries"))
    )
    exploded = results.select("fetch_id", F.posexplode("entries"))
    return exploded.select("fetch_id", (F.col("pos") + 1).alias("position"), "col.*")


def latest_per_page(results: DataFrame) -> DataFrame:
    """Return the latest row per page by ``fetched_at``, breaking ties by highest ``fetch_id``."""
    with_page_id = results.filter(F.col("web_url_id").isNotNull())
    newest_first = F.desc("fetched_at"), F.desc("fetch_id")
    return top_n_by_rank(with_page_id, 1, *newest_first, within=["web_url_id"]).drop(
        "rank"
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each page."""
    return latest_per_page(filter_successful_fetches(fetches))
