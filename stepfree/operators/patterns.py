"""Co-occurrence analysis and frequent itemset mining of violation types per page."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree import storage
from stepfree.columns import NAME, PAGE
from stepfree.operators.frequencies import top_n_by_rank
from stepfree.operators.joins import lookup_join
from stepfree.operators.page_history import successful_findings
from stepfree.sources.balance import estimate_task_count

# Minimum support count: the number of pages a pattern must occur on.
MIN_PAGES = 3

# Approximate number of bytes that one page adds to the FP-trees.
BASKET_BYTES = 1024


def page_types(violations: DataFrame) -> DataFrame:
    """Return the distinct ``(web_url_id, violation_name)`` pairs from successful scans."""
    return (
        successful_findings(violations)
        .select(PAGE, NAME)
        .filter(F.col(NAME) != "")
        .distinct()
    )


def frequent_itemsets(
    types_df: DataFrame, min_pages: int = MIN_PAGES, inverse_support: int = 100
) -> DataFrame:
    """Mine frequent sets of violation types from the output of ``page_types``.

    A set must occur on at least ``min_pages`` pages and ``1 / inverse_support`` of all pages.
    """
    types_df, page_count = _materialize_with_page_count(types_df)
    min_count = max(min_pages, -(-page_count // inverse_support))
    if page_count < min_count:
        itemsets = types_df.sparkSession.createDataFrame(
            [], "items array<string>, freq bigint"
        )
    else:
        # Drop infrequent types first to keep baskets small on pages with a long tail of them.
        with_counts = lookup_join(
            types_df, _frequent_types(types_df, min_count), NAME, "left"
        )
        frequent_name = F.when(F.col("pages").isNotNull(), F.col(NAME))
        baskets = with_counts.groupBy(PAGE).agg(
            F.collect_list(frequent_name).alias("items")
        )
        # FPGrowth rounds support * page_count up; subtract 0.5 to absorb floating-point error.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / page_count)
        fp_growth.setNumPartitions(
            estimate_task_count(types_df.sparkSession, page_count * BASKET_BYTES)
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("violation_names"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("pages"),
        (F.col("freq") / page_count).alias("support"),
    )


def cooccurrence(types_df: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return the type pairs in ``page_types`` that share at least ``min_pages`` pages, with lift.

    Generating all pairs is quadratic in the number of types on a page. Prefix filtering limits
    that cost: a qualifying pair must share a page outside the ``min_pages - 1`` widest pages
    (those with the most types) of either type. Each type's widest pages are therefore excluded
    from candidate generation and looked up afterwards, so the counts remain exact.
    """
    types_df, page_count = _materialize_with_page_count(types_df)
    type_stats = storage.compute_once(_with_widest_pages(types_df, min_pages))
    candidate_rows = lookup_join(types_df, type_stats, NAME).filter(
        ~F.array_contains("aside", F.col(PAGE))
    )
    wide_pages = type_stats.select(F.explode("aside").alias(PAGE)).distinct()
    wide_page_types = types_df.join(wide_pages, PAGE, "left_semi").withColumn(
        "present", F.lit(True)
    )
    candidate_pairs = (
        _pair_counts(candidate_rows)
        .join(type_stats.toDF("name_a", "pages_a", "aside_a"), "name_a")
        .join(type_stats.toDF("name_b", "pages_b", "aside_b"), "name_b")
        .withColumn(PAGE, F.explode_outer(F.array_union("aside_a", "aside_b")))
        .join(wide_page_types.toDF(PAGE, "name_a", "has_a"), [PAGE, "name_a"], "left")
        .join(wide_page_types.toDF(PAGE, "name_b", "has_b"), [PAGE, "name_b"], "left")
    )
    shared_page_count = F.max("shared") + F.count_if(F.col("has_a") & F.col("has_b"))
    lift = (
        F.col("pages_both")
        * float(page_count)
        / (F.col("pages_a").cast("double") * F.col("pages_b"))
    )
    return (
        candidate_pairs.groupBy("name_a", "name_b", "pages_a", "pages_b")
        .agg(shared_page_count.alias("pages_both"))
        .filter(F.col("pages_both") >= min_pages)
        .select(
            "name_a", "name_b", "pages_both", "pages_a", "pages_b", lift.alias("lift")
        )
    )


def _with_widest_pages(types_df: DataFrame, min_pages: int) -> DataFrame:
    """Return each frequent type's page count (``pages``) and its widest pages (``aside``)."""
    frequent = lookup_join(types_df, _frequent_types(types_df, min_pages), NAME)
    widths = frequent.groupBy(PAGE).agg(F.count("*").alias("width"))
    widest = top_n_by_rank(
        frequent.join(widths, PAGE), min_pages, F.desc("width"), PAGE, within=[NAME]
    )
    excluded_pages = F.collect_list(F.when(F.col("rank") < min_pages, F.col(PAGE)))
    return widest.groupBy(NAME, "pages").agg(excluded_pages.alias("aside"))


def _materialize_with_page_count(types_df: DataFrame) -> tuple[DataFrame, int]:
    materialized = storage.materialize(types_df, "page-types")
    return materialized, materialized.agg(F.count_distinct(PAGE)).first()[0]


def _frequent_types(types_df: DataFrame, min_pages: int) -> DataFrame:
    return (
        types_df.groupBy(NAME)
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )


def _pair_counts(types_df: DataFrame) -> DataFrame:
    """Count the ``shared`` pages of each type pair.

    Identical baskets, such as those of pages from one template, are grouped and exploded once.
    """
    baskets = types_df.groupBy(PAGE).agg(
        F.sort_array(F.collect_list(NAME)).alias("names")
    )
    remaining_names = F.slice("names", F.col("index") + 2, F.size("names"))
    return (
        baskets.groupBy("names")
        .count()
        .select("*", F.posexplode("names").alias("index", "name_a"))
        .withColumn("name_b", F.explode(remaining_names))
        .groupBy("name_a", "name_b")
        .agg(F.sum("count").alias("shared"))
    )
