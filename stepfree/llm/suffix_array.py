"""A suffix array and longest common prefix (LCP) array over many sequences, as DataFrames.

Prefix doubling (Manber and Myers, 1993) ranks suffixes by their first 1, 2, 4, ... symbols,
deriving the rank of each prefix from the ranks of its two halves. Each round sorts only distinct
rank pairs, so a very common prefix is a single row in the sort, and Spark's skew join handles the
hot key when the ranks are joined back. A sequence drops out once the prefix length covers it.
Iteration stops after the first round that distinguishes no further suffixes.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.storage import materialize

# Sentinel rank for positions past the end of a sequence. It sorts first.
_END = -1
# monotonically_increasing_id() is the partition id followed by this many bits of row number.
_ROW_BITS = 33
# Spark replans a query after each shuffle, so long join chains are materialized periodically.
_LEVELS_PER_PLAN = 2


@dataclass(frozen=True)
class SuffixArray:
    """A distributed suffix array and its LCP array.

    ``suffixes`` holds the input rows, each with its suffix ``length`` and its ``slot`` (dense rank
    in sorted order). Equal suffixes share a slot. ``common`` maps each ``slot`` to its ``lcp``, the
    length of the prefix shared with the previous slot, and to its ``section``, a range of slots
    sorted by a single task.
    """

    suffixes: DataFrame
    common: DataFrame

    @classmethod
    def of(cls, symbols: DataFrame, max_depth: float = math.inf) -> "SuffixArray":
        """Build a suffix array from (``sequence``, ``position``, ``symbol``) rows.

        ``symbol`` is a non-negative long. Set ``max_depth`` to sort by only that many leading
        symbols if no deeper intervals will be queried.
        """
        suffixes, rank_tables = _rank_prefixes(symbols, max_depth)
        slots = materialize(
            _assign_contiguous_slots(_assign_sparse_ranks(suffixes.select("ranks"))),
            "slots",
        )
        with_slots = suffixes.join(slots, "ranks").select(
            "sequence", "position", "length", "slot"
        )
        return cls(with_slots, _compute_common_prefixes(slots, rank_tables))

    def longest_repeats(self) -> DataFrame:
        """Return ``suffixes`` with ``repeat``, the depth of each suffix's deepest LCP interval."""
        adjacent_slots = F.explode(F.array("slot", F.col("slot") - 1)).alias("slot")
        duplicates = (
            self.suffixes.groupBy("slot", "length")
            .count()
            .filter("count > 1")
            .drop("count")
        )
        depths = self.common.select(adjacent_slots, "lcp").union(duplicates)
        return self.suffixes.join(
            materialize(
                depths.groupBy("slot").agg(F.max("lcp").alias("repeat")), "repeats"
            ),
            "slot",
        )

    def intervals(self, prefixes: DataFrame) -> DataFrame:
        """Add ``interval``, the first slot with the same prefix, to (``slot``, ``depth``) rows.

        This is the left boundary of the LCP interval at that depth. The input must contain every
        slot of its intervals. Intervals of any width are scanned one section at a time.
        """
        boundary = F.when(F.col("lcp") < F.col("depth"), F.col("slot"))
        with_boundaries = prefixes.join(self.common, "slot").withColumn(
            "opening", boundary
        )
        with_boundaries = materialize(with_boundaries, "prefixes")
        sections = with_boundaries.groupBy("depth", "section").agg(
            F.max("opening").alias("last")
        )
        preceding_window = (
            Window.partitionBy("depth")
            .orderBy("section")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prev_boundaries = sections.select(
            "depth", "section", F.max("last").over(preceding_window).alias("carried")
        )
        section_window = Window.partitionBy("depth", "section").orderBy("slot")
        interval_start = F.coalesce(F.max("opening").over(section_window), "carried")
        return with_boundaries.join(prev_boundaries, ["depth", "section"]).select(
            *prefixes.columns, interval_start.alias("interval")
        )


def _rank_prefixes(
    symbols: DataFrame, max_depth: float
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each suffix with its sort key: the ``ranks`` of its first 1, 2, 4, ... symbols.

    Also return a lookup table per round that maps ``rank`` to its halves, ``head`` and ``tail``.
    """
    sequence_window = Window.partitionBy("sequence")
    ordered_window = sequence_window.orderBy("position")
    ranked = symbols.select(
        "sequence",
        "position",
        F.col("symbol").alias("head"),
        F.array("symbol").alias("ranks"),
        F.count("*").over(sequence_window).alias("longest"),
        (
            F.count("*").over(sequence_window) - F.row_number().over(ordered_window) + 1
        ).alias("length"),
    )
    finished, rank_tables = [], []
    while True:
        half_length = 2 ** len(rank_tables)
        tail = F.lead("head", half_length, _END).over(ordered_window)
        rank_pairs = materialize(ranked.withColumn("tail", tail), "halves")
        finished.append(rank_pairs.filter(F.col("longest") <= half_length))
        active = rank_pairs.filter(F.col("longest") > half_length)
        rank_tables.append(_assign_sparse_ranks(active.select("head", "tail")))
        ranks = F.when(
            F.col("length") > half_length, F.array_append("ranks", F.col("rank"))
        )
        ranked = active.join(rank_tables[-1], ["head", "tail"]).withColumns(
            {"ranks": ranks.otherwise(F.col("ranks")), "head": F.col("rank")}
        )
        ranked = ranked.drop("rank")
        if (
            2 * half_length >= max_depth
            or rank_tables[-1].groupBy("head").count().filter("count > 1").isEmpty()
        ):
            columns = "sequence", "position", "length", "ranks"
            parts = [part.select(*columns) for part in (*finished, ranked)]
            return materialize(reduce(DataFrame.union, parts), "suffixes"), rank_tables


def _assign_sparse_ranks(df: DataFrame) -> DataFrame:
    """Deduplicate and sort the rows, adding an increasing ``rank`` that may have gaps."""
    sorted_df = df.distinct().orderBy(*df.columns)
    return materialize(
        sorted_df.withColumn("rank", F.monotonically_increasing_id()), "ranks"
    )


def _assign_contiguous_slots(ranked: DataFrame) -> DataFrame:
    """Replace ``rank`` with a contiguous zero-based ``slot``, using one offset per partition."""
    with_sections = ranked.withColumn("section", F.shiftright("rank", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("section")) - F.col("count")
    offsets = (
        with_sections.groupBy("section")
        .count()
        .select("section", offset.alias("before"))
    )
    slot = F.col("before") + F.col("rank") % 2**_ROW_BITS
    with_slots = with_sections.join(F.broadcast(offsets), "section").withColumn(
        "slot", slot
    )
    return with_slots.drop("rank", "before")


def _compute_common_prefixes(
    slots: DataFrame, rank_tables: list[DataFrame]
) -> DataFrame:
    """Compute the LCP of adjacent suffixes by binary search for their first mismatch.

    The search starts at the first round in which their ranks differ. If the first halves of the two
    prefixes match, that length is added to the LCP and the search continues in the second halves.
    Otherwise it continues in the first halves.
    """

    def select_half(side: str) -> Column:
        return F.when(heads_match, F.col(f"{side}_tail")).otherwise(
            F.col(f"{side}_head")
        )

    heads_match = F.col("a_head") == F.col("b_head")
    previous = slots.select(
        (F.col("slot") + 1).alias("slot"), F.col("ranks").alias("previous")
    )
    matching_ranks = F.filter(
        "ranks", lambda rank, level: rank == F.get("previous", level)
    )
    neighbours = slots.join(previous, "slot", "left").withColumn(
        "level", F.size(matching_ranks)
    )
    neighbours = neighbours.withColumns(
        {"a": F.get("previous", "level"), "b": F.get("ranks", "level")}
    )
    neighbours = materialize(neighbours.drop("ranks", "previous"), "neighbours")

    # Skip the search if the suffixes differ within two symbols or the previous suffix just ends.
    is_trivial = (F.col("level") <= 1) | F.col("a").isNull()
    matched_length = F.floor(F.pow(2.0, F.col("level") - 1)).cast("int")
    columns = "slot", "section", "lcp"
    unresolved_pairs = neighbours.filter(~is_trivial).withColumn("lcp", F.lit(0))
    pairs = unresolved_pairs.limit(0)
    for level, rank_table in reversed(list(enumerate(rank_tables, start=1))):
        pairs = pairs.union(unresolved_pairs.filter(F.col("level") == level))
        for side in "ab":
            pairs = pairs.join(
                rank_table.toDF(f"{side}_head", f"{side}_tail", side), side, "left"
            )
        lcp = F.col("lcp") + F.when(heads_match, 2 ** (level - 1)).otherwise(0)
        pairs = pairs.withColumns(
            {"lcp": lcp, "a": select_half("a"), "b": select_half("b")}
        )
        pairs = pairs.select(unresolved_pairs.columns)
        if level % _LEVELS_PER_PLAN == 1:
            pairs = materialize(pairs, "neighbours")
    trivial_pairs = neighbours.filter(is_trivial).withColumn("lcp", matched_length)
    return pairs.select(*columns).union(trivial_pairs.select(*columns))
