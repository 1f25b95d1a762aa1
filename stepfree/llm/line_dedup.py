"""Deleting the later copies of runs of lines, with built-in functions only.

Lines are replaced by ids and the suffixes of the id sequences are sorted. All copies of a run then
lie in one longest-common-prefix interval, of which the earliest stays. A line that occurs once ends
every run, so only repeated lines enter the suffix array. Texts are shuffled once, to be cut.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.functions.arrays import let, prevent_inlining
from stepfree.llm.documents import document_key, key_documents, prevent_broadcast
from stepfree.llm.suffix_array import SuffixArray
from stepfree.storage import materialize, materialize_steps

# About four words. Less than that, such as "Yes." or a closing brace, repeats by chance.
MIN_RUN_CHARS = 20

_POSITION_COLUMNS = ["sequence", "position"]
_WHITESPACE = " \t\r\x0b\x0c"


def delete_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, report: bool = True
) -> DataFrame:
    """``docs`` with the copied lines cut out of ``text``.

    A line is copied if it lies in a run of ``min_chars`` characters or more that also begins at an
    earlier place: further up, or in a document with a smaller id (null ids come last). Lines are
    compared without the ASCII white space around them, and blank ones are skipped over.

    ``report`` adds or replaces two columns: ``deleted_runs``, the maximal (first_line, last_line)
    counted from 0, and ``longest_repeat``, the most lines in a row that also stand elsewhere.
    Without it the same lines go, but suffixes need sorting only as deep as that decision looks.

    Every row stays with its other columns, even if no text does. A null text stays null. Repeated
    rows are one document, so they are cut alike and do not count as copies of each other.
    """
    if min_chars < 1:
        raise ValueError("A run has one character at least.")
    found = materialize_steps(
        lambda: _find_duplicate_runs(docs, min_chars, report), "runs"
    )
    reported = {
        "deleted_runs": F.coalesce("runs", F.array()),
        "longest_repeat": F.zeroifnull("longest_repeat"),
    }
    names = list(reported) if report else []
    joined = key_documents(docs, without=names).join(
        prevent_broadcast(found), "key", "left"
    )
    text = F.col("row.text")
    kept = F.when(F.isnull("runs"), text).otherwise(_remove_runs(text, F.col("runs")))
    cut = joined.withColumn("kept", prevent_inlining(kept))
    cut = cut.withColumn("row", F.col("row").withField("text", F.col("kept")))
    return cut.select("row.*", *(reported[name].alias(name) for name in names))


def _find_duplicate_runs(docs: DataFrame, min_chars: int, measure: bool) -> DataFrame:
    """Per document ``key``: the ``runs`` to delete, and if asked its ``longest_repeat``."""
    symbols = materialize(
        _with_shortest_runs(_find_repeated_lines(docs), min_chars), "symbols"
    )
    runs = symbols.select(*_POSITION_COLUMNS, "first_line", F.inline("runs"))
    depth = math.inf if measure else runs.agg(F.max("depth")).first()[0] or 1
    index = SuffixArray.of(symbols, depth)
    listed = F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias(
        "runs"
    )
    deleted = (
        _merged(_exclude_first_occurrences(runs, index)).groupBy("key").agg(listed)
    )
    if not measure:
        return deleted
    by_document = index.longest_repeats().groupBy(F.col("sequence.key").alias("key"))
    return by_document.agg(F.max("repeat").alias("longest_repeat")).join(
        deleted, "key", "left"
    )


def _exclude_first_occurrences(runs: DataFrame, index: SuffixArray) -> DataFrame:
    """The runs that are not the earliest of their longest-common-prefix interval."""
    earliest = F.min("place").alias("place")
    of_slot = runs.join(index.suffixes, _POSITION_COLUMNS).withColumn(
        "place", F.struct(*_POSITION_COLUMNS)
    )
    of_slot = of_slot.groupBy("slot", "depth").agg(earliest)
    originals = index.intervals(of_slot).groupBy("interval", "depth").agg(earliest)
    return runs.join(
        originals.select("place.*", "depth"), [*_POSITION_COLUMNS, "depth"], "left_anti"
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that occur more than once, each with a ``symbol`` that stands for its content."""

    def numbered(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"), F.btrim(line, F.lit(_WHITESPACE)).alias("content")
        )

    filled = F.filter(
        F.transform(F.split("text", "\n"), numbered), lambda line: line["content"] != ""
    )
    lines = docs.select(document_key().alias("key"), "text").select(
        "key", F.posexplode(filled).alias("position", "line")
    )
    lines = lines.select(
        "key",
        "position",
        "line.number",
        F.length("line.content").alias("chars"),
        F.unhex(F.md5("line.content")).alias("digest"),
    )
    lines = materialize(lines, "lines")
    repeated = lines.groupBy("digest").count().filter("count > 1")
    symbols = repeated.select("digest", F.monotonically_increasing_id().alias("symbol"))
    return (
        lines.join(materialize(symbols, "alphabet"), "digest").drop("digest").distinct()
    )


def _with_shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Put unbroken repeated lines in one ``sequence``, and list the ``runs`` to look up from each.

    These have enough characters, but not without their first and last line. Every longer run is
    covered by such runs inside it, and there are at most two for each line on average.
    """
    in_document = Window.partitionBy("key").orderBy("position")
    stretch = F.col("position") - F.row_number().over(in_document)
    lines = lines.withColumns(
        {"stretch": stretch, "total": F.sum("chars").over(in_document)}
    )
    ahead = (
        Window.partitionBy("key", "stretch")
        .orderBy("position")
        .rowsBetween(0, min_chars)
    )
    lines = lines.withColumn(
        "ahead", F.collect_list(F.struct("number", "chars", "total")).over(ahead)
    )

    def run_to(last: Column, index: Column) -> Column:
        after_first = last["total"] - F.col("total")
        is_enough = F.col("chars") + after_first >= min_chars
        is_shortest = after_first - last["chars"] < min_chars
        run = F.struct((index + 1).alias("depth"), last["number"].alias("last_line"))
        return F.when(is_enough & is_shortest, run)

    return lines.select(
        F.struct("key", "stretch").alias("sequence"),
        "position",
        "symbol",
        F.col("number").alias("first_line"),
        F.array_compact(F.transform("ahead", run_to)).alias("runs"),
    )


def _merged(runs: DataFrame) -> DataFrame:
    """Join the runs of a document that overlap or touch."""
    in_order = Window.partitionBy("key").orderBy("position", "depth")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.col("position") + F.col("depth")).over(earlier)
    return (
        runs.withColumn("key", F.col("sequence.key"))
        .withColumn("after_gap", F.col("position") > reached)
        .withColumn("merged", F.count_if("after_gap").over(in_order))
        .groupBy("key", "merged")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .drop("merged")
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def between_runs(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(runs, lambda run: run["last_line"] + 1), 0)
        ends = F.array_append(runs["first_line"], F.size(lines))
        kept = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(kept), "\n")

    return let(F.split(text, "\n"), between_runs)
