"""Array helpers that operate within a single row and require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive expression
    referenced there is re-evaluated for every array element.
    """
    return F.transform(F.array(value), body)[0]


def prevent_inlining(value: Column) -> Column:
    """Force ``value`` to be evaluated once per row, in the projection that selects it.

    Spark would otherwise inline the expression into downstream filters and lambdas that use it.
    """
    return F.explode(F.array(value))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract ``group`` from each non-overlapping match of ``pattern``, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def grouped_by_key(entries: Column) -> Column:
    """Group an array of structs whose first field is ``key`` into one sorted array per key."""

    def split_groups(sorted_entries: Column) -> Column:
        def get_group_end(entry: Column, index: Column) -> Column:
            next_index = index + 1
            return F.when(
                ~entry["key"].eqNullSafe(F.get(sorted_entries, next_index)["key"]),
                next_index,
            )

        def slice_groups(ends: Column) -> Column:
            starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.slice(sorted_entries, start + 1, end - start),
            )

        return let(
            F.array_compact(F.transform(sorted_entries, get_group_end)), slice_groups
        )

    return let(F.sort_array(entries), split_groups)
