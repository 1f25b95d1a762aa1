"""Compact MinHash fingerprints for estimating text similarity.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum
hash per bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and the low bits
of each bin are packed. Only row-level built-in functions are used, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.functions.arrays import let
from stepfree.llm.documents import sanitize_text, with_struct_fields
from stepfree.llm.packed_bits import SignatureShape

SHAPE = SignatureShape(minima=256, bits=4)
SHINGLE_WORDS = 5

# The high bits of a hash are its bin index. This many low bits order the hashes within the bin.
_ORDER_BITS = 40
_BIN_END_MARKER = 2**_ORDER_BITS - 1
_DIRECT_PROBES = 24


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    shape: SignatureShape = SHAPE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add or replace ``output_col`` with the full text's packed fingerprint, an array of longs.

    Compare fingerprints with ``shape.similarity``. Words are split on ASCII whitespace and are
    case-sensitive. A text with fewer than ``shingle_words`` words forms one shingle, so null, empty
    and blank texts share a fingerprint. Rows, including duplicates, are processed independently.
    """
    bins = _bin_minima(
        _shingle_hashes(sanitize_text(text_col), shingle_words, shape.minima),
        shape.minima,
    )
    dense = F.transform(
        let(bins, lambda minima: _densify(minima, shape.minima)), _rehash_low_bits
    )
    packed = let(dense, lambda minima: _pack_signature(minima, shape))
    return with_struct_fields(docs, F.struct(packed.alias(output_col)))


def as_hex(fingerprint: Column | str) -> Column:
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))


def _shingle_hashes(text: Column, width: int, num_bins: int) -> Column:
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        return F.transform(
            starts,
            lambda i: F.pmod(
                F.xxhash64(F.slice(tokens, i, width)), num_bins << _ORDER_BITS
            ),
        )

    return let(words, hash_shingles)


def _bin_minima(hashes: Column, num_bins: int) -> Column:
    """Return each bin's minimum hash, or null if empty. End markers keep empty bins in position."""
    bin_ids = F.sequence(F.lit(0).cast("long"), F.lit(num_bins - 1))
    markers = F.transform(
        bin_ids, lambda number: F.shiftleft(number, _ORDER_BITS) + _BIN_END_MARKER
    )

    def take_first_per_bin(sorted_hashes: Column) -> Column:
        def is_bin_start(value: Column, i: Column) -> Column:
            return (i == 0) | (
                value.bitwiseXOR(F.get(sorted_hashes, i - 1)) > _BIN_END_MARKER
            )

        return F.filter(sorted_hashes, is_bin_start)

    minima = let(F.sort_array(F.concat(hashes, markers)), take_first_per_bin)
    return F.transform(
        minima, lambda least: F.when(least % 2**_ORDER_BITS != _BIN_END_MARKER, least)
    )


def _densify(minima: Column, num_bins: int) -> Column:
    """Fill each empty bin from the first non-empty bin in its probe sequence.

    A bin's sequence is the same for all texts: a fixed number of hashed probes, then all bins in
    hashed order. This guarantees a match even if only one bin is non-empty.
    """

    def fill_empty_bins(non_empty: Column) -> Column:
        def fill_bin(bin_min: Column, number: Column) -> Column:
            def with_probe_order(least: Column) -> Column:
                probe_order = F.xxhash64(number, F.shiftright(least, _ORDER_BITS))
                return F.struct(probe_order, least.alias("least"))

            probes = (
                F.pmod(F.hash(number, F.lit(n)), num_bins)
                for n in range(_DIRECT_PROBES)
            )
            fallback = F.array_min(F.transform(non_empty, with_probe_order))["least"]
            return F.coalesce(
                bin_min, *(F.get(minima, probe) for probe in probes), fallback
            )

        return F.transform(minima, fill_bin)

    return let(F.array_compact(minima), fill_empty_bins)


def _rehash_low_bits(least: Column, number: Column) -> Column:
    """Rehash a copied minimum with its new bin index to avoid correlated collisions across bins."""
    is_copy = F.shiftright(least, _ORDER_BITS) != number
    return F.when(
        is_copy, F.xxhash64(least, number).bitwiseAND(_BIN_END_MARKER)
    ).otherwise(least)


def _pack_signature(minima: Column, shape: SignatureShape) -> Column:
    def pack_word(number: Column) -> Column:
        return F.aggregate(
            F.slice(minima, number * shape.per_word + 1, shape.per_word),
            F.lit(0).cast("long"),
            lambda acc, least: F.shiftleft(acc, shape.bits).bitwiseOR(
                least % 2**shape.bits
            ),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(shape.words - 1)), pack_word)
