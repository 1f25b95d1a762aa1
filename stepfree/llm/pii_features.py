"""Candidate segment generation and span-level feature extraction for the PII tagger."""

import re
from collections.abc import Iterator

import numpy as np
import xxhash

from stepfree.llm.batches import sizes_to_offsets, concat_ranges, mix_hashes
from stepfree.llm.pii_patterns import luhn_sum
from stepfree.llm.span_crf import FEATURE_BITS, Segments

# Maximum number of tokens and internal whitespace gaps in an entity.
MAX_TOKENS = 16
MAX_GAPS = 7

_TOKEN = re.compile(r"[^\W_]+|\S")
_HEX = re.compile("[0-9a-f]+")
_MAX_NUMBER_LENGTH = 24
_BLOCK_TOKENS = 512
_HASH_BASE = 0x9E3779B97F4A7C15


class Passage:
    """Text tokenized into alphanumeric runs and individual non-whitespace symbols."""

    def __init__(self, text: str):
        matches = list(_TOKEN.finditer(text))
        self.starts = np.array([token.start() for token in matches], int)
        self.ends = np.array([token.end() for token in matches], int)
        self._text = text

    def __len__(self) -> int:
        return len(self.starts)

    def blocks(self) -> Iterator[Segments]:
        for start in range(0, len(self), _BLOCK_TOKENS):
            yield self.segments(start, min(start + _BLOCK_TOKENS, len(self)))

    def segments(self, start: int, stop: int) -> Segments:
        """Return the candidate segments whose last token is in ``[start, stop)``."""
        # Include two context tokens on each side, padding with empty tokens outside the passage.
        offset = max(start - MAX_TOKENS, 0) - 2
        tokens, gap_types = zip(*map(self._token, range(offset, stop + 2)))
        gaps = np.array(gap_types)
        ends = np.arange(start + 1, stop + 1)
        counts = np.minimum(ends, MAX_TOKENS)
        a = concat_ranges(ends - counts, counts) - offset
        b = np.repeat(ends, counts) - offset
        gaps_before = sizes_to_offsets(gaps > 0)
        within_gap_limit = gaps_before[b] - gaps_before[a + 1] <= MAX_GAPS
        a, b = a[within_gap_limit], b[within_gap_limit]
        can_end = np.array([token.isalnum() for token in tokens])
        can_start = can_end | [token in ("+", "(") for token in tokens]
        return Segments(
            a + offset,
            b + offset,
            can_start[a] & can_end[b - 1],
            _extract_span_features(tokens, gaps, a, b),
        )

    def _token(self, index: int) -> tuple[str, int]:
        """Return a token and its preceding gap type: none (0), whitespace (1) or newline (2)."""
        if not 0 <= index < len(self):
            return "", 1
        start = self.starts[index]
        gap = self._text[self.ends[index - 1] : start] if index else " "
        return self._text[start : self.ends[index]], bool(gap) + ("\n" in gap)


def _extract_span_features(
    tokens: tuple[str, ...], gaps: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return a row of hashed feature indices for each token span ``[a, b)``."""
    token_features = np.array(
        [_extract_token_features(token) for token in tokens], np.uint64
    ).T
    word, fine, coarse, punct_shape = token_features[:4]
    digit_counts, has_letter, is_at, over_255, luhn_even, luhn_odd = token_features[
        4:
    ].astype(int)
    has_gap = (gaps > 0).astype(np.uint64)

    def sum_spans(values: np.ndarray, start: np.ndarray = a) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[b] - prefix_sums[start]

    powers = np.cumprod(np.full(len(tokens) + 1, _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(tokens) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )

    def hash_spans(shapes: np.ndarray) -> np.ndarray:
        """Hash each span's token shapes and internal gaps using a rolling hash of the passage."""
        prefix_hashes = np.cumsum(mix_hashes(shapes + has_gap) * powers[:-1])
        return shapes[a] + (prefix_hashes[b - 1] - prefix_hashes[a]) * inverses[a]

    # Luhn doubles a digit when an odd number of digits follow it within the span.
    prefix_parity = np.cumsum(digit_counts) % 2
    luhn_sums = [
        sum_spans(np.where(prefix_parity == parity, luhn_even, luhn_odd))
        for parity in (0, 1)
    ]
    passes_luhn = np.choose(prefix_parity[b - 1], luhn_sums) % 10 == 0
    n_digits = sum_spans(digit_counts)
    n_words = sum_spans(has_letter)
    n_gaps = sum_spans(gaps > 0, a + 1)
    fine_span_shape = hash_spans(fine)
    coarse_span_shape = hash_spans(coarse)
    context_word = np.where(has_letter[a - 1], word[a - 1], word[a - 2])
    feature_templates = [
        (b - a,),
        (fine_span_shape,),
        (coarse_span_shape,),
        (hash_spans(punct_shape),),
        (coarse_span_shape, sum_spans(over_255) > 0),
        (n_digits, n_words > 0),
        (passes_luhn, (n_digits >= 13) & (n_digits <= 19), n_words > 0),
        (passes_luhn, fine_span_shape),
        (sum_spans(is_at), n_gaps),
        (n_words, n_gaps, n_digits > 0),
        (sum_spans(gaps == 2, a + 1) > 0,),
        (fine[a], fine[b - 1]),
        (np.where(has_letter[b - 1], word[b - 1], fine[b - 1]),),
        (context_word,),
        (context_word, coarse_span_shape),
        (has_gap[a], coarse[a - 1], has_gap[a - 1]),
        (has_gap[b], coarse[b], has_gap[b + 1]),
    ]
    hashes = np.empty((len(a), len(feature_templates)), np.uint64)
    for index, parts in enumerate(feature_templates):
        terms = (part.astype(np.uint64) * power for part, power in zip(parts, powers))
        hashes[:, index] = index + sum(terms)
    return (mix_hashes(hashes) >> (64 - FEATURE_BITS)).astype(np.int32)


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return hashes of a token and its three shapes (fine to coarse), then additive features."""
    is_number = token.isascii() and token.isdigit()
    digits = token[:_MAX_NUMBER_LENGTH] if is_number else ""
    if is_number:
        fine, coarse = f"9:{len(digits)}", "9"
    elif token.isalpha():
        fine = coarse = "Aa" if token.istitle() else "A" if token.isupper() else "a"
    elif token.isalnum():
        coarse = "hex" if _HEX.fullmatch(token) else "A9" if token.isupper() else "a9"
        fine = f"{coarse}:{min(len(token), 40)}:{token[2:].isdigit()}"
    else:
        fine = coarse = token
    forms = token.lower(), fine, coarse, "w" if token.isalnum() else token
    return (
        *(xxhash.xxh3_64_intdigest(form.encode()) for form in forms),
        len(digits),
        token.isalnum() and not is_number,
        token == "@",
        is_number and int(digits) > 255,
        luhn_sum(digits) if digits else 0,
        luhn_sum(digits + "0") if digits else 0,
    )
