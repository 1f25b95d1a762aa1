"""Streaming byte-pair encoding (BPE) and decoding in constant memory.

Merges are applied in rank order, so later symbols in a word can change its earlier tokens. Such a
change only propagates left through merges of increasing rank, so the merge list bounds the required
lookahead (Berglund and van der Merwe, 2023). A token that ends before the lookahead is final.
"""

import codecs
import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd

from stepfree.llm.batches import sizes_to_offsets, concat_ranges

_NO_MERGE = 2**32 - 1


class MergeTransducer:
    """Encodes the base symbols of a word as BPE tokens.

    ``merges`` lists (left, right, merged) token ids in rank order.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for *_, merged in merges]
        self._pairs_by_rank = pd.Index(
            [left << 32 | right for left, right, _ in merges], "int64"
        )
        self._widths: dict[int, int] = {}
        for left, right, merged in merges:
            width = self._widths.setdefault(left, 1) + self._widths.setdefault(right, 1)
            if merged in self._widths:
                raise ValueError(
                    "Each token must come from one merge, ranked before all its uses."
                )
            self._widths[merged] = width
        self.lookahead = self._sufficient_lookahead(merges)

    def tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield each token once further input cannot change it, using a fixed-size buffer."""
        symbols = iter(symbols)
        capacity = 3 * self.lookahead + 2
        buffer = list(islice(symbols, capacity))
        while len(buffer) == capacity:
            consumed = 0
            for token in self._merge(buffer):
                end = consumed + self._widths.get(token, 1)
                if end > capacity - self.lookahead:
                    break
                yield token
                consumed = end
            buffer = [*buffer[consumed:], *islice(symbols, consumed)]
        yield from self._merge(buffer)

    def tokens_of_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a batch of words, returning a flat token array and the word offsets into it.

        Words that fit within the lookahead emit no tokens until they end, so they are merged
        together in a vectorized batch instead of being streamed.
        """
        tokens = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        is_short = sizes <= self.lookahead
        for word_idx in np.flatnonzero(~is_short):
            word = tokens[offsets[word_idx] : offsets[word_idx + 1]]
            emitted = np.fromiter(self.tokens(map(int, word)), np.int64)
            word[: len(emitted)], word[len(emitted) :] = emitted, -1
        self._merge_in_step(tokens, offsets[:-1][is_short], sizes[is_short])
        return tokens[tokens >= 0], sizes_to_offsets(tokens >= 0)[offsets]

    def _sufficient_lookahead(self, merges: Sequence[tuple[int, int, int]]) -> int:
        """Return an upper bound on the number of trailing symbols whose tokens can still change.

        ``reach[token]`` is how far back that token can start while depending on unread input. If
        the right side of a merge depends on unread input, so do its left side and its result. The
        lookahead also covers the widest token, so a full buffer always emits at least one token.
        """
        reach = dict.fromkeys(self._widths, 0)
        for left, right, merged in merges:
            reach[left] = reach[merged] = max(
                reach[left], reach[right] + self._widths[left]
            )
        return max([1, *reach.values(), *self._widths.values()])

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        tokens: list[int | None] = [*symbols, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
        heap = sorted((rank, pos) for pos, rank in pair_ranks if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = self._merged[rank], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((tokens[left], tokens[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]

    def _merge_in_step(
        self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Run a vectorized ``_merge`` in place on slices of ``tokens``. Freed slots become -1."""
        merged = np.array(self._merged, np.int64)
        positions = concat_ranges(starts, sizes)
        word_ids = np.repeat(starts, sizes)
        while len(positions):
            ids = tokens[positions]
            ranks = self._pairs_by_rank.get_indexer(
                ids << 32 | np.roll(ids, -1)
            ).astype(np.uint32)
            offsets = np.flatnonzero(np.diff(word_ids, prepend=-1) > 0)
            ranks[offsets - 1] = _NO_MERGE
            best = np.minimum.reduceat(ranks, offsets).repeat(
                np.diff(offsets, append=len(ranks))
            )
            is_active = best != _NO_MERGE
            matches = is_active & (ranks == best)
            matches = np.flatnonzero(matches & ~np.roll(matches, 1))
            tokens[positions[matches]], tokens[positions[matches + 1]] = (
                merged[ranks[matches]],
                -1,
            )
            is_active[matches + 1] = False
            remaining = np.flatnonzero(is_active)
            positions = positions[remaining]
            word_ids = word_ids[remaining]


class StreamingDetokenizer:
    """Incrementally decodes token bytes into text.

    The only state is an incomplete UTF-8 sequence (at most three bytes) and whether the first token
    has been seen. ``separator`` prefixes every token's bytes and is stripped from the first token.
    """

    def __init__(self, separator: bytes = b""):
        self._skip = len(separator)
        self._unfinished = b""

    def feed(self, token_bytes: bytes) -> str:
        """Return the characters completed by these bytes, replacing invalid UTF-8 with U+FFFD."""
        data = self._unfinished + token_bytes[self._skip :]
        if token_bytes:
            self._skip = 0
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        pending, self._unfinished = self._unfinished, b""
        return pending.decode("utf-8", "replace")
