"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels segments rather than tokens, so features can cover an entire candidate span.
Dynamic programming over segments of bounded length chooses boundaries and labels jointly.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 18
# Label 0 marks a single token that belongs to no entity.
OUTSIDE = 0
_MASKED_SCORE = -1e9


@dataclass(frozen=True)
class Segments:
    """Candidate token spans [``starts``, ``ends``) with hashed ``features``, sorted by end.

    Every token must appear as a single-token segment. Only ``eligible`` segments can be entities.
    """

    starts: np.ndarray
    ends: np.ndarray
    eligible: np.ndarray
    features: np.ndarray

    def by_end(self) -> Iterable[tuple[int, slice]]:
        bounds = np.searchsorted(
            self.ends, np.arange(self.ends[0], self.ends[-1] + 2)
        ).tolist()
        return enumerate(map(slice, bounds, bounds[1:]), int(self.ends[0]))


@dataclass
class SemiMarkovCrf:
    """A semi-Markov CRF with one weight per (feature, label) pair and one per label transition."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, labels: int) -> "SemiMarkovCrf":
        return cls(
            np.zeros((2**FEATURE_BITS, labels), np.float32), np.zeros((labels, labels))
        )

    def fit(
        self,
        examples: Sequence[tuple[Segments, list[tuple[int, int, int]]]],
        epochs: int = 2,
        learning_rate: float = 0.4,
        seed: int = 1,
    ) -> "SemiMarkovCrf":
        """Maximise the likelihood of (start, end, label) entities by stochastic gradient ascent."""
        rng = np.random.default_rng(seed)
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for step, example_index in enumerate(order):
            segments, entities = examples[example_index]
            observed, observed_transitions = self._observed(segments, entities)
            expected, expected_transitions = self.marginals(segments)
            step_size = learning_rate * (1 - step / len(order))
            update = (step_size * (observed - expected)).astype(np.float32)
            update[:, OUTSIDE] = 0
            update_mask = np.abs(update).max(axis=1) > 1e-5
            np.add.at(
                self.weights, segments.features[update_mask], update[update_mask, None]
            )
            self.transitions += (
                step_size
                / segments.ends[-1]
                * (observed_transitions - expected_transitions)
            )
        return self

    def decode(
        self, num_tokens: int, blocks: Iterable[Segments]
    ) -> list[tuple[int, int, int]]:
        """Return the (start, end, label) entities of the best segmentation by Viterbi decoding.

        Candidates are streamed in blocks ordered by end position, so the candidates of a long text
        are never all in memory at once.
        """
        labels = np.arange(len(self.transitions))
        entry_scores = np.empty((num_tokens + 1, len(labels)))
        entry_scores[0] = best_scores = self.transitions[OUTSIDE]
        best_starts, prev_labels = (
            np.zeros(entry_scores.shape, dtype) for dtype in (np.int32, np.int8)
        )
        for segments in blocks:
            scores = self.scores(segments)
            for end, rows in segments.by_end():
                starts = segments.starts[rows]
                path_scores = entry_scores[starts] + scores[rows]
                best_rows = path_scores.argmax(axis=0)
                best_starts[end], best_scores = (
                    starts[best_rows],
                    path_scores[best_rows, labels],
                )
                transition_scores = best_scores[:, None] + self.transitions
                prev_labels[end], entry_scores[end] = transition_scores.argmax(
                    axis=0
                ), transition_scores.max(axis=0)
        entities = []
        end = num_tokens
        label = int(best_scores.argmax())
        while end > 0:
            start = int(best_starts[end, label])
            if label != OUTSIDE:
                entities.append((start, end, label))
            end, label = start, int(prev_labels[start, label])
        return entities[::-1]

    def scores(self, segments: Segments) -> np.ndarray:
        scores = self.weights[segments.features].sum(axis=1).astype(float)
        scores[~segments.eligible] = _MASKED_SCORE
        scores[:, OUTSIDE] = np.where(
            segments.ends - segments.starts == 1, 0, _MASKED_SCORE
        )
        return scores

    def marginals(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Compute (segment, label) marginals and expected transition counts by forward-backward."""
        logsumexp = np.logaddexp.reduce
        num_tokens = segments.ends[-1]
        scores = self.scores(segments)
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, num_tokens + 1, len(self.transitions)), _MASKED_SCORE
        )
        alpha_end[0, OUTSIDE], alpha_start[0], beta_end[num_tokens] = (
            0,
            self.transitions[OUTSIDE],
            0,
        )
        groups = list(segments.by_end())
        for end, rows in groups:
            alpha_end[end] = logsumexp(
                alpha_start[segments.starts[rows]] + scores[rows]
            )
            alpha_start[end] = logsumexp(alpha_end[end][:, None] + self.transitions)
        for end, rows in reversed(groups):
            starts = segments.starts[rows]
            beta_start[starts] = np.logaddexp(
                beta_start[starts], scores[rows] + beta_end[end]
            )
            beta_end[end - 1] = logsumexp(
                self.transitions + beta_start[end - 1], axis=1
            )
        log_z = logsumexp(alpha_end[num_tokens])
        segment_probs = np.exp(
            alpha_start[segments.starts] + scores + beta_end[segments.ends] - log_z
        )
        transition_probs = np.exp(
            alpha_end[:-1, :, None] + self.transitions + beta_start[:-1, None] - log_z
        )
        return segment_probs, transition_probs.sum(axis=0)

    def _observed(
        self, segments: Segments, entities: list[tuple[int, int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed counts for the segmentation of ``entities``, shaped as ``marginals``."""
        segment_counts = np.zeros((len(segments.starts), len(self.transitions)))
        transition_counts = np.zeros_like(self.transitions)
        row_by_span = {
            span: i
            for i, span in enumerate(
                zip(segments.starts.tolist(), segments.ends.tolist())
            )
        }
        entity_by_start = {start: (end, label) for start, end, label in entities}
        start, prev_label = 0, OUTSIDE
        while start < segments.ends[-1]:
            end, label = entity_by_start.get(start, (start + 1, OUTSIDE))
            segment_counts[row_by_span[start, end], label] = 1
            transition_counts[prev_label, label] += 1
            start, prev_label = end, label
        return segment_counts, transition_counts
