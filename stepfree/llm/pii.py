"""PII detection and redaction. Rows are processed within their partitions, without a shuffle.

Regex patterns detect standard formats. A semi-Markov CRF tags the passages around potential PII
and adds what the patterns miss: nonstandard formats, adjacent values that run together, and
entity types that can only be identified from context.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.llm.batches import WorkerCached, train_on_executor, apply_text_udf
from stepfree.llm.documents import sample_by_hash, with_struct_fields
from stepfree.llm.pii_examples import Example, generate_synthetic_examples
from stepfree.llm.pii_features import Passage
from stepfree.llm.pii_patterns import pattern_spans
from stepfree.llm.span_crf import SemiMarkovCrf

# Every entity contains or follows an anchor and lies within ANCHOR_CONTEXT_CHARS of it.
ANCHOR = r"[0-9@]+|[\[(]at[\])]|(?:Mr|Mrs|Ms|Dr)\. "
ANCHOR_CONTEXT_CHARS = 64

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)

type Span = tuple[str, int, int, bool]


@dataclass(frozen=True)
class PiiTagger:
    """A CRF and the mapping from its labels to PII kinds."""

    kinds: list[str | None]
    crf: SemiMarkovCrf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "PiiTagger":
        """Train on passages whose entities align with token boundaries and fit the span limits."""
        kinds = [None, *sorted({span[0] for _, spans in examples for span in spans})]
        lattices = [_build_lattice(text, spans, kinds) for text, spans in examples]
        return cls(kinds, SemiMarkovCrf.untrained(len(kinds)).fit(lattices))

    def spans(self, text: str) -> list[Span]:
        """Return the regex matches, followed by CRF entities not contained in any of them."""
        regex_spans = pattern_spans(text)
        starts, ends = zip((-1, -1), *sorted(span[1:] for span in regex_spans))
        max_ends = list(accumulate(ends, max))
        crf_spans = [
            e
            for e in self.entities(text)
            if max_ends[bisect_right(starts, e[1]) - 1] < e[2]
        ]
        return [(*span, True) for span in regex_spans] + [
            (*span, False) for span in crf_spans
        ]

    def entities(self, text: str) -> Iterator[tuple[str, int, int]]:
        for start, end in _find_anchor_windows(text):
            passage = Passage(text[start:end])
            starts = (start + passage.starts).tolist()
            ends = (start + passage.ends).tolist()
            for token_start, token_stop, label in self.crf.decode(
                len(passage), passage.blocks()
            ):
                yield self.kinds[label], starts[token_start], ends[token_stop - 1]

    def spans_of_all(self, texts: pa.Array) -> list[list[Span]]:
        anchor_mask = pc.match_substring_regex(texts, ANCHOR).to_pylist()
        return [
            self.spans(text.as_py()) if has_anchor else []
            for text, has_anchor in zip(texts, anchor_mask)
        ]


def fit_pii_tagger(docs: DataFrame, n_examples: int = 3000) -> PiiTagger:
    """Train on synthetic PII embedded in phrases from at most ``n_examples`` documents."""

    def train(sample: pa.Table) -> tuple:
        phrases = {phrase.strip() for phrase in sample["phrase"].to_pylist() if phrase}
        tagger = PiiTagger.fit(generate_synthetic_examples(sorted(phrases), n_examples))
        return tagger.kinds, tagger.crf.weights, tagger.crf.transitions

    phrase_col = F.regexp_extract("text", r"(?:[\p{L}.,]{1,30}+ ){12}", 0)
    rows = docs.select(F.xxhash64("text").alias("draw"), phrase_col.alias("phrase"))
    kinds, *crf_params = train_on_executor(
        sample_by_hash(rows, F.col("draw"), n_examples), train
    )
    return PiiTagger(kinds, SemiMarkovCrf(*crf_params))


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a ``pii`` column with the (kind, start, end, by_pattern) spans found in the full text.

    Offsets are zero-based code points with an exclusive end. Null and empty texts have no spans.
    Rows are processed independently, including duplicates. An existing ``pii`` column is replaced.
    """
    cached_tagger = WorkerCached(docs.sparkSession, lambda: tagger)

    def find_spans(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                cached_tagger.value.spans_of_all(texts), pa.list_(_SPAN_ARROW_TYPE)
            )
        ]

    return with_struct_fields(docs, apply_text_udf(find_spans, f"pii {_SPANS_SCHEMA}"))


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span ``find_pii`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. Null text stays null,
    and all other columns are unchanged.
    """
    cached_tagger = WorkerCached(docs.sparkSession, lambda: tagger)

    def redact(texts: pa.Array) -> list[pa.Array]:
        tagged_texts = zip(texts, cached_tagger.value.spans_of_all(texts))
        replacements = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in tagged_texts
        ]
        return [pc.coalesce(pa.array(replacements, texts.type), texts)]

    redacted = apply_text_udf(redact, "text string")["text"]
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def _build_lattice(
    text: str, spans: list[tuple[str, int, int]], kinds: list[str | None]
) -> tuple:
    """Return a passage's candidate segments and its entities as labelled token ranges."""
    passage = Passage(text)
    starts = passage.starts.tolist()
    ends = passage.ends.tolist()
    entities = [
        (starts.index(start), ends.index(end) + 1, kinds.index(kind))
        for kind, start, end in spans
    ]
    return passage.segments(0, len(passage)), entities


def _find_anchor_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) context windows around anchors, merging any that overlap."""
    start = end = None
    for anchor in re.finditer(ANCHOR, text):
        if end is None or anchor.start() - ANCHOR_CONTEXT_CHARS > end:
            if end is not None:
                yield start, end
            start = max(anchor.start() - ANCHOR_CONTEXT_CHARS, 0)
        end = anchor.end() + ANCHOR_CONTEXT_CHARS
    if end is not None:
        yield start, end


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
