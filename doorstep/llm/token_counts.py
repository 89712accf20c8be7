"""Count tokens per document section or field, using the tokenization of the full document.

Encoding sections separately gives different tokens than encoding the whole document. Each document
is therefore encoded once, and its tokens are joined to its sections by character span. Both are in
the same task, so the interval join is a binary search and tokens are never shuffled.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from doorstep.llm.corpus import select_id_and_text
from doorstep.llm.words import iter_chunks, encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Standard byte-level BPE pre-tokenization. Long whitespace runs are matched in blocks first, which
# gives the same tokens but keeps millions of spaces from overflowing the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"
)
PARAGRAPH_END = r"\n+"

_SPANS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    "doc_id bigint, section string, char_start bigint, char_end bigint, n_tokens double, "
    "n_crossing bigint, doc_tokens bigint"
)


class BoundaryRule(StrEnum):
    """How to assign a token that crosses a section boundary."""

    FIRST_CHARACTER = "first_character"
    LAST_CHARACTER = "last_character"
    # Assign to the side with more of the token's characters. Ties go to the earlier side.
    MAJORITY = "majority"
    # Split between both sides by character count. Only this rule produces fractional counts.
    PROPORTIONAL = "proportional"


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a byte-level BPE tokenizer, serialized in the task closure."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``.tiktoken`` file, by default from the ``TOKENIZER_DIR`` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def token_sizer(self) -> Callable[[str], np.ndarray]:
        """Build a function that encodes a text and returns the byte length of each token."""
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return lambda text: sizes[encoding.encode_to_numpy(text, disallowed_special=())]


def count_tokens_by_span(
    docs: DataFrame, vocabulary: Vocabulary, rule: BoundaryRule = BoundaryRule.MAJORITY
) -> DataFrame:
    """Count the tokens in the given spans of each text.

    Spans may overlap, nest or leave gaps. If they partition a text, their counts sum to its token
    count under every rule. Spans are clipped to the text, and null bounds default to its start or
    end. Null text is treated as empty. A document without spans gets a single span with a null name
    that covers the whole text.

    Rows are processed independently, so duplicate rows and null ids are preserved, and empty input
    produces empty output. Other columns are ignored, and special tokens are encoded as plain text.

    Args:
        docs: A DataFrame with ``doc_id``, ``text`` and ``spans``, an array of (name, start, end)
            structs. Offsets are zero-based code point positions, and the end is exclusive.

    Returns:
        One row per span with ``doc_id``, ``section`` (the span name), ``char_start``, ``char_end``,
        ``n_tokens``, ``n_crossing`` (tokens only partly inside the span) and ``doc_tokens``.
    """
    typed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", f"cast(spans AS {_SPANS_TYPE}) AS spans"
    )
    return _count_span_tokens(
        typed_docs, lambda chunk: chunk["spans"].to_pylist(), vocabulary, rule
    )


def count_tokens_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    section_end: str = PARAGRAPH_END,
    rule: BoundaryRule = BoundaryRule.MAJORITY,
) -> DataFrame:
    """Count tokens per section, splitting the text after each match of the ``section_end`` regex.

    Sections partition the text and are named by zero-based index. See ``count_tokens_by_span``.
    """
    end_pattern = re.compile(section_end)

    def split_sections(text: str) -> list[dict]:
        offsets = sorted(
            {0, len(text), *(match.end() for match in end_pattern.finditer(text))}
        )
        bounds = enumerate(pairwise(offsets))
        return [
            {"name": str(index), "start": start, "end": end}
            for index, (start, end) in bounds
        ]

    def get_spans(chunk: pa.RecordBatch) -> list[list[dict]]:
        return [split_sections(text or "") for text in chunk["text"].to_pylist()]

    return _count_span_tokens(select_id_and_text(docs), get_spans, vocabulary, rule)


def count_tokens_by_field(
    df: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: BoundaryRule = BoundaryRule.MAJORITY,
) -> DataFrame:
    """Count tokens per field after concatenating the given columns with ``separator``.

    A field's span includes its trailing separator, and null fields are treated as empty. See
    ``count_tokens_by_span``.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    spans, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        end = start + length(value) + len(separator)
        spans.append(struct(lit(name), start, end))
        start = end
    text = concat_ws(separator, *values).alias("text")
    docs = df.select("doc_id", text, array(*spans).alias("spans"))
    return count_tokens_by_span(docs, vocabulary, rule)


def _count_span_tokens(
    docs: DataFrame,
    get_spans: Callable[[pa.RecordBatch], list],
    vocabulary: Vocabulary,
    rule: BoundaryRule,
) -> DataFrame:
    apply_rule = {
        BoundaryRule.FIRST_CHARACTER: np.ceil,
        BoundaryRule.LAST_CHARACTER: np.floor,
        BoundaryRule.MAJORITY: lambda fraction: np.floor(fraction + 0.5),
        BoundaryRule.PROPORTIONAL: lambda fraction: fraction,
    }[rule]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_token_sizes = vocabulary.token_sizer()
        for chunk in iter_chunks(batches):
            texts = [text or "" for text in chunk["text"].to_pylist()]
            token_sizes = [get_token_sizes(text) for text in texts]
            token_spans = _TokenSpans.of(
                encode_utf8(chunk["text"]).values, np.concatenate(token_sizes)
            )
            doc_indices, names, starts, ends = zip(
                *_clip_spans(texts, get_spans(chunk)), strict=True
            )
            doc_indices = np.array(doc_indices)
            starts = np.array(starts)
            ends = np.array(ends)
            doc_starts = np.cumsum([0, *map(len, texts)])[doc_indices]
            start_token, start_fraction = token_spans.at(doc_starts + starts)
            end_token, end_fraction = token_spans.at(doc_starts + ends)
            counts = (
                end_token
                - start_token
                + apply_rule(end_fraction)
                - apply_rule(start_fraction)
            )
            crosses_start = start_fraction > 0
            crosses_end = end_fraction > 0
            n_crossing = np.where(
                start_token == end_token,
                crosses_end & (ends > starts),
                1 * crosses_start + crosses_end,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "section": pa.array(names, pa.string()),
                    "char_start": starts,
                    "char_end": ends,
                    "n_tokens": counts,
                    "n_crossing": n_crossing,
                    "doc_tokens": np.array(list(map(len, token_sizes)))[doc_indices],
                }
            )

    return docs.mapInArrow(count_partition, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _TokenSpans:
    """The start and end character offsets of each token in a batch of concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, utf8_bytes: np.ndarray, token_sizes: np.ndarray) -> Self:
        """Build spans from token byte lengths, appending a sentinel so every position has a token."""
        char_counts = np.cumsum(np.append(utf8_bytes, np.uint8(0)) & 0xC0 != 0x80)
        token_sizes = np.append(token_sizes, 1)
        byte_ends = np.cumsum(token_sizes)
        return cls(char_counts[byte_ends - token_sizes] - 1, char_counts[byte_ends - 1])

    def at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token ending after each position and its fraction before that position."""
        token = np.searchsorted(self.ends, positions, side="right")
        return token, (positions - self.starts[token]) / (
            self.ends[token] - self.starts[token]
        )


def _clip_spans(
    texts: list[str], spans: list
) -> Iterator[tuple[int, str | None, int, int]]:
    """Yield (text index, name, start, end) for each span, with bounds clipped to the text."""
    for index, (text, doc_spans) in enumerate(zip(texts, spans, strict=True)):
        for span in filter(None, doc_spans) if any(doc_spans or ()) else [{}]:
            start = min(max(span.get("start") or 0, 0), len(text))
            end = len(text) if span.get("end") is None else min(span["end"], len(text))
            yield index, span.get("name"), start, max(start, end)
