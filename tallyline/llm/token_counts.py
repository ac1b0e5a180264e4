"""Count tokens per field or section, tokenizing each full document once.

Tokenizing sections separately would miscount tokens that cross a boundary. Instead, each token is
mapped back to its character span, the spans are interval-joined to the sections, and tokens that
cross a boundary are allocated by a configurable rule.
"""

import base64
import re
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    get_list_offsets,
    sizes_to_offsets,
    raw_bytes,
    offsets_to_row_indices,
    is_utf8_char_start,
    build_struct_lists,
)
from tallyline.llm.documents import sanitize_text
from tallyline.llm.tasks import with_kernel_columns
from tallyline.llm.vocabularies import read_vocabulary

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Standard byte-level BPE pre-tokenization. Whitespace is matched 65,536 characters at a time,
# because the regex engine overflows its stack on much longer runs.
SPLIT_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"
)

# Each rule maps a token's span to the character range used to allocate it to sections.
ALLOCATION_RULES = {
    "first": lambda start, end: (start, start + 1),
    "middle": lambda start, end: ((start + end - 1) // 2, (start + end + 1) // 2),
    "last": lambda start, end: (end - 1, end),
    "proportional": lambda start, end: (start, end),
}
SECTION_FIELDS = "name: string, start: long, end: long"
COUNTS_SCHEMA = f"n_tokens long, sections array<struct<{SECTION_FIELDS}, tokens: double, n_crossing: long>>"


def load_encoding(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from a file with one base64 token and its rank per line."""
    entries = map(bytes.split, read_vocabulary(path, DEFAULT_RANKS_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def join_fields(df: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Concatenate fields into ``text`` (nulls as empty) and record their spans in ``sections``."""
    values = [sanitize_text(name) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *values)
    return df.withColumns({"text": text, "sections": F.array(*sections)})


def count_tokens(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    sections: str | None = None,
    rule: str = "first",
    section_end: str = r"\n+",
) -> DataFrame:
    """Add ``n_tokens`` for the full ``text`` and ``sections`` with per-section token counts.

    ``sections`` names an array column of ``(name, start, end)`` in code points, end exclusive.
    Sections may overlap or leave gaps. If omitted, the text is split into unnamed sections after
    each match of ``section_end``, which gives paragraphs by default.

    Each section gets ``tokens`` and ``n_crossing``, the number of tokens that cross its boundaries.
    ``rule`` assigns such a token to the section containing its "first", "middle" or "last"
    character, or splits it by character overlap ("proportional"). If the sections cover the text
    without gaps or overlaps, their counts sum to ``n_tokens``.

    Null and empty texts have no tokens or paragraphs. Sections are clipped to the text, and a null
    start or end defaults to that of the text. A null array, or a section that ends before it
    starts, is treated as empty. Rows are counted independently and never truncated. Other columns
    are preserved.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}.")
    token_bytes = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        token_bytes[encoding.encode_single_token(token)] = len(token)
    kernel = partial(_count_section_tokens, encoding, token_bytes, rule)
    if sections is None:
        return with_kernel_columns(
            docs,
            [sanitize_text()],
            lambda texts: kernel(texts, _split_sections(texts, section_end)),
            COUNTS_SCHEMA,
        )
    sections_col = F.col(sections).cast(f"array<struct<{SECTION_FIELDS}>>")
    return with_kernel_columns(
        docs, [sanitize_text(), sections_col], kernel, COUNTS_SCHEMA
    )


def _split_sections(texts: pa.Array, section_end: str) -> pa.Array:
    def find_spans(text: str) -> list[tuple]:
        bounds = {
            0,
            len(text),
            *(match.end() for match in re.finditer(section_end, text)),
        }
        return [(None, start, end) for start, end in pairwise(sorted(bounds))]

    section_type = pa.struct(
        {"name": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    return pa.array(map(find_spans, texts.to_pylist()), pa.list_(section_type))


def _count_section_tokens(
    encoding: tiktoken.Encoding,
    token_bytes: np.ndarray,
    rule: str,
    texts: pa.Array,
    sections: pa.Array,
) -> tuple[list[int], pa.Array]:
    """Count tokens per text and section, using character offsets into the concatenated texts."""
    token_ids = [
        encoding.encode_to_numpy(text, disallowed_special=())
        for text in texts.to_pylist()
    ]
    byte_offsets = sizes_to_offsets(token_bytes[np.concatenate(token_ids)])
    cumulative_chars = np.cumsum(is_utf8_char_start(raw_bytes(texts)[0]))
    token_spans = (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )

    offsets = get_list_offsets(sections)
    names, starts, ends = sections.flatten().flatten()
    lengths = pc.utf8_length(texts).to_numpy()
    rows = offsets_to_row_indices(offsets)
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, lengths[rows])
    ends = np.clip(ends.fill_null(int(lengths.max())).to_numpy(), starts, lengths[rows])
    text_starts = sizes_to_offsets(lengths)[rows]
    counts, n_crossing = _allocate_tokens(
        rule, token_spans, starts + text_starts, ends + text_starts
    )
    return [len(ids) for ids in token_ids], build_struct_lists(
        offsets,
        name=names,
        start=starts,
        end=ends,
        tokens=counts,
        n_crossing=n_crossing,
    )


def _allocate_tokens(
    rule: str,
    token_spans: tuple[np.ndarray, np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to sections and return the token and boundary-crossing counts.

    Tokens are sorted, so only a section's first and last tokens can cross its boundaries.
    """
    token_starts, token_ends = token_spans
    first_idx = token_ends.searchsorted(starts, side="right")
    n_overlaps = np.where(ends > starts, token_starts.searchsorted(ends) - first_idx, 0)
    counts = np.maximum(n_overlaps - 2, 0).astype(float)
    n_crossing = np.zeros(len(starts), np.int64)
    for edge_idx, mask in (
        (first_idx, n_overlaps > 0),
        (first_idx + n_overlaps - 1, n_overlaps > 1),
    ):
        start = token_starts[edge_idx[mask]]
        end = token_ends[edge_idx[mask]]
        n_crossing[mask] += (start < starts[mask]) | (end > ends[mask])
        start, end = ALLOCATION_RULES[rule](start, end)
        overlap_chars = np.minimum(end, ends[mask]) - np.maximum(start, starts[mask])
        counts[mask] += np.maximum(overlap_chars, 0) / (end - start)
    return counts, n_crossing
