"""Quality filters for repetitive text, based on a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array and form a longest common prefix (LCP)
interval. The deepest interval containing a suffix therefore gives the longest repeat starting at
that position. The union of those spans is the repeated content of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from daybeam.llm.blocks import (
    Tokens,
    to_list_array,
    sizes_to_offsets,
    split_words,
    with_batch_metrics,
)
from daybeam.llm.columns import WORD_PATTERN, named, sanitize_text
from daybeam.schemas import LONG, build_schema

_SYMBOL_PATTERN = r"[#*$%&|<>]"

QUALITY_METRICS_SCHEMA = build_schema(
    n_words=LONG,
    word_chars=LONG,
    n_symbols=LONG,
    n_dup_lines=LONG,
    n_repeat_words=LONG,
    n_covered_words=LONG,
    longest_repeat=LONG,
    repeat_spans=ArrayType(build_schema(start=LONG, stop=LONG)),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter. Lengths are in words."""

    min_words: int = 20
    window: int = 8
    """The base rule counts the words in windows of this length that occur at least twice."""
    max_window_percent: int = 30
    min_repeat: int = 4
    """Shorter repeats are treated as normal phrasing and do not count toward coverage."""
    max_covered_percent: int = 50
    max_repeat: int = 200


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix in sorted order. The last symbol must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007): each round sorts only the remaining ties.
    """
    size = len(symbols)
    suffix_order = np.arange(size)
    tied_indices = np.arange(size)
    ranks = np.zeros(size, np.int64)
    keys, prefix_len = symbols, 1
    while len(tied_indices):
        key_order = np.argsort(keys)
        suffixes = suffix_order[tied_indices[key_order]]
        keys = keys[key_order]
        suffix_order[tied_indices] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(tied_indices * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_order


def lcp_array(symbols: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_order` with its predecessor.

    Only left-maximal matches are computed directly. Every other match ends at the same index as the
    match one position earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    starts = np.arange(len(suffix_order))
    predecessors = np.empty_like(suffix_order)
    predecessors[suffix_order] = np.roll(suffix_order, 1)
    is_left_maximal = (symbols == symbols[predecessors]) & (
        np.roll(symbols, 1) != symbols[predecessors - 1]
    )
    ends = starts.copy()
    active = np.flatnonzero(is_left_maximal)
    width = 2
    while len(active):
        indices = ends[active, None] + np.arange(width)
        predecessor_indices = indices + (predecessors[active] - active)[:, None]
        matches = symbols.take(indices, mode="clip") == symbols.take(
            predecessor_indices, mode="clip"
        )
        all_match = matches.all(axis=1)
        ends[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match]
        width = min(2 * width, 1 + len(suffix_order) // (1 + len(active)))
    return (np.maximum.accumulate(ends) - starts)[suffix_order]


def _longest_repeats(words: Tokens) -> np.ndarray:
    """Return the longest repeat length starting at each word, plus a 0 for each text's end sentinel."""
    alphabet_size = len(words.distinct) + 1
    # Give each text a disjoint symbol range, so a block needs only one suffix array and matches
    # never cross texts.
    symbols = np.repeat(np.arange(len(words.sizes)) * alphabet_size, words.sizes + 1)
    symbols[np.arange(len(words.codes)) + words.owners] += words.codes + 1
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)
    repeat_lengths = np.empty_like(suffix_order)
    repeat_lengths[suffix_order] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by a repeat of at least `min_length` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines.distinct, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_duplicate = has_word[lines.codes]
    _, first_indices = np.unique(
        lines.owners * len(lines.distinct) + lines.codes, return_index=True
    )
    is_duplicate[first_indices] = False
    return lines.totals(is_duplicate)


def _compute_quality_metrics(texts: pa.Array, rules: QualityRules) -> dict[str, object]:
    words = split_words(texts)
    repeat_lengths = _longest_repeats(words)
    text_offsets = sizes_to_offsets(words.sizes + 1)[:-1]
    is_covered = _repeat_coverage_mask(repeat_lengths, rules.min_repeat)
    span_bounds = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2)
    text_indices = np.searchsorted(text_offsets, span_bounds[:, 0], side="right") - 1
    spans = pa.StructArray.from_arrays(
        list(span_bounds.T - text_offsets[text_indices]), ["start", "stop"]
    )
    return {
        "n_words": words.sizes,
        "word_chars": words.totals(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": np.add.reduceat(
            _repeat_coverage_mask(repeat_lengths, rules.window),
            text_offsets,
            dtype=np.int64,
        ),
        "n_covered_words": np.add.reduceat(is_covered, text_offsets, dtype=np.int64),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, text_offsets),
        "repeat_spans": to_list_array(
            spans, np.bincount(text_indices, minlength=len(texts))
        ),
    }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row, without a shuffle.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`) and
      `n_dup_lines` (lines that contain a word and duplicate an earlier line).
    - `n_repeat_words` and `n_covered_words`: words in repeats of at least `rules.window` and
      `rules.min_repeat` words, respectively. All occurrences count, and they may overlap.
    - `repeat_spans`: the covered spans as zero-based word offsets, with `stop` exclusive.
    - `longest_repeat`: the length of the longest word sequence that occurs at least twice.
    - `base_failed`: the text has too few words, or too many of them are in repeated windows.
    - `kept`: the base rule passed, and repeat coverage and the longest repeat are within limits.

    A null text has no words and therefore fails. Each text is processed in full, using memory
    proportional to its length. Rows are evaluated independently, so duplicate rows are preserved
    and empty input gives empty output. Existing columns with these names are overwritten.
    """

    def compute_metrics(blocks: Iterator[pa.Array]) -> Iterator[dict[str, object]]:
        return (_compute_quality_metrics(texts, rules) for texts in blocks)

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    is_repetitive = (F.col("longest_repeat") > rules.max_repeat) | (
        100 * F.col("n_covered_words") > rules.max_covered_percent * n_words
    )
    # Use small blocks so the sorts fit in the CPU cache.
    return with_batch_metrics(
        docs,
        sanitize_text(text_col),
        QUALITY_METRICS_SCHEMA,
        compute_metrics,
        limit=2**18,
    ).withColumns({"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)})


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"), named(text_col).alias("text"))
    return evaluate_quality(nested_df, rules).filter("kept").select("row.*")
