"""Compare suffix-array quality metrics with brute-force n-gram counts."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daybeam.llm.quality import (
    QualityRules,
    lcp_array,
    drop_low_quality,
    evaluate_quality,
    suffix_array,
)
from daybeam.llm.queries import document_quality, get_reference_sql
from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    get_physical_plan,
    random_text,
)


def covered_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    return {start + offset for start in starts for offset in range(ngram_size)}


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([-1, 3]))
def test_suffix_and_lcp_arrays_match_naive_suffix_sort(tokens, sentinel):
    symbols = [*tokens, sentinel]
    suffix_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        next(
            i for i, (a, b) in enumerate(zip(symbols[left:], symbols[right:])) if a != b
        )
        for left, right in zip(suffix_order, suffix_order[1:])
    ]
    assert suffix_array(np.array(symbols)).tolist() == suffix_order
    assert lcp_array(np.array(symbols), np.array(suffix_order)).tolist() == [
        0,
        *lcp_lengths,
    ]


def test_metrics_match_brute_force_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "é#\n", "a b a b ", "\n", " \n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(300)
    ]
    for row in evaluate_quality(make_documents(spark, texts * 2)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered_positions(words, 8))
        positions = [position for span in row.repeat_spans for position in range(*span)]
        assert positions == sorted(
            covered_positions(words, 4)
        ) and row.n_covered_words == len(positions)
        assert not covered_positions(words, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or covered_positions(words, row.longest_repeat)


def test_quality_thresholds_are_inclusive(spark):
    def make_text(n_passage_words, n_filler_words):
        passage = " ".join(f"p{i}" for i in range(n_passage_words))
        return " ".join([passage, *(f"o{i}" for i in range(n_filler_words)), passage])

    texts = [make_text(0, 20), make_text(0, 19), make_text(9, 42), make_text(9, 41)]
    texts += [
        make_text(6, 12),
        make_text(6, 11),
        make_text(200, 1000),
        make_text(201, 1000),
    ]
    quality_df = evaluate_quality(make_documents(spark, texts))
    assert collect_column(quality_df, "base_failed") == [False, True] * 2 + [False] * 4
    assert collect_column(quality_df, "kept") == [True, False] * 4


def test_long_texts_are_evaluated_without_truncation(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [
        f"{passage} {random_text(random.Random(3), 300_000)} {passage}",
        "again " * 100_000,
    ]
    quality_df = evaluate_quality(make_documents(spark, texts))
    assert collect_sorted_rows(quality_df, "longest_repeat", "n_repeat_words") == [
        (30, 60),
        (99_999, 100_000),
    ]


def test_filter_runs_udf_once_without_shuffle_and_preserves_columns(spark):
    valid_text = random_text(random.Random(4), 50)
    rows = [
        (None, valid_text, "no", -1, 1),
        (None, valid_text, "no", -1, 1),
        (2, None, "yes", 99, 2),
    ]
    docs_df = make_df(
        spark, "doc_id long, text string, Kept string, n_words int, `row.x` int", rows
    )
    filtered_df = drop_low_quality(docs_df)
    assert (filtered_df.schema, collect_sorted_rows(filtered_df)) == (
        docs_df.schema,
        rows[:2],
    )
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert collect_sorted_rows(evaluate_quality(docs_df), "n_words", "kept") == [
        (0, False),
        (50, True),
        (50, True),
    ]
    assert drop_low_quality(docs_df, QualityRules(min_words=51)).count() == 0


def test_document_quality_matches_reference_sql(spark, sample_dir):
    database = duckdb.connect()
    database.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = database.sql(get_reference_sql("document_quality")).to_arrow_table()
    assert_same_rows(document_quality(spark, sample_dir), expected)
