"""Test the MinHash LSH join against brute-force pairwise comparison of n-gram sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybeam.llm.jaccard import SimilarityParams, jaccard_join
from daybeam.llm.minhash import Banding, ngram_hashes
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_documents,
    random_text,
)


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def expected_similar_pairs(texts):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    similarities = (
        ((id_a, id_b), len(a & b) / len(a | b)) for (id_a, a), (id_b, b) in pairs
    )
    return {pair: jaccard for pair, jaccard in similarities if jaccard >= 0.8}


def expected_clusters(texts):
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for pair in expected_similar_pairs(texts):
        min_label, max_label = sorted(cluster_ids[doc_id] for doc_id in pair)
        cluster_ids = [
            min_label if label == max_label else label for label in cluster_ids
        ]
        for doc_id in pair:
            degrees[doc_id] += 1
    return list(zip(range(len(texts)), cluster_ids, degrees))


def expected_retained_ids(texts):
    return [
        (doc_id,)
        for doc_id, cluster_id, _ in expected_clusters(texts)
        if doc_id == cluster_id
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(10)
    frequent_text = random_text(rng, 150)
    chain = [random_text(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    originals = [random_text(rng, 90) for _ in range(30)]
    texts = [*EDGE_CASE_TEXTS, *chain, *originals, *[frequent_text] * 40]
    texts += [
        replace_random_words(rng, text, rng.randint(1, 4))
        for text in [*originals, *[frequent_text] * 90]
    ]
    # Jaccard similarity to the first text is 4/5 (exactly the threshold) and 4/6 (below it).
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8 x y"]
    rng.shuffle(texts)
    return texts


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert SimilarityParams().banding == Banding(bands=31, rows=6)
    assert (
        Banding(30, 6).recall(0.8) < 0.9999
        and Banding(256 // 7, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    rng = random.Random(11)
    banding = Banding(bands=31, rows=6)
    originals = [" ".join(str(rng.random()) for _ in range(104)) for _ in range(400)]
    truncated = [" ".join(text.split()[:84]) for text in originals]
    text_arrays = map(pa.array, (originals, truncated))
    left_hashes, right_hashes = (
        banding.hashes(*ngram_hashes(array, 5)) for array in text_arrays
    )
    assert np.mean(left_hashes == right_hashes) == pytest.approx(0.8**6, abs=0.015)
    assert (left_hashes == right_hashes).any(axis=1).all()


def test_clusters_degrees_and_pairs_match_brute_force(spark, texts):
    join = jaccard_join(make_documents(spark, texts))
    assert collect_sorted_rows(
        join.classes(), "doc_id", "class_id", "n_links"
    ) == expected_clusters(texts)
    first_id_by_text = {
        text or "": doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    canonical_ids = set(first_id_by_text.values())
    expected = {
        pair: value
        for pair, value in expected_similar_pairs(texts).items()
        if set(pair) <= canonical_ids
    }
    assert collect_sorted_rows(join.pairs()) == sorted(
        (*pair, value) for pair, value in expected.items()
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_splits_large_group_into_small_tiles_without_losing_edges(spark, texts):
    join = jaccard_join(make_documents(spark, texts), SimilarityParams(block_texts=8))
    assert collect_sorted_rows(
        join.classes(), "doc_id", "class_id", "n_links"
    ) == expected_clusters(texts)
    assert (
        join.tiles().groupBy("low", "high").count().agg(F.max("count")).first()[0] < 35
    )
    assert collect_sorted_rows(join.survivors(), "doc_id") == expected_retained_ids(
        texts
    )


def test_clusters_many_near_duplicates_without_all_pairs_comparison(spark):
    rng = random.Random(14)
    original = random_text(rng, 200)
    near_duplicates = make_documents(
        spark, [replace_random_words(rng, original, 1) for _ in range(1500)]
    )
    join = jaccard_join(near_duplicates, SimilarityParams(block_texts=32))
    initial_clusters = join.families()
    assert collect_sorted_rows(initial_clusters) == [
        (doc_id, 0) for doc_id in range(1500)
    ]
    assert join.tiles(initial_clusters).isEmpty()


def test_single_edge_merges_two_large_clusters(spark):
    words = [f"w{i}" for i in range(400)]

    def make_window(start, suffix=""):
        return " ".join([*words[start : start + 204], suffix])

    # Windows match when offset by up to 22 words, or 21 if one has a unique suffix.
    near_duplicates = [
        make_window(start, f"end{start}-{i}")
        for start in (0, 22, 46)
        for i in range(60)
    ]
    texts = [*near_duplicates, make_window(0), make_window(22)]
    join = jaccard_join(make_documents(spark, texts), SimilarityParams(block_texts=8))
    assert (
        collect_sorted_rows(join.survivors(), "doc_id")
        == expected_retained_ids(texts)
        == [(0,), (120,)]
    )


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(12)
    prefix = random_text(rng, 60_000)
    long_text = f"{prefix} {random_text(rng, 40_000)}"
    docs = make_documents(
        spark,
        [
            long_text,
            replace_random_words(rng, long_text, 500),
            f"{prefix} {random_text(rng, 40_000)}",
        ],
    )
    assert collect_sorted_rows(jaccard_join(docs).classes()) == [
        (0, 0, 1, 0),
        (1, 0, 1, 0),
        (2, 2, 0, 0),
    ]


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rng = random.Random(13)
    text = random_text(rng, 100)
    other_text = random_text(rng, 100)
    rows = [
        (-5, text, "a", 1),
        (-5, text, "a", 1),
        (3, replace_random_words(rng, text, 1), "b", 2),
    ]
    rows += [
        (4, None, None, 3),
        (6, "", "c", 4),
        (7, other_text, "d", 5),
        (None, "no id", "e", 6),
    ]
    docs = make_df(spark, "doc_id long, text string, digest string, class_id int", rows)
    deduplicated_df = jaccard_join(docs).survivors()
    assert (deduplicated_df.columns, collect_sorted_rows(deduplicated_df)) == (
        docs.columns,
        [rows[0], rows[3], rows[5]],
    )
