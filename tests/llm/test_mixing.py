"""Test weighted fair queueing against hand-computed targets and for fairness at every prefix."""

import random
from collections import Counter

import pytest

from daybeam.llm.mixing import MixBudget, cyclic_weights, mix_sources
from tests.builders import make_df, collect_sorted_rows, spark_settings

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"
MAX_DOC_LENGTH = 20


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(24)
    sources = rng.choices(["Web", "books", "é", None], [3, 3, 12, 3], k=2000)
    rows = [
        (doc_id, source, "w " * rng.randint(0, MAX_DOC_LENGTH))
        for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, DOCS_SCHEMA, rows)


@pytest.fixture(scope="module")
def mix(spark, docs):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        return mix_sources(docs, cyclic_weights(docs, [5, 2, 1]))


def test_assigns_weights_in_code_point_order_with_nulls_last(docs):
    weights = dict(collect_sorted_rows(cyclic_weights(docs, [5, 2, 1])))
    assert weights == {"Web": 5, "books": 2, "é": 1, None: 5}


def test_redistributes_unused_budget_of_small_sources_iteratively(spark):
    # With a 1,500-word budget, a is capped at 20, then b at 300; c and d split the rest 1:5.
    sizes = {"a": 10, "b": 150, "c": 240, "d": 600}
    rows = [
        (doc_id, source, "w " * 10)
        for source, size in sizes.items()
        for doc_id in range(size // 10)
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows)
    report = mix_sources(docs, cyclic_weights(docs, [5, 2, 1])).report()
    by_source = report.groupBy("source", "source_size", "target").sum("taken")
    _, source_sizes, targets, sampled_sizes = zip(*collect_sorted_rows(by_source))
    assert source_sizes == tuple(sizes.values())
    assert targets == pytest.approx((20, 300, 1180 / 6, 5900 / 6))
    assert (
        sampled_sizes == pytest.approx(targets, abs=10) and sum(sampled_sizes) == 1500
    )


def test_every_prefix_is_fair_across_unexhausted_sources(mix):
    report = mix.report().collect()
    weights = {row.source: row.weight for row in report}
    capacities = {row.source: 2 * row.source_size for row in report}
    word_counts = Counter()
    copies = Counter()
    epochs = Counter()
    for row in mix.documents().collect():
        word_counts[row.source] += len(row.text.split())
        copies[row.doc_id] += 1
        assert copies[row.doc_id] >= epochs[row.source]
        epochs[row.source] = copies[row.doc_id]
        virtual_times = [
            word_counts[source] / weights[source]
            for source in weights
            if word_counts[source] < capacities[source]
        ]
        assert max(virtual_times) - min(virtual_times) <= MAX_DOC_LENGTH
    assert word_counts.total() == pytest.approx(
        0.75 * sum(capacities.values()), abs=MAX_DOC_LENGTH / 2
    )
    assert len(report) == 2000
    for row in report:
        assert (row.copies, row.taken) == (
            copies[row.doc_id],
            copies[row.doc_id] * row.size,
        )
        assert word_counts[row.source] == pytest.approx(row.target, abs=MAX_DOC_LENGTH)


@pytest.mark.usefixtures("no_broadcasts")
def test_order_depends_on_seed_not_partitioning(docs, mix):
    def collect_mix(seed):
        repartitioned_mix = mix_sources(
            docs.repartition(5), cyclic_weights(docs, [5, 2, 1]), seed=seed
        )
        return repartitioned_mix.documents().collect()

    assert collect_mix(0) == mix.documents().collect() != collect_mix(1)


def test_handles_edge_case_rows_and_weights(spark):
    long_doc = (None, "a", "w " * 300_000, "kept")
    rows = [
        long_doc,
        long_doc,
        (None, "a", "other", None),
        (1, "a", None, "x"),
        (2, "unlisted", "w", "x"),
    ]
    docs = make_df(spark, f"{DOCS_SCHEMA}, size string", [*rows, (3, "zero", "w", "x")])
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1), ("a", 3), ("a", None), ("zero", 0), ("absent", 9)],
    )
    mix = mix_sources(docs, weights, MixBudget(share=5, epochs=3))
    assert collect_sorted_rows(mix.documents()) == [rows[2]] * 3 + [long_doc] * 3
    assert collect_sorted_rows(mix.report(), "doc_id", "size", "target", "copies") == [
        (None, 1, 900_003, 3),
        (None, 300_000, 900_003, 3),
        (1, 0, 900_003, 0),
        (2, 1, 0, 0),
        (3, 1, 0, 0),
    ]
