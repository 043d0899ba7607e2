"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from daybeam.llm.fingerprints import (
    SketchParams,
    downsample_sketch,
    compare_texts,
    containment,
    fingerprint,
    merge,
    merge_sketches_by_group,
    resemblance,
    to_hex,
    with_fingerprints,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    get_physical_plan,
)

UNSAMPLED_SCALE = SketchParams(one_in=1)


def make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


def compare(spark, left, right, *sketch_fns, scale=SketchParams()):
    pair_df = make_df(spark, "a string, b string", [(left, right)])
    sketches = pair_df.select(
        *(fingerprint(column, scale).alias(column) for column in "ab")
    )
    result_df = sketches.select(*(fn(F.col("a"), F.col("b")) for fn in sketch_fns))
    return tuple(result_df.first())


def test_unsampled_sketch_has_one_hash_per_distinct_shingle(spark):
    texts = [*EDGE_CASE_TEXTS, "a b " * 50, "ab c d e f", "a bc d e f"]
    sketches = collect_column(
        with_fingerprints(make_documents(spark, texts), UNSAMPLED_SCALE), "sketch"
    )
    for text, sketch in zip(texts, sketches):
        words = (text or "").encode().split()
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
        assert len(sketch) == len(shingles) and sketch == sorted(set(sketch))
    assert sketches[4] == sketches[5] and sketches[-1] != sketches[-2]


def test_sketch_contains_exactly_the_hashes_up_to_threshold(spark):
    docs = make_documents(spark, [make_number_sequence(0, 200_000)])
    scale = SketchParams()
    unsampled = fingerprint("text", UNSAMPLED_SCALE)
    all_hashes, scaled, downsampled = docs.select(
        unsampled, fingerprint("text"), downsample_sketch(unsampled, scale)
    ).first()
    assert (
        scaled
        == downsampled
        == [value for value in all_hashes if value <= scale.threshold]
    )
    assert len(scaled) == pytest.approx(200_000 / 8, rel=0.03)


def test_containment_detects_passage_in_much_longer_text(spark):
    long_text = make_number_sequence(0, 200_000)
    full_containment, similarity = compare(
        spark,
        make_number_sequence(198_000, 200_000),
        long_text,
        containment,
        resemblance,
    )
    assert full_containment == 1 and similarity == pytest.approx(0.01, abs=0.003)
    (partial_containment,) = compare(
        spark, make_number_sequence(198_000, 202_000), long_text, containment
    )
    assert partial_containment == pytest.approx(0.5, abs=0.07)


def test_merged_sketches_match_sketch_of_full_text(spark):
    chunks = [make_number_sequence(0, 504), make_number_sequence(500, 900)]
    full_text = make_number_sequence(0, 900)
    (merged,) = compare(spark, *chunks, merge)
    assert merged == compare(spark, full_text, None, merge)[0]
    docs = make_documents(spark, chunks * 2).withColumn(
        "source", F.lit(None).cast("string")
    )
    assert collect_sorted_rows(
        merge_sketches_by_group(with_fingerprints(docs), ["source"])
    ) == [(None, h) for h in merged]


def test_resemblance_and_containment_handle_empty_sketches(spark):
    assert compare(spark, None, " ", resemblance, containment) == (1, None)
    assert compare(spark, "a", "", resemblance, containment, scale=UNSAMPLED_SCALE) == (
        0,
        0,
    )


def test_comparison_falls_back_to_all_shingles_for_empty_sketches(spark):
    scale = SketchParams(one_in=2**40)
    docs = make_documents(
        spark,
        [
            make_number_sequence(0, 8),
            make_number_sequence(2, 10),
            make_number_sequence(20, 28),
            None,
        ],
    )
    texts = F.lit(make_number_sequence(0, 8)), F.col("text")
    sketches = tuple(fingerprint(text, scale) for text in texts)
    result_df = docs.select(
        "doc_id",
        merge(*sketches).alias("merged"),
        compare_texts(resemblance, texts, sketches, scale).alias("alike"),
        compare_texts(containment, texts, sketches, scale).alias("inside"),
    )
    assert collect_column(result_df, "merged") == [[]] * 4
    assert collect_column(result_df, "alike") == pytest.approx([1, 1 / 3, 0, 0])
    assert collect_column(result_df, "inside") == [1, 0.5, 0, 0]


def test_to_hex_encodes_each_hash_as_sixteen_digits(spark):
    encoded = (
        spark.range(1).select(to_hex(F.lit([-2, 171]).cast("array<long>"))).first()[0]
    )
    assert encoded == "fffffffffffffffe00000000000000ab"


def test_overwrites_existing_sketch_without_python_udfs_or_shuffle(spark):
    docs = with_fingerprints(
        spark.range(3).selectExpr("string(id) AS text", "'old' AS sketch")
    )
    assert docs.dtypes == [("text", "string"), ("sketch", "array<bigint>")]
    assert "Python" not in get_physical_plan(
        docs
    ) and "Exchange" not in get_physical_plan(docs)
