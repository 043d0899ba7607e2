"""Compare chunk-deduplicated encoding with SentencePiece encoding of the full texts."""

import random

import pytest
from pyspark.sql import functions as F

from daybeam.llm.pieces import PieceModel, build_chunk_table, decode, encode
from daybeam.llm.queries import PIECE_MODEL
from daybeam.llm.tables import resolve_tokenizer_path
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    get_physical_plan,
    random_text,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(22)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "the",
        "ing",
        "é",
        "漢",
        "🙂",
        "1",
        ".",
        "\x00",
    ]
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)
    ]


@pytest.mark.parametrize("table_rows", [0, 20, 100_000])
def test_token_ids_match_sentencepiece_for_any_chunk_table_size(
    spark, model, texts, table_rows
):
    encoded_df = encode(
        make_documents(spark, texts).repartition(4), model, table_rows=table_rows
    )
    expected = model.processor.encode([text or "" for text in texts], add_eos=True)
    assert collect_column(encoded_df, "ids") == expected
    assert collect_column(
        decode(encoded_df, model), "decoded"
    ) == model.processor.decode(expected)


def test_chunk_table_has_one_row_per_shared_chunk(spark, model):
    docs_df = spark.range(3, numPartitions=3).selectExpr(
        "concat('the the  cat ', id) AS text"
    )
    chunks_df = build_chunk_table(docs_df, model, limit=10)
    actual = [
        (chunk, model.processor.id_to_piece(ids))
        for chunk, ids in collect_sorted_rows(chunks_df)
    ]
    assert actual == [("▁the", ["▁the"]), ("▁▁cat", ["▁", "▁cat"])]


@pytest.mark.parametrize(("add_bos", "add_eos"), [(False, False), (True, True)])
def test_bos_and_eos_options_apply_to_every_row(spark, model, add_bos, add_eos):
    texts = [None, "", "a b", "a b", None]
    docs_df = make_documents(spark, texts).coalesce(1).withColumn("IDS", F.lit("old"))
    filled_texts = [text or "" for text in texts]
    expected = model.processor.encode(filled_texts, add_bos=add_bos, add_eos=add_eos)
    assert collect_column(encode(docs_df, model, add_bos, add_eos), "ids") == expected


def test_long_text_round_trips_without_shuffle(spark, model):
    docs_df = make_documents(spark, [random_text(random.Random(23), 800_000)])
    round_trip_df = encode(docs_df, model, and_decode=True).select(
        F.col("decoded") == F.col("text")
    )
    assert "Exchange" not in get_physical_plan(round_trip_df) and collect_sorted_rows(
        round_trip_df
    ) == [(True,)]


def test_decode_treats_null_ids_as_empty(spark, model):
    (token_id,) = model.processor.encode("the")
    ids_df = make_df(spark, "ids array<int>", [(None,), ([],), ([None, token_id],)])
    assert collect_sorted_rows(decode(ids_df, model), "decoded") == [
        ("",),
        ("",),
        ("the",),
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries(tmp_path):
    # Modify one piece of the real model so that it spans a word boundary.
    invalid_model_bytes = (
        resolve_tokenizer_path(PIECE_MODEL)
        .read_bytes()
        .replace("▁which".encode(), "whi▁ch".encode())
    )
    (tmp_path / "spoiled.model").write_bytes(invalid_model_bytes)
    with pytest.raises(ValueError, match="crosses a white space marker"):
        PieceModel.load(tmp_path / "spoiled.model")
