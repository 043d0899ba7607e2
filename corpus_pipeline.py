"""Pipeline that turns raw documents into the token IDs of a training data mix.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
Every stage except the last preserves its input schema.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.llm import mixing, pieces, quality, toxicity
from daybeam.llm.columns import sanitize_text
from daybeam.llm.jaccard import jaccard_join
from daybeam.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, toxicity_model
from daybeam.llm.tables import read_table, resolve_tokenizer_path
from daybeam.session import build_session, materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, too short or repetitive."""
    return quality.drop_low_quality(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus's labelled documents."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster.

    Rows with a null ID are dropped.
    """
    return jaccard_join(docs).survivors()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. Documents may be dropped or repeated."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text is treated as empty."""
    model = pieces.PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    return pieces.encode(docs, model, and_decode=True).select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text")).alias("lossless"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialized(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    corpus_folder, new_folder = sys.argv[1:]
    run(build_session(), corpus_folder).write.parquet(new_folder)
