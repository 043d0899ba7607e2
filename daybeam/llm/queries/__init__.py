"""Queries that apply the corpus operators to full tables, given a session and a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.llm import extraction, language_model, mixing, pieces, quality, toxicity
from daybeam.llm.columns import hex_digest
from daybeam.llm.jaccard import jaccard_join
from daybeam.llm.tables import read_table, resolve_tokenizer_path
from daybeam.llm.token_counts import count_tokens
from daybeam.session import new_scratch_path

TOKEN_CACHE_SETTING = "spark.daybeam.tokenCache"

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)


def get_reference_sql(name: str) -> str:
    """Return the named DuckDB query, which computes the reference result without Spark."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality_df = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_covered_words"),
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out one fold for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, toxicity_model(spark, data_dir), likelihoods=False
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "margin",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its similar-document count."""
    return jaccard_join(read_table(spark, data_dir, "documents")).classes()


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a language model fitted on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = language_model.score_texts(
        docs, language_model.fit_language_model(docs)
    )
    return scored_df.select(
        "doc_id", *language_model.SCORES_SCHEMA.names, "pseudo_perplexity"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the model's context window.

    Counts are cached in the `spark.daybeam.tokenCache` directory, or in a new scratch one if unset.
    """
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None) or new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER), cache_dir).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    extracted_df = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select("page_id", "url", *extraction.EXTRACTION_SCHEMA.names)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the decoded text."""
    model = pieces.PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    return pieces.encode(
        read_table(spark, data_dir, "documents"), model, and_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        hex_digest("decoded").alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).report()
