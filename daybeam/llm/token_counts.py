"""Token counting with a persistent cache keyed by text and tokenizer version."""

import hashlib
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.llm.blocks import (
    iter_blocks,
    sizes_to_offsets,
    broadcast_model,
    with_batch_metrics,
)
from daybeam.llm.columns import named, sanitize_text
from daybeam.llm.groups import hint_text_join
from daybeam.schemas import LONG, build_schema
from daybeam.session import materialized
from daybeam.sources.folders import exists

_CACHE_SCHEMA = "digest binary, n_tokens long"
_NUM_SALTS = 1024


def tokenizer_version(tokenizer_json: str) -> str:
    """Hash everything besides the text that affects a count: vocabulary, rules and library version."""
    return hashlib.sha256(
        f"{tokenizers.__version__}\n{tokenizer_json}".encode()
    ).hexdigest()


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [cache_path] if exists(spark, cache_path) else []
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths)


def _respects_word_boundaries(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether text can be split at the space after a word without changing its tokens."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    )


def _encoded_lengths(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> np.ndarray:
    # Use small batches, since encoding needs roughly 100x the memory of the input text.
    batches = (block.to_pylist() for block in iter_blocks([texts], 2**14))
    encodings = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return np.fromiter(map(len, chain.from_iterable(encodings)), np.int64)


def _encoded_lengths_by_word(
    tokenizer: tokenizers.Tokenizer, texts: pa.Array
) -> np.ndarray:
    """Compute `_encoded_lengths` by encoding each distinct word, with its leading space, only once."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    content = b"".join(text_bytes)
    text_offsets = sizes_to_offsets(np.fromiter(map(len, text_bytes), np.int64))
    data = np.frombuffer(content, np.uint8)
    is_word_start = np.zeros(len(content) + 1, bool)
    # Neither visible ASCII nor U+00C0 to U+07FF contains whitespace characters.
    follows_word = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    is_word_start[2:-1] = follows_word & (data[2:] == 0x20)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(content)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *buffers
    ).dictionary_encode()
    token_offsets = sizes_to_offsets(
        _encoded_lengths(tokenizer, words.dictionary)[words.indices.to_numpy()]
    )
    return np.diff(token_offsets[np.searchsorted(word_offsets, text_offsets)])


def _with_encoded_length(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    tokenizer_broadcast = broadcast_model(texts.sparkSession, tokenizer_json)

    def compute_metrics(blocks: Iterator[pa.Array]) -> Iterator[dict[str, np.ndarray]]:
        # Run single-threaded, since Spark assigns the other cores to other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        length_fn = (
            _encoded_lengths_by_word
            if _respects_word_boundaries(tokenizer)
            else _encoded_lengths
        )
        return ({"n_tokens": length_fn(tokenizer, block)} for block in blocks)

    return with_batch_metrics(
        texts, F.col("text"), build_schema(n_tokens=LONG), compute_metrics, limit=2**23
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Path | str,
    cache_dir: str,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `key_col`, `n_bytes` (UTF-8), `n_tokens` and a `cached` flag for each input row.

    `tokenizer` is the path to a `tokenizers` JSON file. No special tokens are added, and truncation
    and padding are disabled. `cache_dir` is a shared Parquet directory, partitioned by tokenizer
    version, that maps a text's SHA-256 to its token count. Cache misses are deduplicated, encoded
    and appended to the cache. Entries are independent, so interrupted or concurrent runs at worst
    write duplicate entries.

    Normalisation is limited to changes that do not affect counts: null is treated as empty (0
    tokens), and invalid UTF-8 is repaired. Texts of any length are encoded word by word if that is
    exact for the tokenizer, and in one piece otherwise. Keys may be null or duplicated, other
    columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    cache_path = f"{cache_dir}/tokenizer={tokenizer_version(tokenizer_json)}"
    digest = F.unhex(F.sha2("text", 256)).alias("digest")

    # `ticket` is a row hash used to pick one representative per text, so a shuffle never has to
    # bring all duplicates of a text into one partition.
    texts = docs.select(
        named(key_col).alias("key"), sanitize_text(text_col).alias("text")
    ).withColumn("ticket", F.xxhash64("key", "text"))
    digests_df = materialized(
        texts.select(
            "key",
            "ticket",
            digest,
            F.octet_length("text").cast("long").alias("n_bytes"),
        )
    ).withColumn("salt", F.pmod("ticket", F.lit(_NUM_SALTS)))
    cache_misses_df = materialized(
        digests_df.groupBy("digest")
        .agg(F.min("ticket").alias("ticket"))
        .join(_read_cached_counts(spark, cache_path), "digest", "left_anti")
    )

    if not cache_misses_df.isEmpty():
        row_hashes_df = hint_text_join(cache_misses_df.select("ticket"))
        uncached_df = texts.join(row_hashes_df, "ticket", "left_semi").select(
            digest, "text"
        )
        _with_encoded_length(uncached_df, tokenizer_json).drop("text").write.mode(
            "append"
        ).parquet(cache_path)

    salted_counts_df = (
        digests_df.groupBy("digest")
        .agg(F.collect_set("salt").alias("salts"))
        .join(
            _read_cached_counts(spark, cache_path).dropDuplicates(["digest"]), "digest"
        )
        .join(cache_misses_df, "digest", "left")
        .withColumns({"cached": F.isnull("ticket"), "salt": F.explode("salts")})
    )
    return digests_df.join(salted_counts_df, ["digest", "salt"]).select(
        F.col("key").alias(key_col), "n_bytes", "n_tokens", "cached"
    )
