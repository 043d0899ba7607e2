"""Text scoring by masked pseudo-likelihood (Salazar et al., 2020) with a corpus-trained model.

A window network predicts each word from its left and right context. Frequent words have their own
symbol. Any other word maps to a symbol for its two-character suffix, and its probability is scaled
by its share of that symbol's count, so the model is a distribution over all words in the corpus.
Counts of the most frequent words are broadcast; the remaining counts are looked up with a join.

Counting and training use every document. In each round, all tasks train on their partition of a
slice of the corpus, and Spark averages their weights (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeam.llm.blocks import (
    Tokens,
    hash_strings,
    iter_blocks,
    broadcast_model,
    split_words,
    with_batch_metrics,
)
from daybeam.llm.columns import sanitize_text
from daybeam.llm.groups import top_k_rows
from daybeam.llm.window_network import WindowNetwork
from daybeam.llm.word_sums import (
    compute_text_metrics,
    word_counts_type,
    join_text_metrics,
    with_word_sums,
    count_words_per_text,
)
from daybeam.schemas import DOUBLE, LONG, build_schema
from daybeam.session import materialized

SCORES_SCHEMA = build_schema(
    n_tokens=LONG, log_likelihood=DOUBLE, unigram_log_likelihood=DOUBLE
)
_METRICS_SCHEMA = StructType(
    [*SCORES_SCHEMA, *build_schema(words=word_counts_type(LONG))]
)

# Weights are split into this many shards, each averaged by a separate task.
_NUM_WEIGHT_SHARDS = 64


@dataclass(frozen=True)
class TrainingParams:
    """Training parameters for the language model."""

    network: WindowNetwork = WindowNetwork()
    listed_words: int = 2**18
    """Number of word counts to broadcast (24 bytes each) to avoid a join. Does not affect scores."""
    epochs: int = 1
    rounds: int = 4
    """Number of weight-averaging rounds per epoch."""
    batch: int = 4096
    rate: float = 0.03
    seed: int = 0


def _hash_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    return (hash_strings(suffixes.dictionary) % np.uint64(n_buckets)).astype(int)[
        suffixes.indices.to_numpy()
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Symbols and counts for the `listed` word hashes, then one count-1 entry per suffix bucket."""

    listed: pd.Index
    symbols: np.ndarray
    counts: np.ndarray
    symbol_counts: np.ndarray

    def entries(self, words: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Return each word's index into `symbols` and `counts`. Pass `hashes` to skip rehashing."""
        hashes = hash_strings(words).view(np.int64) if hashes is None else hashes
        indices = self.listed.get_indexer(hashes)
        oov_indices = np.flatnonzero(indices < 0)
        n_buckets = len(self.counts) - len(self.listed)
        indices[oov_indices] = len(self.listed) + _hash_suffixes(
            words.take(oov_indices), n_buckets
        )
        return indices


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and a network with its weights."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray
    unlisted: DataFrame | None = None
    """The `log_count` of each out-of-vocabulary (OOV) `word` seen more than once, if any.

    The table stays materialized until the application ends.
    """

    def lay_out(
        self, words: Tokens, vocab_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol sequence, padded around each text, and the word positions and counts."""
        pad_width = self.network.window
        positions = np.arange(len(words.codes)) + pad_width * (words.owners + 1)
        size = len(positions) + pad_width * (len(words.sizes) + 1)
        pad_symbol = self.network.n_symbols
        symbols = np.full(size, pad_symbol, np.min_scalar_type(pad_symbol))
        symbols[positions] = self.vocabulary.symbols[vocab_indices][words.codes]
        return symbols, positions, self.vocabulary.counts[vocab_indices][words.codes]

    def score(self, texts: pa.Array) -> dict[str, object]:
        """Return the `SCORES_SCHEMA` columns and the OOV `words` for a block of texts.

        The scores do not yet include the `log_count` of the OOV words.
        """
        words = split_words(texts)
        symbol_counts = self.vocabulary.symbol_counts
        hashes = hash_strings(words.distinct).view(np.int64)
        vocab_indices = self.vocabulary.entries(words.distinct, hashes)
        symbols, positions, counts = self.lay_out(words, vocab_indices)
        log_probs = np.log(counts / symbol_counts[symbols[positions]])
        for start in range(0, len(positions), TrainingParams.batch):
            batch_slice = slice(start, start + TrainingParams.batch)
            log_probs[batch_slice] += self.network.log_probabilities(
                self.weights, symbols, positions[batch_slice]
            )
        unigram_log_probs = np.log(counts / symbol_counts.sum())
        oov_counts = count_words_per_text(
            words, pa.array(hashes, mask=vocab_indices < len(self.vocabulary.listed))
        )
        columns = (
            words.sizes,
            words.totals(log_probs),
            words.totals(unigram_log_probs),
            oov_counts,
        )
        return dict(zip(_METRICS_SCHEMA.names, columns))


def _build_vocabulary(
    texts: DataFrame, params: TrainingParams
) -> tuple[Vocabulary, DataFrame | None]:
    n_symbols = params.network.n_symbols
    n_buckets = n_symbols // 4

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(
            split_words, iter_blocks((batch[0] for batch in batches), 2**23)
        ):
            word_counts = np.bincount(words.codes, minlength=len(words.distinct))
            key_columns = hash_strings(words.distinct).view(np.int64), _hash_suffixes(
                words.distinct, n_buckets
            )
            yield pa.record_batch(
                [*key_columns, word_counts], ["word", "ending", "uses"]
            ).filter(word_counts > 0)

    partial_counts_df = texts.mapInArrow(
        count_words, "word long, ending long, uses long"
    )
    counts_df = materialized(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("uses").alias("uses"))
    )
    vocab_size = max(params.listed_words, n_symbols - n_buckets)
    top_words = top_k_rows(counts_df, "uses", "word", vocab_size).toArrow()
    hashes, buckets, word_counts = (column.to_numpy() for column in top_words.columns)

    # Add a pseudocount of 1 to each suffix bucket for words not seen in the corpus.
    oov_counts = 1 - np.bincount(buckets, word_counts, n_buckets)
    for bucket, bucket_count in (
        counts_df.groupBy("ending").agg(F.sum("uses")).collect()
    ):
        oov_counts[bucket] += bucket_count

    word_symbols = n_buckets + np.arange(len(hashes))
    symbols = np.concatenate(
        [
            np.where(word_symbols < n_symbols, word_symbols, buckets),
            np.arange(n_buckets),
        ]
    )
    symbol_counts = np.bincount(
        symbols, np.concatenate([word_counts, oov_counts]), n_symbols
    ).clip(min=1e-3)
    # Renumber symbols by frequency so that similarly frequent ones share an output layer group.
    ranking = np.argsort(-symbol_counts, kind="stable")
    counts = np.concatenate([word_counts, np.ones(n_buckets)])
    vocabulary = Vocabulary(
        pd.Index(hashes), np.argsort(ranking)[symbols], counts, symbol_counts[ranking]
    )
    if len(hashes) < vocab_size or word_counts[-1] == 1:
        return vocabulary, None

    # The top words are sorted by count, then by hash. Words seen once need no row, as log(1) = 0.
    oov_filter = f"uses < {word_counts[-1]} OR (uses = {word_counts[-1]} AND word > {hashes[-1]})"
    oov_df = counts_df.where(oov_filter).where("uses > 1")
    return vocabulary, oov_df.select("word", F.log("uses").alias("log_count"))


def _train_round(
    texts: DataFrame, model_bc: Broadcast, params: TrainingParams, round_idx: int
) -> list:
    """Train on `texts` and return the averaged weight shards, or `[]` if there are no words."""

    def iter_minibatches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng([params.seed, round_idx])
        for block in iter_blocks(batch[0] for batch in batches):
            model, words = model_bc.value, split_words(block)
            symbols, positions, _ = model.lay_out(
                words, model.vocabulary.entries(words.distinct)
            )
            rng.shuffle(positions)
            for start in range(0, len(positions), params.batch):
                yield symbols, positions[start : start + params.batch]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_bc.value
        learning_rate = params.rate / (1 + round_idx) ** 0.5
        weights, n_examples = model.network.descend(
            model.weights, iter_minibatches(batches), learning_rate
        )
        if n_examples:
            shards = np.array_split(weights, _NUM_WEIGHT_SHARDS)
            yield pa.record_batch(
                {
                    "part": range(_NUM_WEIGHT_SHARDS),
                    "seen": [n_examples] * _NUM_WEIGHT_SHARDS,
                    "values": shards,
                }
            )

    shards_df = texts.mapInArrow(
        train_partition, "part long, seen long, values array<float>"
    )
    weighted_mean = Summarizer.mean(
        array_to_vector("values"), F.col("seen").cast("double")
    )
    return [
        values.toArray()
        for _, values in sorted(shards_df.groupBy("part").agg(weighted_mean).collect())
    ]


def fit_language_model(
    docs: DataFrame, params: TrainingParams = TrainingParams(), text_col: str = "text"
) -> LanguageModel:
    """Build the vocabulary from all texts, then train on each text once per epoch.

    Null texts are treated as empty, and duplicate rows are each counted. If the corpus has no
    words, the model keeps its initial count-based weights. Results are reproducible up to
    floating-point rounding for the same partitioning.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    network = params.network
    vocabulary, oov_df = _build_vocabulary(texts, params)
    weights = network.initial_weights(vocabulary.symbol_counts, params.seed)
    for round_idx in range(params.epochs * params.rounds):
        epoch, slice_idx = divmod(round_idx, params.rounds)
        in_slice = (
            F.pmod(F.xxhash64(F.lit(epoch), "text"), F.lit(params.rounds)) == slice_idx
        )
        model_bc = broadcast_model(
            docs.sparkSession, LanguageModel(vocabulary, network, weights)
        )
        if shards := _train_round(texts.where(in_slice), model_bc, params, round_idx):
            weights = np.concatenate(shards).astype(np.float32)
        model_bc.unpersist()
    return LanguageModel(vocabulary, network, weights, oov_df)


def score_texts(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, `log_likelihood`, `unigram_log_likelihood` and `pseudo_perplexity` columns.

    `log_likelihood` sums each word's log-probability given its context, and `pseudo_perplexity` is
    the corresponding per-word perplexity. `unigram_log_likelihood` uses word counts only, which
    helps distinguish rare words from unlikely word order. Logarithms are natural, and texts are
    not truncated. Each word uses its exact corpus count; unseen words get a count of 1.

    Null or blank texts get sums of 0 and a null perplexity. Duplicate rows are preserved, empty
    input gives empty output, and existing columns with these names are overwritten.
    """
    model_bc = broadcast_model(docs.sparkSession, replace(model, unlisted=None))

    def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[dict[str, object]]:
        return map(model_bc.value.score, blocks)

    if model.unlisted is None:
        scored_df = with_batch_metrics(
            docs, sanitize_text(text_col), SCORES_SCHEMA, score_blocks
        )
    else:
        sums_df = with_word_sums(
            compute_text_metrics(docs, text_col, _METRICS_SCHEMA, score_blocks),
            model.unlisted,
        )
        adjusted_scores = (
            (F.col(name) + F.col("log_count")).alias(name)
            for name in SCORES_SCHEMA.names[1:]
        )
        scored_df = join_text_metrics(
            docs, text_col, sums_df.select("digest", "n_tokens", *adjusted_scores)
        )
    perplexity = F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    return scored_df.withColumn("pseudo_perplexity", perplexity)
