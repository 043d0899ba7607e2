"""Toxicity classification using the log-likelihood ratio of toxic and ordinary language models.

Spark counts n-grams over all labelled documents, and tasks estimate the models from the full counts,
one partition at a time. Scoring needs only the n-grams on which the classes differ. These are
broadcast if their measured size allows it; otherwise the texts' words are joined to the counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from daybeam.llm.blocks import (
    hash_strings,
    iter_blocks,
    to_list_array,
    plain_words,
    broadcast_model,
    with_batch_metrics,
)
from daybeam.llm.columns import named, sanitize_text
from daybeam.llm.groups import hint_text_join
from daybeam.llm.jaccard import jaccard_join
from daybeam.llm.kneser_ney import (
    ClassModels,
    ClassContrast,
    Level,
    g_statistic,
    estimate_shared_levels,
    encode_byte_ngrams,
)
from daybeam.llm.word_sums import (
    compute_text_metrics,
    word_counts_type,
    join_text_metrics,
    with_word_sums,
    count_words_per_text,
)
from daybeam.operators.joins import fits_broadcast, hint_shuffle_join
from daybeam.schemas import DOUBLE, LONG, build_schema
from daybeam.session import materialized

_COUNTS_SCHEMA = build_schema(
    gram=LONG, ordinary=LONG, toxic=LONG, ordinary_docs=LONG, toxic_docs=LONG
)
_CONTRAST_SCHEMA = build_schema(gram=LONG, ratio=DOUBLE, other_ratio=DOUBLE)
_LOG_PROBS_SCHEMA = build_schema(gram=LONG, ordinary=DOUBLE, toxic=DOUBLE)

# All model partitions share the levels up to this order; the 256-byte alphabet bounds their size.
_COMMON_ORDER = 2
_MIN_DOCUMENT_EVIDENCE = 2.0
# Log-odds are linear in the margin up to about this many nats per word, and logarithmic beyond.
_MARGIN_SCALE = 0.01


@dataclass(frozen=True)
class ToxicityParams:
    """Hyperparameters of the toxicity model."""

    order: int = 6
    """N-gram length in bytes, at most 7."""
    discount: float = 0.75
    min_lift: float = 4.0
    """Minimum toxic-to-ordinary frequency ratio for an n-gram to get class-specific counts."""
    min_evidence: float = 15.0
    """Minimum G statistic of that frequency difference, also required for class-specific counts."""
    min_documents: int = 3
    """Minimum number of toxic documents with the n-gram, also required for class-specific counts."""
    prior_words: int = 50
    """Neutral pseudo-count added to each text's length, since short texts give little evidence."""
    toxic_shares: tuple[float, float] = (0.02, 0.2)
    """Mixture weight of the toxic byte n-gram model for words in ordinary and in toxic texts.

    Most words in a toxic text are harmless, so no single word is strong evidence against toxicity,
    and the evidence for toxicity from one word is capped by the ratio of these weights.
    """


@dataclass(frozen=True)
class BackgroundStats:
    """Corpus-wide statistics shared by every model partition."""

    totals: np.ndarray
    """Total n-gram count per class."""
    documents: np.ndarray
    """Document count per class."""
    lowest: tuple[Level, ...]


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the linear calibration that maps their scaled margin to log-odds."""

    counts: DataFrame
    """Counts for every n-gram, materialized for the lifetime of the application."""
    background: BackgroundStats
    contrast: ClassContrast | None
    """None if the contrast is too large to broadcast."""
    params: ToxicityParams
    slope: float = 0.0
    intercept: float = 0.0


def _count_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-grams, their counts over each text's distinct words, and their document counts."""
    words = plain_words(texts)
    ngrams, word_indices = encode_byte_ngrams(words.distinct, order)
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    text_indices, word_codes = np.divmod(
        np.unique_counts(words.owners << 32 | words.codes).values, 2**32
    )
    word_ngrams = to_list_array(
        inverse, np.bincount(word_indices, minlength=len(words.distinct))
    ).take(word_codes)
    pairs = (
        np.repeat(text_indices, word_ngrams.value_lengths()) << 32
        | word_ngrams.flatten().to_numpy()
    )
    pairs, pair_counts = np.unique_counts(pairs)
    ngram_indices = pairs % 2**32
    return (
        ngrams,
        np.bincount(ngram_indices, pair_counts, len(ngrams)),
        np.bincount(ngram_indices, minlength=len(ngrams)),
    )


def _compute_background_stats(
    counts_df: DataFrame, examples_df: DataFrame, params: ToxicityParams
) -> BackgroundStats:
    totals = counts_df.select(
        *(F.zeroifnull(F.sum(name)) for name in ("ordinary", "toxic"))
    ).first()
    doc_totals = examples_df.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    shared_levels = ()
    if order := min(_COMMON_ORDER, params.order - 1):
        higher_order_df = counts_df.select(
            (F.col("gram") % 256 ** (order + 1)).alias("gram")
        ).distinct()
        continuation_counts = (
            higher_order_df.groupBy((F.col("gram") % 256**order).alias("gram"))
            .count()
            .toArrow()
        )
        columns = (
            column.to_numpy() for column in continuation_counts.sort_by("gram").columns
        )
        shared_levels = estimate_shared_levels(*columns, order, params.discount)
    return BackgroundStats(np.array(totals), np.array(doc_totals), shared_levels)


def _group_by_context(ngrams_df: DataFrame, background: BackgroundStats) -> GroupedData:
    """Group n-grams by context suffix, so each group can estimate its higher levels independently."""
    context_suffix = F.shiftright("gram", 8) % 256 ** len(background.lowest)
    return ngrams_df.withColumn("part", context_suffix).groupBy("part")


def _estimate_class_models(
    partition: pa.Table, background: BackgroundStats, params: ToxicityParams
) -> ClassModels:
    counts = partition.select(_COUNTS_SCHEMA.names)
    ngrams, *columns = (column.to_numpy() for column in counts.sort_by("gram").columns)
    ngram_counts = np.array(columns[:2])
    doc_counts = np.array(columns[2:])
    totals = background.totals[:, None]
    doc_totals = background.documents
    shared_levels = background.lowest
    is_class_specific = (
        (
            ngram_counts[1] * 1.0 * totals[0]
            >= params.min_lift * (ngram_counts[0] + 0.5) * totals[1]
        )
        & (g_statistic(ngram_counts, totals) >= params.min_evidence)
        & (doc_counts[1] >= params.min_documents)
        # Without this check, a few long documents could make a whole language look toxic.
        & (g_statistic(doc_counts, doc_totals[:, None]) >= _MIN_DOCUMENT_EVIDENCE)
    )
    return ClassModels.estimate(
        ngrams,
        ngram_counts,
        is_class_specific,
        params.order,
        params.discount,
        shared_levels,
    )


def _collect_contrast(
    counts_df: DataFrame, background: BackgroundStats, params: ToxicityParams
) -> ClassContrast | None:
    """Collect the n-grams on which the classes differ, or return None if too large to broadcast."""

    def compute_contrast(partition: pa.Table) -> pa.Table:
        contrast = _estimate_class_models(partition, background, params).contrast()
        return pa.table(
            [contrast.grams, contrast.ratios, contrast.other_ratios],
            _CONTRAST_SCHEMA.names,
        )

    contrast_df = materialized(
        _group_by_context(counts_df, background).applyInArrow(
            compute_contrast, _CONTRAST_SCHEMA
        )
    )
    if not fits_broadcast(contrast_df):
        return None
    return ClassContrast(
        *(column.to_numpy() for column in contrast_df.toArrow().sort_by("gram").columns)
    )


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic regression with label smoothing (Platt, 1999)."""
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features, coefs = np.stack([margins, np.ones(len(margins))]), np.zeros(2)

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, coefs @ features) - targets * (coefs @ features)
        )

    for _ in range(50):
        probs = (1 + np.tanh(coefs @ features / 2)) / 2
        hessian = (
            features * counts * probs * (1 - probs)
        ) @ features.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (counts * (targets - probs)))
        coefs = min(
            (coefs + step / 2**halvings for halvings in range(20)), key=log_loss
        )
    return float(coefs[0]), float(coefs[1])


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one labelled text per duplicate cluster and label, so duplicates don't inflate evidence."""
    doc_labels_df = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    # Different texts with the same `doc_id` are separate examples.
    example_id = F.xxhash64("doc_id", "text")
    labelled_df = materialized(
        texts.join(hint_text_join(doc_labels_df), "doc_id").withColumn("id", example_id)
    )
    duplicates = jaccard_join(labelled_df.selectExpr("id AS doc_id", "text"))
    representatives_df = materialized(
        labelled_df.join(
            duplicates.members.selectExpr("doc_id AS id", "representative AS node"),
            "id",
        )
        .groupBy("toxic", "node")
        .agg(F.min(F.struct("doc_id", "id")).alias("first"))
        .join(duplicates.components(), "node", "left")
        .groupBy("toxic", F.coalesce("component", "node"))
        .agg(F.min("first")["id"].alias("id"))
        .select("id")
    )
    return labelled_df.join(
        hint_text_join(representatives_df), "id", "left_semi"
    ).select("text", "toxic")


def _word_likelihoods(words_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the hash and per-class log-likelihoods of each word. Input words must be distinct."""
    background = model.background
    params = model.params

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batch[0] for batch in batches):
            ngrams, word_indices = encode_byte_ngrams(block, params.order)
            yield pa.record_batch(
                {
                    "word": hash_strings(block).view(np.int64)[word_indices],
                    "gram": ngrams,
                }
            )

    def compute_log_probs(partition: pa.Table, query_ngrams: pa.Table) -> pa.Table:
        ngrams = query_ngrams["gram"].to_numpy()
        log_probs = _estimate_class_models(
            partition, background, params
        ).log_probabilities(ngrams)
        return pa.table([ngrams, *log_probs], _LOG_PROBS_SCHEMA.names)

    def mixture_log_likelihood(toxic_share: float) -> Column:
        ordinary_term = F.sum("ordinary") + math.log1p(-toxic_share)
        toxic_term = F.sum("toxic") + math.log(toxic_share)
        return F.greatest(ordinary_term, toxic_term) + F.log1p(
            F.exp(-F.abs(ordinary_term - toxic_term))
        )

    word_ngrams_df = materialized(
        words_df.mapInArrow(explode_ngrams, "word long, gram long")
    )
    query_groups = _group_by_context(
        word_ngrams_df.select("gram").distinct(), background
    )
    log_probs_df = (
        _group_by_context(model.counts, background)
        .cogroup(query_groups)
        .applyInArrow(compute_log_probs, _LOG_PROBS_SCHEMA)
    )
    ordinary, toxic = map(mixture_log_likelihood, params.toxic_shares)
    return (
        word_ngrams_df.join(hint_shuffle_join(log_probs_df), "gram")
        .groupBy("word")
        .agg(
            toxic.alias("toxic_log_likelihood"),
            ordinary.alias("ordinary_log_likelihood"),
        )
    )


def _with_likelihoods(
    docs: DataFrame, model: ToxicityModel, text_col: str, *likelihood_cols: str
) -> DataFrame:
    """Add `margin` and the requested log-likelihood columns, using a join on the texts' words."""

    def compute_metrics(blocks: Iterator[pa.Array]) -> Iterator[dict[str, object]]:
        for words in map(plain_words, blocks):
            keys = pa.array(hash_strings(words.distinct).view(np.int64))
            yield {"n_words": words.sizes, "words": count_words_per_text(words, keys)}

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(plain_words, iter_blocks(batch[0] for batch in batches)):
            yield pa.record_batch({"word": words.distinct})

    words_df = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        extract_words, "word string"
    )
    metrics_df = compute_text_metrics(
        docs,
        text_col,
        build_schema(n_words=LONG, words=word_counts_type(LONG)),
        compute_metrics,
    )
    sums_df = with_word_sums(metrics_df, _word_likelihoods(words_df.distinct(), model))
    smoothed_length = F.greatest(F.col("n_words") + model.params.prior_words, F.lit(1))
    margin = (
        F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    ) / smoothed_length
    return join_text_metrics(
        docs,
        text_col,
        sums_df.select("digest", *likelihood_cols, margin.alias("margin")),
    )


def _with_margins(docs: DataFrame, model: ToxicityModel, text_col: str) -> DataFrame:
    if model.contrast is None:
        return _with_likelihoods(docs, model, text_col)
    contrast_broadcast = broadcast_model(docs.sparkSession, model.contrast)
    params = model.params

    def compute_metrics(blocks: Iterator[pa.Array]) -> Iterator[dict[str, np.ndarray]]:
        for words in map(plain_words, blocks):
            log_ratios = contrast_broadcast.value.log_ratios(
                words.distinct, params.order, params.toxic_shares
            )
            ordinary, toxic = (words.totals(row[words.codes]) for row in log_ratios)
            yield {
                "margin": (toxic - ordinary)
                / np.maximum(words.sizes + params.prior_words, 1)
            }

    return with_batch_metrics(
        docs, sanitize_text(text_col), build_schema(margin=DOUBLE), compute_metrics
    )


def _scaled_margin() -> Column:
    return F.asinh(F.col("margin") / _MARGIN_SCALE)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()
) -> ToxicityModel:
    """Fit a model on the `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels and null ids are ignored, and a document with conflicting labels is toxic. Duplicate
    rows with the same id each count. Other exact duplicates count once per label, as do near
    duplicates: texts linked by a verified Jaccard similarity of at least 0.8 over word 5-grams. With
    no labelled documents, the model scores every text just under 0.5.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, class_name in enumerate(("ordinary", "toxic")):
                for texts in iter_blocks(
                    [batch["text"].filter(pc.equal(batch["toxic"], label))]
                ):
                    ngrams, ngram_counts, doc_counts = _count_ngrams(
                        texts, params.order
                    )
                    class_counts = {
                        "gram": ngrams,
                        class_name: ngram_counts.astype(np.int64),
                        f"{class_name}_docs": doc_counts,
                    }
                    counts = pa.record_batch(
                        dict.fromkeys(_COUNTS_SCHEMA.names, 0 * ngrams) | class_counts
                    )
                    yield counts.filter(doc_counts > 0)

    examples_df = _deduplicate_examples(docs, labels)
    counts_df = materialized(
        examples_df.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names[1:]))
    )
    background = _compute_background_stats(counts_df, examples_df, params)
    model = ToxicityModel(
        counts_df, background, _collect_contrast(counts_df, background, params), params
    )
    if not background.documents.any():
        return replace(model, intercept=-1e-6)

    margins_df = _with_margins(examples_df, model, "text")
    histogram = (
        margins_df.groupBy(F.round(_scaled_margin(), 2), "toxic").count().collect()
    )
    slope, intercept = _calibrate(*np.array(sorted(histogram)).T)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    likelihoods: bool = True,
) -> DataFrame:
    """Add both log-likelihoods, their per-word `margin`, and the toxicity probability as `score`.

    The log-likelihoods require a join on all words. With `likelihoods=False`, margins and scores are
    unchanged, and no shuffle is needed if the model's contrast can be broadcast.

    Each text is scored as a whole. A null or empty text has a margin of 0. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with these names are overwritten.
    """
    if likelihoods:
        likelihood_cols = "toxic_log_likelihood", "ordinary_log_likelihood"
        margins_df = _with_likelihoods(docs, model, text_col, *likelihood_cols)
    else:
        margins_df = _with_margins(docs, model, text_col)
    log_odds = model.slope * _scaled_margin() + model.intercept
    return margins_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"), named(text_col).alias("text"))
    scored_df = score_toxicity(nested_df, model, likelihoods=False)
    return scored_df.filter(F.col("score") < threshold).select("row.*")
