"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents. A document's virtual finish time is
`cumulative word count of its source / weight of its source`. The mix merges all queues by finish
time and is truncated at the word budget. Every prefix of the mix therefore has the target
proportions, and the share of an exhausted source is redistributed to the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeam.llm.columns import named, sanitize_text, split_words
from daybeam.llm.groups import with_running_totals
from daybeam.operators.joins import skew_safe_left_join
from daybeam.session import materialized


@dataclass(frozen=True)
class MixBudget:
    """Size limits for a mix."""

    share: float = 1.5
    """Word budget, as a multiple of the total word count of all documents."""
    epochs: int = 2
    """Maximum number of times a document can be sampled."""


def _document_key() -> Column:
    """Build the unique document key. Using a struct makes joins on its fields null-safe."""
    content_hash = F.xxhash64("doc_id", "source", sanitize_text("text"))
    return F.struct("doc_id", content_hash.alias("content")).alias("doc")


def _source_key() -> Column:
    return F.struct(F.isnull("source").alias("unnamed"), "source").alias("queue")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    ranked_df = with_running_totals(
        docs.select(_source_key()).distinct(), {"rank": F.lit(1)}, ["queue"]
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") - 1) % len(cycle)
    ]
    return ranked_df.select("queue.source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan built from ids and sizes. Only `documents` shuffles the text."""

    docs: DataFrame
    sizes: DataFrame
    """One row per document: `doc`, `queue` and `size`."""
    queues: DataFrame
    """One row per source: `queue`, `source_size` and `weight`."""
    schedule: DataFrame
    """One row per sampled copy: `doc`, `size`, `epoch`, `finish` and `before` (its word offset)."""
    words: float
    epochs: int

    def documents(self) -> DataFrame:
        """Return the sampled rows with their original columns, in training order."""
        join_keys = F.zeroifnull("doc.doc_id").alias("id"), F.col("doc.content")
        keyed_df = self.docs.select(_document_key(), F.struct("*").alias("row")).select(
            *join_keys, "row"
        )
        # Flat key columns let the deduplication and the join share a single shuffle of the text.
        deduped_df = keyed_df.repartition("id", "content").dropDuplicates(
            ["id", "content"]
        )
        sampled_df = deduped_df.join(
            self.schedule.select(*join_keys, "before"), ["id", "content"]
        )
        return sampled_df.orderBy("before").select("row.*")

    def targets(self) -> DataFrame:
        """Return `queues` with each source's `target` word count, assuming divisible documents."""
        capacity = F.col("source_size") * self.epochs
        weighted_df = self.queues.filter("weight > 0").withColumn(
            "empty_at", capacity / F.col("weight")
        )
        total_capacity = weighted_df.agg(F.sum(capacity)).first()[0] or 0
        # Each row assumes its source and all longer-lasting ones are active and the rest exhausted.
        cumulative_df = with_running_totals(
            weighted_df.withColumn("order", -F.col("empty_at")),
            {"supplies": capacity, "weights": F.col("weight")},
            ["order", "queue"],
        )
        # A wrong assumption always reaches the budget too early, so the maximum is the true cutoff.
        candidate_time = (self.words - total_capacity + F.col("supplies")) / F.col(
            "weights"
        )
        cutoff_time = cumulative_df.agg(F.max(candidate_time)).first()[0] or 0.0
        return self.queues.withColumn(
            "target", F.least(capacity, cutoff_time * F.col("weight"))
        )

    def report(self) -> DataFrame:
        """Return one row per document, sampled or not, with its source's size and target.

        `copies` is the number of times it is sampled, and `taken` is the resulting word count.
        """
        copies_df = self.schedule.groupBy("doc").agg(F.count("*").alias("copies"))
        doc_stats_df = self.sizes.join(copies_df, "doc", "left").fillna(0, "copies")
        return skew_safe_left_join(doc_stats_df, self.targets(), ["queue"]).select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "queue.source",
            "weight",
            "copies",
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget(), seed: int = 0
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`, `text`) using `weights` (`source`, `weight`).

    Sizes are word counts of the full text. Documents are never split; the last one is included if
    at least half of it fits the budget. Each source completes an epoch before starting the next.
    Ordering and tie-breaking use hashes of the documents and `seed`, so results are deterministic.

    A null source is treated like any other. Sources without a positive weight are excluded, a
    source listed more than once uses its maximum weight, and null or blank texts are never
    sampled. Rows are deduplicated on id, source and text; ids may otherwise be null or non-unique.
    Other columns are passed through whatever their names, and empty input gives an empty mix.
    """
    word_count = F.size(split_words(named("text"))).cast("long")
    sizes_df = materialized(
        docs.select(_document_key(), _source_key(), word_count.alias("size")).distinct()
    )
    source_weights_df = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    queues_df = materialized(
        sizes_df.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, "queue", "left")
        .withColumn("weight", F.zeroifnull("weight").cast("double"))
    )
    word_budget = budget.share * (queues_df.agg(F.sum("source_size")).first()[0] or 0)

    candidates_df = (
        skew_safe_left_join(sizes_df, queues_df.select("queue", "weight"), ["queue"])
        .filter("size > 0 AND weight > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(budget.epochs))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc"))
    )
    finish_times_df = with_running_totals(
        candidates_df,
        {"served": F.col("size")},
        ["epoch", "draw", "doc"],
        within=["queue"],
    ).select(
        "doc",
        "size",
        "epoch",
        "draw",
        (F.col("served") / F.col("weight")).alias("finish"),
    )
    merged_df = with_running_totals(
        finish_times_df, {"through": F.col("size")}, ["finish", "draw", "doc"]
    )
    schedule_df = merged_df.filter(
        F.col("through") - F.col("size") / 2 <= word_budget
    ).select(
        "doc",
        "size",
        "epoch",
        "finish",
        (F.col("through") - F.col("size")).alias("before"),
    )
    return MixPlan(docs, sizes_df, queues_df, schedule_df, word_budget, budget.epochs)
