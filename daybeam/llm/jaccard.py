"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed to one representative, so they add no comparison cost.
2. Only ids and band hashes are shuffled. Texts that share no band with another are pruned.
3. The rest are grouped into blocks of bounded size. Each text is keyed by its leader, the minimum
   id in any of its LSH buckets, so similar texts usually share a block, and a large group is split
   across many.
4. Two blocks that share a band form a tile, which receives only the relevant texts and compares
   their full n-gram sets by matrix multiplication. Every candidate pair is in exactly one tile.

As a result, no bucket is capped and candidate pairs are never materialized as rows. The cost is
still proportional to the number of candidate pairs, which is unavoidable when counting matches,
but it is spread evenly across tiles.

Deduplication keeps one text per cluster and needs no counts. In that case the blocks of a large
group are first compared along a tree, and texts connected by this pass are not compared again. The
clusters are the same, and the cost for a group of near-duplicates is linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from daybeam.llm.blocks import to_list_array, with_batch_metrics
from daybeam.llm.columns import sanitize_text
from daybeam.llm.components import connected_components
from daybeam.llm.groups import hint_text_join, with_group_aggregates
from daybeam.llm.minhash import Banding, ngram_hashes
from daybeam.schemas import LONG, build_schema
from daybeam.session import materialized

_COLUMNS_PER_PRODUCT = 4096
_NUM_SALTS = 64


@dataclass(frozen=True)
class SimilarityParams:
    """Parameters for the match criterion and the LSH candidate search."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    """The probability of finding a pair exactly at the threshold. It rises steeply above that."""
    max_hashes: int = 256
    block_texts: int = 512
    block_bytes: int = 2**21

    @property
    def banding(self) -> Banding:
        """The LSH banding for these parameters: 31 bands of 6 rows with the defaults."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _pairwise_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Compute the Jaccard similarity matrix between the texts indexed by `left` and `right`."""
    hashes, offsets = ngram_hashes(texts, ngram_size)
    ngram_ids = np.unique(hashes, return_inverse=True)[1]
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    ngram_ids, text_ids = np.divmod(
        np.unique_counts(ngram_ids * len(texts) + text_ids).values, len(texts)
    )
    set_sizes = np.bincount(text_ids)
    is_shared = np.bincount(ngram_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_ids = text_ids[is_shared[ngram_ids]]

    intersection = np.zeros((len(left), len(right)))
    for start in range(0, n_columns := int(is_shared.sum()), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, n_columns - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(texts), width), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)


def _verify_tile(
    tile: pa.Table, params: SimilarityParams
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the tile's texts sorted by id, the matches as a 2 x N index array, and their scores."""
    tile = tile.take(np.unique(tile["doc_id"], return_index=True)[1])
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    scores = _pairwise_jaccard(tile["text"].combine_chunks(), left, right, params.words)
    is_unique_pair = (block[left, None] != block[right]) | (left[:, None] < right)
    rows, columns = np.nonzero(is_unique_pair & (scores >= params.threshold))
    return tile, np.sort([left[rows], right[columns]], axis=0), scores[rows, columns]


def _label_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the minimum node in its connected component."""
    labels = np.arange(n_nodes)
    while np.any((endpoints := labels[edges])[0] != endpoints[1]):
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(labels != labels[labels]):
            labels = labels[labels]
    return labels


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text("text"), 256)).alias("digest")


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        _text_digest(),
        sanitize_text("text").alias("text"),
    )


@dataclass(frozen=True)
class JaccardJoin:
    """The LSH candidates of a similarity join, ready for exact verification."""

    docs: DataFrame
    members: DataFrame
    """Per `doc_id`, the minimum id (`representative`) and count (`copies`) of identical texts."""
    candidates: DataFrame
    """One row per representative and `band` that it shares with another representative."""
    followers: DataFrame
    """The candidate representatives, each with the minimum id in its LSH buckets as `leader`."""
    similarity: SimilarityParams

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: `doc_id`, a larger `other_id`, `jaccard`.

        A group of near-duplicates has quadratically many pairs; `classes` counts them instead.
        """
        params = self.similarity

        def find_pairs(tile: pa.Table) -> pa.Table:
            texts, edges, scores = _verify_tile(tile, params)
            doc_ids, other_ids = texts["doc_id"].to_numpy()[edges]
            return pa.table(
                {"doc_id": doc_ids, "other_id": other_ids, "jaccard": scores}
            )

        schema = "doc_id long, other_id long, jaccard double"
        return self.tiles().groupBy("low", "high").applyInArrow(find_pairs, schema)

    def classes(self) -> DataFrame:
        """Return one row per `doc_id`, with the minimum id in its cluster as `class_id`.

        `n_links` counts the other documents it matches, and `n_copies` counts those that are exact
        duplicates.
        """
        matches = self._verified(self.tiles())
        components = connected_components(matches, "node", "anchor")
        # Union each representative's results into its duplicate group as extra rows to aggregate.
        node_stats = matches.drop("anchor").unionByName(
            components, allowMissingColumns=True
        )
        combined = self.members.unionByName(
            node_stats.withColumnRenamed("node", "representative"),
            allowMissingColumns=True,
        )
        aggregates = {
            "least": F.min("component"),
            "near": F.zeroifnull(F.sum("linked")),
        }
        return (
            with_group_aggregates(combined, ["representative"], aggregates, "doc_id")
            .filter("doc_id IS NOT NULL")
            .selectExpr(
                "doc_id",
                "coalesce(least, representative) AS class_id",
                "near + copies - 1 AS n_links",
                "copies - 1 AS n_copies",
            )
        )

    def components(self) -> DataFrame:
        """Map each representative `node` to its cluster's minimum id (`component`), omitting roots."""
        families = self.families()
        edges = self._verified(self.tiles(families)).select("node", "anchor")
        return connected_components(edges.union(families), "node", "anchor")

    def survivors(self) -> DataFrame:
        """Deduplicate, keeping the minimum-id row of each cluster with all columns unchanged."""
        duplicates = self.components()
        representatives = self.members.filter("doc_id = representative").select(
            "doc_id", "digest"
        )
        roots = representatives.join(duplicates, F.expr("doc_id = node"), "left_anti")
        keyed_docs = self.docs.select(
            "doc_id", _text_digest(), F.struct("*").alias("row")
        )
        root_docs = keyed_docs.join(
            roots.hint("shuffle_hash"), ["doc_id", "digest"], "left_semi"
        )
        return root_docs.dropDuplicates(["doc_id", "digest"]).select("row.*")

    def families(self) -> DataFrame:
        """Pre-cluster large connected sets of representatives, returning `doc_id` and `family`.

        When the texts with the same leader span several blocks, each block is compared with its
        neighbours in a binary tree. A family is identified by its minimum id. Sets that would leave
        most of a block empty save no work, so their texts remain ordinary candidates.
        """
        part = F.col("part")
        tree_neighbours = F.array(F.floor((part - 1) / 2), 2 * part + 1, 2 * part + 2)
        valid_neighbours = F.filter(
            tree_neighbours, lambda other: other.between(0, F.col("parts") - 1)
        )
        large_groups = materialized(
            _assign_blocks(self.followers, ["leader"], self.similarity)
            .filter("parts > 1")
            .withColumn(
                "partners",
                F.transform(
                    valid_neighbours, lambda other: F.xxhash64("leader", other)
                ),
            )
        )
        if large_groups.isEmpty():
            return large_groups.selectExpr("doc_id", "leader AS family")
        matches = self._verified(self._with_texts(large_groups))
        components = connected_components(matches, "node", "anchor")
        labelled = large_groups.join(
            components, F.expr("doc_id = node"), "left"
        ).selectExpr("doc_id", "n_bytes", "coalesce(component, doc_id) AS family")
        aggregates = {"room": F.sum(_block_fraction(self.similarity))}
        large_families = with_group_aggregates(
            labelled, ["family"], aggregates, "doc_id", F.col("room") > 0.5
        )
        return materialized(large_families.select("doc_id", "family"))

    def tiles(self, families: DataFrame | None = None) -> DataFrame:
        """Replicate each candidate's `text` to every block pair (`low`, `high`) that needs it.

        Each family in `families` gets dedicated blocks, which are not compared with one another.
        """
        if families is None:
            with_family = self.followers.withColumn("family", F.lit(None).cast("long"))
        else:
            with_family = self.followers.join(families, "doc_id", "left")
        block_keys = {
            "linked": F.isnotnull("family"),
            "kin": F.coalesce("family", "leader"),
        }
        assignments = materialized(
            _assign_blocks(
                with_family.withColumns(block_keys), list(block_keys), self.similarity
            )
        )
        bands = self.candidates.join(
            assignments.select("doc_id", "block", "family"), "doc_id"
        )
        return self._with_texts(
            materialized(assignments.join(_find_candidate_blocks(bands), "doc_id"))
        )

    def _with_texts(self, assignments: DataFrame) -> DataFrame:
        """Join in the texts and emit one tile row per document and block in its `partners`."""
        return (
            _prepare_texts(self.docs)
            .join(hint_text_join(assignments.select("doc_id")), "doc_id", "left_semi")
            .join(assignments.hint("shuffle_hash"), ["doc_id", "digest"])
            .withColumn("partner", F.explode("partners"))
            .select(
                F.least("block", "partner").alias("low"),
                F.greatest("block", "partner").alias("high"),
                *("doc_id", "block", "copies", "text"),
            )
        )

    def _verified(self, tiles: DataFrame) -> DataFrame:
        """Return each tile's matched `node`s with local root (`anchor`) and match count (`linked`)."""
        params = self.similarity

        def summarise_tile(tile: pa.Table) -> pa.Table:
            texts, edges, _ = _verify_tile(tile, params)
            ids = texts["doc_id"].to_numpy()
            copies = texts["copies"].to_numpy()
            n_matches = np.bincount(
                edges.ravel(), copies[edges[::-1].ravel()], len(ids)
            ).astype(int)
            roots = ids[_label_components(edges, len(ids))]
            return pa.table({"node": ids, "anchor": roots, "linked": n_matches}).filter(
                n_matches > 0
            )

        schema = "node long, anchor long, linked long"
        return materialized(
            tiles.groupBy("low", "high").applyInArrow(summarise_tile, schema)
        )


def _compute_lsh_bands(texts: DataFrame, params: SimilarityParams) -> DataFrame:
    banding, ngram_size = params.banding, params.words

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[dict[str, pa.Array]]:
        for batch in batches:
            bands = banding.hashes(*ngram_hashes(batch, ngram_size))
            yield {
                "bands": to_list_array(
                    bands.ravel(), np.full(len(batch), banding.bands)
                )
            }

    # Small batches keep the repeated passes over the n-grams within the CPU cache.
    banded = with_batch_metrics(
        texts, F.col("text"), build_schema(bands=ArrayType(LONG)), hash_batches, 2**19
    )
    return banded.select(
        "doc_id", "digest", F.octet_length("text").alias("n_bytes"), "bands"
    )


def _block_fraction(params: SimilarityParams) -> Column:
    """Return the fraction of a block's capacity that a text occupies."""
    return F.greatest(
        F.lit(1 / params.block_texts), F.col("n_bytes") / params.block_bytes
    )


def _assign_blocks(
    df: DataFrame, keys: list[str], params: SimilarityParams
) -> DataFrame:
    """Hash-partition each group into as many `parts` as it needs, adding `part` and `block`."""
    sized = with_group_aggregates(
        df, keys, {"parts": F.ceil(F.sum(_block_fraction(params)))}, "doc_id"
    )
    partitioned = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    return partitioned.withColumn("block", F.xxhash64(*keys, "part"))


def _find_candidate_blocks(bands: DataFrame) -> DataFrame:
    """Find the blocks that share a `band` with each `doc_id`, excluding those of its `family`."""
    # Salt each band's rows, and compute the candidate blocks once per family and salt.
    salt = F.pmod(F.hash("doc_id"), F.lit(_NUM_SALTS)).alias("salt")
    salted = bands.withColumn("seat", F.struct("family", salt))

    def is_outside_family(other: Column) -> Column:
        return F.coalesce(other["family"] != F.col("seat.family"), F.lit(True))

    band_blocks = (
        salted.groupBy("band")
        .agg(
            F.collect_set(F.struct("block", "family")).alias("present"),
            F.collect_set("seat").alias("seats"),
        )
        .withColumn("seat", F.explode("seats"))
        .select(
            "band", "seat", F.filter("present", is_outside_family)["block"].alias("met")
        )
    )
    partners = F.array_distinct(F.flatten(F.collect_list("met"))).alias("partners")
    doc_blocks = salted.join(band_blocks.filter("size(met) > 0"), ["band", "seat"])
    return doc_blocks.groupBy("doc_id").agg(partners)


def jaccard_join(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> JaccardJoin:
    """Find near-duplicate candidates in `docs`, which must have an integer `doc_id` and a `text`.

    Full texts are compared word by word, without normalization. A text shorter than an n-gram counts
    as one n-gram; null is treated as empty, and all blank texts match. Rows with the same id are one
    document, using the text with the smallest digest. Rows with a null id cannot be referenced in a
    pair and are dropped. Other columns may have any name, and empty input gives empty results.
    """
    sketches = materialized(_compute_lsh_bands(_prepare_texts(docs), params))
    unique_docs = sketches.groupBy("doc_id").agg(
        F.min(F.struct("digest", "n_bytes")).alias("text")
    )
    duplicate_stats = {"representative": F.min("doc_id"), "copies": F.count("*")}
    members = materialized(
        with_group_aggregates(
            unique_docs.select("doc_id", "text.*"),
            ["digest"],
            duplicate_stats,
            "doc_id",
        )
    )
    representatives = members.filter("doc_id = representative")

    bands = sketches.join(representatives, ["doc_id", "digest"], "left_semi").select(
        "doc_id", F.explode("bands").alias("band")
    )
    id_bounds = {"leader": F.min("doc_id"), "last": F.max("doc_id")}
    candidates = materialized(
        with_group_aggregates(
            bands, ["band"], id_bounds, "doc_id", F.expr("leader < last")
        ).drop("last")
    )
    leaders = candidates.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    followers = materialized(
        leaders.join(representatives.drop("representative"), "doc_id")
    )
    return JaccardJoin(docs, members, candidates.drop("leader"), followers, params)
