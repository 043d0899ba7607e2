"""The production model: boosted trees, bagged over bootstrap samples (Breiman, 1996)."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.functions.metrics import array_mean
from daybeam.functions.sampling import (
    OUT_OF_BAG_PROBABILITY,
    bootstrap_count,
    keyed_uniform,
)
from daybeam.models.boosting import (
    FEATURE_VECTOR_COL,
    BoostedModel,
    BoostingParams,
    SavedModel,
    arranged,
    feature_vector,
    fit_arranged,
    max_concurrent_fits,
)
from daybeam.schemas import FEATURES, STATION_HOUR_KEYS
from daybeam.session import map_concurrently, materialized, create_temp_folder
from daybeam.sources.folders import exists, read_json, write_json

log = logging.getLogger(__name__)

MANIFEST_FILE = "ensemble.json"

# MLlib broadcasts a model for scoring. This many tree nodes use about 600 MB of executor memory.
NODES_PER_PASS = 4_000_000


@dataclass(frozen=True)
class EnsembleParams:
    """Ensemble parameters. The defaults are the production values.

    Attributes:
        parallel_fits: maximum number of members fitted concurrently; reduced for large datasets.
    """

    members: int = 50
    boosting: BoostingParams = BoostingParams()
    parallel_fits: int = 8

    @classmethod
    def from_dict(cls, params_dict: dict) -> "EnsembleParams":
        """Build the parameters from the output of `dataclasses.asdict`."""
        return cls(
            **(params_dict | {"boosting": BoostingParams(**params_dict["boosting"])})
        )

    @property
    def max_nodes(self) -> int:
        """Upper bound on the number of tree nodes in the ensemble."""
        return (
            self.members * self.boosting.rounds * (2 ** (self.boosting.depth + 1) - 1)
        )


Member = BoostedModel | SavedModel


@dataclass(frozen=True)
class Ensemble:
    """Fitted members, in memory or saved, and the parameters they were fitted with."""

    params: EnsembleParams
    members: tuple[Member, ...]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the members and a manifest of the parameters and feature order to a new folder."""

        def save_member(member_id: int) -> None:
            self.members[member_id].load(spark).save(
                spark, _member_path(folder, member_id)
            )

        _write_manifest(spark, folder, self.params)
        map_concurrently(
            spark, save_member, range(len(self.members)), self.params.parallel_fits
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ensemble":
        """Load a saved ensemble, raising ValueError if it was fitted on different features.

        Trees are loaded eagerly if they all fit in one scoring pass, otherwise lazily per pass.
        """
        params = _read_manifest(spark, folder)
        saved_members = [
            SavedModel.at(spark, _member_path(folder, i)) for i in range(params.members)
        ]
        fits_in_one_pass = (
            sum(member.nodes for member in saved_members) <= NODES_PER_PASS
        )
        return cls(
            params,
            tuple(
                _load_members(spark, saved_members, params)
                if fits_in_one_pass
                else saved_members
            ),
        )


def _load_members(
    spark: SparkSession, members: Sequence[Member], params: EnsembleParams
) -> list:
    return map_concurrently(
        spark, lambda member: member.load(spark), members, params.parallel_fits
    )


def _member_path(folder: str, member_id: int) -> str:
    return f"{folder}/member-{member_id:03d}"


def _write_manifest(spark: SparkSession, folder: str, params: EnsembleParams) -> None:
    write_json(
        spark,
        f"{folder}/{MANIFEST_FILE}",
        {"features": FEATURES, "params": asdict(params)},
    )


def _read_manifest(spark: SparkSession, folder: str) -> EnsembleParams:
    manifest = read_json(spark, f"{folder}/{MANIFEST_FILE}")
    if tuple(manifest["features"]) != FEATURES:
        raise ValueError(
            f"the ensemble in {folder} expects the features {manifest['features']}"
        )
    return EnsembleParams.from_dict(manifest["params"])


def _bootstrap_uniform(member_id: int, seed: int) -> Column:
    return keyed_uniform(STATION_HOUR_KEYS, seed, f"bootstrap-{member_id}")


def bootstrap_sample(df: DataFrame, member_id: int, seed: int) -> DataFrame:
    """Sample with replacement for a member, returning each row once with its count in `draws`."""
    sampled_df = df.withColumn("luck", _bootstrap_uniform(member_id, seed)).filter(
        F.col("luck") >= OUT_OF_BAG_PROBABILITY
    )
    return sampled_df.withColumn("draws", bootstrap_count(F.col("luck"))).drop("luck")


def _fit_member(df: DataFrame, params: BoostingParams, member_id: int) -> BoostedModel:
    # MLlib seeds round r with seed + r, so space member seeds `rounds` apart to avoid overlap.
    member_params = replace(params, seed=params.seed + member_id * params.rounds)
    model = fit_arranged(
        bootstrap_sample(df, member_id, params.seed), member_params, F.col("draws")
    )
    log.info("fitted member %d", member_id)
    return model


def fit_bagged(
    df: DataFrame,
    params: EnsembleParams = EnsembleParams(),
    folder: str | None = None,
    max_new_members: int | None = None,
) -> Ensemble:
    """Fit every member on its own bootstrap sample. All samples share one cached copy of `df`.

    Args:
        folder: where each member is saved once fitted. Existing members are not refitted, so an
            interrupted run can resume. Saved members are released from memory. An ensemble that
            may exceed one scoring pass is always saved, to a temporary folder if none is given.
        max_new_members: maximum number of members to fit in this call. The returned ensemble
            contains only the members fitted so far.
    """
    spark = df.sparkSession
    if params.members < 1:
        raise ValueError("an ensemble needs at least one member")
    if folder is None and params.max_nodes > NODES_PER_PASS:
        folder = create_temp_folder(spark)
    if folder and not exists(spark, f"{folder}/{MANIFEST_FILE}"):
        _write_manifest(spark, folder, params)
    if folder and _read_manifest(spark, folder) != params:
        raise ValueError(f"{folder} holds an ensemble with other settings")

    member_ids = range(params.members)
    saved_ids = {
        i for i in member_ids if folder and exists(spark, _member_path(folder, i))
    }
    ids_to_fit = [i for i in member_ids if i not in saved_ids][:max_new_members]

    def get_or_fit_member(member_id: int) -> Member:
        if member_id in saved_ids:
            return SavedModel.at(spark, _member_path(folder, member_id))
        model = _fit_member(partitioned_df, params.boosting, member_id)
        return model.save(spark, _member_path(folder, member_id)) if folder else model

    with arranged(df, params.boosting.tasks) as partitioned_df:
        included_ids = sorted([*saved_ids, *ids_to_fit])
        concurrency = max_concurrent_fits(partitioned_df, params.parallel_fits)
        return Ensemble(
            params,
            tuple(
                map_concurrently(spark, get_or_fit_member, included_ids, concurrency)
            ),
        )


def _batch_members(members: Sequence[Member], nodes_per_pass: int) -> Iterator[slice]:
    start, batch_nodes = 0, 0
    for index, member in enumerate(members):
        if batch_nodes and batch_nodes + member.nodes > nodes_per_pass:
            yield slice(start, index)
            start, batch_nodes = index, 0
        batch_nodes += member.nodes
    yield slice(start, None)


def score(
    ensemble: Ensemble, df: DataFrame, nodes_per_pass: int = NODES_PER_PASS
) -> DataFrame:
    """Add `member_predictions`, their mean `prediction` and their standard deviation `spread`.

    Each member adds its prediction as a column, so no shuffle is needed. A production ensemble can
    have a hundred million nodes, too many for one process, so members are loaded in batches and
    intermediate results are materialized between passes.
    """
    output_cols = [f"member_{index}" for index in range(len(ensemble.members))]

    def score_batch(scored_df: DataFrame, batch: slice) -> DataFrame:
        models = _load_members(
            df.sparkSession, ensemble.members[batch], ensemble.params
        )
        for model, output_col in zip(models, output_cols[batch], strict=True):
            scored_df = model.predict_vectors(scored_df, output_col)
        return scored_df if batch.stop is None else materialized(scored_df)

    batches = _batch_members(ensemble.members, nodes_per_pass)
    scored_df = reduce(
        score_batch, batches, df.withColumn(FEATURE_VECTOR_COL, feature_vector())
    )
    member_predictions = F.col("member_predictions")
    squared_deviations = F.transform(
        member_predictions, lambda x: (x - F.col("prediction")) ** 2
    )
    return (
        scored_df.select(*df.columns, F.array(*output_cols).alias("member_predictions"))
        .withColumn("prediction", array_mean(member_predictions))
        .withColumn("spread", F.sqrt(array_mean(squared_deviations)))
    )


def predict_out_of_bag(ensemble: Ensemble, df: DataFrame) -> DataFrame:
    """Add the mean `prediction` of the `n_members` for which a training row is out-of-bag, if any."""
    seed = ensemble.params.boosting.seed
    member_ids = range(len(ensemble.members))
    oob_mask = F.array(
        *(
            _bootstrap_uniform(member_id, seed) < OUT_OF_BAG_PROBABILITY
            for member_id in member_ids
        )
    )
    oob_predictions = F.array_compact(
        F.zip_with(oob_mask, "member_predictions", F.when)
    )
    return (
        score(ensemble, df)
        .select(*df.columns, oob_predictions.alias("votes"))
        .withColumns(
            {"n_members": F.size("votes"), "prediction": array_mean(F.col("votes"))}
        )
        .drop("votes")
    )
