"""Per-station blend weights that minimise the historical error of the published models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from daybeam.functions.times import month_start
from daybeam.schemas import DOUBLE, LONG, STRING, build_schema

BLEND_SCHEMA = build_schema(
    gtp=STRING,
    id_foreca=STRING,
    n_hours=LONG,
    model_rmse=DOUBLE,
    weight=DOUBLE,
    blend_rmse=DOUBLE,
)
_QR_FACTOR_SCHEMA = build_schema(
    gtp=STRING, models=ArrayType(STRING), n_hours=LONG, factor=ArrayType(DOUBLE)
)
_TOLERANCE = 1e-12


def _solve_unconstrained_weights(errors: np.ndarray) -> np.ndarray:
    free_weights = np.linalg.lstsq(
        errors[:, 1:] - errors[:, :1], -errors[:, 0], rcond=None
    )[0]
    return np.concatenate([[1 - free_weights.sum()], free_weights])


def solve_blend_weights(errors: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimise the norm of `errors @ weights`.

    Uses the minimum-norm-point algorithm (Wolfe, 1976): add the column with the lowest gradient
    to the active set, drop columns whose weight would become negative, and repeat until the norm
    stops decreasing.
    """
    squared_norms = (errors**2).sum(axis=0)
    weights = np.eye(len(squared_norms))[squared_norms.argmin()]
    while True:
        blend_errors = errors @ weights
        entering_index = (errors.T @ blend_errors).argmin()
        feasible, active = weights.copy(), weights > 0
        active[entering_index] = True
        while True:
            target = np.zeros_like(feasible)
            target[active] = _solve_unconstrained_weights(errors[:, active])
            blocking = np.flatnonzero(target < 0)
            if not blocking.size:
                break
            step_sizes = feasible[blocking] / (feasible[blocking] - target[blocking])
            feasible = np.maximum(feasible + step_sizes.min() * (target - feasible), 0)
            active[blocking[step_sizes.argmin()]] = False
        if np.sum((errors @ target) ** 2) >= (1 - _TOLERANCE) * (
            blend_errors @ blend_errors
        ):
            return weights
        weights = target


def _reduce_to_qr_factor(hours: pa.Table) -> pa.Table:
    """Reduce an error matrix to its triangular QR factor, preserving every blend's error norm."""
    first_row = hours.slice(0, 1).to_pylist()[0]
    errors = (
        hours["errors"].combine_chunks().flatten().to_numpy().reshape(len(hours), -1)
    )
    summary = first_row | {
        "n_hours": len(hours),
        "factor": np.linalg.qr(errors, mode="r").ravel(),
    }
    return pa.Table.from_pylist([summary], to_arrow_schema(_QR_FACTOR_SCHEMA))


def _solve_station(condensed: pa.Table) -> pa.Table:
    groups = condensed.to_pylist()
    models = sorted({model for group in groups for model in group["models"]})
    complete_groups = [group for group in groups if len(group["models"]) == len(models)]
    if not complete_groups:
        return to_arrow_schema(BLEND_SCHEMA).empty_table()
    n_hours = sum(group["n_hours"] for group in complete_groups)
    errors = np.concatenate([group["factor"] for group in complete_groups]).reshape(
        -1, len(models)
    )
    errors /= np.sqrt(n_hours)
    weights = solve_blend_weights(errors)
    blend_rmse = np.linalg.norm(errors @ weights)
    station_fields = {
        "gtp": groups[0]["gtp"],
        "n_hours": n_hours,
        "blend_rmse": blend_rmse,
    }
    rows = [
        station_fields | {"id_foreca": model, "model_rmse": rmse, "weight": weight}
        for model, rmse, weight in zip(
            models, np.linalg.norm(errors, axis=0), weights, strict=True
        )
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(BLEND_SCHEMA))


def blend_models(errors_df: DataFrame) -> DataFrame:
    """Compute each station's least-squares blend weights over the hours all its models cover.

    The weights sum to 1, so a blend's error is the weighted sum of the models' errors. Each
    station-month is first reduced to a models-by-models QR factor, so no task holds more than
    a month of hourly data. The station's weights are then solved from those factors.
    """
    model_errors = F.array_sort(F.collect_list(F.struct("id_foreca", "error")))
    return (
        errors_df.select(
            "gtp", month_start(F.col("dt")).alias("month"), "dt", "id_foreca", "error"
        )
        .repartition("gtp", "month")
        .groupBy("gtp", "month", "dt")
        .agg(
            model_errors["id_foreca"].alias("models"),
            model_errors["error"].alias("errors"),
        )
        .groupBy("gtp", "month", "models")
        .applyInArrow(_reduce_to_qr_factor, _QR_FACTOR_SCHEMA)
        .groupBy("gtp")
        .applyInArrow(_solve_station, BLEND_SCHEMA)
    )
