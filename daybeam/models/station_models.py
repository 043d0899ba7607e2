"""Lightweight models fitted independently for each station."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from daybeam.functions.times import month_start
from daybeam.operators.joins import skew_safe_left_join
from daybeam.schemas import DOUBLE
from daybeam.session import checkpoint_to_shared_folder

# Metered output is rounded to this many kWh, so smaller residuals are noise and not outliers.
ROUNDING_STEP = 100.0


def _regression_terms() -> list[Column]:
    """Build unit-scale regressors: an intercept, solar measures and radiation interaction terms.

    Output is modelled as solar radiation times an efficiency that depends on the other features.
    """

    def clip_and_scale(name: str, low: float, high: float) -> Column:
        return F.least(F.greatest(F.col(name), F.lit(low)), F.lit(high)) / high

    radiation = clip_and_scale("solarradiation", 0.0, 1400.0)
    hour_angle = F.col("hour") * (2 * np.pi / 24)
    efficiency_factors = [
        radiation,
        clip_and_scale("temp", -50.0, 50.0),
        clip_and_scale("cloudcover", 0.0, 100.0),
        clip_and_scale("snowdepth", 0.0, 20.0),
        F.sin(hour_angle),
        F.cos(hour_angle),
    ]
    solar_terms = [
        clip_and_scale("solarenergy", 0.0, 5.0),
        clip_and_scale("uvindex", 0.0, 14.0),
    ]
    return [
        F.lit(1.0),
        radiation,
        *solar_terms,
        *(radiation * x for x in efficiency_factors),
    ]


def fit_station_models(
    df: DataFrame, min_rows: int = 100, ridge: float = 0.01
) -> DataFrame:
    """Fit a ridge regression per station and return `n_fitted` and `coefficients`.

    Coefficients are null for stations with fewer than `min_rows` rows. Spark aggregates the normal
    equations map-side, so a station of any size is reduced to one row before the shuffle. The
    resulting small linear systems are then solved in batches of stations.
    """
    terms = _regression_terms()
    n_terms = len(terms)
    term_names = [f"term_{index}" for index in range(n_terms)]
    column_pairs = combinations_with_replacement([*term_names, "fact"], 2)
    moments = F.expr(f"array({', '.join(f'sum({a} * {b})' for a, b in column_pairs)})")

    @F.arrow_udf(ArrayType(DOUBLE))
    def solve(upper_triangles: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(n_terms + 1)
        sums = upper_triangles.flatten().to_numpy().reshape(-1, len(row_idx))
        gram = np.zeros((len(sums), n_terms + 1, n_terms + 1))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = sums
        regularized_gram = gram[:, :n_terms, :n_terms] + ridge * np.eye(n_terms)
        solution = np.linalg.solve(regularized_gram, gram[:, :n_terms, n_terms:])
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * n_terms, solution.ravel()
        )

    return (
        df.withColumns(dict(zip(term_names, terms, strict=True)))
        .groupBy("gtp")
        .agg(F.count("*").alias("n_fitted"), moments.alias("moments"))
        .withColumn(
            "coefficients", F.when(F.col("n_fitted") >= min_rows, solve("moments"))
        )
        .drop("moments")
    )


def predict_with_station_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add `n_fitted` and `prediction`. The prediction is null for stations without a model."""
    products = (
        term * F.col("coefficients")[i] for i, term in enumerate(_regression_terms())
    )
    return (
        df.join(models, "gtp", "left")
        .withColumns(
            {
                "n_fitted": F.zeroifnull("n_fitted"),
                "prediction": sum(products, F.lit(0.0)),
            }
        )
        .drop("coefficients")
    )


def fit_huber_gain(train: DataFrame, threshold: float = ROUNDING_STEP) -> DataFrame:
    """Fit each station's gain (output per unit of radiation) by exactly minimizing Huber loss.

    Each hour contributes `radiation` times its residual, clipped to +/- `threshold`, to the
    negative gradient of the loss. The total is therefore a non-increasing piecewise linear function
    of the gain with two knots per hour. Cumulative sums over the sorted knots evaluate it, and the
    optimum is its zero crossing, so no iteration is needed.
    """
    radiation = F.col("solarradiation")
    actual = F.col("fact")
    knot = F.col("corner")
    side = F.col("side")
    neg_gradient = F.col("pull")
    gain = F.col("gain")
    station_window = Window.partitionBy("gtp")
    knot_window = station_window.orderBy(knot, side, radiation, actual)
    cumulative_window = knot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    neg_gradient_at_knot = (
        F.sum(threshold * radiation / 2).over(station_window)
        + F.sum(side * radiation * actual - threshold * radiation).over(
            cumulative_window
        )
        - knot * F.sum(side * radiation * radiation).over(cumulative_window)
    )
    prev_knot = F.lag(knot).over(knot_window)
    prev_neg_gradient = F.lag(neg_gradient).over(knot_window)
    overshoot = neg_gradient * F.try_divide(
        knot - prev_knot, neg_gradient - prev_neg_gradient
    )
    zero_crossing = F.coalesce(knot - overshoot, knot)
    candidate_crossing = F.when(neg_gradient <= 0, F.struct("step", "crossing"))
    first_crossing = F.min(candidate_crossing).over(station_window)["crossing"]
    residual = F.abs(actual - gain * radiation)
    loss = F.when(residual <= threshold, residual**2 / 2).otherwise(
        threshold * (residual - threshold / 2)
    )
    return (
        train.filter(radiation > 0)
        .select("gtp", "def_power", radiation, actual)
        .repartition("gtp")
        .withColumn("side", F.explode(F.lit([1, -1])))
        .withColumn("corner", (actual - side * threshold) / radiation)
        .withColumn("pull", neg_gradient_at_knot)
        .withColumns(
            {"step": F.row_number().over(knot_window), "crossing": zero_crossing}
        )
        .withColumn("gain", first_crossing)
        .filter(side == 1)
        .groupBy("gtp")
        .agg(
            F.count("*").alias("n_hours"),
            F.max("def_power").alias("def_power"),
            F.max(gain).alias("gain"),
            F.avg(loss).alias("mean_loss"),
        )
    )


def yield_trend(train: DataFrame) -> DataFrame:
    """Compute each station's monthly `gain`: output per unit of radiation over producing hours.

    `relative_gain` normalizes it by the station's overall gain. `fleet_index` also removes
    seasonality by dividing by that month's fleet mean; values well below 1 suggest soiling, shading
    or faults.
    """
    radiation = F.col("solarradiation")
    actual = F.col("fact")
    gain = F.col("output") / F.col("sunlight")
    station_window = Window.partitionBy("gtp")
    overall_gain = F.sum("output").over(station_window) / F.sum("sunlight").over(
        station_window
    )
    monthly_df = checkpoint_to_shared_folder(
        train.filter((radiation > 0) & (actual > 0))
        .groupBy("gtp", month_start(F.col("datetime_msc")).alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum(actual).alias("output"),
            F.sum(radiation).alias("sunlight"),
        )
        .withColumns({"gain": gain, "relative_gain": gain / overall_gain})
        .drop("output", "sunlight")
    )
    seasonal_df = monthly_df.groupBy("month_start").agg(
        F.avg("relative_gain").alias("season")
    )
    fleet_index = (F.col("relative_gain") / F.col("season")).alias("fleet_index")
    return skew_safe_left_join(monthly_df, seasonal_df, ["month_start"]).select(
        *monthly_df.columns, fleet_index
    )
