"""Cross-validation of the pooled model on held-out stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.models.boosting import BoostingParams, fit_boosted
from daybeam.operators.series import union_batches
from daybeam.session import map_concurrently


def cross_validate_stations(
    df: DataFrame, params: BoostingParams, n_folds: int = 3
) -> DataFrame:
    """Assign each station to a `fold` and add the out-of-fold `prediction`.

    The prediction is null if the other folds are empty. `df` is read several times per fold.
    """
    folds_df = df.withColumn("fold", F.col("station_number") % n_folds)

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        model = fit_boosted(folds_df.filter(~is_held_out), params)
        if model.trees is None:
            return folds_df.filter(is_held_out).withColumn(
                "prediction", F.lit(None).cast("double")
            )
        return model.predict(folds_df.filter(is_held_out))

    return union_batches(
        *map_concurrently(df.sparkSession, predict_fold, range(n_folds), n_folds)
    )
