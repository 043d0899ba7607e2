"""Reports on the hyperparameter search trial log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PARAM_KEYS = ("study_id", "param")
_TEXT_BUCKETS = 64


def _best_trial_value(score_col: str, value: Column) -> Column:
    """Return `value` for the trial with the highest non-null score; ties go to the earliest."""
    return F.min_by(
        value,
        F.when(F.col(score_col).isNotNull(), F.struct(-F.col(score_col), "trial_id")),
    )


def best_trial(trials: DataFrame, objective: str = "train_score") -> DataFrame:
    """Return each study's trial counts and best trials by `objective` and by validation score."""
    best = _best_trial_value(
        objective, F.struct("trial_id", "train_score", "score", "params")
    )
    param_strings = F.transform(
        best["params"],
        lambda entry: F.concat(entry["name"], F.lit("="), entry["value"]),
    )
    return trials.groupBy("study_id").agg(
        F.count("*").alias("n_trials"),
        F.count(objective).alias("n_scored"),
        best["trial_id"].alias("best_trial_id"),
        best["train_score"].alias("train_score"),
        best["score"].alias("score"),
        F.when(best.isNotNull(), F.concat_ws(";", F.array_sort(param_strings))).alias(
            "best_params"
        ),
        _best_trial_value("score", F.col("trial_id")).alias("validation_trial_id"),
    )


def _aggregate_param_values(trials: DataFrame, objective: str) -> DataFrame:
    """Compute score statistics per study, parameter and distinct value (`number` or `text`)."""
    value = F.col("value")
    is_number = value.rlike(_DECIMAL_PATTERN)
    return (
        trials.select("study_id", objective, F.inline("params"))
        .dropna()
        .groupBy(
            "study_id",
            F.col("name").alias("param"),
            F.when(is_number, value.try_cast("double")).alias("number"),
            F.when(~is_number, value).alias("text"),
        )
        .agg(
            F.count("*").alias("size"),
            F.sum(objective).alias("total"),
            (F.var_pop(objective) * F.count("*")).alias("scatter"),
            F.min(objective).alias("low"),
            F.max(objective).alias("high"),
        )
    )


def _rank_values(value_stats: DataFrame) -> DataFrame:
    """Add each parameter's count `n` and `mean` score, and the trial count `below` each number.

    A single study can dominate the log. To avoid skew, numbers are ranked within buckets of three
    significant digits, and only the bucket totals are sorted per parameter.
    """
    number = F.col("number")
    bucket = F.when(number.isNotNull(), F.format_string("%.2e", number)).otherwise(
        F.pmod(F.hash("text"), F.lit(_TEXT_BUCKETS)).cast("string")
    )
    bucketed = value_stats.withColumn("bucket", bucket)

    def count_preceding(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(number.asc_nulls_last())
        return F.zeroifnull(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    param_window = Window.partitionBy(*_PARAM_KEYS)
    offsets = (
        bucketed.groupBy(*_PARAM_KEYS, "bucket")
        .agg(
            F.min(number).alias("number"),
            *(F.sum(name).alias(name) for name in ("size", "total")),
        )
        .select(
            *_PARAM_KEYS,
            "bucket",
            count_preceding(*_PARAM_KEYS).alias("offset"),
            F.sum("size").over(param_window).alias("n"),
            (
                F.sum("total").over(param_window) / F.sum("size").over(param_window)
            ).alias("mean"),
        )
    )
    count_below = F.col("offset") + count_preceding(*_PARAM_KEYS, "bucket")
    return bucketed.join(offsets, [*_PARAM_KEYS, "bucket"]).withColumn(
        "below", count_below
    )


def compute_param_importance(
    trials: DataFrame, objective: str = "train_score", n_bins: int = 4
) -> DataFrame:
    """Compute the fraction of variance in `objective` that each parameter alone explains per study.

    Numeric values are split into `n_bins` quantile bins; each non-numeric value gets its own bin.
    """
    size = F.col("size")
    quantile = F.when(F.col("number").isNotNull(), F.expr(f"{n_bins:d} * below DIV n"))
    deviation_sum = F.col("total") - size * F.col("mean")
    binned = (
        _rank_values(_aggregate_param_values(trials, objective))
        .groupBy(*_PARAM_KEYS, quantile.alias("quantile"), "text")
        .agg(
            F.sum(size).alias("size"),
            (F.sum(deviation_sum) ** 2 / F.sum(size)).alias("explained"),
            F.sum(F.col("scatter") + deviation_sum**2 / size).alias("variation"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    explained_ratio = F.least(
        F.try_divide(F.sum("explained"), F.sum("variation")), F.lit(1.0)
    )
    has_variance = F.min("low") < F.max("high")
    return binned.groupBy(*_PARAM_KEYS).agg(
        F.sum(size).alias("n"),
        F.count("*").alias("n_bins"),
        F.when(
            has_variance, F.when(F.count("*") == 1, 0.0).otherwise(explained_ratio)
        ).alias("importance"),
    )
