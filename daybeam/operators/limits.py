"""Physical limits applied to raw predictions before publishing.

A station's `cap` for an hour of day is its maximum output at that hour over recent weeks. It
tracks seasonality and is 0 at night, for which the model has no training rows.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.functions.metrics import sum_positive
from daybeam.functions.output import (
    apply_uplift,
    resolve_cap,
    clamp_upper,
    floor_at_zero,
    mask_suspect_zero,
    reapply_cap,
)
from daybeam.functions.times import ntz_literal, month_start, run_bounds, time_of_day
from daybeam.operators.series import explode_dates, interpolate_gaps
from daybeam.schemas import PUBLISHED


def filter_cap_lookback(
    train: DataFrame, as_of: datetime, rules: Rules = RULES
) -> DataFrame:
    """Filter training rows to the lookback window used to compute caps."""
    return train.filter(F.col("datetime_msc") >= run_bounds(as_of, rules)["cap_start"])


def scoring_stations(scoring_df: DataFrame) -> DataFrame:
    """Return the stations to be forecast, with their hour count `n`."""
    return scoring_df.groupBy("gtp").agg(F.count("*").alias("n"))


def _aggregate_max_output(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.max("fact").alias("cap"), F.count("*").alias("n_hours")
    )


def hourly_caps(recent_df: DataFrame) -> DataFrame:
    """Compute the cap for each station and hour of day that has recent training rows."""
    return _aggregate_max_output(recent_df, "gtp", "hour")


def inflated_caps(
    recent_df: DataFrame,
    spike_factor: float = 1.5,
    margin_kwh: float = 300,
    margin_ratio: float = 0.1,
) -> DataFrame:
    """Find caps inflated by a single outlier reading, whose timestamp is returned as `set_at`.

    The cap must exceed `runner_up`, the second-highest reading at that hour of day, by at least
    `margin_kwh` and by at least `margin_ratio` of the station's largest `runner_up`. This excludes
    rounding steps and dawn ramps. `reason` is `above_capacity` if only the top reading exceeds
    capacity, or `lone_spike` if it is more than `spike_factor` times the runner-up. Sustained
    output above an understated capacity is not flagged.
    """
    cap = F.col("fact")
    runner_up = F.col("runner_up")
    capacity = F.col("def_power")
    rank_window = Window.partitionBy("gtp", "hour").orderBy(
        cap.desc(), F.desc("datetime_msc")
    )
    typical_peak = F.max(runner_up).over(Window.partitionBy("gtp"))
    is_capacity_outlier = (capacity > 0) & (runner_up <= capacity) & (cap > capacity)
    is_spike = cap > spike_factor * runner_up
    reason = F.when(is_capacity_outlier, "above_capacity").when(is_spike, "lone_spike")
    exceeds_margin = cap - runner_up >= F.greatest(
        F.lit(margin_kwh), margin_ratio * typical_peak
    )
    return (
        recent_df.withColumn("runner_up", F.lead(cap).over(rank_window))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .withColumn("reason", F.when((cap > 0) & exceeds_margin, reason))
        .filter(F.col("reason").isNotNull())
        .withColumnsRenamed({"fact": "cap", "datetime_msc": "set_at"})
        .select("gtp", "hour", "cap", "set_at", "runner_up", "def_power", "reason")
    )


def join_caps(df: DataFrame, caps: DataFrame) -> DataFrame:
    """Left-join `cap` on station and hour of day. It is null where there is no match."""
    return df.join(caps.select("gtp", "hour", "cap"), ["gtp", "hour"], "left")


def apply_limits(
    scored_df: DataFrame,
    caps: DataFrame,
    prediction_col: str = "prediction",
    rules: Rules = RULES,
) -> DataFrame:
    """Add `cap`, `was_gap` and the publishable `value` to scoring rows with a raw prediction.

    The order of the steps matters, and each stores its result in a column: apply the uplift
    (`uplifted`), clamp to the upper limits (`clamped`), floor at 0 (`floored`), null out suspect
    zeros (`masked`), interpolate those gaps from the station's neighbouring hours (`filled`), and
    reapply the cap (`value`).
    """
    cap = F.col("cap")
    capacity = F.col("def_power")
    filled = F.col("filled")
    if rules.leading_gap == "zero":
        filled = F.zeroifnull(filled)
    rating = (
        capacity
        if rules.zero_unrated
        else F.when(capacity > 0, capacity).otherwise(cap)
    )
    return (
        join_caps(scored_df, caps)
        .withColumns({"recent_max": cap, "cap": resolve_cap(cap, capacity)})
        .withColumn("uplifted", apply_uplift(F.col(prediction_col), rules.uplift))
        .withColumn("clamped", clamp_upper(F.col("uplifted"), cap, rating))
        .withColumn("floored", floor_at_zero(F.col("clamped")))
        .withColumn("masked", mask_suspect_zero(F.col("floored"), cap))
        .withColumns({"was_gap": F.isnull("masked"), "filled": F.col("masked")})
        .transform(interpolate_gaps, "filled", ["gtp"], "datetime_msc")
        .withColumn("value", reapply_cap(filled, cap))
    )


def format_published_output(
    limited_df: DataFrame,
    as_of: datetime,
    rules: Rules = RULES,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Select the five columns of the published table, followed by the `carried` columns."""
    metadata_cols = {
        "dt": F.col("datetime_msc"),
        "id_foreca": F.lit(rules.model_id),
        "load_time": ntz_literal(as_of),
    }
    return limited_df.withColumns(metadata_cols).select(*PUBLISHED.names, *carried)


def _with_day_cutoff(train: DataFrame, as_of: datetime) -> DataFrame:
    """Derive `day` and an `early` flag for rows at or before that day's run time."""
    timestamp = F.col("datetime_msc")
    return train.select(
        "gtp",
        "hour",
        "fact",
        F.to_date(timestamp).alias("day"),
        (time_of_day(timestamp) <= time_of_day(ntz_literal(as_of))).alias("early"),
    )


def rolling_caps(
    train: DataFrame, first_run: date, last_run: datetime, rules: Rules = RULES
) -> DataFrame:
    """Compute the caps for every daily run in a date range.

    All runs start at the time of day of `last_run`. Rows are shuffled once, before being exploded
    to the runs whose lookback window contains them.
    """
    day = F.col("day")
    first_eligible_run = F.when(F.col("early"), day).otherwise(F.date_add(day, 1))
    exploded_df = explode_dates(
        _with_day_cutoff(train, last_run).repartition("gtp", "hour"),
        "run_date",
        F.greatest(first_eligible_run, F.lit(first_run)),
        F.least(F.date_add(day, rules.cap_days), F.lit(last_run.date())),
    )
    return _aggregate_max_output(exploded_df, "run_date", "gtp", "hour")


def cap_exceedance(
    train: DataFrame, first_run: date, last_run: datetime, rules: Rules = RULES
) -> DataFrame:
    """Measure how far output exceeded the cap from the previous day's run, by station and month."""
    actual, cap = F.col("fact"), F.col("cap")
    hour_window = Window.partitionBy("gtp", "hour").orderBy(F.unix_date("day"))
    max_before_run_day = F.max(actual).over(
        hour_window.rangeBetween(-rules.cap_days - 1, -2)
    )
    max_on_run_day = F.max(F.when(F.col("early"), actual)).over(
        hour_window.rangeBetween(-1, -1)
    )
    return (
        _with_day_cutoff(train, last_run)
        .withColumn("cap", F.greatest(max_before_run_day, max_on_run_day))
        .filter(
            cap.isNotNull() & F.date_sub("day", 1).between(first_run, last_run.date())
        )
        .groupBy("gtp", month_start(F.col("day")).alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(actual > cap).alias("n_exceeded"),
            sum_positive(actual - cap).alias("clipped_kwh"),
            F.sum(actual).alias("actual_kwh"),
        )
    )
