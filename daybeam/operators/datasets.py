"""Build the training and scoring sets and the model features derived from them.

Each daily download covers three days, so the history contains several vintages (forecast
versions) of every station-hour. Both sets use the latest one.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.functions.sampling import keyed_uniform
from daybeam.functions.stations import encode_station
from daybeam.functions.times import (
    calendar_features,
    ceil_date,
    hours_interval,
    ntz_literal,
    lead_days,
    run_bounds,
    time_of_day,
)
from daybeam.operators.joins import fits_broadcast, hint_shuffle_join
from daybeam.operators.registry import join_capacity
from daybeam.operators.series import (
    aggregate_each,
    deduplicate_by_key,
    get_ranking_columns,
)
from daybeam.schemas import (
    FEATURES,
    MODEL_MEASURES,
    PAST_SCORING_SETS,
    SCORING_SET,
    STATION_HOUR_KEYS,
    TRAINING_SET,
)
from daybeam.session import checkpoint_to_shared_folder, estimate_scan_bytes

# Up to this size on disk, an extra pass over the keys costs more than shuffling full rows.
_SMALL_HISTORY_BYTES = 16 * 2**20
_DAYS_PER_MASK = 64


def prune_trailing_columns(weather: DataFrame, *required_cols: str) -> DataFrame:
    """Drop the columns after the last required one, before vintages are sorted and shuffled.

    Ties between vintages are broken in column order, so trailing columns cannot affect the values
    selected for `required_cols`.
    """
    last_index = max(map(weather.columns.index, ("loadtime", *required_cols)))
    return weather.drop(*weather.columns[last_index + 1 :])


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _past_hour(timestamp: Column) -> Column:
    return time_of_day(timestamp) - hours_interval(1) * F.hour(timestamp)


def resolve_vintage_ties(weather: DataFrame, *required_cols: str) -> DataFrame:
    """Like `prune_trailing_columns`, but reduce a large history to the minimum set of columns.

    Only the keys, `loadtime` and `required_cols` are kept. The other columns matter only as
    tie-breakers when a download contains duplicate hours. Those downloads are identified from the
    keys alone, and only they are deduplicated on full rows. If there are too many to broadcast,
    this falls back to `prune_trailing_columns`.
    """
    pruned_df = prune_trailing_columns(weather, *required_cols)
    if estimate_scan_bytes(weather) <= _SMALL_HISTORY_BYTES:
        return pruned_df
    timestamp = F.col("datetime_msc")
    # Hash collisions are harmless: they only cause unnecessary full-row sorting.
    hashed_df = pruned_df.withColumn("_download", F.xxhash64("gtp", "loadtime"))
    n_distinct_hours = F.zeroifnull(F.bit_count(F.bit_or(_bit_mask(F.hour(timestamp)))))
    downloads_with_duplicates = checkpoint_to_shared_folder(
        hashed_df.groupBy("_download", F.to_date(timestamp), _past_hour(timestamp))
        .agg((F.count("*") > n_distinct_hours).alias("_repeats"))
        .filter("_repeats")
        .select("_download")
        .distinct()
    )
    if not fits_broadcast(downloads_with_duplicates):
        return pruned_df
    tied_df, unique_df = (
        hashed_df.join(F.broadcast(downloads_with_duplicates), "_download", how).drop(
            "_download"
        )
        for how in ("left_semi", "left_anti")
    )
    keys = [*STATION_HOUR_KEYS, "loadtime"]
    output_cols = (
        name for name in pruned_df.columns if name in (*keys, *required_cols)
    )
    return (
        deduplicate_by_key(tied_df, keys, [])
        .unionByName(unique_df)
        .select(*output_cols)
    )


def drop_superseded(weather: DataFrame) -> DataFrame:
    """Drop a load date's rows for a station-day if later load dates cover all the same hours.

    In a large fleet, an hour's vintages are in different input splits, so all of them would be
    shuffled. To avoid that, superseded days are identified from the keys alone and broadcast as
    bitmasks. Rows with an hour's latest `loadtime` are never dropped; older rows may remain.
    """
    if estimate_scan_bytes(weather) <= _SMALL_HISTORY_BYTES:
        return weather
    timestamp = F.col("datetime_msc")
    epoch_day = F.unix_date(F.to_date(timestamp))
    keyed_df = weather.withColumns(
        {
            "_past_hour": _past_hour(timestamp),
            "_period": F.floor(epoch_day / _DAYS_PER_MASK),
            "_lead": lead_days(timestamp, F.col("loadtime")),
            "_day": _bit_mask(F.pmod(epoch_day, F.lit(_DAYS_PER_MASK))),
        }
    )
    keys = ["gtp", "_past_hour", "_period", "_lead"]
    lead_window = Window.partitionBy("gtp", "_past_hour", "_period", "_day").orderBy(
        "_lead"
    )
    reloaded_hours = F.bit_or("_hours").over(
        lead_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_df = checkpoint_to_shared_folder(
        keyed_df.filter(F.isnotnull("loadtime"))
        .groupBy(*keys, "_day")
        .agg(F.bit_or(_bit_mask(F.hour(timestamp))).alias("_hours"))
        .withColumn("_later", reloaded_hours)
        .filter("(_hours & _later) = _hours")
        .groupBy(*keys)
        .agg(F.bit_or("_day").alias("_superseded"))
    )
    if not fits_broadcast(superseded_df):
        return weather
    joined_df = keyed_df.join(F.broadcast(superseded_df), keys, "left")
    return joined_df.filter("zeroifnull(_superseded & _day) = 0").select(
        *weather.columns
    )


def latest_vintage(weather: DataFrame) -> DataFrame:
    """Return the latest row for each station-hour. Nulls are not filled from older rows."""
    return deduplicate_by_key(drop_superseded(weather), STATION_HOUR_KEYS, ["loadtime"])


def latest_vintage_with_loads(weather: DataFrame) -> DataFrame:
    """Return `latest_vintage` plus `n_loads`, the number of downloads covering the station-hour."""
    # A distinct count would shuffle a full row per download twice; a set adds only the timestamps.
    n_loads = F.size(F.collect_set("loadtime")).cast("long")
    return deduplicate_by_key(weather, STATION_HOUR_KEYS, ["loadtime"], n_loads=n_loads)


def daily_vintages(weather: DataFrame) -> DataFrame:
    """Deduplicate same-day reruns, keeping the latest row per station-hour and load date."""
    dated_df = weather.withColumn("load_date", F.to_date("loadtime"))
    return deduplicate_by_key(
        dated_df, [*STATION_HOUR_KEYS, "load_date"], ["loadtime"]
    ).drop("load_date")


def filter_scoring_window(
    df: DataFrame, as_of: datetime, rules: Rules = RULES
) -> DataFrame:
    """Filter to the forecast horizon of the run at `as_of`: 49 hours, including both midnights."""
    bounds = run_bounds(as_of, rules)
    return df.filter(
        F.col("datetime_msc").between(bounds["horizon_start"], bounds["horizon_end"])
    )


def filter_history(df: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to the hours that start at or before `as_of`."""
    return df.filter(F.col("datetime_msc") <= ntz_literal(as_of))


def join_actuals(weather: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left-join `fact` where an hour's first reading exactly matches the weather timestamp.

    An hour first read at :30 lacks half its energy, so it must not label on-the-hour weather.
    """
    labels = actuals.withColumnRenamed("dt", "datetime_msc")
    return weather.join(hint_shuffle_join(labels), list(STATION_HOUR_KEYS), "left")


def drop_unlabelled(df: DataFrame) -> DataFrame:
    """Drop rows with a null `fact`."""
    return df.filter(F.col("fact").isNotNull())


def drop_zero_labels(df: DataFrame) -> DataFrame:
    """Drop zero labels (nights and outages), which carry no weather signal. Negatives are kept."""
    return df.filter(F.col("fact") != 0)


def describe_hours(
    weather: DataFrame, stations: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Add the non-weather features `hour`, `month` and `def_power`."""
    calendar_df = weather.withColumns(calendar_features(F.col("datetime_msc")))
    return join_capacity(calendar_df, stations, rules.families)


def training_set(
    weather: DataFrame,
    stations: DataFrame,
    actuals: DataFrame,
    as_of: datetime,
    rules: Rules = RULES,
) -> DataFrame:
    """Return the latest weather for each past station-hour that has metered output."""
    return (
        filter_history(weather, as_of)
        .transform(latest_vintage)
        .transform(join_actuals, actuals)
        .transform(drop_unlabelled)
        .transform(describe_hours, stations, rules)
        .to(TRAINING_SET)
    )


def scoring_set(
    weather: DataFrame, stations: DataFrame, as_of: datetime, rules: Rules = RULES
) -> DataFrame:
    """Return the latest weather per station-hour in the horizon. Missing hours are not added."""
    return (
        filter_scoring_window(weather, as_of, rules)
        .transform(latest_vintage)
        .transform(describe_hours, stations, rules)
        .to(SCORING_SET)
    )


def build_past_scoring_sets(
    weather: DataFrame,
    stations: DataFrame,
    first_run: date,
    last_run: datetime,
    rules: Rules = RULES,
) -> DataFrame:
    """Build the point-in-time scoring set for every daily run in a date range.

    All runs start at the time of day of `last_run` and use only the weather loaded by then. Each
    row is considered only for the few runs whose horizon can contain it, so the cost scales with
    history size rather than history size times days. Those runs share a single aggregation, so each
    row is sorted once instead of once per run.
    """
    target_time = F.col("datetime_msc")
    load_time = F.col("loadtime")
    min_run_date = F.greatest(
        F.lit(first_run),
        F.date_sub(ceil_date(target_time), rules.last_horizon_day),
        ceil_date(load_time - time_of_day(ntz_literal(last_run))),
    )
    max_run_date = F.least(
        F.lit(last_run.date()),
        F.date_sub(F.to_date(target_time), rules.first_horizon_day),
        F.date_add(F.to_date(load_time), rules.history_days),
    )
    pruned_df = prune_trailing_columns(weather, *MODEL_MEASURES)
    vintage = F.struct(
        *get_ranking_columns(pruned_df.columns, STATION_HOUR_KEYS, ["loadtime"])
    )
    leads = range(rules.first_horizon_day, rules.last_horizon_day + 1)

    def build_aggregations(lead: int) -> dict[str, str]:
        run_date = f"date_sub(to_date(datetime_msc), {lead})"
        latest_expr = f"max(if({run_date} BETWEEN earliest AND latest, vintage, NULL))"
        return {"run_date": run_date, "newest": latest_expr}

    return (
        pruned_df.withColumns(
            {"earliest": min_run_date, "latest": max_run_date, "vintage": vintage}
        )
        .filter(F.col("earliest") <= F.col("latest"))
        .transform(
            aggregate_each, STATION_HOUR_KEYS, "lead_days", leads, build_aggregations
        )
        .filter(F.col("newest").isNotNull())
        .select("run_date", *STATION_HOUR_KEYS, "newest.*")
        .transform(describe_hours, stations, rules)
        .to(PAST_SCORING_SETS)
    )


def select_features(df: DataFrame, *carried: str) -> DataFrame:
    """Select the keys, the 19 features with nulls filled as 0, and the `carried` columns."""
    encoded_df = df.withColumn("station_number", encode_station(F.col("gtp")))
    return encoded_df.select(*STATION_HOUR_KEYS, *FEATURES, *carried).fillna(
        0, list(FEATURES)
    )


def fitting_rows(train: DataFrame) -> DataFrame:
    """Return the features and `fact` label of the training rows with non-zero output."""
    return select_features(drop_zero_labels(train), "fact")


def holdout_split(df: DataFrame, fraction: float = 0.8, seed: int = 0) -> DataFrame:
    """Add `split`, deterministic by key: `train` with probability `fraction`, else `validation`."""
    is_train = keyed_uniform(STATION_HOUR_KEYS, seed, "holdout") < fraction
    return df.withColumn("split", F.when(is_train, "train").otherwise("validation"))
