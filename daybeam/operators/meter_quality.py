"""Data quality checks on raw meter readings, including those from unknown channels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeam.functions.metrics import has_multiple_values
from daybeam.functions.times import (
    ntz_literal,
    previous_microsecond,
    minutes_interval,
    minutes_between,
    period_start,
)

SLOT_MINUTES = 30
_SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES


def _slot_number(ts: Column) -> Column:
    return F.floor(minutes_between(ntz_literal(datetime.min), ts) / SLOT_MINUTES)


def _find_contiguous_ranges(readings: DataFrame) -> DataFrame:
    """Return gap-free ranges (`first_dt` to `last_dt`) that together cover all non-null readings.

    Slot-aligned readings are encoded in a daily bitmask, so a complete day is shuffled as a single
    row. Unaligned readings are reduced to their min and max timestamp per slot, since a slot is too
    short to contain a gap. Even a meter that reports every second yields one such row per slot.
    """
    dt = F.col("dt")
    slot = F.col("slot")
    mask = F.col("mask")
    is_aligned = dt == period_start(dt, f"{SLOT_MINUTES} minutes")
    ranges = (
        readings.filter(F.col("val").isNotNull())
        .withColumns({"slot": _slot_number(dt), "punctual": is_aligned})
        .withColumn("bit", (slot % _SLOTS_PER_DAY).cast("int"))
        .groupBy(
            "id_pp", F.floor(slot / _SLOTS_PER_DAY), F.when(~F.col("punctual"), slot)
        )
        .agg(
            F.min(dt).alias("first_dt"),
            F.max(dt).alias("last_dt"),
            F.expr("shiftright(bit_or(shiftleft(1L, bit)), min(bit))").alias("mask"),
        )
    )
    # Only days with a gap in their bitmask are exploded back into individual readings.
    has_gap = mask.bitwiseAND(mask + 1) != 0
    slot_offsets = F.when(has_gap, F.sequence(F.lit(0), F.lit(_SLOTS_PER_DAY - 1)))
    reading_dt = F.col("first_dt") + minutes_interval(SLOT_MINUTES) * F.col("step")
    return (
        ranges.withColumn("step", F.explode_outer(slot_offsets))
        .filter(F.getbit(mask, F.zeroifnull("step")) == 1)
        .select(
            "id_pp",
            *(
                F.coalesce(reading_dt, bound).alias(bound)
                for bound in ("first_dt", "last_dt")
            ),
        )
    )


def meter_gaps(readings: DataFrame) -> DataFrame:
    """Return gaps longer than one slot between consecutive non-null readings of each channel."""
    start, end = F.col("gap_start"), F.col("first_dt")
    preceding_window = (
        Window.partitionBy("id_pp")
        .orderBy(end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_contiguous_ranges(readings)
        .withColumn("gap_start", F.max("last_dt").over(preceding_window))
        .filter(end - start > minutes_interval(SLOT_MINUTES))
        .select(
            "id_pp",
            start,
            end.alias("gap_end"),
            (_slot_number(previous_microsecond(end)) - _slot_number(start)).alias(
                "missing_slots"
            ),
        )
    )


def daily_quality(readings: DataFrame) -> DataFrame:
    """Count null, negative, duplicate and conflicting readings per channel and day.

    `total_kwh` minus `once_kwh` is the energy that duplicates add to the hourly sums.
    """
    val = F.col("val")
    per_timestamp = readings.groupBy("id_pp", "dt").agg(
        F.count("*").alias("n_rows"),
        F.count_if(val.isNull()).alias("n_null"),
        F.count_if(val < 0).alias("n_negative"),
        has_multiple_values(val).alias("conflict"),
        F.sum(val).alias("total_kwh"),
        F.max(val).alias("once_kwh"),
    )
    return per_timestamp.groupBy("id_pp", F.to_date("dt").alias("reading_date")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_times"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_negative").alias("n_negative"),
        F.count_if("conflict").alias("n_conflicts"),
        F.sum("total_kwh").alias("total_kwh"),
        F.sum("once_kwh").alias("once_kwh"),
    )


def staleness_report(
    last_readings: DataFrame, as_of: datetime, limit_minutes: int = 120
) -> DataFrame:
    """Report the minutes from each channel's last reading to `as_of` and flag stale channels."""
    minutes_since_last = minutes_between(F.col("dt"), ntz_literal(as_of))
    return last_readings.select(
        "id_pp",
        F.col("dt").alias("last_dt"),
        F.col("val").alias("last_val"),
        minutes_since_last.alias("silent_minutes"),
        (minutes_since_last > limit_minutes).alias("is_silent"),
    )
