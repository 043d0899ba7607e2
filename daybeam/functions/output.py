"""Column expressions for metered and predicted output, in kWh per hour."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybeam.config import RULES


def round_hundreds(kwh: Column) -> Column:
    """Round to the nearest hundred, half to even: 250 becomes 200 and 350 becomes 400."""
    return F.bround(kwh.cast("double"), -2)


def apply_uplift(prediction: Column, factor: float = RULES.uplift) -> Column:
    """Multiply a prediction by the uplift factor."""
    return prediction * factor


def resolve_cap(cap: Column, capacity: Column) -> Column:
    """Return the hourly cap: the recent maximum, falling back to the capacity and then to 0."""
    return F.coalesce(cap, capacity, F.lit(0.0))


def clamp_upper(value: Column, cap: Column, capacity: Column) -> Column:
    """Clamp a value to the lower of its cap and the capacity. A null capacity is treated as 0."""
    return F.least(value, cap, F.coalesce(capacity, F.lit(0.0)))


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0."""
    return F.greatest(value, F.lit(0.0))


def mask_suspect_zero(value: Column, cap: Column) -> Column:
    """Replace 0 with null if the station has recently produced output at that hour of day."""
    return F.when((value == 0) & (cap > 0), None).otherwise(value)


def reapply_cap(value: Column, cap: Column) -> Column:
    """Clamp an interpolated value to its cap. Remaining nulls are filled with the cap."""
    return F.least(value, cap)
