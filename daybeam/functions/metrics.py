"""Column expressions for prediction aggregates and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(values))


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def error_metrics(error: Column) -> list[Column]:
    """Return the aggregate columns `bias`, `mae` and `rmse`."""
    return [
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        rmse(error).alias("rmse"),
    ]


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance test, this is exact."""
    return F.min(value) < F.max(value)


def r2_score(label: Column, prediction: Column) -> Column:
    """Return the coefficient of determination, or null if all labels are equal."""
    error = prediction - label
    return F.when(
        has_multiple_values(label),
        1 - F.try_divide(F.avg(error * error), F.var_pop(label)),
    )


def sum_positive(value: Column) -> Column:
    """Return the sum of the positive values, or 0 if the group has none."""
    return F.sum(F.greatest(value, F.lit(0.0)))
