"""The hyperparameter search space, with random and tree-structured Parzen estimator samplers."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeam.functions.payload import parse_number

Setting = str | int | float | None
Settings = dict[str, Setting]


@dataclass(frozen=True)
class Choice:
    """A categorical hyperparameter with one histogram bin per option."""

    logged_as: str
    options: tuple[str, ...]

    def prior(self) -> np.ndarray:
        """Return the prior probability of each bin."""
        return np.full(len(self.options), 1 / len(self.options))

    def cell_of(self, logged_value: Column) -> Column:
        """Return the bin index of a logged value, or null if it is outside the search space."""
        return F.nullif(
            F.array_position(F.lit(list(self.options)), logged_value) - 1, F.lit(-1)
        )

    def draw(self, bin_index: int, rng: np.random.Generator) -> Setting:
        """Return the option for the given bin."""
        return self.options[bin_index]

    def parse(self, logged_value: str) -> Setting:
        """Parse a value from its string form in the trial log."""
        return logged_value


@dataclass(frozen=True)
class Range:
    """A numeric hyperparameter from `low` to `high`, in equal-width bins plus one for "not set".

    Attributes:
        unset: prior probability that the hyperparameter is not set.
    """

    logged_as: str
    low: float
    high: float
    logarithmic: bool = False
    whole: bool = False
    unset: float = 0.0
    cells: int = 10

    def _axis(self) -> tuple[float, float]:
        if self.logarithmic:
            return math.log(self.low), math.log(self.high)
        margin = 0.5 if self.whole else 0.0
        return self.low - margin, self.high + margin

    def prior(self) -> np.ndarray:
        """Return the prior probability of each bin."""
        return np.append(np.full(self.cells, (1 - self.unset) / self.cells), self.unset)

    def cell_of(self, logged_value: Column) -> Column:
        """Return the bin index of a logged value, or null if it is outside the search space."""
        start, end = self._axis()
        value = parse_number(logged_value)
        position = ((F.log(value) if self.logarithmic else value) - start) / (
            end - start
        )
        bin_index = F.least(F.floor(position * self.cells), F.lit(self.cells - 1))
        in_range_bin = F.when(value.between(self.low, self.high), bin_index)
        return (
            in_range_bin.when(logged_value.isNull(), self.cells)
            if self.unset
            else in_range_bin
        )

    def draw(self, bin_index: int, rng: np.random.Generator) -> Setting:
        """Sample a value from the given bin."""
        if bin_index == self.cells:
            return None
        start, end = self._axis()
        point = start + (end - start) * (bin_index + rng.random()) / self.cells
        value = min(
            max(math.exp(point) if self.logarithmic else point, self.low), self.high
        )
        return round(value) if self.whole else float(value)

    def parse(self, logged_value: str) -> Setting:
        """Parse a value from its string form in the trial log."""
        return int(logged_value) if self.whole else float(logged_value)


SearchSpace = Mapping[str, Choice | Range]

# The tuned fields of `BoostingParams`, with their names in the trial log and their bounds.
SEARCH_SPACE: SearchSpace = {
    "loss_function": Choice("loss_function", ("RMSE", "MAE")),
    "learning_rate": Range("learning_rate", 1e-5, 1.0, logarithmic=True),
    "depth": Range("depth", 1, 10, whole=True),
    "min_data_in_leaf": Range("min_data_in_leaf", 2, 20, whole=True),
    "feature_share": Range("colsample_bylevel", 0.01, 0.1),
    "subsample": Range("subsample", 0.1, 1.0, unset=2 / 3),
}


def draw_at_random(space: SearchSpace, rng: np.random.Generator) -> Settings:
    """Sample hyperparameters from the prior for random search (Bergstra and Bengio, 2012)."""
    return {
        name: dimension.draw(
            int(rng.choice(len(dimension.prior()), p=dimension.prior())), rng
        )
        for name, dimension in space.items()
    }


@dataclass(frozen=True)
class Experience:
    """Per-hyperparameter histograms of a study's best trials and of its remaining trials."""

    space: SearchSpace
    best: Mapping[str, np.ndarray]
    other: Mapping[str, np.ndarray]

    @classmethod
    def from_trials(
        cls,
        trials_df: DataFrame,
        space: SearchSpace,
        objective: str = "score",
        top_fraction: float = 0.2,
    ) -> "Experience":
        """Aggregate a trial log of any size in Spark, collecting only the per-bin counts."""
        scored_df = trials_df.filter(
            F.col(objective).isNotNull() & (F.size("params") > 0)
        )
        threshold = scored_df.agg(
            F.percentile_approx(objective, 1 - top_fraction)
        ).first()[0]

        def build_bin_struct(name: str) -> Column:
            entries = F.filter(
                "params", lambda entry: entry["name"] == space[name].logged_as
            )
            bin_index = space[name].cell_of(F.get(entries, 0)["value"]).cast("int")
            return F.struct(F.lit(name).alias("setting"), bin_index.alias("cell"))

        is_best = (F.col(objective) >= F.lit(threshold)).alias("is_best")
        binned_df = scored_df.select(
            is_best, F.inline(F.array(*map(build_bin_struct, space)))
        ).dropna()
        best_counts, other_counts = (
            {
                name: np.zeros_like(dimension.prior())
                for name, dimension in space.items()
            }
            for _ in range(2)
        )
        for row in binned_df.groupBy("is_best", "setting", "cell").count().collect():
            (best_counts if row.is_best else other_counts)[row.setting][row.cell] = row[
                "count"
            ]
        return cls(space, best_counts, other_counts)

    def draw(
        self, rng: np.random.Generator, num_candidates: int = 24, prior_weight: int = 5
    ) -> Settings:
        """Sample candidates and return the one with the highest best-to-other likelihood ratio.

        This is the tree-structured Parzen estimator (Bergstra et al., 2011) on histograms. The
        prior counts as `prior_weight` trials, so a study without scores samples at random.
        """
        candidate_bins = {}
        log_ratios = np.zeros(num_candidates)
        for name, dimension in self.space.items():
            best_counts = self.best[name] + prior_weight * dimension.prior()
            other_counts = self.other[name] + prior_weight * dimension.prior()
            candidate_bins[name] = rng.choice(
                len(best_counts), size=num_candidates, p=best_counts / best_counts.sum()
            )
            log_ratios += np.log(
                best_counts[candidate_bins[name]] / other_counts[candidate_bins[name]]
            )
        best_index = log_ratios.argmax()
        return {
            name: dimension.draw(int(candidate_bins[name][best_index]), rng)
            for name, dimension in self.space.items()
        }
