"""Business rules for a forecast run."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Literal

# Station code substrings that identify the families we forecast.
STATION_FAMILIES = ("GVIE", "GKZ0", "GROZ")

# Prefix-to-digit replacements that encode a station code as a numeric feature, applied in order.
PREFIX_DIGITS = {"GVIE": "1", "GKZV": "4", "GKZ": "2", "GROZ": "3"}

# Stations whose meter readings are never used as labels.
EXCLUDED_STATIONS = (
    "GVIE0001",
    "GVIE0007",
    "GVIE0012",
    "GVIE0167",
    "GVIE0416",
    "GVIE0987",
    "GVIE0988",
    "GVIE0989",
    "GVIE0991",
    "GVIE0994",
    "GVIE1372",
)

# Output points are named "Генерация <site> {<station code>}"; quantity 153 is active energy.
OUTPUT_POINT_PATTERN = "Генерация%{G%"
ACTIVE_ENERGY = 153

# One complete download covers three days.
HOURS_PER_DOWNLOAD = 72


@dataclass(frozen=True)
class Rules:
    """Settings for input filtering and prediction post-processing.

    Attributes:
        families: a station is forecast if its code contains one of these.
        excluded_stations: meter points whose name contains one of these are ignored.
        output_point_pattern: LIKE pattern for the names of points that measure output.
        ignore_name_case: match point names as a case-insensitive database collation would.
        energy_param: code of the metered quantity that is summed into output.
        market_offset: UTC offset of market time in hours; market time has no daylight saving.
        history_days: lookback from the run date for weather loads and meter readings.
        cap_days: lookback from the run date for the maximum output per hour of day.
        first_horizon_day: the horizon starts at midnight this many days after the run date.
        last_horizon_day: the horizon ends at midnight this many days after the run date.
        uplift: multiplier that deliberately raises every prediction.
        leading_gap: fill strategy for a suspect zero with no earlier value to interpolate from.
        zero_unrated: clamp stations without a positive capacity to 0 instead of just their caps.
        model_id: identifier under which our forecasts are published.
    """

    families: tuple[str, ...] = STATION_FAMILIES
    excluded_stations: tuple[str, ...] = EXCLUDED_STATIONS
    output_point_pattern: str = OUTPUT_POINT_PATTERN
    ignore_name_case: bool = False
    energy_param: int = ACTIVE_ENERGY
    market_offset: float = 3.0
    history_days: int = 365
    cap_days: int = 29
    first_horizon_day: int = 1
    last_horizon_day: int = 3
    uplift: float = 1.06
    leading_gap: Literal["cap", "zero"] = "cap"
    zero_unrated: bool = True
    model_id: str = "18"

    def __post_init__(self) -> None:
        if self.leading_gap not in ("cap", "zero"):
            raise ValueError(
                f"leading_gap must be 'cap' or 'zero', not {self.leading_gap!r}"
            )
        if self.first_horizon_day > self.last_horizon_day:
            raise ValueError("the horizon ends before it starts")

    def horizon_days(self, as_of: datetime) -> tuple[date, date]:
        """Return the first and last date for which the run at `as_of` needs weather data."""
        return (
            as_of.date() + timedelta(days=self.first_horizon_day),
            as_of.date() + timedelta(days=self.last_horizon_day),
        )


RULES = Rules()
