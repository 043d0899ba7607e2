"""Column expressions for station codes, coordinates and capacities."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybeam.config import PREFIX_DIGITS

CODE_LENGTH = 8
FAMILY_LENGTH = 4
KW_PER_MW = 1000


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of the literal substrings (case-sensitive)."""
    patterns = list(map(re.escape, substrings))
    return text.rlike("|".join(patterns)) if patterns else F.lit(False)


def station_family(gtp: Column) -> Column:
    """Return the station family, the code prefix that reports group by."""
    return F.substring(gtp, 1, FAMILY_LENGTH)


def extract_station_code(point_name: Column) -> Column:
    """Extract the station code from a point name ending in `{<code>}`, ignoring trailing spaces.

    Extraction is positional, so text after the closing brace yields a code that matches no
    station. `reconcile_stations` reports these unmatched codes.
    """
    return F.substring(F.rtrim(point_name), -(CODE_LENGTH + 1), CODE_LENGTH)


def encode_station(gtp: Column) -> Column:
    """Encode a station code as an integer, e.g. GVIE0123 as 10123; null for an unknown prefix."""
    digits = gtp
    for prefix, digit in PREFIX_DIGITS.items():
        digits = F.replace(digits, F.lit(prefix), F.lit(digit))
    return F.when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("int"))


def normalize_coordinate(coordinate: Column) -> Column:
    """Cast a coordinate to a string, replacing a decimal comma with a decimal point."""
    return F.translate(coordinate.cast("string"), ",", ".")


def parse_coordinate(coordinate: Column) -> Column:
    """Parse a coordinate in degrees; null unless the whole string is a plain decimal number."""
    text = normalize_coordinate(coordinate)
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def is_valid_location(lat: Column, lng: Column) -> Column:
    """Check whether both coordinates are parseable and within range. Never returns null."""
    in_range = parse_coordinate(lat).between(-90, 90) & parse_coordinate(lng).between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def mw_to_kw(megawatts: Column) -> Column:
    """Convert registry capacity from MW to kW to match the unit of hourly metered output."""
    return megawatts * KW_PER_MW
