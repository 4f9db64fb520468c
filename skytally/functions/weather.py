"""Weather column helpers: condition categories, seasons and plausible sensor ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

from skytally.functions.columns import ColumnOrName, as_column

CONDITION_CATEGORIES = {
    "precipitation": ["Drizzle", "Rain", "Snow", "Thunderstorm"],
    "obscured": ["Mist", "Fog"],
    "dry": ["Clear", "Clouds"],
}
SEASONS = ["winter", "spring", "summer", "autumn"]

# Inclusive bounds, in degrees Celsius, percent, hectopascals and metres per second.
PLAUSIBLE_RANGES = {
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "wind_speed": (0, 120),
}


def is_plausible(measure: str) -> Column:
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Return the measurement, or null if it is outside its plausible range."""
    return when(is_plausible(measure), col(measure))


def is_wet(condition: ColumnOrName = "weather_main") -> Column:
    return as_column(condition).isin(CONDITION_CATEGORIES["precipitation"])


def condition_category(condition: ColumnOrName) -> Column:
    matches = [
        when(as_column(condition).isin(conditions), category)
        for category, conditions in CONDITION_CATEGORIES.items()
    ]
    return coalesce(*matches, lit("other"))


def season(month_no: ColumnOrName, is_southern: Column | None = None) -> Column:
    """Return a month's meteorological season, assuming the northern hemisphere unless ``is_southern`` is true."""
    month = as_column(month_no)
    if is_southern is not None:
        month = month + when(is_southern, 6).otherwise(0)
    return get(lit(SEASONS), (month % 12 / 3).cast("int"))
