"""Business rules shared across jobs and used as operator defaults."""

from types import MappingProxyType

HOURS_PER_DAY = 24

# Valid meter range (inclusive). Values outside it are placeholders or typos.
METER_RANGE = (1, 200_000)

# Lengths in days of the trailing usage windows.
WINDOW_DAYS = (10, 30, 90, 180, 365)

# Weight of each window in the blended average. The 90-day window is excluded.
BLEND_WEIGHTS = MappingProxyType({10: 0.5, 30: 0.3, 180: 0.1, 365: 0.1})

# Lookback in days for annual totals, and the year length used to annualize values.
ANNUAL_DAYS = 365
MEAN_YEAR_DAYS = 365.25

# Source codes, most trusted first. All other codes share the lowest priority.
SOURCE_PRIORITY = ("Bd", "W", "So")

# Source code for readings reported automatically by machines.
TELEMATICS_SOURCE = "Bd"

# Outlier fences lie this many interquartile ranges outside the quartiles.
FENCE_FACTOR = 0.95
