"""Business constants shared across jobs."""

from datetime import date, datetime

# Active administration systems. Rosters list only families resolved through one of these.
CURRENT_SYSTEMS = ("WYN", "GEN")

# Counts below this threshold could identify an individual, so the benefit is reported as OTHER_BENEFIT.
MIN_UTILIZATION = 5
OTHER_BENEFIT = "Other"

# Differencing two utilization reports run within this window can reveal small counts.
LOOKBACK_DAYS = 183

# Default number of calendar years in a report when no start date is given.
REPORT_YEARS = 3

# The named queries use this fixed as-of timestamp so their results are reproducible.
# Jobs and operators take the timestamp and years as arguments instead.
AS_OF = datetime(2025, 8, 15, 9, 30)
AS_OF_YEARS = (2023, 2025)
LAST_FULL_YEAR = 2024
BOOK_YEARS = (2018, 2025)
# Snapshot timestamp of the prior_group_control table.
PRIOR_AS_OF = datetime(2025, 2, 14, 9, 30)
# Rates are based on complete quarters.
VALUATION = datetime(2025, 7, 1)
RATING_PERIOD = (date(2023, 1, 1), date(2025, 6, 30))
