"""Business defaults shared by all jobs."""

from calendar import monthrange
from datetime import date

# The default as-of date for reporting. Jobs never read the system clock, so reruns are reproducible;
# pass `today` to report as of another date.
REPORTING_DAY = date(2025, 12, 31)

CALENDAR_START = date(2024, 1, 1)
CALENDAR_YEARS_AHEAD = 10

UTC = "UTC"
BERLIN = "Europe/Berlin"
HOME_CURRENCY = "EUR"


def calendar_end(today: date) -> date:
    """Return the shared calendar's end date: ten years from `today`, with 29 February falling back to the 28th."""
    year = today.year + CALENDAR_YEARS_AHEAD
    return date(year, today.month, min(today.day, monthrange(year, today.month)[1]))
