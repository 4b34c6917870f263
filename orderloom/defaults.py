"""Business rules, defined in one place to keep batch jobs, streams and reports consistent."""

from datetime import UTC, date, datetime

# Order statuses that get special handling.
COMPLETED = "completed"
REFUNDED = "refunded"
TEST_STATUS = "test"

# Sentinel values that source systems send for a missing price, and the fallback for a missing category.
SENTINEL_PRICES = (999999,)
UNKNOWN_CATEGORY = "Unknown"

# Totals are reported in the base currency. A rate payload must quote the required currency on each of its dates.
BASE_CURRENCY = "EUR"
REQUIRED_CURRENCY = "RON"

# A country is published when its combined revenue in these categories exceeds the threshold.
REVENUE_CATEGORIES = ("Books", "Electronics")
REVENUE_THRESHOLD = 40000

# The reporting period, and a fixed as-of date that makes reports called from Python reproducible.
# The CLI uses `utc_today` instead.
PERIOD_START = date(2026, 8, 23)
PERIOD_END = date(2026, 9, 3)
TODAY = date(2026, 8, 30)


def utc_today() -> date:
    return datetime.now(UTC).date()
