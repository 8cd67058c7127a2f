"""Business rules: the dates, thresholds, scales and bands used by all metrics."""

from datetime import date

from lendscope.functions.bands import Bands

# Defaults for the standard reporting run: the first day of the feeds, the snapshot day for decile
# reports, and the activity lookback period before that day.
HISTORY_START = date(2023, 1, 27)
SNAPSHOT_DAY = date(2025, 3, 1)
LOOKBACK_DAYS = 186

# Last day of the raw feeds pending ingestion after the standard run.
LAST_FEED_DAY = date(2025, 3, 5)

# An account is a depositor or borrower only if its deposits or debt, respectively, exceed this.
FLOOR_USD = 100.0

# Fixed-point scales of interest indices and of liquidation thresholds.
INDEX_UNIT = 1e-27
BASIS_POINT = 1e-4

# Liquidation threshold applied to every deposit unless efficiency mode is known to be off.
EMODE_THRESHOLD = 0.95

# Sentinel health factor for accounts without debt. Not a cap: tiny debts produce higher values.
NO_DEBT_FACTOR = 1e6

# An account is close to liquidation below this health factor, and liquidatable below 1.
AT_RISK_FACTOR = 1.25

# Events that change a position. Delegable events identify the affected account in ``on_behalf_of``.
DELEGABLE_EVENTS = ("supply", "borrow")
OWN_EVENTS = ("withdraw", "repay")
POSITION_EVENTS = DELEGABLE_EVENTS + OWN_EVENTS

# Bands for USD amounts, health factors and events per lookback period. Charts depend on the labels.
SIZE_BANDS = Bands(
    edges=(1e3, 1e4, 1e5, 1e6),
    labels=(
        "less than 1000",
        "between 1000 and 10000",
        "between 10000 and 100000",
        "between 100000 and 1e6",
        "more than 1e6",
    ),
)
HEALTH_BANDS = Bands(
    edges=(1, 1.25, 1.5, 2, 3, 4, 5, 100),
    labels=(
        "[0, 1[",
        "[1, 1.25[",
        "[1.25, 1.50[",
        "[1.50, 2.00[",
        "[2.00, 3.00[",
        "[3.00, 4.00[",
        "[4.00, 5.00[",
        "[5.00, 100[",
        "[100, +inf[",
    ),
)
ACTIVITY_BANDS = Bands(
    edges=(6, 183 / 7, 183, 915),
    labels=(
        "< 1/month",
        "1/month to 1/week",
        "1/week to 1/day",
        "1/day to 5/day",
        "> 5/day",
    ),
)
