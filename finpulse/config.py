"""Business constants of the reports, gathered as configuration.

Every rule the reports use (statuses, labels, rates, bins, bands, date
windows) lives here as plain data; the Column builders in
:mod:`finpulse.functions.rules` turn them into Spark expressions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Reconciliation statuses of the ledger.
STATUS_SUCCESSFUL = "RECONCILIATION_SUCCESSFUL"
STATUS_CBS_INITIATED = "RECONCILIATION_CBS_INITIATED"
STATUS_APP_SUCCESS = "RECONCILIATION_APP_SUCCESS"

WITHDRAWAL = "WITHDRAWAL"
DEPOSIT = "DEPOSIT"


@dataclass(frozen=True)
class LedgerRules:
    """Eligibility rules for choosing a transaction's counted version."""

    # Payer label of reward payouts, which are not customer money movements.
    rewards_label: str = "App Rewards"
    # Lower-cased payer patterns of transfers to and from savings pots.
    pot_patterns: tuple[str, ...] = ("%transfer%pot%", "%withdraw%pot%")
    settled_statuses: tuple[str, ...] = (STATUS_SUCCESSFUL, STATUS_CBS_INITIATED)
    masked_account_marker: str = "XX"
    masked_status: str = STATUS_APP_SUCCESS
    # Lower-cased payee / payer patterns of internal sweeps excluded by the clean rule.
    payee_sweep_pattern: str = "%withdraw%from%"
    payer_sweep_pattern: str = "%transfer%to%"


@dataclass(frozen=True)
class RateCard:
    """Interchange revenue and network expense, as fractions of the amount.

    Keys are (card scope, card type); a missing revenue means the slice earns
    nothing. Scopes or types outside the card are not priced.
    """

    rates: dict[tuple[str, str], tuple[float | None, float | None]] = field(
        default_factory=lambda: {
            ("DOMESTIC", "Non_ATM"): (0.0037, 0.0011),
            ("INTERNATIONAL", "Non_ATM"): (0.0146, 0.038),
            ("DOMESTIC", "ATM"): (None, 0.0009),
            ("INTERNATIONAL", "ATM"): (None, 0.0145),
        }
    )


# Payee markers of card withdrawals at an ATM, an e-commerce site or a shop terminal.
CARD_USE_MARKERS: tuple[tuple[str, str], ...] = (("TO ATM", "ATM"), ("TO ECM", "ECM"), ("POS/", "POS"))
CARD_USE_DEFAULT = "NA"

# CLV bins: edges of the half-open [lo, hi) bins and their labels, lowest first.
CLV_BIN_EDGES: tuple[int, ...] = (-50000, -10000, -1000, -100, -10, 0, 10, 100, 1000, 10000, 50000)
CLV_BIN_LABELS: tuple[str, ...] = (
    "-50K+",
    "[-50K,-10K)",
    "[-10K,-1K)",
    "[-1K,-100)",
    "[-100, -10)",
    "[-10,0)",
    "[0,10)",
    "[10,100)",
    "[100, 1K)",
    "[1K, 10K)",
    "[10K, 50K)",
    "50K+",
)
# Coarse CLV bins for the exported monthly histogram: open-ended outer bins.
CLV_COARSE_LOW = ("<= -1K", -1000)
CLV_COARSE_HIGH = (">= 1K", 1000)

# Credit bands over the bureau score (inclusive bounds); 7-9 have no band.
CREDIT_BANDS: tuple[tuple[int, int, str], ...] = (
    (1, 6, "ETB"),
    (10, 600, "10-600"),
    (601, 680, "601-680"),
    (681, 720, "681-720"),
)
CREDIT_BAND_NO_HISTORY = "NTC"
CREDIT_BAND_TOP = (720, "720+")

# Value segments around a CLV threshold; a user exactly on it is in both.
SEGMENT_LOW = "LT100"
SEGMENT_HIGH = "GT100"
SEGMENT_THRESHOLD = 100

# Acquisition sources reported by segment_profile_by_source.
SOURCE_ALLOW_LIST: tuple[str, ...] = ("organic", "google_ads", "social_ads", "referral", "website", "None")

PREMIUM_LEVEL = "l3"


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@dataclass(frozen=True)
class Periods:
    """Date windows of the standard reports (all inclusive)."""

    value_first_month: dt.date = d("2021-08-01")
    value_last_month: dt.date = d("2022-05-01")
    detail_start: dt.date = d("2021-08-01")
    detail_end: dt.date = d("2022-05-31")
    reward_start: dt.date = d("2022-03-01")
    reward_end: dt.date = d("2022-03-31")
    matrix_first_month: dt.date = d("2021-06-01")
    matrix_last_month: dt.date = d("2022-06-01")
    cohort_start: dt.date = d("2021-06-01")
    cohort_end: dt.date = d("2021-06-30")
    funding_cohort_start: dt.date = d("2021-08-01")
    funding_cohort_end: dt.date = d("2021-08-31")
    active_start: dt.date = d("2022-05-16")
    active_end: dt.date = d("2022-06-15")
    balance_day: dt.date = d("2022-06-15")
    deposit_check_from: dt.date = d("2022-05-15")
    pnl_start: dt.date = d("2021-08-15")
    pnl_end: dt.date = d("2022-05-31")


PERIODS = Periods()

#: First and last day of the value window before the current one.
PREVIOUS_WINDOW = (d("2021-07-01"), d("2022-04-30"))
