"""Business rules as Column expressions.

Each builder returns a Column over the ledger (or another input) columns. The
rules are ordered ``CASE`` ladders or boolean predicates, so they run inside
the Parquet scan's codegen stage with no join or Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finpulse import config as C
from finpulse.functions.columns import whole_number

PAYEE = "cbs_log_payee_particulars"
PAYER = "cbs_log_payer_particulars"
APP_PAYER = "payments_log_payer_particulars"


# ----------------------------------------------------------------------------
# Ledger eligibility
# ----------------------------------------------------------------------------


def external_source(rules: C.LedgerRules = C.LedgerRules()) -> Column:
    """Not a reward payout and not a savings-pot transfer (NULL payer label passes)."""
    p = F.col(APP_PAYER)
    lower = F.lower(p)
    not_pot = None
    for pat in rules.pot_patterns:
        term = ~lower.like(pat)
        not_pot = term if not_pot is None else not_pot & term
    return p.isNull() | ((p != F.lit(rules.rewards_label)) & not_pot)


def settled(rules: C.LedgerRules = C.LedgerRules()) -> Column:
    return F.col("reconciliation_status").isin(*rules.settled_statuses)


def masked_app_success(rules: C.LedgerRules = C.LedgerRules()) -> Column:
    return F.col("account_id").contains(rules.masked_account_marker) & (
        F.col("reconciliation_status") == F.lit(rules.masked_status)
    )


def clean_narration(rules: C.LedgerRules = C.LedgerRules()) -> Column:
    """No internal sweep narration. A NULL narration makes the predicate NULL (not eligible)."""
    return ~F.lower(F.col(PAYEE)).like(rules.payee_sweep_pattern) & ~F.lower(F.col(PAYER)).like(
        rules.payer_sweep_pattern
    )


PROFILES = ("standard", "any_status", "strict", "strict_settled")


def eligibility(profile: str = "standard", rules: C.LedgerRules = C.LedgerRules()) -> Column:
    """Eligibility predicate of a ledger row under one of the named profiles.

    * ``standard``: external source and (settled or masked app success).
    * ``any_status``: external source only.
    * ``strict``: standard and clean narration.
    * ``strict_settled``: external source, clean narration and settled.
    """
    ext = external_source(rules)
    if profile == "standard":
        return ext & (settled(rules) | masked_app_success(rules))
    if profile == "any_status":
        return ext
    if profile == "strict":
        return ext & (settled(rules) | masked_app_success(rules)) & clean_narration(rules)
    if profile == "strict_settled":
        return ext & clean_narration(rules) & settled(rules)
    raise ValueError(f"unknown eligibility profile {profile!r}; expected one of {PROFILES}")


# ----------------------------------------------------------------------------
# Channel inference
# ----------------------------------------------------------------------------

# Narration markers used to infer a missing channel, in rule order.
CARD_PAYEE_MARKERS = ("TO ATM", "TO ECM", "POS/", "POS ")
UPI_PAYEE_MARKER = "UPIOUT"
UPI_PAYER_MARKER = "UPI"
BANK_TRANSFER_MARKERS = ("IMPS", "NFT", "IFN")


def _any_contains(c: Column, markers) -> Column:
    out = None
    for m in markers:
        term = c.contains(m)
        out = term if out is None else out | term
    return out


def inferred_channel() -> Column:
    """Channel of a ledger row, filled from narration text when missing.

    First match wins, case-sensitive: MANDATE is a bank transfer; any other
    recorded channel is kept; card, UPI and bank-transfer markers in the
    narrations decide the rest; otherwise NULL.
    """
    ch, payee, payer, kind = F.col("transaction_channel"), F.col(PAYEE), F.col(PAYER), F.col("transaction_type")
    return (
        F.when(ch == "MANDATE", F.lit("BANK_TRANSFER"))
        .when(ch.isNotNull(), ch)
        .when(_any_contains(payee, CARD_PAYEE_MARKERS), F.lit("DEBIT_CARD"))
        .when(payee.contains(UPI_PAYEE_MARKER) | payer.contains(UPI_PAYER_MARKER), F.lit("UPI"))
        .when(
            ((kind == C.WITHDRAWAL) & _any_contains(payee, BANK_TRANSFER_MARKERS))
            | ((kind == C.DEPOSIT) & _any_contains(payer, BANK_TRANSFER_MARKERS)),
            F.lit("BANK_TRANSFER"),
        )
    )


# ----------------------------------------------------------------------------
# Card withdrawals, classes and pricing
# ----------------------------------------------------------------------------

# Payee markers that identify a core-banking-initiated card withdrawal.
CBS_CARD_MARKERS = ("TO ATM", "TO ECM", "POS/")


def card_withdrawal() -> Column:
    """Current ledger row that is a debit-card withdrawal.

    Successful with the raw channel DEBIT_CARD, or core-banking initiated with a
    card payee marker.
    """
    status = F.col("reconciliation_status")
    return (F.col("transaction_type") == C.WITHDRAWAL) & (
        ((status == C.STATUS_SUCCESSFUL) & (F.col("transaction_channel") == "DEBIT_CARD"))
        | ((status == C.STATUS_CBS_INITIATED) & _any_contains(F.col(PAYEE), CBS_CARD_MARKERS))
    )


def card_use() -> Column:
    payee = F.col(PAYEE)
    expr = None
    for marker, use in C.CARD_USE_MARKERS:
        expr = F.when(payee.contains(marker), F.lit(use)) if expr is None else expr.when(payee.contains(marker), F.lit(use))
    return expr.otherwise(F.lit(C.CARD_USE_DEFAULT))


def card_type() -> Column:
    """ATM when the card type (else the payee) mentions 'atm' in any case, else Non_ATM."""
    text = F.lower(F.coalesce(F.col("debit_card_txn_type"), F.col(PAYEE)))
    return F.when(text.contains("atm"), F.lit("ATM")).otherwise(F.lit("Non_ATM"))


def card_scope() -> Column:
    """Recorded scope, else DOMESTIC for a '/IN' country suffix, else INTERNATIONAL; NULL stays NULL."""
    p2 = F.col("transactionparticulars2")
    return F.coalesce(
        F.col("debit_card_txn_scope"),
        F.when(p2.endswith("/IN"), F.lit("DOMESTIC")).when(p2.isNotNull(), F.lit("INTERNATIONAL")),
    )


PRICE_TYPE = "decimal(38,6)"


def rate_prices(amount: Column, scope: Column, ctype: Column, rate_card: C.RateCard = C.RateCard(),
                ) -> tuple[Column, Column]:
    """Revenue and expense of one card withdrawal from the rate card.

    Expressed as CASE ladders over (scope, type) rather than a join, so pricing
    needs no shuffle or broadcast. Unpriced slices give NULL.
    """
    rev = exp = None
    for (s, t), (r, e) in rate_card.rates.items():
        hit = (scope == s) & (ctype == t)
        if r is not None:
            rv = (amount * F.lit(r).cast("decimal(10,6)")).cast(PRICE_TYPE)
            rev = F.when(hit, rv) if rev is None else rev.when(hit, rv)
        if e is not None:
            ev = (amount * F.lit(e).cast("decimal(10,6)")).cast(PRICE_TYPE)
            exp = F.when(hit, ev) if exp is None else exp.when(hit, ev)
    rev = rev if rev is not None else F.lit(None)
    exp = exp if exp is not None else F.lit(None)
    return rev.cast(PRICE_TYPE), exp.cast(PRICE_TYPE)


def gross_profit(revenue: Column, expense: Column) -> Column:
    """Revenue minus expense, or minus the expense when there is no revenue."""
    return F.when(revenue.isNull(), -expense).otherwise(revenue - expense).cast(PRICE_TYPE)


# ----------------------------------------------------------------------------
# Value bins and credit bands
# ----------------------------------------------------------------------------


def clv_bin(c: Column) -> Column:
    """Twelve-bin label of a CLV value; half-open [lo, hi) bins; NULL gives NULL."""
    edges, labels = C.CLV_BIN_EDGES, C.CLV_BIN_LABELS
    expr = F.when(c < edges[0], F.lit(labels[0]))
    for hi, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < hi, F.lit(label))
    return expr.when(c >= edges[-1], F.lit(labels[-1]))


def clv_bin_coarse(c: Column) -> Column:
    """Eight-bin label: open outer bins at -1K and 1K, the middle six as in :func:`clv_bin`."""
    low_label, low = C.CLV_COARSE_LOW
    high_label, high = C.CLV_COARSE_HIGH
    expr = F.when(c <= low, F.lit(low_label))
    edges, labels = C.CLV_BIN_EDGES, C.CLV_BIN_LABELS
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        if lo >= low and hi <= high:
            expr = expr.when((c >= lo) & (c < hi), F.lit(labels[i + 1]))
    return expr.when(c >= high, F.lit(high_label))


def credit_band(score_text: Column) -> Column:
    """Band of a bureau score held as text: empty, NULL or <= 0 has no credit history."""
    s = whole_number(score_text)
    expr = F.when(s.isNull() | (s <= 0), F.lit(C.CREDIT_BAND_NO_HISTORY))
    for lo, hi, label in C.CREDIT_BANDS:
        expr = expr.when(s.between(lo, hi), F.lit(label))
    top, label = C.CREDIT_BAND_TOP
    return expr.when(s > top, F.lit(label))
