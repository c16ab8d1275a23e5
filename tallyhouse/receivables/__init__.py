"""Accounts receivable: amounts and timing of patient, clinic and insurer payments."""

from tallyhouse.receivables.aging import open_receivable_items, receivables_aging
from tallyhouse.receivables.backtest import estimate_accrual_backtest
from tallyhouse.receivables.balances import booked_entry_lookup, order_receivables
from tallyhouse.receivables.curves import collection_curve, collection_ten_day_trend
from tallyhouse.receivables.invoices import collection_rates, patient_collections
from tallyhouse.receivables.order_cash import (
    order_level_payments,
    patient_refunds_and_comps,
    unanswered_claims,
)
from tallyhouse.receivables.payment_model import patient_payment_model
from tallyhouse.receivables.pricing import (
    historical_patient_payments,
    price_strategy_metrics,
)
from tallyhouse.receivables.timing import (
    approx_payment_lag_quantiles,
    cash_yield_curve,
    payment_lag_factors,
)

__all__ = [
    "approx_payment_lag_quantiles",
    "booked_entry_lookup",
    "cash_yield_curve",
    "collection_curve",
    "collection_rates",
    "collection_ten_day_trend",
    "estimate_accrual_backtest",
    "historical_patient_payments",
    "open_receivable_items",
    "order_level_payments",
    "order_receivables",
    "patient_collections",
    "patient_payment_model",
    "patient_refunds_and_comps",
    "payment_lag_factors",
    "price_strategy_metrics",
    "receivables_aging",
    "unanswered_claims",
]
