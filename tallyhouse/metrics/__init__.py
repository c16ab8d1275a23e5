"""A metrics layer: models whose dimensions and measures are declared once and queried by name."""

from tallyhouse.metrics.coverage import contract_coverage
from tallyhouse.metrics.lab_billing import (
    explore_fanout_safe,
    filter_suggestions,
    patient_payment_summary,
    top_payers,
)
from tallyhouse.metrics.order_book import model_query
from tallyhouse.metrics.payer_cash import payer_cash_pivot, payer_contract_yield

__all__ = [
    "contract_coverage",
    "explore_fanout_safe",
    "filter_suggestions",
    "model_query",
    "patient_payment_summary",
    "payer_cash_pivot",
    "payer_contract_yield",
    "top_payers",
]
