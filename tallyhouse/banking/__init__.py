"""Bank feeds and their reconciliation against posted transactions."""

from tallyhouse.banking.activity import bank_activity_report
from tallyhouse.banking.batches import duplicate_batch_roots, remittance_batch_totals
from tallyhouse.banking.cash import cash_explore, cash_variance_drill
from tallyhouse.banking.feeds import (
    bank_feeds_consolidate,
    card_gateway_deposits,
    lockbox_day_control,
)
from tallyhouse.banking.ingest import load_bank_files
from tallyhouse.banking.ledger import ledger_balances
from tallyhouse.banking.leftovers import (
    amount_only_match,
    one_to_one_deposit_match,
    pair_equal_checks,
)
from tallyhouse.banking.matching import (
    bulk_deposit_match,
    card_payment_match,
    payment_match_cascade,
    remittance_match_cascade,
    wire_match,
)
from tallyhouse.banking.receipts import receipt_exceptions
from tallyhouse.banking.reconciliation import (
    deposit_reconciliation,
    matched_transactions,
    reconciliation_monthly_summary,
)
from tallyhouse.banking.statement import bank_statement_parse, bank_trace_full_rulebook

__all__ = [
    "amount_only_match",
    "bank_activity_report",
    "bank_feeds_consolidate",
    "bank_statement_parse",
    "bank_trace_full_rulebook",
    "bulk_deposit_match",
    "card_gateway_deposits",
    "card_payment_match",
    "cash_explore",
    "cash_variance_drill",
    "deposit_reconciliation",
    "duplicate_batch_roots",
    "ledger_balances",
    "load_bank_files",
    "lockbox_day_control",
    "matched_transactions",
    "one_to_one_deposit_match",
    "pair_equal_checks",
    "payment_match_cascade",
    "receipt_exceptions",
    "reconciliation_monthly_summary",
    "remittance_batch_totals",
    "remittance_match_cascade",
    "wire_match",
]
