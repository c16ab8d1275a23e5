"""Claim statuses and SQL expressions shared across reports."""

from tallyhouse.functions.expressions import one_of

# Cash statuses mean an insured patient pays a cash price; unfiled statuses cover all cases where no insurer pays.
CASH_STATUSES = ("chose_cash", "max_oop")
UNFILED_STATUSES = (*CASH_STATUSES, "chose_consignment")

PAYS_CASH = one_of("claim_status", CASH_STATUSES)
IS_COMPLETED_CLAIM = (
    "bill_type = 'in' AND completed_at IS NOT NULL AND claim_status IS NOT NULL"
)
CURRENT_ESTIMATE = (
    "try_element_at(filter(estimates, estimate -> estimate.is_current), -1)"
)
