"""Laboratory test volume, cost and payer contract jobs, plus definitions shared by the laboratory's finance jobs."""

from tallyhouse.laboratory.costs import material_requirements, outsourced_lab_fees
from tallyhouse.laboratory.field_sales import (
    field_expenses_by_category,
    field_sales_expense_summary,
)
from tallyhouse.laboratory.network import order_network_status
from tallyhouse.laboratory.totals import headline_totals
from tallyhouse.laboratory.volume import net_tests_created, percent_to_plan

__all__ = [
    "field_expenses_by_category",
    "field_sales_expense_summary",
    "headline_totals",
    "material_requirements",
    "net_tests_created",
    "order_network_status",
    "outsourced_lab_fees",
    "percent_to_plan",
]
