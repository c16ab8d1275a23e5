"""Revenue accrual, the revenue close, and audits of booked revenue."""

from tallyhouse.revenue.accruals import (
    in_network_accrual,
    out_of_network_accrual,
    self_pay_accrual,
)
from tallyhouse.revenue.booked import (
    average_selling_price,
    booked_revenue_by_order,
    revenue_charge_cap,
    revenue_sanity_checks,
)
from tallyhouse.revenue.cash_basis import cash_basis_revenue, clinic_cash_revenue
from tallyhouse.revenue.close import (
    flux_adjusted_revenue,
    revenue_by_order,
    revenue_fact,
)
from tallyhouse.revenue.consignment import consignment_revenue
from tallyhouse.revenue.flux import invoice_flux_factor
from tallyhouse.revenue.lookback import accrual_lookback_base
from tallyhouse.revenue.period_summary import finance_period_summary
from tallyhouse.revenue.rates import (
    cash_pay_rates,
    in_network_rates,
    out_of_network_rates,
)
from tallyhouse.revenue.reports import (
    booked_revenue_averages,
    booked_revenue_by_period,
    revenue_report,
    revenue_true_ups,
)

__all__ = [
    "accrual_lookback_base",
    "average_selling_price",
    "booked_revenue_averages",
    "booked_revenue_by_order",
    "booked_revenue_by_period",
    "cash_basis_revenue",
    "cash_pay_rates",
    "clinic_cash_revenue",
    "consignment_revenue",
    "finance_period_summary",
    "flux_adjusted_revenue",
    "in_network_accrual",
    "in_network_rates",
    "invoice_flux_factor",
    "out_of_network_accrual",
    "out_of_network_rates",
    "revenue_by_order",
    "revenue_charge_cap",
    "revenue_fact",
    "revenue_report",
    "revenue_sanity_checks",
    "revenue_true_ups",
    "self_pay_accrual",
]
