"""Opportunities, subscriptions and hardware bookings."""

from tallyhouse.sales.bookings import (
    bookings_by_customer,
    bookings_end_customer_allocation,
    fulfilment_bookings,
)
from tallyhouse.sales.funnel import opportunity_snapshot_explore, opportunity_stage_flow
from tallyhouse.sales.opportunities import (
    opportunity_daily_snapshot,
    opportunity_fiscal_forecast,
    opportunity_history,
)
from tallyhouse.sales.recurring import recurring_revenue_bridge
from tallyhouse.sales.subscriptions import (
    partner_billing_summary,
    subscription_base,
    subscription_billing_states,
    subscription_tenure,
)

__all__ = [
    "bookings_by_customer",
    "bookings_end_customer_allocation",
    "fulfilment_bookings",
    "opportunity_daily_snapshot",
    "opportunity_fiscal_forecast",
    "opportunity_history",
    "opportunity_snapshot_explore",
    "opportunity_stage_flow",
    "partner_billing_summary",
    "recurring_revenue_bridge",
    "subscription_base",
    "subscription_billing_states",
    "subscription_tenure",
]
