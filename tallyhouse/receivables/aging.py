"""Accounts receivable aging.

An order's cash and reversals are applied to its oldest revenue first (FIFO). Open items are computed per ``order_id``,
so stages bucketed by that key need no shuffle. Window partitions are bounded at one row per recognition date.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.expressions import (
    inline_structs,
    ordered_category,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.functions.grains import build_date_grains
from tallyhouse.functions.numbers import money_total, snap_to_zero
from tallyhouse.metrics.filters import Filter
from tallyhouse.metrics.measures import distinct_count_of, ratio_of, sum_of
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.views import View
from tallyhouse.receivables.balances import TOTAL_RECEIVED, build_bucketed_tables

ORDER_FIELDS = ("bill_type", "product", "payer_id", "clinic_id")

# An item is overdue once it is older than this many days.
OVERDUE_DAYS = 90

AGE_BAND = ordered_category(
    {
        "credit": "kind = 'credit'",
        "future": "age_days < 0",
        "0_30": "age_days <= 30",
        "31_60": "age_days <= 60",
        "61_90": "age_days <= 90",
        "91_180": "age_days <= 180",
        "181_365": "age_days <= 365",
        "over_365": "age_days > 365",
    },
    otherwise="undated",
)
OPEN_ITEMS = View(
    "open_items",
    primary_key=("order_id", "kind", "rec_date"),
    dimensions={
        **build_date_grains("rec_date", "rec_"),
        **{name: name for name in (*ORDER_FIELDS, "rec_date")},
        "age_band": AGE_BAND,
    },
    measures={
        "order_count": distinct_count_of("order_id"),
        "balance": sum_of("open_amount"),
        "overdue": sum_of("open_amount", where=f"age_days > {OVERDUE_DAYS}"),
        "aged": sum_of("open_amount", where="age_days >= 0"),
        "dollar_days": sum_of("open_amount * age_days", where="age_days >= 0"),
    },
)
AGING = Model(
    OPEN_ITEMS,
    derived={
        "mean_age_days": ratio_of("dollar_days", "aged"),
        "overdue_share": ratio_of("overdue", "aged", "percent"),
    },
    hidden=frozenset({"aged", "dollar_days"}),
)


def open_items(
    orders: DataFrame, entries: DataFrame, cash: DataFrame, today: date
) -> DataFrame:
    """Split each order's open balance into items that sum to that balance.

    Entries are netted per day, and a negative daily total is a reversal. An item's ``kind`` is ``revenue`` for a day's
    unsettled revenue, ``credit`` for payments and reversals in excess of total revenue, or ``refund`` for refunds in
    excess of all payments and reversals. Undated revenue is settled first.
    """
    daily_revenue = entries.groupBy("order_id", "rec_date").agg(
        *named_columns(net=money_total("revenue"))
    )
    joined = orders.join(daily_revenue.hint("merge"), "order_id", "left").join(
        cash.hint("merge"), "order_id", "left"
    )
    fifo_window = "OVER (PARTITION BY order_id ORDER BY rec_date NULLS FIRST)"
    running_totals = joined.select(
        "order_id",
        *ORDER_FIELDS,
        "rec_date",
        *named_columns(
            earned="greatest(net, 0)",
            earned_so_far=f"sum(greatest(net, 0)) {fifo_window}",
            settled=f"{TOTAL_RECEIVED} - sum(least(net, 0)) OVER (PARTITION BY order_id)",
            is_last=f"lead(order_id) {fifo_window} IS NULL",
        ),
    )
    unsettled_revenue = "least(earned, greatest(earned_so_far - settled, 0))"
    excess_amount = (
        "if(is_last, least(earned_so_far - settled, greatest(-settled, 0)), 0)"
    )
    items = running_totals.selectExpr(
        "order_id",
        *ORDER_FIELDS,
        inline_structs(
            [
                struct_of(
                    kind="'revenue'",
                    rec_date="rec_date",
                    open_amount=snap_to_zero(unsettled_revenue),
                ),
                struct_of(
                    kind="if(settled < 0, 'refund', 'credit')",
                    rec_date="date(NULL)",
                    open_amount=snap_to_zero(excess_amount),
                ),
            ]
        ),
    )
    return items.filter("open_amount != 0").select(
        "*", *named_columns(age_days=f"datediff({literal(today)}, rec_date)")
    )


def open_receivable_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """List each order's open items by recognition date, after applying its cash to the oldest revenue first.

    All cash in the extract is applied; ``today`` only determines ages. Stages are shared with ``order_receivables``.
    """
    return open_items(*build_bucketed_tables(spark, data_dir, output_dir), today)


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = ("bill_type", "product", "age_band"),
    measures: Sequence[str] = (
        "order_count",
        "balance",
        "overdue",
        "overdue_share",
        "mean_age_days",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
    pivot: Pivot | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Report open balances by age band, with subtotals, the overdue share and the dollar-weighted mean age.

    An order with items in several age bands is counted in each band, but only once in a subtotal.
    """
    tables = {
        OPEN_ITEMS.table: open_receivable_items(spark, data_dir, output_dir, today)
    }
    return AGING.query(
        tables, dimensions, measures, filters, sort, subtotals=True, pivot=pivot
    )
