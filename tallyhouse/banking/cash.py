"""Metrics model for deposited cash: deposits, their matched transactions, and the orders those pay for."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking.reconciliation import build_reconciliation_stages
from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import days_between, month_start, week_start
from tallyhouse.functions.expressions import literal
from tallyhouse.functions.numbers import money_total, ratio, snap_to_zero, sum_where
from tallyhouse.laboratory.cash import YIELD_DAYS, is_mature_week
from tallyhouse.metrics.filters import Filter
from tallyhouse.metrics.lab_billing import LAB_ORDERS, TEXT_FIELDS
from tallyhouse.metrics.measures import DerivedMeasure, Measure, count_of
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.views import Cardinality, Join, View
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.stages import Stage, build_stages
from tallyhouse.sources.tables import read_table

DEPOSITS = View(
    "deposits",
    primary_key=("line_id",),
    dimensions={
        **{name: name for name in ("deposit_date", "match_source", "match_type")},
        "deposit_week": week_start("deposit_date"),
        "deposit_month": month_start("deposit_date"),
    },
    measures={
        "deposits": count_of().drilling_to("deposit"),
        "deposit_total": Measure(
            money_total("deposit_amount"), "usd", empty="0", details="deposit"
        ),
        "variance_total": Measure(
            money_total("variance"), "usd", empty="0", details="deposit"
        ),
    },
    field_sets={"deposit": ("line_id", "deposit_date")},
)

REPORT_DIMENSIONS = ("payer_id", "clinic_id", "product", "network")

_TRANSACTION_KEY = ("line_id", "remittance_id", "payment_id", "order_id")
_ORDER_COLUMNS = (
    *TEXT_FIELDS,
    "bill_type",
    "order_status",
    "payer_id",
    "clinic_id",
    "completed_at",
    "total_charges",
)


def build_cash_model(today: date) -> Model:
    """Build the cash model, with cash and yield measures for each window in ``YIELD_DAYS``.

    ``cash_<days>`` is the cash deposited within that many days of order completion. ``yield_<days>`` is that cash
    per claim, over claims completed at least that many days before ``today``. When grouping by
    ``completed_week``, the yield is suppressed until the entire week has reached that age.
    """
    cash_measures = {"cash": _build_cash_measure()}
    claim_measures = {}
    yield_measures = {}
    for days in YIELD_DAYS:
        in_window = f"{days_between('completed_at', 'deposit_date')} <= {days}"
        is_eligible = f"claim_status IS NOT NULL AND {days_between('completed_at', literal(today))} >= {days}"
        operands = f"eligible_cash_{days}", f"eligible_claims_{days}"
        cash_measures |= {
            f"cash_{days}": _build_cash_measure(in_window),
            operands[0]: _build_cash_measure(f"{in_window} AND {is_eligible}"),
        }
        claim_measures[operands[1]] = count_of(where=is_eligible)
        maturity_conditions = {
            "completed_week": is_mature_week("completed_week", days, today)
        }
        yield_measures[f"yield_{days}"] = DerivedMeasure(
            ratio(*operands), operands, "usd", only_if=maturity_conditions
        )
    transactions_view = View(
        "transactions",
        _TRANSACTION_KEY,
        dimensions={
            **LAB_ORDERS.dimensions,
            "completed_week": week_start("completed_at"),
            "network": "network",
            "recognition_month": month_start("recognition_date"),
        },
        measures=cash_measures,
        field_sets={"transaction": (*_TRANSACTION_KEY, "deposit_date")},
    )
    orders_view = replace(
        LAB_ORDERS, dimensions={}, measures={**LAB_ORDERS.measures, **claim_measures}
    )
    joins = (
        Join(
            "deposits",
            transactions_view,
            {"line_id": "line_id"},
            Cardinality.ONE_TO_MANY,
            no_orphans=True,
        ),
        Join(
            "transactions",
            orders_view,
            {"order_id": "order_id"},
            Cardinality.MANY_TO_ONE,
        ),
    )
    return Model(DEPOSITS, joins, yield_measures)


def with_orders(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich transactions with the order columns required by their dimensions and measures."""
    return lookup(
        transactions, orders.select("order_id", *_ORDER_COLUMNS), ["order_id"]
    )


def load_cash_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Load the model's tables. The transaction-order join is materialized as a stage to avoid running it per query."""
    join_stage = Stage(
        "order_transactions", with_orders, ("matched_transactions", "lab_orders")
    )
    outputs = build_stages(
        spark,
        data_dir,
        output_dir,
        (*build_reconciliation_stages(), join_stage),
        join_stage.name,
    )
    orders = read_table(spark, data_dir, "lab_orders")
    return {
        "deposits": outputs["deposit_reconciliation"],
        "transactions": outputs[join_stage.name],
        "lab_orders": orders,
    }


def cash_explore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = REPORT_DIMENSIONS,
    measures: Sequence[str] = (
        "deposits",
        "deposit_total",
        "variance_total",
        "order_count",
        "cash",
        "cash_30",
        "cash_90",
        "cash_365",
        "yield_30",
        "yield_90",
        "yield_365",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
    limit: int | None = None,
    today: date = EXTRACT_DATE,
    subtotals: bool = False,
    pivot: Pivot | None = None,
) -> DataFrame:
    """Query the cash model. Defaults to deposits, variance and yield by payer, clinic, product and network.

    A deposit is counted once, at its full amount, in every group that it joins to.
    """
    tables = load_cash_tables(spark, data_dir, output_dir)
    return build_cash_model(today).query(
        tables, dimensions, measures, filters, sort, limit, subtotals, pivot
    )


def cash_variance_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = REPORT_DIMENSIONS,
    measures: Sequence[str] = ("cash", "variance_total", "order_count"),
    filters: Mapping[str, Filter | None] | None = None,
    least_variance: Decimal = Decimal(5),
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Drill down to the transactions, deposits and orders behind each unreconciled cell of the cash report.

    ``dimensions`` and ``filters`` define the report. Set ``least_variance`` to 0 to drill into every cell.
    For each cell and measure, the contributions sum to the reported value.
    """
    model = build_cash_model(today)
    tables = load_cash_tables(spark, data_dir, output_dir)
    report = model.query(tables, dimensions, ["variance_total"], filters)
    return model.drill(
        tables,
        report.filter(f"abs(variance_total) >= {literal(least_variance)}"),
        measures,
        filters,
    )


def _build_cash_measure(where: str | None = None) -> Measure:
    return Measure(
        snap_to_zero(sum_where("amount", where)),
        "usd",
        empty="0",
        where=where,
        details="transaction",
    )
