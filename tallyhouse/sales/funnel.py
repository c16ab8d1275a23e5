"""Point-in-time sales funnel model that joins opportunities, their history and the calendar."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.expressions import case, literal, named_columns, struct_of
from tallyhouse.functions.grains import build_date_grains
from tallyhouse.functions.numbers import money_total
from tallyhouse.metrics.filters import Filter, equal_to
from tallyhouse.metrics.measures import count_of, sum_of
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.views import Cardinality, Join, ValidityRange, View
from tallyhouse.operators.calendars import calendar
from tallyhouse.sales.opportunities import AMOUNT_FIELDS, opportunity_history
from tallyhouse.sources.tables import read_table

# SCD Type 2 opportunity history. Each row counts once for every snapshot date in its validity period.
HISTORY = View(
    "history",
    primary_key=("opportunity_id", "snapshot_date"),
    dimensions={
        **build_date_grains("close_date", "close_"),
        **{name: name for name in ("close_date", "stage", "forecast_category")},
    },
    measures={
        f"snapshot_{name}": sum_of(name).drilling_to("held") for name in AMOUNT_FIELDS
    },
    field_sets={
        "held": (
            "opportunity_id",
            "snapshot_date",
            "account_name",
            "stage",
            "close_date",
        )
    },
)
CALENDAR = View(
    "calendar",
    primary_key=("snapshot_date",),
    dimensions={
        **build_date_grains("snapshot_date", "snapshot_"),
        "snapshot_date": "snapshot_date",
    },
)
OPPORTUNITIES = View(
    "opportunities",
    primary_key=("opportunity_id",),
    dimensions={
        **build_date_grains("created_at", "created_"),
        **{name: name for name in ("account_name", "owner_code")},
        "current_stage": "stage",
    },
    measures={
        "opportunity_count": count_of(),
        **{f"current_{name}": sum_of(name) for name in AMOUNT_FIELDS},
    },
)
FUNNEL = Model(
    HISTORY,
    joins=(
        Join(
            "history",
            CALENDAR,
            {},
            Cardinality.MANY_TO_ONE,
            during=ValidityRange("history", "snapshot_date"),
        ),
        Join(
            "history",
            OPPORTUNITIES,
            {"opportunity_id": "opportunity_id"},
            Cardinality.MANY_TO_ONE,
        ),
    ),
)

# Default funnel breakdowns, mapped to the dimension each one groups by.
BREAKDOWNS = {
    "account": "account_name",
    "owner": "owner_code",
    "created_quarter": "created_fiscal_quarter",
    "close_quarter": "close_fiscal_quarter",
}


def build_funnel_model(today: date) -> Model:
    """Return the funnel model with the ``snapshot_date`` filter defaulting to ``today``."""
    return FUNNEL.extend(default_filters={"snapshot_date": equal_to(today)})


def build_funnel_tables(
    opportunities: DataFrame, history: DataFrame
) -> dict[str, DataFrame]:
    """Return the model's input tables, including a calendar that spans the history."""
    min_date, max_date = history.selectExpr("min(start_date)", "max(end_date)").first()
    calendar_df = calendar(history.sparkSession, min_date, max_date, "snapshot_date")
    return {"history": history, "calendar": calendar_df, "opportunities": opportunities}


def build_snapshot_filter(today: date) -> Filter:
    """Return a filter that matches every month end and ``today``."""
    return lambda date_col: f"{date_col} IN (last_day({date_col}), {literal(today)})"


def compute_stage_transitions(
    tables: Mapping[str, DataFrame], snapshot_dates: Filter
) -> DataFrame:
    """Aggregate the changes between consecutive snapshots by previous and current stage.

    An opportunity's validity periods are contiguous, so ``lag`` returns its state at the previous snapshot.
    Window partition size is bounded by the number of snapshot dates.
    """
    fields = ("opportunity_id", "snapshot_date", "stage", "close_date", "amount")
    state = struct_of(stage="stage", close_date="close_date", amount="amount")
    transitions = FUNNEL.rows(
        tables, fields, {"snapshot_date": snapshot_dates}
    ).selectExpr(
        "*",
        f"lag({state}) OVER (PARTITION BY opportunity_id ORDER BY snapshot_date) AS before",
    )
    amount_delta = "coalesce(amount, 0) - coalesce(before.amount, 0)"
    group_keys = named_columns(
        period_end="snapshot_date",
        is_new="before IS NULL",
        from_stage="before.stage",
        to_stage="stage",
    )
    return transitions.groupBy(*group_keys).agg(
        *named_columns(
            opportunity_count="count(*)",
            opening_amount=money_total("before.amount"),
            closing_amount=money_total("amount"),
            raised=money_total(f"greatest({amount_delta}, 0)"),
            lowered=money_total(f"least({amount_delta}, 0)"),
            slipped="count_if(close_date > before.close_date)",
            pulled_in="count_if(close_date < before.close_date)",
        )
    )


def opportunity_snapshot_explore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    breakdowns: Mapping[str, str] = BREAKDOWNS,
    dimensions: Sequence[str] = ("snapshot_date", "forecast_category"),
    measures: Sequence[str] = (
        "opportunity_count",
        *HISTORY.measures,
        "current_amount",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    month_ends: bool = True,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Report the funnel as of today and each month end, by account, owner and fiscal quarter.

    If ``month_ends`` is false, only today is included. A filter on ``snapshot_date`` overrides these dates.
    """
    filters = (
        {"snapshot_date": build_snapshot_filter(today)} if month_ends else {}
    ) | dict(filters or {})
    grouping_sets = {
        name: [dimension, *dimensions] for name, dimension in breakdowns.items()
    }
    result = build_funnel_model(today).query_sets(
        _load_tables(spark, data_dir, output_dir, today),
        grouping_sets,
        measures,
        filters,
    )
    member_expr = case(
        (f"request = {literal(name)}", f"string({dimension})")
        for name, dimension in breakdowns.items()
    )
    return result.selectExpr(
        "request AS breakdown", f"{member_expr} AS member", *dimensions, *measures
    )


def opportunity_stage_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_dates: Sequence[date] = (),
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Report funnel changes between snapshots: new opportunities, stage and amount changes, and slipped close dates.

    Snapshots default to today and every earlier month end. If ``snapshot_dates`` is given, the earliest date is only
    used as the baseline. Each period's total opening amount equals the previous period's total closing amount.
    """
    tables = _load_tables(spark, data_dir, output_dir, today)
    if not snapshot_dates:
        return compute_stage_transitions(tables, build_snapshot_filter(today))
    return compute_stage_transitions(tables, equal_to(*snapshot_dates)).filter(
        f"period_end > {literal(min(snapshot_dates))}"
    )


def _load_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, today: date
) -> dict[str, DataFrame]:
    history = opportunity_history(spark, data_dir, output_dir, today)
    return build_funnel_tables(read_table(spark, data_dir, "opportunities"), history)
