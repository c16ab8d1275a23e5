"""Catalogue of gaming KPIs, each defined once and selected by name."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType, StructType

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import period_start
from tallyhouse.functions.expressions import inline_structs, literal, struct_of
from tallyhouse.functions.grains import build_date_grains
from tallyhouse.functions.numbers import converted_total, ratio
from tallyhouse.gaming.activity import (
    GGR,
    PLAYER_DAY_KEY,
    WAGER_METRICS,
    get_settled_wagers,
)
from tallyhouse.gaming.cube import (
    ACTIVITY_FLAGS,
    LINE_SCOPES,
    PROMO_SCOPES,
    player_kpi_full_cube,
)
from tallyhouse.gaming.poker import POKER_FORMS
from tallyhouse.gaming.reinvestment import DOLLAR_RATES
from tallyhouse.metrics.filters import Filter
from tallyhouse.metrics.measures import (
    DerivedMeasure,
    Measure,
    distinct_count_of,
    ratio_of,
    sum_of,
)
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.views import View
from tallyhouse.sources.tables import read_tables

# PEN is omitted because the weekly report shows Peru in local currency.
WEEKLY_RATES = {code: DOLLAR_RATES[code] for code in ("CAD", "MXN", "COP")}

# Maps each distinct player count to the column that must be positive for a player to be counted.
PLAYER_COUNTS = {
    "unique_visitors": "sessions",
    "unique_depositors": "deposit_amount",
    "unique_withdrawers": "withdrawal_amount",
    "unique_real_money_bettors": "real_bet_amount",
    **{f"unique_{prefix}bettors": f"{prefix}bet_amount" for prefix in LINE_SCOPES},
    **{f"unique_{prefix}players": f"{prefix}bets" for prefix in PROMO_SCOPES},
    **{f"unique_{form}_players": f"{form}_entries" for form in POKER_FORMS},
}

RATIOS = {
    **{
        f"{prefix}rtp": ratio_of(
            f"{prefix}win_amount", f"{prefix}bet_amount", "percent"
        )
        for prefix in LINE_SCOPES
    },
    **{
        f"{prefix}hold_rate": ratio_of(f"{prefix}ggr", f"{prefix}bet_amount", "percent")
        for prefix in LINE_SCOPES
    },
    **{
        f"avg_{prefix}bet": ratio_of(f"{prefix}bet_amount", f"{prefix}bets", "usd")
        for prefix in LINE_SCOPES
    },
    "arpu": ratio_of("ggr", "unique_bettors", "usd"),
    "handle_per_bettor": ratio_of("bet_amount", "unique_bettors", "usd"),
    "avg_session_minutes": ratio_of("session_minutes", "sessions"),
    "kyc_rate": ratio_of("kyc_registrations", "registrations", "percent"),
    "ftd_rate": ratio_of("ftds", "registrations", "percent"),
    "ftd_kyc_rate": ratio_of("ftds", "kyc_registrations", "percent"),
    "wagering_rate": ratio_of("bet_amount", "deposit_amount", "percent"),
    "bonus_reinvestment": ratio_of("bonus_issued", "ggr", "percent"),
    "free_bet_reinvestment": ratio_of("free_bets_issued", "ggr", "percent"),
    "reinvestment": DerivedMeasure(
        ratio("bonus_issued + free_bets_issued", "ggr"),
        ("bonus_issued", "free_bets_issued", "ggr"),
        "percent",
    ),
}

_ATTRIBUTES = (
    *PLAYER_DAY_KEY,
    "site",
    "market",
    "currency",
    "account_status",
    "signup_date",
    "has_passed_kyc",
    "days_live",
    "loyalty_level",
    "vip_code",
    "vip_status",
    "player_type",
    "first_line",
    "line_order",
    "line_set",
    "cross_sell",
    "first_date",
    "last_date",
    "first_casino_date",
    "first_sports_date",
    "first_bet_type",
    "user_type",
    "days_to_crossover",
    "product_line",
    *ACTIVITY_FLAGS,
)
_POINT_AMOUNTS = ("points_granted", "points_issued", "points_used")
_CALENDAR_DIMENSIONS = {
    **{
        f"{period}_start": period_start("report_date", period)
        for period in ("week", "month", "quarter", "year")
    },
    **build_date_grains("report_date"),
}
# Dimensions whose values can differ between inactive days in the same month.
_SUB_MONTH_DIMENSIONS = {
    "report_date",
    "days_live",
    *(
        name
        for name in _CALENDAR_DIMENSIONS
        if name.startswith(("date", "day", "week"))
    ),
}


def build_kpi_model(
    schema: StructType, primary_key: tuple[str, ...], rates: Mapping[str, float]
) -> Model:
    """Build a model over a table named ``figures``, with every measure that its schema supports.

    Each count and amount column gets a sum measure of the same name. Monetary amounts are converted to USD at ``rates``.
    """
    measures = {"distinct_players": distinct_count_of("player_id")}
    for field in schema:
        if field.name in ACTIVITY_FLAGS:
            measures[f"{field.name}_days"] = sum_of(field.name, format="whole")
        elif field.name in (*primary_key, *_ATTRIBUTES):
            continue
        elif isinstance(field.dataType, LongType) or field.name in _POINT_AMOUNTS:
            measures[field.name] = sum_of(field.name, format="whole")
        elif isinstance(field.dataType, DecimalType):
            measures[field.name] = Measure(
                converted_total(field.name, "currency", rates), "usd", empty="0"
            )
    for name, column in PLAYER_COUNTS.items():
        if column in schema.names:
            measures[name] = distinct_count_of("player_id", where=f"{column} > 0")
    dimensions = {
        name: name for name in _ATTRIBUTES if name in schema.names
    } | _CALENDAR_DIMENSIONS
    derived = {
        name: measure
        for name, measure in RATIOS.items()
        if measures.keys() >= set(measure.needs)
    }
    return Model(View("figures", primary_key, dimensions, measures), derived=derived)


def compute_weekly_kpis(
    players: DataFrame,
    wagers: DataFrame,
    kpis: Sequence[str],
    rates: Mapping[str, float],
) -> DataFrame:
    """Compute the selected wagering KPIs per site and week in one pass, then unpivot to one row per KPI."""
    if not kpis:
        raise ValueError("choose at least one measure")
    settled_wagers = get_settled_wagers(players, wagers).selectExpr(
        "wager_id",
        *PLAYER_DAY_KEY,
        "site",
        "currency",
        *WAGER_METRICS,
        f"{GGR} AS ggr",
        f"{GGR} - bonus_bet_amount AS ngr",
    )
    weekly_kpis = build_kpi_model(settled_wagers.schema, ("wager_id",), rates).query(
        {"figures": settled_wagers}, ["site", "week_start"], kpis
    )
    unpivot_expr = inline_structs(
        struct_of(kpi=literal(name), kpi_value=f"double({name})")
        for name in dict.fromkeys(kpis)
    )
    return weekly_kpis.selectExpr("site", "week_start", unpivot_expr).select(
        "kpi", "site", "week_start", "kpi_value"
    )


def switchable_kpi(
    spark: SparkSession,
    data_dir: str,
    kpis: Sequence[str] = (
        "bets",
        "bet_amount",
        "ggr",
        "unique_bettors",
        "rtp",
        "avg_bet",
    ),
    rates: Mapping[str, float] = WEEKLY_RATES,
) -> DataFrame:
    """Report the selected wagering KPIs per site and week, each with its own aggregation (sum, count or ratio).

    ``rates`` gives currency units per USD. Currencies without a rate are not converted.
    """
    return compute_weekly_kpis(
        *read_tables(spark, data_dir, "players", "wagers"), kpis, rates
    )


def player_kpi_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = ("market", "quarter_start", "vip_status"),
    measures: Sequence[str] = (
        "registrations",
        "ftd_rate",
        "net_deposits",
        "unique_bettors",
        "active_bettor_days",
        "casino_ggr",
        "sbook_ggr",
        "sbook_hold_rate",
        "poker_rake",
        "arpu",
        "reinvestment",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    rates: Mapping[str, float] = DOLLAR_RATES,
    today: date = EXTRACT_DATE,
    sort: Sequence[str] = (),
    limit: int | None = None,
    subtotals: bool = False,
    pivot: Pivot | None = None,
) -> DataFrame:
    """Query any dimensions and catalogue measures from the full player-day table, including inactive players.

    Every measure is based on sums or distinct player counts. Unless the query uses a daily or weekly dimension, one
    row can therefore represent consecutive inactive days, which avoids generating a row for each.
    """
    needs_daily_rows = not _SUB_MONTH_DIMENSIONS.isdisjoint(
        [*dimensions, *(filters or {}), pivot and pivot.dimension]
    )
    cube = player_kpi_full_cube(spark, data_dir, output_dir, today, needs_daily_rows)
    model = build_kpi_model(cube.schema, PLAYER_DAY_KEY, rates)
    return model.query(
        {"figures": cube}, dimensions, measures, filters, sort, limit, subtotals, pivot
    )
