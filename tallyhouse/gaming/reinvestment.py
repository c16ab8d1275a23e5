"""Bonus reinvestment: bonus spend relative to gaming revenue."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.functions.numbers import clamp, converted_total, money_total, ratio
from tallyhouse.gaming.activity import (
    GGR,
    MARKET,
    NET_BONUS,
    PLAYER_DAY_KEY,
    distinct_entries,
    deduplicate_wagers,
    with_local_report_date,
)
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.sources.tables import read_tables

# Units of each currency per US dollar.
DOLLAR_RATES = {"CAD": 1.3, "MXN": 19.0, "COP": 3100.0, "PEN": 3.3}
SMALLEST_BONUS, LARGEST_BONUS = 5, 100

_TABLES = ("players", "wagers", "player_events")


def compute_daily_revenue(
    players: DataFrame, wagers: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate stakes, gross revenue and net bonuses per player and local day, with sports and casino activity flags."""
    facts = union_by_name(
        [
            deduplicate_wagers(wagers).selectExpr(
                "player_id", "moment", "product_line", "stake", f"{GGR} AS ggr"
            ),
            distinct_entries(events, ["BONUS"]).selectExpr(
                "player_id", "moment", f"{NET_BONUS} AS bonus"
            ),
        ]
    )
    return (
        with_local_report_date(facts, players)
        .groupBy(*PLAYER_DAY_KEY, "site", "currency")
        .agg(
            *named_columns(
                wagers="count(stake)",
                handle=money_total("stake"),
                ggr=money_total("ggr"),
                bonus_issued=money_total("bonus"),
                bet_on_sports="count_if(stake > 0 AND product_line = 'SBOOK') > 0",
                bet_in_casino="count_if(stake > 0 AND product_line != 'SBOOK') > 0",
            )
        )
    )


def aggregate_by_market_month(
    daily_revenue: DataFrame, rates: Mapping[str, float]
) -> DataFrame:
    """Aggregate the output of :func:`compute_daily_revenue` by market and month, with amounts in USD."""
    monthly_totals = daily_revenue.groupBy(
        *named_columns(market=MARKET, report_month=month_start("report_date"))
    ).agg(
        *named_columns(
            **{
                metric: converted_total(metric, "currency", rates)
                for metric in ("handle", "ggr", "bonus_issued")
            },
            bettors="count(DISTINCT if(bet_on_sports OR bet_in_casino, player_id, NULL))",
            bettor_days="count_if(bet_on_sports OR bet_in_casino)",
        )
    )
    return monthly_totals.select(
        "*",
        *named_columns(
            arpu=f"coalesce({ratio('ggr', 'bettors')}, 0)",
            hold_rate=ratio("ggr", "handle"),
            reinvestment=ratio("bonus_issued", "ggr"),
        ),
    )


def compute_bonus_budgets(
    daily_revenue: DataFrame, target_level: Decimal | float
) -> DataFrame:
    """For each player with wagers, compute the bonus needed to reach ``target_level`` of revenue, clamped to the limits."""
    totals = daily_revenue.groupBy("player_id").agg(
        *named_columns(
            wagers="sum(wagers)",
            ggr=money_total("ggr"),
            activity_days="count_if(bet_on_sports OR bet_in_casino)",
            sports_days="count_if(bet_on_sports)",
            casino_days="count_if(bet_in_casino)",
            bonus_issued=money_total("bonus_issued"),
        )
    )
    remaining_budget = (
        f"floor({literal(Decimal(str(target_level)))} * ggr - bonus_issued)"
    )
    return (
        totals.filter("wagers > 0")
        .drop("wagers")
        .select(
            "*",
            *named_columns(
                reinvestment=ratio("bonus_issued", "ggr"),
                next_bonus=f"if(ggr = 0, NULL, int({clamp(remaining_budget, SMALLEST_BONUS, LARGEST_BONUS)}))",
            ),
        )
    )


def market_kpi_report(
    spark: SparkSession, data_dir: str, rates: Mapping[str, float] = DOLLAR_RATES
) -> DataFrame:
    """Report monthly management KPIs per market in USD: handle, revenue, hold, bettors and bonus reinvestment.

    ``rates`` gives currency units per USD. Currencies without a rate are not converted.
    """
    return aggregate_by_market_month(
        compute_daily_revenue(*read_tables(spark, data_dir, *_TABLES)), rates
    )


def player_bonus_budget(
    spark: SparkSession, data_dir: str, target_level: Decimal | float = Decimal("0.25")
) -> DataFrame:
    """Compute each player's next bonus from the target reinvestment rate, clamped to between 5 and 100."""
    return compute_bonus_budgets(
        compute_daily_revenue(*read_tables(spark, data_dir, *_TABLES)), target_level
    )
