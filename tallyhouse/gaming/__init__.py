"""Player activity, revenue, promotion and loyalty reporting for an online gaming operator."""

from tallyhouse.gaming.audience import (
    approx_rolling_active_players,
    approx_unique_bettors,
    daily_active_players,
)
from tallyhouse.gaming.bettors import refresh_bettor_bitmaps
from tallyhouse.gaming.cohorts import player_cohort_report
from tallyhouse.gaming.kpis import player_kpi_report, switchable_kpi
from tallyhouse.gaming.nightly import player_day_late_refresh, refresh_player_days
from tallyhouse.gaming.reinvestment import market_kpi_report, player_bonus_budget
from tallyhouse.gaming.retention import (
    bettor_lifecycle,
    bettor_range_comparison,
    bettor_retention,
    rolling_bettors,
)
from tallyhouse.gaming.trends import (
    drill_to_rows,
    period_over_period,
    promotion_period_comparison,
    time_grains,
)
from tallyhouse.gaming.upkeep import refresh_wager_days

__all__ = [
    "approx_rolling_active_players",
    "approx_unique_bettors",
    "bettor_lifecycle",
    "bettor_range_comparison",
    "bettor_retention",
    "daily_active_players",
    "drill_to_rows",
    "market_kpi_report",
    "period_over_period",
    "player_bonus_budget",
    "player_cohort_report",
    "player_day_late_refresh",
    "player_kpi_report",
    "promotion_period_comparison",
    "refresh_bettor_bitmaps",
    "refresh_player_days",
    "refresh_wager_days",
    "rolling_bettors",
    "switchable_kpi",
    "time_grains",
]
