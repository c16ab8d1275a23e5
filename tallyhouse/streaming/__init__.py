"""Structured Streaming jobs that update tables incrementally as files arrive."""

from tallyhouse.streaming.cards import follow_card_matches
from tallyhouse.streaming.gaming import follow_daily_revenue, follow_player_counters
from tallyhouse.streaming.logins import follow_hourly_logins
from tallyhouse.streaming.opportunities import follow_opportunity_state

__all__ = [
    "follow_card_matches",
    "follow_daily_revenue",
    "follow_hourly_logins",
    "follow_opportunity_state",
    "follow_player_counters",
]
