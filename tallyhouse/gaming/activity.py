"""Prepare wagers and account entries for gaming reports: deduplicate, exclude internal players and add local dates.

Rows are deduplicated by row ID, which is evenly distributed regardless of player. Product lines and entry kinds are
encoded as integers for that shuffle, because fixed-width rows use hash aggregation instead of sort aggregation.
Later steps partially aggregate before shuffling, so the shared account for anonymous play does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import local_date, minutes_between
from tallyhouse.functions.expressions import (
    decode,
    first_matching_label,
    literal,
    named_columns,
    one_of,
)
from tallyhouse.functions.numbers import money, ratio
from tallyhouse.functions.text import is_word
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import get_task_count_for_rows

TIME_ZONES = tuple(
    f"America/{city}"
    for city in (
        "New_York",
        "Chicago",
        "Denver",
        "Phoenix",
        "Toronto",
        "Mexico_City",
        "Bogota",
        "Lima",
    )
)
PLAYER_DAY_KEY = ("player_id", "report_date")

# Limits memory use: a deduplication task holds all of its rows in a hash table, alongside their partial aggregates.
ROWS_PER_TASK = 400_000

# A wager is assigned to the first product line whose condition matches.
PRODUCT_LINES = {
    "SBOOK": is_word("game_type", "SPORTS"),
    "LIVEDEALER": "is_live_dealer",
    "TABLE": is_word("game_type", "TABLE", "CARD"),
    "SLOTS": "true",
}
# Additive wager metrics, mapped to their source expressions.
WAGER_METRICS = {
    "bets": "bigint(bet_count)",
    "bet_amount": "stake",
    "bonus_bet_amount": "bonus_stake",
    "win_amount": "payout",
    "adjustments": "adjustment",
}

IS_SETTLED = "game_code IS NOT NULL AND (bet_status IS NULL OR bet_status != 1)"
# A sports bet that was decided, voided or cashed out.
IS_CLOSED_BET = "bet_status IN (2, 3, 7)"
GGR = "(bet_amount - win_amount + adjustments)"

IS_WITHDRAWAL = "(kind = 'WITHDRAWAL' AND entry_status = 'APPROVED')"
SESSION_MINUTES = minutes_between("occurred_at", "ended_at")
NET_BONUS = "(coalesce(amount, 0) - coalesce(voided_amount, 0))"
# Bank transfer deposits take days to clear, so they are booked at the request time.
BOOKED_AT = "if(kind = 'DEPOSIT' AND pay_method = 'BANK_TRANSFER', coalesce(requested_at, occurred_at), occurred_at)"

MARKET = first_matching_label(
    {
        market: f"startswith(site, {literal(prefix)})"
        for market, prefix in (
            ("Canada", "ca_"),
            ("Mexico", "mx_"),
            ("Colombia", "co_"),
            ("Peru", "pe_"),
        )
    },
    otherwise="US",
)


def player_local_date(moment: str) -> str:
    """Convert a timestamp to a date in the player's time zone."""
    return local_date(moment, "time_zone", TIME_ZONES)


def exclude_internal_players(players: DataFrame) -> DataFrame:
    """Filter out the operator's internal accounts and accounts where ``is_internal`` is null."""
    return players.filter("NOT is_internal")


def with_local_report_date(rows: DataFrame, players: DataFrame) -> DataFrame:
    """Join to non-internal players, adding ``site``, ``currency`` and the local ``report_date`` of ``moment``."""
    accounts = exclude_internal_players(players).select(
        "player_id", "site", "currency", "time_zone"
    )
    return skew_aware_join(rows, accounts, ["player_id"]).selectExpr(
        "*", f"{player_local_date('moment')} AS report_date"
    )


def deduplicate_wagers(wagers: DataFrame, where: str = IS_SETTLED) -> DataFrame:
    """Filter and deduplicate wagers, adding ``moment``, ``product_line`` and metrics with nulls replaced by 0."""
    product_line_code = first_matching_label(
        dict(enumerate(PRODUCT_LINES.values(), start=1))
    )
    deduplicated = _deduplicate_by_id(
        wagers.filter(where).selectExpr("*", f"{product_line_code} AS line_no"),
        "wager_id",
        wagers.count(),
    )
    return deduplicated.select(
        "*",
        *named_columns(
            moment="played_at",
            product_line=f"elt(line_no, {', '.join(map(literal, PRODUCT_LINES))})",
            **{
                metric: f"coalesce({column}, 0)"
                for metric, column in WAGER_METRICS.items()
            },
        ),
    )


def distinct_entries(
    events: DataFrame, kinds: Sequence[str], moment: str = "occurred_at"
) -> DataFrame:
    """Return deduplicated entries of the given kinds with a ``moment`` column, excluding unapproved withdrawals."""
    filtered = events.filter(
        f"{one_of('kind', kinds)} AND (kind != 'WITHDRAWAL' OR {IS_WITHDRAWAL})"
    )
    kind_code = decode("kind", {kind: code for code, kind in enumerate(kinds)})
    encoded = filtered.select(
        "*", *named_columns(moment=moment, kind_no=kind_code)
    ).drop("kind")
    deduplicated = _deduplicate_by_id(encoded, "entry_id", events.count())
    return deduplicated.select(
        "*", *named_columns(kind=decode("kind_no", dict(enumerate(kinds))))
    )


def get_settled_wagers(players: DataFrame, wagers: DataFrame) -> DataFrame:
    """Return deduplicated, settled wagers of non-internal players with their local report date."""
    return with_local_report_date(deduplicate_wagers(wagers), players)


def revenue_metric_exprs(prefix: str = "") -> dict[str, str]:
    """Build expressions for gross and net gaming revenue and return to player from aggregated wager metrics."""
    gross_revenue = f"{prefix}bet_amount - {prefix}win_amount + {prefix}adjustments"
    return {
        f"{prefix}ggr": money(gross_revenue),
        f"{prefix}ngr": money(f"{gross_revenue} - {prefix}bonus_bet_amount"),
        f"{prefix}rtp": f"if({prefix}bet_amount > 0, {ratio(f'{prefix}win_amount', f'{prefix}bet_amount')}, NULL)",
    }


def _deduplicate_by_id(
    rows: DataFrame, id_column: str, max_row_count: int
) -> DataFrame:
    """Keep one row per ID, sizing partitions from ``max_row_count``, an upper bound on the input row count.

    A full table count is a cheap bound, since Parquet metadata provides it without a scan.

    By default, Spark sizes tasks on both sides of this shuffle by compressed bytes, giving each millions of rows.
    Nearly all IDs are unique, so partial aggregation before the shuffle would not reduce the data.
    """
    if max_row_count > ROWS_PER_TASK:
        rows = rows.repartition(
            get_task_count_for_rows(rows.sparkSession, max_row_count, ROWS_PER_TASK),
            id_column,
        )
    return rows.dropDuplicates([id_column])
