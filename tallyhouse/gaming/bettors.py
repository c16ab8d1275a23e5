"""Exact sets of daily bettors, stored as bitmaps and updated incrementally without rescanning old wagers.

Each bitmap covers a block of 32,768 players, one bit per player. A registry assigns each site's bettors sequential
surrogate keys (``number``), so the bitmaps stay dense even when player IDs are sparse. New and late-arriving wagers
are merged into their dates with a bitwise OR, so duplicate rows have no effect.

A surrogate key identifies a combination of player, site and time zone. If the site or time zone changes, or the
account is excluded from reporting, the key's bits are cleared. Only that player's wagers are then reprocessed, under
a new key if the account is still reportable.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import month_start, in_date_range
from tallyhouse.functions.expressions import named_columns
from tallyhouse.gaming.activity import (
    IS_SETTLED,
    player_local_date,
    exclude_internal_players,
)
from tallyhouse.operators.joins import semi_join, lookup, skew_aware_join
from tallyhouse.operators.ranking import number_by_id
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.changes import get_incremental_batch, fingerprint
from tallyhouse.plans.layouts import by_date
from tallyhouse.plans.store import Store
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import Tables

BITMAPS_TABLE = "daily_bettor_bitmaps"
REGISTRY_TABLE = "bettor_register"

_REGISTRY_SCHEMA = "player_id bigint, site string, time_zone string, first_bet date, last_bet date, number bigint"
_ACCOUNT_COLUMNS = ("player_id", "site", "time_zone")
_BITMAP_KEY = ("site", "report_date", "block")
_IS_BET = f"{IS_SETTLED} AND stake > 0"
_MONTHLY_LAYOUT = by_date("report_date")


def build_bettor_registry(
    players: DataFrame, wagers: DataFrame, previous_registry: DataFrame | None = None
) -> DataFrame:
    """Merge the bettors in ``wagers`` with ``previous_registry``, tracking their first and last bet dates in UTC.

    Non-internal players also get ``site``, ``time_zone`` and a surrogate key (``number``): their existing key, or
    the next in the site's sequence.
    """
    if previous_registry is None:
        previous_registry = players.sparkSession.read.schema(_REGISTRY_SCHEMA).parquet()
    bets = wagers.filter(_IS_BET).select(
        "player_id",
        *named_columns(first_bet="date(played_at)", last_bet="date(played_at)"),
    )
    bet_date_ranges = (
        union_by_name([bets, previous_registry])
        .groupBy("player_id")
        .agg(*named_columns(first_bet="min(first_bet)", last_bet="max(last_bet)"))
    )
    bettor_accounts = bet_date_ranges.join(
        _select_accounts(players), "player_id", "left"
    )
    bettors = truncate_lineage(
        lookup(
            bettor_accounts,
            previous_registry.select(*_ACCOUNT_COLUMNS, "number"),
            _ACCOUNT_COLUMNS,
            nulls_match=True,
        )
    )

    needs_key = "(site IS NOT NULL AND number IS NULL)"
    ranked_bettors = number_by_id(
        bettors.filter(needs_key).drop("number"), ["site"], "player_id", "number"
    )
    max_keys = previous_registry.groupBy("site").agg(
        *named_columns(taken="max(number)")
    )
    new_entries = lookup(ranked_bettors, max_keys, ["site"]).withColumn(
        "number", expr("number + coalesce(taken, 0)")
    )
    return union_by_name(
        [bettors.filter(f"NOT {needs_key}"), new_entries.drop("taken")]
    )


def build_daily_bitmaps(registry: DataFrame, wagers: DataFrame) -> DataFrame:
    """Build a ``bitmap`` of players with a settled, positive stake per site, local date and ``block`` of keys."""
    bets = wagers.filter(_IS_BET).select("player_id", "played_at")
    keyed_bets = skew_aware_join(
        bets, registry.filter("number IS NOT NULL"), ["player_id"]
    )
    bettor_days = keyed_bets.select(
        "site", "number", *named_columns(report_date=player_local_date("played_at"))
    )
    return _aggregate_bitmaps(bettor_days.distinct(), "site", "report_date")


def update_bitmaps(store: Store, sources: Tables | Mapping[str, DataFrame]) -> None:
    """Update the registry and bitmaps. The bitmaps are committed last and record the registry version they use."""
    players = sources["players"]
    wagers = sources["wagers"]
    last_commit = store.latest(BITMAPS_TABLE)
    previous_metadata = last_commit.notes if last_commit else {}
    batch = get_incremental_batch(
        wagers,
        "loaded_at",
        previous_metadata.get("wagers"),
        datetime.now(UTC).replace(tzinfo=None),
    )
    metadata = {"wagers": batch.mark, "players": fingerprint(_select_accounts(players))}
    if metadata.items() <= previous_metadata.items():
        return

    if batch.rows is None:
        registry = store.write(REGISTRY_TABLE, build_bettor_registry(players, wagers))
        bitmaps = build_daily_bitmaps(registry, wagers)
        months = store.partitions(BITMAPS_TABLE)
    else:
        previous_registry = store.read(
            REGISTRY_TABLE, version=previous_metadata["register"]
        )
        registry = store.write(
            REGISTRY_TABLE,
            build_bettor_registry(players, batch.rows, previous_registry),
        )
        bitmaps, months = _rebuild_changed_months(
            store, previous_registry, registry, wagers, batch.rows
        )
    store.add(
        BITMAPS_TABLE,
        bitmaps,
        _MONTHLY_LAYOUT,
        months,
        metadata | {"register": store.latest(REGISTRY_TABLE).number},
    )


def refresh_bettor_bitmaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new wagers and player changes into the stored daily bettor bitmaps."""
    store = Store(spark, output_dir)
    update_bitmaps(store, Tables(spark, data_dir))
    return store.read(BITMAPS_TABLE)


def _select_accounts(players: DataFrame) -> DataFrame:
    return exclude_internal_players(players).select(*_ACCOUNT_COLUMNS)


def _aggregate_bitmaps(bettors: DataFrame, *keys: str) -> DataFrame:
    grouped = bettors.groupBy(
        *keys, *named_columns(block="bitmap_bucket_number(number)")
    )
    return grouped.agg(
        *named_columns(bitmap="bitmap_construct_agg(bitmap_bit_position(number))")
    )


def _rebuild_changed_months(
    store: Store,
    previous_registry: DataFrame,
    registry: DataFrame,
    wagers: DataFrame,
    new_wagers: DataFrame,
) -> tuple[DataFrame, set[str]]:
    """Rebuild the monthly partitions affected by new wagers or player changes. Return the bitmaps and the months."""
    changed_players = skew_aware_join(
        previous_registry,
        registry.select(*_ACCOUNT_COLUMNS),
        _ACCOUNT_COLUMNS,
        "left_anti",
        nulls_match=True,
    )
    # In time zones west of UTC, a bet's local date can be one day before its UTC date.
    first_bet, last_bet, first_month = changed_players.selectExpr(
        "min(first_bet)",
        "max(last_bet)",
        f"string({month_start('date_sub(min(first_bet), 1)')})",
    ).first()
    stale_months = {
        month
        for month in store.partitions(BITMAPS_TABLE)
        if first_bet and first_month <= month <= str(last_bet)
    }
    wagers_to_reprocess = semi_join(
        wagers.filter(
            in_date_range("played_at", first_bet, last_bet) if first_bet else "false"
        ),
        changed_players,
        ["player_id"],
    )

    new_bitmaps = truncate_lineage(
        build_daily_bitmaps(registry, union_by_name([new_wagers, wagers_to_reprocess]))
    )
    affected_months = _MONTHLY_LAYOUT.partitions_of(new_bitmaps) | stale_months
    combined = union_by_name(
        [
            new_bitmaps,
            store.read(BITMAPS_TABLE, affected_months - stale_months),
            _drop_unregistered_bettors(
                registry, store.read(BITMAPS_TABLE, stale_months)
            ),
        ]
    )
    return (
        combined.groupBy(*_BITMAP_KEY).agg(
            *named_columns(bitmap="bitmap_or_agg(bitmap)")
        ),
        affected_months,
    )


def _drop_unregistered_bettors(registry: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Clear the bits of keys that are no longer in the registry and drop any empty bitmaps."""
    registry_masks = _aggregate_bitmaps(
        registry.filter("number IS NOT NULL"), "site"
    ).withColumnRenamed("bitmap", "in_use")
    bitmaps_and_masks = bitmaps.join(
        registry_masks.hint("merge"), ["site", "block"]
    ).selectExpr(*_BITMAP_KEY, "explode(array(bitmap, in_use)) AS bitmap")
    return (
        bitmaps_and_masks.groupBy(*_BITMAP_KEY)
        .agg(*named_columns(bitmap="bitmap_and_agg(bitmap)"))
        .filter("bitmap_count(bitmap) > 0")
    )
