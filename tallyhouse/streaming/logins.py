"""Aggregate an unbounded stream of logins by site and hour, keeping state only for open windows.

Spark's state store holds each window's entry IDs and totals until the watermark evicts them. Spark would silently drop
logins that arrive after that, so every login is also emitted through a stateless branch. If a batch has logins for a
window but no updated total, they are either duplicates or late. The stored log of counted logins distinguishes the two.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from tallyhouse.functions.dates import epoch_seconds
from tallyhouse.functions.expressions import named_columns
from tallyhouse.gaming.activity import SESSION_MINUTES, exclude_internal_players
from tallyhouse.operators.joins import anti_join, semi_join
from tallyhouse.operators.ranking import last_per_key
from tallyhouse.operators.salting import find_hot_keys, salted_join
from tallyhouse.operators.stacking import sum_by_key, union_by_name
from tallyhouse.plans.layouts import by_date, by_day
from tallyhouse.plans.store import Store
from tallyhouse.session import changed_settings, get_shuffle_task_count
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.batches import (
    Batch,
    read_incoming_stream,
    read_incoming_batch,
    process_micro_batches,
)

HOURLY_LOGINS = "hourly_logins"
COUNTED_LOGINS = "counted_logins"
LATE_LOGINS = "late_logins"

_SITE_HOUR_KEYS = ("site", "login_date", "hour_of_day")
_TOTALS = {"sessions": "count(*)", "session_minutes": "sum(minutes)"}
_IS_LOGIN = "kind = 'LOGIN'"

# On restart, hot key detection scans only the files modified within this lookback window.
_RECENT_WINDOW = timedelta(days=7)


def build_logins_and_hourly_totals(
    events: DataFrame,
    players: DataFrame,
    watermark_delay: timedelta,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Union individual logins, identified by ``entry_id``, with the updated totals of open hourly windows.

    Stateful streaming queries do not support adaptive query execution, so the player join is salted for ``hot_keys``.
    """
    player_sites = exclude_internal_players(players).select("player_id", "site")
    logins = salted_join(
        events.filter(_IS_LOGIN), player_sites, "player_id", hot_keys, "entry_id"
    )
    timestamped = logins.select(
        "entry_id",
        "player_id",
        "site",
        "occurred_at",
        "loaded_at",
        *named_columns(
            minutes=f"coalesce({SESSION_MINUTES}, 0)",
            moment=f"timestamp_seconds({epoch_seconds('occurred_at')})",
        ),
    )
    # Replace `moment` with the window as the event-time column so all logins in an hour share one lateness cutoff.
    watermarked = timestamped.withWatermark(
        "moment", f"{watermark_delay // timedelta(seconds=1)} seconds"
    )
    windowed = watermarked.withColumn("hour", window("moment", "1 hour")).drop("moment")
    deduplicated = windowed.select(
        "hour", "entry_id", "site", "minutes"
    ).dropDuplicates(["hour", "entry_id"])
    totals = deduplicated.groupBy("hour", "site").agg(*named_columns(**_TOTALS))
    epoch_hours = "floor(unix_seconds(hour.start) / 3600)"
    return (
        union_by_name([totals, windowed])
        .select(
            "*",
            *named_columns(
                login_date=f"date_from_unix_date(int(floor({epoch_hours} / 24)))",
                hour_of_day=f"int(pmod({epoch_hours}, 24))",
            ),
        )
        .drop("hour")
    )


def store_hours(batch: Batch) -> None:
    """Write a micro-batch from :func:`build_logins_and_hourly_totals` to the login tables.

    The batch is always evaluated once, even on replay, so that Spark commits its state.
    """
    batch_df = truncate_lineage(batch.rows)
    totals = batch_df.filter("sessions IS NOT NULL").select(*_SITE_HOUR_KEYS, *_TOTALS)
    logins = batch_df.filter("sessions IS NULL").drop(*_TOTALS)
    login_layout = by_day("login_date", "entry_id")
    batch.append(
        COUNTED_LOGINS,
        semi_join(logins, totals, _SITE_HOUR_KEYS).select("entry_id", "login_date"),
        login_layout,
    )

    unmatched_logins = anti_join(logins, totals, _SITE_HOUR_KEYS)
    counted_logins = batch.store.read(
        COUNTED_LOGINS, login_layout.partitions_of(unmatched_logins)
    )
    late_logins = anti_join(
        unmatched_logins, counted_logins, ["entry_id"]
    ).dropDuplicates(["entry_id"])
    batch.first_arrivals(LATE_LOGINS, late_logins, "entry_id", by_date("login_date"))
    get_latest_totals = partial(last_per_key, keys=_SITE_HOUR_KEYS, order=["sessions"])
    batch.upsert(HOURLY_LOGINS, totals, by_date("login_date"), get_latest_totals)


def follow_hourly_logins(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    watermark_delay: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> DataFrame:
    """Stream ``<incoming_dir>/player_events`` into login totals per site and UTC hour.

    A window closes once the maximum event time seen is ``watermark_delay`` past its end. Logins first seen after that
    are written to the ``late_logins`` table. The result includes them in their hour's totals and also counts them
    separately. Player data is a snapshot taken when the stream starts.
    """
    store = Store(spark, output_dir)
    players = read_table(spark, data_dir, "players")
    recent_events = read_incoming_batch(
        spark,
        incoming_dir,
        "player_events",
        _RECENT_WINDOW if store.latest(HOURLY_LOGINS) else None,
    )
    hot_keys = find_hot_keys(recent_events.filter(_IS_LOGIN), "player_id")
    stream = build_logins_and_hourly_totals(
        read_incoming_stream(spark, incoming_dir, "player_events"),
        players,
        watermark_delay,
        hot_keys,
    )
    # The number of state store partitions is fixed on the first run.
    with changed_settings(
        spark, {"spark.sql.shuffle.partitions": str(get_shuffle_task_count(spark))}
    ):
        process_micro_batches(
            stream, store, HOURLY_LOGINS, store_hours, every, output_mode="update"
        )
    late_totals = (
        store.read(LATE_LOGINS)
        .groupBy(*_SITE_HOUR_KEYS)
        .agg(*named_columns(**_TOTALS, late_sessions="count(*)"))
    )
    return sum_by_key(
        union_by_name([store.read(HOURLY_LOGINS), late_totals]), _SITE_HOUR_KEYS
    )
