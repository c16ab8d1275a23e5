"""Nightly incremental refresh of the player-day table, covering new days and days affected by late-arriving data.

Each commit records a watermark per source. A run reads the rows that arrived after it and derives their local dates.
Players are updated in place, so changes are detected against the previous run's snapshot. The affected days are then
fully recomputed in both the components and the table, so duplicate rows and reruns are never double-counted. Both are
partitioned by day, and only the affected partitions are read or written.

The table is committed last, so a run that fails earlier finds the same affected days on retry.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import in_date_ranges, in_date_range, merge_date_ranges
from tallyhouse.functions.expressions import literal, named_columns, one_of, within
from tallyhouse.functions.numbers import money_total, total
from tallyhouse.gaming.accounts import ENTRY_KINDS, milestones
from tallyhouse.gaming.activity import (
    BOOKED_AT,
    PLAYER_DAY_KEY,
    distinct_entries,
    deduplicate_wagers,
    with_local_report_date,
    exclude_internal_players,
)
from tallyhouse.gaming.player_days import (
    COMPONENTS,
    KPI_COLUMNS,
    fill_calendar,
    lifetimes,
)
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.stacking import union_by_name, union_with_label
from tallyhouse.plans.changes import (
    get_incremental_batch,
    symmetric_difference,
    write_if_changed,
)
from tallyhouse.plans.layouts import SHORT_DIGITS, Layout
from tallyhouse.plans.store import Store
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.schemas import conform_to_schema
from tallyhouse.sources.tables import Tables

PLAYER_DAYS_TABLE = "nightly_player_day_kpis"
# The components share daily partitions, because storing the smaller ones separately would create many small files.
DAILY_COMPONENTS_TABLE = "nightly_player_day_components"
PLAYER_SNAPSHOT_TABLE = "nightly_players"

# The arrival timestamp column of each source.
ARRIVAL_COLUMNS = {
    "players": "signup_at",
    "wagers": "loaded_at",
    "player_events": "loaded_at",
}

Sources = Tables | Mapping[str, DataFrame]

_ACTIVITY_TABLES = ("wagers", "player_events")
_ONE_DAY = timedelta(1)
# Each output amount has two decimal places and is the sum of far fewer than 100 component amounts.
_SHORT_DECIMAL_LIMIT = 10 ** (SHORT_DIGITS - 2) // 100


def get_sources_as_of(sources: Sources, day: date) -> dict[str, DataFrame]:
    """Filter each source to the rows that had arrived by the end of ``day`` in UTC."""
    return {
        name: sources[name].filter(in_date_range(column, last=day))
        for name, column in ARRIVAL_COLUMNS.items()
    }


def find_affected_days(
    sources: Sources,
    new_rows: Sources,
    previous_players: DataFrame,
    start_date: date,
    end_date: date,
) -> list[date]:
    """Return ``start_date`` through ``end_date``, plus earlier days affected by late-arriving rows or player changes.

    Adding or removing a player, or changing their site, affects every day since sign-up. A first deposit affects its
    own day, and a time zone change affects the old and new dates of any shifted activity. Only dates are collected
    to the driver.
    """
    players = (previous_players, sources["players"])
    start_date = min(
        start_date,
        _get_first_day(symmetric_difference(*map(_get_player_lifetimes, players))),
    )
    changes = [
        with_local_report_date(_get_activity_timestamps(new_rows), sources["players"]),
        symmetric_difference(*map(milestones, players)),
    ]
    time_zone_diff = symmetric_difference(
        *(
            exclude_internal_players(df).select("player_id", "time_zone")
            for df in players
        )
    )
    time_zone_changes = time_zone_diff.groupBy("player_id").count().filter("count > 1")
    if not time_zone_changes.isEmpty():
        history = truncate_lineage(
            _get_activity_timestamps(
                {
                    name: semi_join(sources[name], time_zone_changes, ["player_id"])
                    for name in _ACTIVITY_TABLES
                }
            )
        )
        changes.append(
            symmetric_difference(
                *(
                    with_local_report_date(history, df).select(
                        *PLAYER_DAY_KEY, "moment"
                    )
                    for df in players
                )
            )
        )
    in_table_range = within(
        "report_date",
        _get_first_day(_get_player_lifetimes(sources["players"])),
        end_date,
    )
    changed_days = (
        union_by_name(df.select("report_date") for df in changes)
        .filter(in_table_range)
        .distinct()
    )
    return sorted(
        {day for (day,) in changed_days.collect()}.union(
            _list_days(start_date, end_date)
        )
    )


def update_player_days(store: Store, sources: Sources, run_date: date) -> int:
    """Incrementally update the table to match a full build through ``run_date``, and return the run number.

    Rerunning the same date with no new data is a no-op. If wagers or entries were deleted, or arrived with a
    ``loaded_at`` behind the watermark, the affected days are unknown and every day is recomputed.
    """
    previous_version = store.latest(PLAYER_DAYS_TABLE)
    previous_metadata = previous_version.notes if previous_version else {}
    cutoff = datetime.combine(run_date, time.max)
    if previous_metadata.get("run_date", "") > str(run_date):
        raise ValueError(
            f"the table already reaches {previous_metadata['run_date']}, and cannot go back to {run_date}"
        )
    batches = {
        name: get_incremental_batch(
            sources[name], ARRIVAL_COLUMNS[name], previous_metadata.get(name), cutoff
        )
        for name in _ACTIVITY_TABLES
    }
    metadata = {
        "run_date": str(run_date),
        "players": write_if_changed(store, PLAYER_SNAPSHOT_TABLE, sources["players"]),
    }
    metadata |= {name: batch.mark for name, batch in batches.items()}
    if metadata == previous_metadata:
        return previous_version.number

    sources = {name: sources[name] for name in _ACTIVITY_TABLES} | {
        "players": store.read(PLAYER_SNAPSHOT_TABLE)
    }
    new_rows = {name: batch.rows for name, batch in batches.items()}
    if any(df is None for df in new_rows.values()):
        stored_days = map(date.fromisoformat, store.partitions(PLAYER_DAYS_TABLE))
        days = _list_days(
            min(
                [
                    _get_first_day(_get_player_lifetimes(sources["players"])),
                    *stored_days,
                ]
            ),
            run_date,
        )
    else:
        previous_players = store.read(
            PLAYER_SNAPSHOT_TABLE, version=previous_metadata["players"]
        )
        days = find_affected_days(
            sources,
            new_rows,
            previous_players,
            date.fromisoformat(previous_metadata["run_date"]) + _ONE_DAY,
            run_date,
        )
    partitions = set(map(str, days))
    if (
        not (components_version := store.latest(DAILY_COMPONENTS_TABLE))
        or components_version.notes != metadata
    ):
        store.add(
            DAILY_COMPONENTS_TABLE,
            _compute_components(sources, days),
            Layout("report_date", "report_date", ()),
            partitions,
            metadata,
        )
    components = store.read(DAILY_COMPONENTS_TABLE, partitions).drop("component")
    df = conform_to_schema(
        fill_calendar(sources["players"], components, today=run_date, only=days),
        KPI_COLUMNS,
        PLAYER_DAYS_TABLE,
    )
    # Rows are already grouped by site, so sorting by date is enough. A single sort key lets Spark skip row comparisons.
    layout = Layout(
        "report_date",
        "report_date",
        (),
        "none",
        short_decimals=_fits_short_decimal(components),
    )
    store.add(PLAYER_DAYS_TABLE, df, layout, partitions, metadata)
    return store.latest(PLAYER_DAYS_TABLE).number


def build_run_report(store: Store, run_no: int) -> DataFrame:
    """Return post-run totals for each site and day where the run added or changed player-day rows."""
    after = store.last_added(PLAYER_DAYS_TABLE, run_no)
    rewritten_partitions = store.version(PLAYER_DAYS_TABLE, run_no).added_partitions
    before = (
        store.read(PLAYER_DAYS_TABLE, rewritten_partitions, run_no - 1)
        if run_no > 1
        else after.filter("false")
    )
    previous_metrics = _pack_metrics(before).select(
        *PLAYER_DAY_KEY,
        *named_columns(was_stored="true", old_site="site", old_figures="figures"),
    )
    joined = _pack_metrics(after).join(
        previous_metrics.hint("merge"), list(PLAYER_DAY_KEY), "left"
    )
    # Pre-aggregate identical rows so that inactive players enter the monetary sums once per day and site.
    pre_aggregated = joined.groupBy(
        "report_date",
        "site",
        "figures",
        *named_columns(
            is_added="was_stored IS NULL",
            is_same="site <=> old_site AND figures <=> old_figures",
        ),
    ).agg(*named_columns(players="count(*)"))
    amount_columns = ("net_deposits", "bonus_issued", "bet_amount", "ggr", "ngr")
    totals = pre_aggregated.groupBy(
        *named_columns(run_no=literal(run_no)), "report_date", "site"
    ).agg(
        *named_columns(
            added_rows=total("players", where="is_added"),
            changed_rows=total("players", where="NOT is_added AND NOT is_same"),
            stored_rows=total("players"),
            sessions=total("figures.sessions * players"),
            **{
                name: money_total(f"figures.{name} * players")
                for name in amount_columns
            },
        )
    )
    return totals.filter("added_rows + changed_rows > 0")


def refresh_player_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Refresh the player-day table through ``run_date``, writing only new and affected daily partitions."""
    store = Store(spark, output_dir)
    update_player_days(store, Tables(spark, data_dir), run_date)
    return store.read(PLAYER_DAYS_TABLE)


def player_day_late_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = EXTRACT_DATE,
    nights: int = 3,
) -> DataFrame:
    """Backfill the most recent nightly refreshes of the player-day table and report what each added or changed.

    Runs before ``run_date`` see only rows that had arrived by their date, and are skipped if the table already covers it.
    """
    store = Store(spark, output_dir)
    sources = Tables(spark, data_dir)
    first_night = run_date - (nights - 1) * _ONE_DAY
    latest_version = store.latest(PLAYER_DAYS_TABLE)
    for night in (first_night + offset * _ONE_DAY for offset in range(nights - 1)):
        if not latest_version or latest_version.notes["run_date"] < str(night):
            update_player_days(store, get_sources_as_of(sources, night), night)
    run_numbers = [update_player_days(store, sources, run_date)]
    while run_numbers[0] > 1 and store.version(
        PLAYER_DAYS_TABLE, run_numbers[0] - 1
    ).notes["run_date"] >= str(first_night):
        run_numbers.insert(0, run_numbers[0] - 1)
    return union_by_name(build_run_report(store, run_no) for run_no in run_numbers)


def _pack_metrics(player_days: DataFrame) -> DataFrame:
    """Pack the metric columns into a ``figures`` struct, which is null when all are 0 (the common case)."""
    metric_columns = player_days.drop(*PLAYER_DAY_KEY, "site", "rtp").columns
    is_inactive = " AND ".join(f"{name} = 0" for name in metric_columns)
    return player_days.select(
        *PLAYER_DAY_KEY,
        "site",
        *named_columns(
            figures=f"if({is_inactive}, NULL, struct({', '.join(metric_columns)}))"
        ),
    )


def _fits_short_decimal(components: DataFrame) -> bool:
    """Return whether every amount derived from these components is guaranteed to fit in a short decimal."""
    amount_columns = (
        field.name
        for field in components.schema
        if isinstance(field.dataType, DecimalType)
    )
    exceeds_limit = " OR ".join(
        f"{name} NOT BETWEEN {-_SHORT_DECIMAL_LIMIT} AND {_SHORT_DECIMAL_LIMIT}"
        for name in amount_columns
    )
    return components.filter(exceeds_limit).count() == 0


def _get_player_lifetimes(players: DataFrame) -> DataFrame:
    return lifetimes(
        exclude_internal_players(players).select("player_id", "site", "signup_at"),
        date.max,
    )


def _get_first_day(player_lifetimes: DataFrame) -> date:
    return player_lifetimes.selectExpr("min(start_date)").first()[0] or date.max


def _list_days(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + offset * _ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]


def _get_activity_timestamps(sources: Sources) -> DataFrame:
    """Return the player ID and reporting timestamp of each wager and entry that contributes to the table."""
    activity_dfs = deduplicate_wagers(sources["wagers"]), distinct_entries(
        sources["player_events"], ENTRY_KINDS, BOOKED_AT
    )
    return union_by_name(df.select("player_id", "moment") for df in activity_dfs)


def _compute_components(sources: Sources, days: Sequence[date]) -> DataFrame:
    """Compute every ``component`` for the given local days, pushing the covering UTC date ranges down to the scans."""
    utc_ranges = merge_date_ranges(days, margin=1)
    scan_filters = {
        "players": "true",
        "wagers": in_date_ranges("played_at", utc_ranges),
        "player_events": f"{in_date_ranges('occurred_at', utc_ranges)} OR {in_date_ranges('requested_at', utc_ranges)}",
    }
    component_dfs = {
        component.name: component.build(
            *(sources[name].filter(scan_filters[name]) for name in component.inputs)
        )
        for component in COMPONENTS
    }
    return union_with_label(component_dfs, "component").filter(
        one_of("report_date", days)
    )
