"""Monthly billing and user tenure for device subscriptions."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.expressions import (
    decode,
    first_matching_label,
    literal,
    named_columns,
    within,
)
from tallyhouse.functions.numbers import money_total
from tallyhouse.functions.text import is_word
from tallyhouse.operators.joins import lookup, with_group_aggregates
from tallyhouse.operators.periods import merge_periods
from tallyhouse.plans.layouts import by_label
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table

# A user who resubscribes in fewer than this many days is not considered churned.
GRACE_DAYS = 15

# Billing state priority: only a user's subscriptions with the lowest rank number are billed.
STATE_RANKS = {
    "existing": 1,
    "resubscribed": 1,
    "new": 2,
    "canceled": 2,
    "free": 2,
    "canceled_offline": 3,
    "active_offline": 4,
    "ending_offline": 5,
}


@dataclass(frozen=True)
class BillingMonth:
    """The calendar month being billed."""

    first_day: date
    last_day: date

    @classmethod
    def before(cls, today: date) -> "BillingMonth":
        """Return the last complete month before ``today``."""
        last_day = today.replace(day=1) - timedelta(1)
        return cls(last_day.replace(day=1), last_day)

    @property
    def upcoming(self) -> "BillingMonth":
        """The next billing month."""
        return self.before(self.last_day + timedelta(32))


def get_valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Filter to production subscriptions with a user ID and a non-test plan, adding dates and status flags."""
    return subscriptions.filter(
        "env = 'PROD' AND user_id IS NOT NULL AND plan_code != 'test'"
    ).select(
        "*",
        *named_columns(
            created_on="date(created_at)",
            ended_on="date(ended_at)",
            is_live=f"ended_at IS NULL AND {is_word('sub_status', 'canceled')} IS NOT TRUE",
            is_paid="plan_code != 'free'",
        ),
    )


def assign_user_types(subscriptions: DataFrame, month: BillingMonth) -> DataFrame:
    """Return one row per subscription and managing partner for the month, with the user type and price."""
    first_day = literal(month.first_day)
    user_type = first_matching_label(
        {
            "Canceled User": "NOT is_live",
            "Free User": "NOT is_paid",
            "Existing User": f"created_on < {first_day}",
        },
        otherwise="New User",
    )
    current_partners = "filter(partners, p -> p.removed_on IS NULL)"
    managing_partners = f"if(array_size({current_partners}) > 0, {current_partners}, filter(partners, p -> p.removed_on >= {first_day}))"
    return get_valid_subscriptions(subscriptions).selectExpr(
        "subscription_id",
        f"explode_outer(array_distinct(array_compact({managing_partners}.partner))) AS partner",
        "user_id",
        f"{user_type} AS user_type",
        "cast(price_cents * 0.01 AS decimal(18, 2)) AS price",
        f"{first_day} AS period_start",
        f"{literal(month.last_day)} AS period_end",
    )


def classify_subscribers(subscriptions: DataFrame, month: BillingMonth) -> DataFrame:
    """Return the subscriptions that determine each user's billing state for the month.

    Assign each subscription its first matching state, then keep the rows with the minimum rank per user. This is
    equivalent to a waterfall in which each stage excludes users matched by earlier stages.
    """
    first_day = literal(month.first_day)
    last_day = literal(month.last_day)
    created_in_month = within("created_on", month.first_day, month.last_day)
    ended_in_month = within("ended_on", month.first_day, month.last_day)
    activated = get_valid_subscriptions(subscriptions).filter(
        "exists(devices, d -> d.joined_at IS NOT NULL)"
    )
    # The collected set is bounded: at most one entry per day of the month.
    end_dates = (
        activated.filter(ended_in_month)
        .groupBy("user_id", "plan_code")
        .agg(*named_columns(endings="collect_set(ended_on)"))
    )
    flagged = lookup(activated, end_dates, ["user_id", "plan_code"]).select(
        "*",
        *named_columns(
            is_online="exists(devices, d -> d.joined_at IS NOT NULL AND d.revoked_at IS NULL)",
            is_return=f"exists(endings, ending -> datediff(created_on, ending) BETWEEN 0 AND {GRACE_DAYS - 1})",
        ),
    )
    billing_state = first_matching_label(
        {
            "existing": f"is_online AND created_on < {first_day} AND (is_live AND is_paid OR ended_on > {last_day})",
            "resubscribed": f"is_online AND is_live AND is_paid AND {created_in_month} AND is_return",
            "new": f"is_online AND is_live AND is_paid AND {created_in_month}",
            "canceled": f"is_online AND ended_on >= {first_day}",
            "free": "is_online AND is_live AND NOT is_paid",
            "canceled_offline": ended_in_month,
            "active_offline": f"is_live AND created_on <= {last_day}",
            "ending_offline": f"ended_on > {last_day}",
        }
    )
    states = flagged.selectExpr(
        "subscription_id", "user_id", f"{billing_state} AS billing_state"
    )
    ranked = states.selectExpr(
        "*", f"{decode('billing_state', STATE_RANKS)} AS state_rank"
    )
    return (
        with_group_aggregates(ranked, ["user_id"], best="min(state_rank)")
        .filter("state_rank = best")
        .drop("best")
    )


def aggregate_partner_billing(
    subscriptions: DataFrame, month: BillingMonth
) -> DataFrame:
    """Count users and subscriptions and sum list prices by managing partner and billing state."""
    states = classify_subscribers(subscriptions, month).select(
        "subscription_id", "billing_state"
    )
    partner_subscriptions = assign_user_types(subscriptions, month).join(
        states, "subscription_id"
    )
    return partner_subscriptions.groupBy(
        "period_start", "partner", "billing_state"
    ).agg(
        *named_columns(
            users="count(DISTINCT user_id)",
            subscriptions="count(*)",
            list_price=money_total("price"),
        )
    )


def merge_subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Merge each user's subscriptions across all plans into continuous periods. Ongoing periods have a null end."""
    periods = get_valid_subscriptions(subscriptions).selectExpr(
        "user_id",
        "created_on AS start_date",
        "if(ended_on < created_on, created_on, ended_on) AS end_date",
    )
    merged_periods = merge_periods(periods, "user_id", GRACE_DAYS)
    return merged_periods.toDF(
        "user_id", "spell_start", "spell_end", "subscription_count"
    )


def subscription_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
    with_upcoming_period: bool = False,
) -> DataFrame:
    """Write last month's partner billing base table: valid subscriptions with user type, price and managing partners.

    For partners billed in advance, ``with_upcoming_period`` adds the current month's start and end dates.
    """
    month = BillingMonth.before(today)
    base_df = assign_user_types(read_table(spark, data_dir, "subscriptions"), month)
    if with_upcoming_period:
        upcoming_start = literal(month.upcoming.first_day)
        upcoming_end = literal(month.upcoming.last_day)
        base_df = base_df.select(
            "*",
            *named_columns(
                upcoming_period_start=upcoming_start, upcoming_period_end=upcoming_end
            ),
        )
    return Store(spark, output_dir).write("subscription_base", base_df)


def subscription_billing_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Classify last month's subscribers as existing, resubscribed, new, canceled, free or offline.

    The output table is partitioned by billing month, and a rerun overwrites only that month's partition.
    """
    table = "subscription_billing_states"
    month = BillingMonth.before(today)
    store = Store(spark, output_dir)
    states = classify_subscribers(read_table(spark, data_dir, "subscriptions"), month)
    monthly_states = states.selectExpr(
        "*", f"{literal(month.first_day)} AS billing_month"
    )
    store.add(
        table,
        monthly_states,
        by_label("billing_month"),
        replacing=[str(month.first_day)],
    )
    return store.read(table, [str(month.first_day)]).drop("billing_month")


def partner_billing_summary(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Summarize last month's subscribers and list prices by partner and billing state."""
    return aggregate_partner_billing(
        read_table(spark, data_dir, "subscriptions"), BillingMonth.before(today)
    )


def subscription_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's tenure periods, treating a resubscription within the 15-day grace period as continuous."""
    return merge_subscription_periods(read_table(spark, data_dir, "subscriptions"))
