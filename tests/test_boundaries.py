"""Boundary tests for each report, using small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from tallyhouse import banking, laboratory, metrics, receivables, revenue, sales
from tests.building import make_booked_entries, make_claim, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows

JANUARY, FEBRUARY, APRIL = (date(2018, month, 1) for month in (1, 2, 4))
CONTRACT = {
    "sheet": "contract",
    "payer_id": 1,
    "product": "carrier",
    "start_date": "2018-01-01",
}
IN_NETWORK = {"service_date": "2018-01-01"}
PLAYER = {
    "player_id": 1,
    "site": "us_east",
    "currency": "USD",
    "time_zone": "America/New_York",
    "is_internal": False,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job on them."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_payments(*rows: tuple) -> list[dict]:
    """Build payment records from (invoice_id, pay_method, amount, paid_at[, extra_fields]) tuples."""
    fields = ("invoice_id", "pay_method", "amount", "paid_at")
    return [
        dict(*row[4:], **dict(zip(fields, row)), payment_id=n)
        for n, row in enumerate(rows)
    ]


def make_remittances(*rows: tuple) -> list[dict]:
    """Build remittance records from (order_id, paid, date_paid[, extra_fields]) tuples."""
    fields = ("order_id", "paid", "date_paid")
    return [
        dict(*row[3:], **dict(zip(fields, row)), remittance_id=n)
        for n, row in enumerate(rows)
    ]


def test_lookback_includes_cash_through_month_after_each_horizon(run):
    base_df = run(
        revenue.accrual_lookback_base,
        lab_orders=[
            make_claim(1, "2018-01-31", plan_name=""),
            make_claim(2, "2018-01-31", claim_status="canceled"),
        ],
        remittances=make_remittances(
            (1, 100, "2018-03-31"),
            (1, 20, "2018-04-01"),
            (1, 999, "2018-09-01"),
            (1, 999, None),
        ),
        payments=make_payments(
            (1, "cc", 7, "2018-08-31 23:59"), (1, "ref", -999, "2018-02-01")
        ),
    )
    result = base_df.select(
        "network", "plan_name", "horizon", "order_count", "payer_paid", "patient_paid"
    )
    assert collect_sorted_rows(result) == [
        ("OON", None, h, 1, 100 if h == 1 else 120, 7 if h == 6 else 0)
        for h in range(1, 7)
    ]


def test_in_network_rates_fall_back_to_first_level_with_four_orders(run):
    historical_orders = [
        make_claim(n, "2018-01-10", plan_name=name, **IN_NETWORK)
        for n, name in enumerate(("n", "n", "n", "other"))
    ]
    lag_row = {"sheet": "lag_patient", "start_date": "2018-04-01", "horizon": 1}
    rates_df = run(
        revenue.in_network_rates,
        lab_orders=[*historical_orders, make_claim(9, **IN_NETWORK)],
        remittances=make_remittances((3, 1000, "2018-03-01")),
        payments=make_payments((0, "cc", 40, "2018-02-01")),
        reference_sheets=[
            CONTRACT,
            *(lag_row | {"factor": factor} for factor in (0.2, 0.5, 1.0)),
        ],
    )
    assert collect_sorted_rows(rates_df) == [
        (APRIL, "carrier", "p", 1, "t", "n", 2, 4, 0.25, 20)
    ]


def test_revenue_by_order_keeps_zero_revenue_orders_and_report_has_running_total(
    spark, store, tmp_path
):
    self_pay = {"bill_type": "cc", "clinic_id": 1, "item_amount": 100}
    orders = [
        make_claim(n, day, **self_pay)
        for n, day in enumerate(("2018-01-31", "2018-02-01", "2018-02-28", None))
    ]
    dirs = write_tables(tmp_path, lab_orders=orders), store.root.path
    by_order_df = revenue.revenue_by_order(spark, *dirs).filter("order_id >= 2")
    assert collect_sorted_rows(by_order_df) == [
        (2, *[None] * 5, 95, None, None, 0, 95, 0, 95),
        (3, *[None] * 8, 0, 0, 0, 0),
    ]
    report_df = revenue.revenue_report(spark, *dirs, dimensions=["rec_month"])
    assert collect_sorted_rows(report_df) == [
        (JANUARY, 95, 1, 95, 95),
        (FEBRUARY, 190, 2, 95, 285),
    ]


def test_cash_basis_revenue_is_deferred_until_completion_and_drops_net_zero_days(run):
    result = run(
        revenue.cash_basis_revenue,
        lab_orders=[
            make_claim(1),
            make_claim(2, **IN_NETWORK),
            make_claim(3, bill_type="cc", invoice_id=1),
        ],
        remittances=make_remittances(
            (1, 50, "2018-04-09"),
            (1, 5, "2018-04-11", {"pay_method": "non"}),
            (2, 9, "2018-05-01"),
        ),
        payments=make_payments(
            (1, "cc", 8, "2018-05-01"),
            (1, "ref", -8, "2018-05-01 23:00"),
            (1, "et", 3, "2018-01-01"),
        ),
        reference_sheets=[CONTRACT],
    )
    completion_date = date(2018, 4, 10)
    assert collect_sorted_rows(result) == [
        (1, "insurer_non_payment", date(2018, 4, 11), 5),
        (1, "oon_customer", completion_date, 3),
        (1, "oon_insurer", completion_date, 50),
        (3, "card_customer", completion_date, 3),
    ]


def test_clinic_switches_to_cash_basis_on_accrual_end_date(run):
    order_fields = {"bill_type": "cnsmt", "clinic_id": 4, "invoice_id": 1}
    result = run(
        revenue.clinic_cash_revenue,
        lab_orders=[
            make_claim(1, "2018-04-09", item_amount=300, **order_fields),
            make_claim(2, item_amount=100, **order_fields),
        ],
        payments=make_payments((1, "chck", 200, "2018-05-01")),
        reference_sheets=[
            {
                "sheet": "accrued_clinic",
                "clinic_id": 4,
                "start_date": "2018-01-01",
                "end_date": "2018-04-10",
            }
        ],
    )
    assert collect_sorted_rows(result) == [(2, 4, date(2018, 5, 1), 50)]


def test_empty_revenue_bucket_is_null_and_excluded_from_average(run):
    entries = make_booked_entries(
        ("inn_payer", 10),
        ("inn_payer", 10),
        ("INN_PAYER", 1),
        ("adjustment", None),
        ("payer_trueup", -4),
    )
    orders = [make_claim(1, booked=entries), make_claim(2)]
    assert collect_sorted_rows(
        run(revenue.booked_revenue_by_order, lab_orders=orders)
    ) == [
        (1, "in", 20, None, None, None, 20, -4, None, 17, 1),
        (2, "in", *[None] * 8, 0),
    ]
    assert collect_sorted_rows(
        run(revenue.booked_revenue_averages, lab_orders=orders)
    ) == [("in", "carrier", 2, 20, None, None, None, 20, -4, None, 17)]


def test_legacy_selling_price_counts_equal_daily_totals_once(run):
    entries = make_booked_entries(
        ("self_pay", 60, "2018-04-01"),
        ("self_pay", 60, "2018-04-02"),
        ("self_pay", 999, "2018-04-03"),
    )
    orders = [
        make_claim(1, "2018-04-01", booked=entries),
        make_claim(2, "2018-04-01"),
        make_claim(3, "2018-04-02"),
    ]
    assert collect_sorted_rows(
        run(revenue.average_selling_price, lab_orders=orders)
    ) == [("carrier", APRIL, 3, 120, 60, 40, 20)]


def test_invoice_payments_are_split_evenly_across_orders_and_counted_once_in_summary(
    run,
):
    tables = {
        "lab_orders": [
            make_claim(1),
            make_claim(2, invoice_id=1),
            make_claim(3, invoice_id=1, bill_type="cnsmt"),
            make_claim(4),
            make_claim(5),
        ],
        "payments": make_payments(
            (1, "cc", 100, "2018-04-30"),
            (1, "cc", 20, "2018-04-01"),
            (5, "comp", 9, "2018-04-01"),
            (1, "cc", 999, "2018-04-01", {"voided_by_payment_id": 7}),
        ),
        "remittances": make_remittances(
            (4, None, None), (5, 9, None, {"duplicate_of_batch_id": 1})
        ),
    }
    assert collect_sorted_rows(run(receivables.order_level_payments, **tables)) == [
        (1, 3, 40, 0, 0),
        (2, 3, 40, 0, 0),
        (3, 3, 0, 40, 0),
        (4, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(run(metrics.patient_payment_summary, **tables)) == [
        (APRIL, "cc", 2, 120, 60, 2)
    ]


def test_ten_day_buckets_include_upper_bound(run):
    payment_dates = (
        "2017-12-31",
        "2018-01-01",
        "2018-01-11",
        "2018-01-12",
        "2018-07-30",
        "2018-07-31",
    )
    trend_df = run(
        receivables.collection_ten_day_trend,
        lab_orders=[
            make_claim(n, invoiced_at="2018-01-01 23:00", item_amount=100)
            for n in (1, 2)
        ],
        payments=make_payments(*((1, "cc", 10, day) for day in payment_dates)),
    )
    assert_same_rows(
        collect_sorted_rows(trend_df),
        [
            (-1, 2, 20, 0.6, 0.1),
            (0, 2, 20, 0.6, 0.1),
            (1, 1, 10, 0.6, 0.05),
            (20, 1, 10, 0.6, 0.05),
        ],
    )


def test_write_offs_are_excluded_only_on_literal_cancellation_reason_match(run):
    reasons = {1: "x COMP_CANCEL", 2: "COMP-CANC", 4: "comp_canc", 8: None}
    comps = make_payments(
        *(
            (1, "comp", amount, "2018-09-30", {"transaction_id": reason})
            for amount, reason in reasons.items()
        )
    )
    assert collect_sorted_rows(
        run(
            receivables.patient_refunds_and_comps,
            lab_orders=[make_claim(1)],
            payments=comps,
        )
    ) == [(1, "comp", date(2018, 9, 30), "2018 - Q3", 6, "OON")]


def test_lag_factors_use_only_first_year_payments_of_year_old_orders(run):
    factors_df = run(
        receivables.payment_lag_factors,
        lab_orders=[
            make_claim(1, "2017-04-30"),
            make_claim(2, "2017-05-01"),
            make_claim(3, "2018-04-01"),
        ],
        payments=make_payments(
            (1, "cc", 30, "2017-06-30"),
            (1, "cc", 10, "2017-07-01"),
            (1, "cc", 10, "2018-03-31"),
            (1, "cc", 999, "2018-04-01"),
            (2, "cc", 999, "2017-06-01"),
        ),
    )
    assert collect_sorted_rows(factors_df) == [
        (APRIL, 1, 1, 30, 50, 0.4),
        *((APRIL, h, 1, 40, 50, 0.2) for h in range(2, 7)),
    ]


def test_unanswered_claims_ignores_nulls_in_exclusion_lists(run):
    result = run(
        receivables.unanswered_claims,
        lab_orders=[
            make_claim(1, "2019-04-14 23:59"),
            make_claim(2),
            make_claim(3, clinic_id=9),
            make_claim(4, payer_id=2),
        ],
        remittances=make_remittances(
            (None, 1, None, {"payer_id": 1}),
            (1, 1, None, {"duplicate_of_batch_id": 5}),
            (2, None, None),
        ),
        reference_sheets=[
            {"sheet": "test_clinic", "clinic_id": clinic_id} for clinic_id in (9, None)
        ],
    )
    assert collect_sorted_rows(result) == [(1, 1, "paid", 1000, 1)]


def test_lag_quantiles_keep_negative_lags_and_skip_zero_payments(run):
    paid_lines = (
        [(1, 5, "2018-04-08")] * 60
        + [(1, 5, "2018-04-20")] * 35
        + [(1, 5, "2018-05-10")] * 5
    )
    remittances = make_remittances(*paid_lines, *[(1, 0, "2019-01-01")] * 50)
    quantiles_df = run(
        receivables.approx_payment_lag_quantiles,
        lab_orders=[make_claim(1)],
        remittances=remittances,
    )
    assert collect_sorted_rows(quantiles_df) == [(1, "carrier", 100, -2, 10, 30)]


def test_deposit_without_recon_key_matches_exact_amount_within_four_days(run):
    batches = [
        (105, "2018-03-27"),
        (105, "2018-04-04"),
        (105, "2018-04-05"),
        ("105.01", "2018-03-31"),
    ]
    deposit = {
        "line_id": 1,
        "feed": "bank",
        "type_code": "165",
        "amount": 100,
        "posted_at": "2018-04-01 07:59",
    }
    result = run(
        banking.amount_only_match,
        bank_lines=[deposit, deposit, deposit | {"line_id": 2, "recon_key": "k"}],
        remittances=make_remittances(
            *(
                (1, *batch, {"batch_id": n, "adjustment": 5})
                for n, batch in enumerate(batches)
            )
        ),
    )
    assert collect_sorted_rows(result) == [(1, 0, 100, 4, 2), (1, 1, 100, -4, 2)]


def test_equal_checks_pair_in_id_order_and_unmatched_are_dropped(run):
    lines = [
        {"line_id": n, "feed": "lockbox", "amount": 25, "posted_at": "2018-04-01 03:00"}
        for n in (9, 8, 8)
    ]
    checks = make_payments(
        (1, "chck", 25, "2018-04-01", {"voided_by_payment_id": 5}),
        *[(1, "chck", 25, "2018-04-01")] * 3
    )
    assert collect_sorted_rows(
        run(banking.pair_equal_checks, bank_lines=lines, payments=checks)
    ) == [(1, 8, APRIL, 25, 1), (2, 9, APRIL, 25, 2)]


def test_duplicate_batches_resolve_to_root_or_are_flagged_missing_or_cyclic(run):
    batches = [(1, None, 10), (2, 1, 11), (3, 2, 10), (4, 77, 1), (5, 5, 1), (6, 5, 1)]
    lines = [
        {"batch_id": batch_id, "duplicate_of_batch_id": parent_id, "paid": paid}
        for batch_id, parent_id, paid in batches
    ]
    assert collect_sorted_rows(
        run(banking.duplicate_batch_roots, remittances=lines)
    ) == [
        (2, 1, 1, "differs"),
        (3, 1, 2, "same"),
        (4, 77, 1, "missing"),
        (5, None, None, "cycle"),
        (6, None, None, "cycle"),
    ]


def test_ledger_entries_and_checks_do_not_fan_out_bank_lines(run):
    line = {
        "line_id": 1,
        "feed": "gateway",
        "type_code": "charge",
        "posted_at": "2018-04-30",
        "amount": 97,
        "fee": 3,
    }
    line |= {
        "postings": [{"amount": 50}] * 2,
        "check_numbers": ["a", "b", "c", "a", ""],
    }
    assert collect_sorted_rows(
        run(banking.bank_activity_report, bank_lines=[line, line])
    ) == [(APRIL, "gateway", "charge", 1, 97, 3, 2, 100, 3)]


def test_backlog_carries_over_inactive_days_and_ignores_future_completions(run):
    external_order = {"is_internal": False, "created_at": "2019-04-13 23:59"}
    orders = [
        make_claim(1, "2019-04-15", **external_order),
        make_claim(2, "2019-04-16", **external_order),
        make_claim(3),
    ]
    assert collect_sorted_rows(
        run(laboratory.net_tests_created, lab_orders=orders).drop("product")
    ) == [
        (date(2019, 4, 13), 2, 0, 2, 2),
        (date(2019, 4, 14), 0, 0, 0, 2),
        (date(2019, 4, 15), 0, 1, -1, 1),
    ]


def test_vendor_bills_require_bill_number_and_duplicates_count_as_double_billing(run):
    bill = {"bill_number": "7", "billed_on": "2018-05-01"}
    unnumbered_bill = {"billed_on": "2019-01-01"}
    orders = [
        make_claim(n, vendor_bills=bills)
        for n, bills in enumerate(
            ([bill, bill], [bill, unnumbered_bill], [unnumbered_bill])
        )
    ]
    assert collect_sorted_rows(
        run(laboratory.outsourced_lab_fees, lab_orders=orders)
    ) == [("carrier", APRIL, 3, 2, 1, 1, 1, date(2018, 5, 1))]


def test_partner_removed_in_billing_month_is_billed_unless_replaced(run):
    plan = {
        "env": "PROD",
        "plan_code": "monthly",
        "price_cents": 999,
        "created_at": "2019-02-28 23:59",
    }
    plan["devices"] = [{"joined_at": "2019-01-01"}]
    removed_in_month, removed_earlier = (
        {"partner": "a", "removed_on": day} for day in ("2019-03-01", "2019-02-28")
    )
    subscriptions = [
        plan | {"subscription_id": str(n), "user_id": n, "partners": partners}
        for n, partners in enumerate(
            (
                [removed_in_month],
                [removed_in_month, {"partner": "b"}],
                [removed_earlier],
                [{"partner": "a"}] * 2,
            )
        )
    ]
    summary_df = run(sales.partner_billing_summary, subscriptions=subscriptions)
    assert collect_sorted_rows(
        summary_df.selectExpr("partner", "billing_state", "users", "list_price * 100")
    ) == [
        (None, "existing", 1, 999),
        ("a", "existing", 2, 1998),
        ("b", "existing", 1, 999),
    ]


def test_suggestions_normalize_only_ascii_case_and_break_ties_lexicographically(run):
    orders = [
        {"order_id": n, "plan_name": name}
        for n, name in enumerate(("ppo", "PPO", "ppo ", "é", "É", "", None))
    ]
    assert collect_sorted_rows(
        run(metrics.filter_suggestions, lab_orders=orders).drop("field_name")
    ) == [
        ("ppo", "PPO", 2, 2),
        ("ppo ", "ppo ", 1, 1),
        ("É", "É", 1, 1),
        ("é", "é", 1, 1),
    ]
