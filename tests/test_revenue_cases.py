"""Hand-calculated test cases for the rates, audits and reports related to the revenue close."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import archive, laboratory, receivables, revenue
from tallyhouse.metrics.filters import equal_to
from tallyhouse.plans.store import Store
from tallyhouse.revenue.reports import compare_with_books
from tests.building import make_booked_entries, make_claim, make_df, table, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows

APRIL_FILTER = "completed_month = DATE'2018-04-01'"


@pytest.fixture(scope="module")
def close(spark, tmp_path_factory):
    """Return a function that runs a job on a small out-of-network dataset, reusing stage outputs across jobs.

    By the start of April, the insurer had paid 600 of January's 1,000 claim and the patient had paid 40, in each
    case half of the expected total. Of the 600, 150 was not recorded until 2019. January's cash-pay patient had paid
    200. April's invoice amounts are 50% higher.
    """
    orders = [
        make_claim(1, "2018-01-15", item_amount=100),
        make_claim(2, "2018-01-15", item_amount=100, claim_status="chose_cash"),
        make_claim(
            10, estimates=[{"is_current": True, "allowed": 900, "out_of_pocket": 200}]
        ),
        make_claim(11, plan_type=""),
        make_claim(12, payer_id=2, clinic_id=7),
        make_claim(13, product="exome", panel="other"),
        make_claim(14, claim_status="denied"),
        make_claim(15, order_status="canceled"),
        make_claim(16, claim_status="max_oop", panel="other"),
        make_claim(17, claim_status="chose_cash", product="exome", panel=None),
    ]
    base_remittance = {
        "order_id": 1,
        "date_paid": "2018-03-31",
        "recorded_at": "2018-03-31",
    }
    base_payment = {
        "pay_method": "cc",
        "paid_at": "2018-02-01",
        "loaded_at": "2018-02-01",
    }
    base_lag = {"start_date": "2018-04-01", "horizon": 1}
    data_dir = write_tables(
        tmp_path_factory.mktemp("book"),
        lab_orders=orders,
        remittances=[
            base_remittance | {"paid": 450},
            base_remittance | {"paid": 150, "recorded_at": "2019-01-01"},
        ],
        payments=[
            base_payment | {"invoice_id": 1, "amount": 40},
            base_payment | {"invoice_id": 2, "amount": 200},
        ],
        reference_sheets=[
            *(
                base_lag | {"sheet": sheet_name, "factor": factor}
                for sheet_name in ("lag_oon_payer", "lag_oon_patient")
                for factor in (0.2, 0.5, 1.0)
            ),
            {"sheet": "sponsored_clinic", "clinic_id": 7},
        ],
    )
    output_dir = str(tmp_path_factory.mktemp("close"))
    return lambda job: job(spark, data_dir, output_dir)


def test_out_of_network_rates_fall_back_by_level_and_gross_up_by_max_factor_below_one(
    close,
):
    rates_df = close(revenue.out_of_network_rates).filter(APRIL_FILTER)
    assert_same_rows(
        collect_sorted_rows(
            rates_df.select(
                "product",
                "payer_id",
                "plan_type",
                "match_level",
                "lookback_orders",
                "revenue_percent",
                "avg_payment",
            )
        ),
        [
            ("carrier", 1, "t", 1, 1, 1.2, 80.0),
            ("carrier", 1, None, 2, 1, 1.2, 80.0),
            ("carrier", 2, "t", 7, 1, 1.2, 80.0),
            ("exome", 1, "t", None, None, None, None),
        ],
    )


def test_cash_rates_are_capped_at_cash_price_and_zero_without_history(close):
    rates_df = close(revenue.cash_pay_rates).filter(APRIL_FILTER)
    assert collect_sorted_rows(
        rates_df.select("product", "match_level", "avg_payment")
    ) == [("carrier", 2, 349), ("exome", None, 0)]


def test_out_of_network_accruals_apply_charge_cap_and_void_and_sponsored_exclusions(
    close,
):
    accruals_df = (
        close(revenue.out_of_network_accrual)
        .filter("order_id >= 10")
        .drop("completed_date")
    )
    assert collect_sorted_rows(accruals_df) == [
        (10, 1000, 80, 0),
        (11, 1000, 80, 0),
        (12, 1000, 0, 0),
        (13, 0, 0, 0),
        (14, 0, 0, 0),
        (15, 1000, 80, 0),
        (16, 0, 0, 349),
        (17, 0, 0, 0),
    ]


def test_flux_report_reconciles_to_close_and_excludes_canceled_order(close):
    report_df = close(revenue.flux_adjusted_revenue).select("order_id", "flux_revenue")
    entries_df = (
        close(revenue.revenue_fact)
        .filter("revenue_type LIKE '%flux' AND revenue != 0")
        .select("order_id", "revenue")
    )
    assert (
        collect_sorted_rows(report_df)
        == collect_sorted_rows(entries_df)
        == [(10, 40), (11, 40), (16, 174.5)]
    )


def test_late_remittance_restates_month_with_affected_rates(spark, close):
    # Without the late remittance of 150, the payer's share is 90% of charges rather than 100%.
    audit_df = close(archive.revenue_lookback_audit).filter("restated_entries > 0")
    assert_same_rows(
        collect_sorted_rows(audit_df),
        [(date(2018, 4, 1), "oon_payer", 7, 7, 2700.0, 3000.0, 3, 300.0, 0.0)],
    )
    restated_df = close(
        lambda _, __, output_dir: Store(
            spark, f"{output_dir}/lookbacks/2018-12-31"
        ).read("restated_entries")
    )
    assert collect_sorted_rows(
        restated_df.select("order_id", "frozen_revenue", "live_revenue")
    ) == [(n, 900, 1000) for n in (10, 11, 12)]


def test_backtest_compares_both_forecasts_with_collected_cash(close):
    # April: one estimate of 700 + 200 * 0.55, and one cash order at 349 * 0.68. Nothing has been paid yet.
    backtest_df = close(receivables.estimate_accrual_backtest).filter(
        "payer_id = 1 AND product = 'carrier'"
    )
    assert_same_rows(
        [row[2:] for row in collect_sorted_rows(backtest_df)],
        [
            (
                date(2018, 1, 1),
                2,
                0,
                0.0,
                237.32,
                237.32,
                0.0,
                840.0,
                (640 + 37.32) / 2,
                420.0,
            ),
            (
                date(2018, 4, 1),
                4,
                700,
                110.0,
                237.32,
                1047.32,
                2763.5,
                0.0,
                1047.32 / 4,
                2763.5 / 4,
            ),
        ],
    )


def test_true_ups_net_booked_entries_to_the_cent_and_are_idempotent(spark):
    fact_rows = [
        (1, "inn_payer", 100.0),
        (2, "oon_patient", 10 / 3),
        (2, "oon_flux", 1.0),
        (3, "consignment", 1.005),
    ]
    booked_by_order = {
        1: make_booked_entries(("inn_payer", 80), ("payer_trueup", 20)),
        2: make_booked_entries(
            ("oon_patient", 4), ("patient_trueup", 0.32), ("oon_payer", 7)
        ),
        3: [],
    }

    def collect_true_ups(extra_entries: dict) -> list[tuple]:
        orders_df = table(
            spark,
            "lab_orders",
            [
                make_claim(n, booked=entries + make_booked_entries(*extra_entries[n]))
                for n, entries in booked_by_order.items()
            ],
        )
        fact_df = make_df(
            spark, "order_id bigint, revenue_type string, revenue double", fact_rows
        )
        return collect_sorted_rows(
            compare_with_books(fact_df, orders_df).select(
                "order_id", "revenue_type", "true_up"
            )
        )

    posted_true_ups = defaultdict(list)
    initial_true_ups = collect_true_ups(posted_true_ups)
    assert initial_true_ups == [
        (2, "patient_trueup", Decimal("0.01")),
        (2, "payer_trueup", -7),
        (3, "adjustment", Decimal("1.01")),
    ]
    for order_id, *entry in initial_true_ups:
        posted_true_ups[order_id].append(entry)
    assert collect_true_ups(posted_true_ups) == []


def test_sanity_checks_report_first_failure_per_booked_entry(spark, tmp_path):
    cases = {
        (("oon_payer", 1500.02), ("oon_patient", -0.01)): [">$1.5k", ">$1.5k"],
        (("self_pay", 1500),): [None],
        (("inn_payer", 1600), ("inn_flux", -1), ("inn_patient", -1)): [
            None,
            None,
            "<$0",
        ],
        (("consignment", 5), ("consignment_comp", -5)): ["Completed No Revenue"] * 2,
        (("inn_payer", 1), ("oon_payer", 1), ("adjustment", 1)): ["Multiple Types"] * 3,
        (("inn_payer", 1, "2018-04-11"), ("inn_payer", 1, None), (None, -1)): [
            "INN/CNSMT Rev Rec Date",
            None,
            None,
        ],
    }
    data_dir = write_tables(
        tmp_path,
        lab_orders=[
            make_claim(n, booked=make_booked_entries(*entries))
            for n, entries in enumerate(cases)
        ],
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(revenue.revenue_sanity_checks(spark, data_dir))
    ] == sum(cases.values(), [])


def test_revenue_is_capped_at_charges_per_day(spark, tmp_path):
    orders = [
        make_claim(
            1,
            service_date="2018-03-31",
            booked=make_booked_entries(
                ("oon_payer", 500.01), ("oon_payer", 500.01), ("inn_cash", 9)
            ),
        ),
        make_claim(
            2,
            booked=make_booked_entries(
                ("inn_payer", 1000), ("inn_payer", 1000, "2018-04-11")
            ),
        ),
        make_claim(
            3,
            service_date="2018-04-01",
            total_charges=None,
            booked=make_booked_entries(("inn_flux", 3, None)),
        ),
        make_claim(
            4, claim_status="max_oop", booked=make_booked_entries(("inn_payer", 2000))
        ),
    ]
    contract = {
        "sheet": "contract",
        "payer_id": 1,
        "product": "carrier",
        "start_date": "2018-01-01",
        "end_date": "2018-04-01",
    }
    adjustments_df = revenue.revenue_charge_cap(
        spark,
        write_tables(tmp_path, lab_orders=orders, reference_sheets=[contract] * 2),
    )
    assert collect_sorted_rows(
        adjustments_df.select("order_id", "overage", "adjustment_type")
    ) == [
        (1, Decimal("-0.02"), "INN Charge Cap Adjustment"),
        (3, -3, "OON Charge Cap Adjustment"),
    ]


def test_booked_revenue_counts_all_entries_and_distinct_orders(spark, tmp_path):
    sunday_entry = ("inn_payer", 10, "2018-12-30")
    monday_entry = ("inn_payer", 10, "2018-12-31")
    orders = [
        make_claim(
            1,
            booked=make_booked_entries(
                sunday_entry,
                sunday_entry,
                monday_entry,
                None,
                ("inn_payer", None, "2018-12-31"),
                (None, 1, None),
            ),
        ),
        make_claim(
            2,
            product="exome",
            booked=make_booked_entries(("payer_trueup", -4, "2019-01-01")),
        ),
    ]
    data_dir = write_tables(tmp_path, lab_orders=orders)
    assert collect_sorted_rows(
        revenue.booked_revenue_by_period(spark, data_dir, ["week"]).drop("grain")
    ) == [
        (None, None, None, 1, 1, 0, 1),
        (date(2018, 12, 24), "inn_payer", "Recurring Revenue", 20, 2, 1, 1),
        (date(2018, 12, 31), "inn_payer", "Recurring Revenue", 10, 2, 1, 1),
        (date(2018, 12, 31), "payer_trueup", "payer_trueup", -4, 1, 1, 1),
    ]
    yearly_df = revenue.booked_revenue_by_period(
        spark,
        data_dir,
        ["year"],
        [],
        ["revenue", "charges"],
        {"product": equal_to("carrier")},
    )
    assert collect_sorted_rows(yearly_df) == [
        ("year", None, 1, 1000),
        ("year", date(2018, 1, 1), 30, 1000),
    ]


def test_cash_yield_includes_last_day_of_horizon_and_is_null_until_week_matures(
    spark, tmp_path
):
    payments = [("2019-03-20", 100), ("2019-04-09", 20), ("2019-04-10", 3), (None, 999)]
    data_dir = write_tables(
        tmp_path,
        lab_orders=[make_claim(1, "2019-03-25 23:59"), make_claim(2, "2019-03-31")],
        remittances=[
            {"order_id": 1, "date_paid": date_paid, "paid": amount}
            for date_paid, amount in payments
        ],
    )

    def collect_curve(today: date) -> list[tuple]:
        return [
            row[1:]
            for row in collect_sorted_rows(
                receivables.cash_yield_curve(spark, data_dir, today=today).filter(
                    "horizon <= 30"
                )
            )
        ]

    assert collect_curve(date(2019, 4, 15)) == [(15, 120, 2, 60), (30, 123, 0, None)]
    assert collect_curve(date(2019, 4, 14))[0] == (15, 120, 1, None)


def test_collection_reports_filter_by_completion_and_invoice_dates(spark, tmp_path):
    orders = [
        make_claim(
            n, f"2018-04-0{n} 23:59", invoiced_at=f"2018-05-0{n}", item_amount=10**n
        )
        for n in (1, 2, 3)
    ]
    payments = [
        {"invoice_id": n, "pay_method": "cc", "paid_at": "2018-05-09", "amount": n}
        for n in (1, 2, 3)
    ]
    data_dir = write_tables(tmp_path, lab_orders=orders, payments=payments)
    cutoff_date = date(2018, 4, 2)
    assert collect_sorted_rows(
        receivables.patient_collections(
            spark, data_dir, completed_from=cutoff_date
        ).select("order_id")
    ) == [(2,), (3,)]
    assert (
        receivables.collection_rates(spark, data_dir, completed_through=cutoff_date)
        .first()
        .invoiced
        == 110
    )
    curve_df = receivables.collection_curve(
        spark,
        data_dir,
        [],
        invoiced_from=date(2018, 5, 2),
        invoiced_through=date(2018, 5, 2),
    )
    assert collect_sorted_rows(curve_df.select("invoiced", "paid")) == [(100, 2)]


def test_field_expenses_by_category_and_summary_with_shared_clinics(spark, tmp_path):
    def make_expense(rep: str | None, category: str | None, amount: int) -> dict:
        return {
            "sheet": "expense",
            "rep": rep,
            "start_date": "2018-04-30",
            "caption": category,
            "amount": amount,
        }

    job_titles = [
        ("a", "Senior CLINICAL Account Lead"),
        ("a", "Clinical Account Rep"),
        ("a", "Aide"),
        ("b", "clinical account"),
        ("c", "Clerk"),
    ]
    sheets = [
        *(
            {"sheet": "staff", "rep": rep, "caption": title}
            for rep, title in job_titles
        ),
        *({"sheet": "territory", "clinic_id": 7, "rep": rep} for rep in "aab"),
        make_expense("a", "Meals", 15),
        make_expense("a", "Meals", 15),
        make_expense("a", None, -10),
        make_expense("c", "Meals", 1),
    ]
    orders = [
        make_claim(n, clinic_id=7, booked=make_booked_entries(("inn_payer", 50)))
        for n in (1, 2)
    ]
    data_dir = write_tables(tmp_path, lab_orders=orders, reference_sheets=sheets)
    assert collect_sorted_rows(
        laboratory.field_expenses_by_category(spark, data_dir).drop("report_month")
    ) == [
        ("a", None, "Clinical Account Rep", 1, -10),
        ("a", "Meals", "Clinical Account Rep", 2, 30),
        ("c", "Meals", None, 1, 1),
    ]
    summary_df = laboratory.field_sales_expense_summary(
        spark, data_dir, first_day=date(2018, 4, 1), today=date(2018, 5, 1)
    )
    assert [(row[0], *row[2:]) for row in collect_sorted_rows(summary_df)] == [
        ("a", 20, 2, 100, 10, 50, 5),
        ("a", 0, 0, 0, None, None, None),
        ("b", 0, 2, 100, 0, 50, None),
        ("b", 0, 0, 0, None, None, None),
    ]
