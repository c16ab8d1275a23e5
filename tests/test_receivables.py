"""Tests for the payment model and the collection report options."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse import receivables
from tallyhouse.definitions import get_definition_sql
from tallyhouse.receivables.invoices import invoice_balances
from tallyhouse.receivables.payment_model import fit_model, score
from tallyhouse.receivables.pricing import sum_cash_before_deadlines
from tests.building import make_df, table, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows

FEATURE_SCHEMA = (
    "item_amount decimal(18,2), product string, claim_status string, payer_id bigint"
)


def test_model_outperforms_both_baselines_on_test_split(spark, large_sample_dir, store):
    scored_df = receivables.patient_payment_model(
        spark, large_sample_dir, store.root.path
    )
    errors = (
        store.read("patient_payment_model_errors").filter("data_split = 'test'").first()
    )
    assert errors.model_mse < min(errors.mean_mse, errors.fixed_haircut_mse)
    test_mse_df = scored_df.filter("data_split = 'test'").selectExpr(
        "avg(pow(actual_share - predicted_share, 2))"
    )
    assert test_mse_df.first()[0] == pytest.approx(errors.model_mse)
    bias = (
        scored_df.filter("data_split = 'train'")
        .selectExpr("avg(predicted_share - actual_share)")
        .first()[0]
    )
    assert abs(bias) < 0.005


def test_stored_model_scores_unseen_invoices(spark, sample_dir, hostile_dir, store):
    receivables.patient_payment_model(spark, sample_dir, store.root.path)
    scored_df = receivables.patient_payment_model(
        spark, hostile_dir, store.root.path, refit=False
    )
    assert store.latest("patient_payment_model").number == 1
    assert (
        scored_df.filter("predicted_share BETWEEN 0 AND 1").count()
        == scored_df.count()
        > 0
    )


def test_every_invoice_has_outcome_and_prediction(spark, hostile_dir):
    scored_df = receivables.patient_payment_model(spark, hostile_dir)
    assert_matches_sql(
        scored_df.drop("predicted_share"),
        hostile_dir,
        get_definition_sql("patient_invoice_outcomes"),
    )
    assert (
        scored_df.filter("(predicted_share BETWEEN 0 AND 1) IS NOT TRUE").count() == 0
    )


def test_model_ignores_row_order_and_predicts_mean_for_unseen_values(spark):
    rows = [
        (10 * (1 + n % 2 * 99), "a", None, n % 3, 0.9 - n % 2 * 0.6) for n in range(200)
    ]
    training_df = make_df(spark, f"{FEATURE_SCHEMA}, actual_share double", rows)
    model = fit_model(training_df)
    assert collect_sorted_rows(
        fit_model(training_df.repartition(7))
    ) == collect_sorted_rows(model)
    invoices_df = make_df(
        spark,
        FEATURE_SCHEMA,
        [(10, "a", None, 0), (100, "new", "new", 99), (1000, "a", None, 0)],
    )
    assert [
        row[-1] for row in collect_sorted_rows(score(invoices_df, model))
    ] == pytest.approx([0.87, 0.6, 0.33], abs=0.01)


def test_payment_deadline_is_exclusive(spark):
    invoiced_at = datetime(2019, 2, 8, 2, 30)
    deadline = invoiced_at + timedelta(30)
    payments_df = table(
        spark,
        "payments",
        [
            {"invoice_id": 1, "pay_method": "cc", "paid_at": paid_at, "amount": amount}
            for paid_at, amount in (
                (deadline - timedelta(microseconds=1), 1),
                (deadline, 10),
                (deadline + timedelta(60), 100),
            )
        ],
    )
    invoices_df = table(
        spark, "lab_orders", [{"invoice_id": 1, "invoiced_at": invoiced_at}] * 2
    )
    assert collect_sorted_rows(sum_cash_before_deadlines(invoices_df, payments_df)) == [
        (1, invoiced_at, 1, 11, 11)
    ]


def test_invoice_balances_avoid_join_fan_out_on_skewed_invoice(spark):
    start_sql = "TIMESTAMP_NTZ'2000-01-01 00:00:00'"
    orders_df = spark.range(200_000).selectExpr(
        "id AS order_id",
        "1L AS invoice_id",
        "'cc' AS bill_type",
        f"{start_sql} AS invoiced_at",
        "50.00 AS item_amount",
    )
    payments_df = spark.range(200_000).selectExpr(
        "1L AS invoice_id",
        "'cc' AS pay_method",
        "'' AS transaction_id",
        "1.00 AS amount",
        f"{start_sql} + make_dt_interval(int(id % 5000)) AS paid_at",
        "NULL AS voided_by_payment_id",
    )
    balances_df = (
        invoice_balances(orders_df, payments_df).groupBy("collected", "paid_30").count()
    )
    assert collect_sorted_rows(balances_df) == [(200_000, 31 * 40, 200_000)]


def test_historical_payments_are_cached_for_24_hours(
    spark, hostile_dir, store, tmp_path
):
    empty_dir = write_tables(tmp_path / "empty")
    start = datetime(2019, 4, 15)

    def count_rows(data_dir: str, elapsed_hours: int) -> int:
        now = start + timedelta(hours=elapsed_hours)
        return receivables.historical_patient_payments(
            spark, data_dir, store.root.path, clock=lambda: now
        ).count()

    assert (
        count_rows(hostile_dir, 0)
        == count_rows(empty_dir, 23)
        > count_rows(empty_dir, 24)
        == 0
    )


@pytest.mark.parametrize("splits", [(), ("accuracy",)])
def test_coarse_collection_curve_matches_rollup_of_detailed_curve(
    spark, hostile_dir, splits
):
    group_keys = [*splits, "lag_bucket"]
    coarse_df = receivables.collection_curve(spark, hostile_dir, splits).select(
        *group_keys, "paid"
    )
    assert collect_sorted_rows(coarse_df) == collect_sorted_rows(
        receivables.collection_curve(spark, hostile_dir)
        .groupBy(*group_keys)
        .sum("paid")
    )


def test_optional_filters_limit_orders(spark, tmp_path):
    base_order = {
        "bill_type": "in",
        "claim_status": "paid",
        "invoice_id": 1,
        "invoiced_at": "2018-01-01",
        "item_amount": 50,
    }
    orders = [
        base_order
        | {"order_id": 1, "product": "exome", "completed_at": "2018-01-31 23:59"},
        base_order | {"order_id": 2, "product": "cancer", "completed_at": "2018-02-01"},
        base_order | {"order_id": 3},
    ]
    payments = [
        {"invoice_id": 1, "pay_method": "cc", "paid_at": "2018-02-01", "amount": 5}
    ]
    data_dir = write_tables(tmp_path, lab_orders=orders, payments=payments)
    curve_df = receivables.collection_curve(
        spark, data_dir, completed_through=date(2018, 1, 31)
    )
    assert collect_sorted_rows(curve_df) == [("0-99", "Other", 30, 50, 5, 5, 0.1)]
    assert collect_sorted_rows(
        receivables.price_strategy_metrics(spark, data_dir, products=["cancer"])
    ) == [(2, 0, 0)]
