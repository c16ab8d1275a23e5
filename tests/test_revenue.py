"""Tests for the revenue close, using a hand-calculated case, and for jobs that take options."""

from datetime import date

from tallyhouse import laboratory, revenue
from tallyhouse.laboratory.costs import compute_material_requirements
from tallyhouse.plans.stages import refresh, upstream
from tallyhouse.revenue import close
from tallyhouse.revenue.consignment import accrue_consignment
from tallyhouse.sources.tables import Tables
from tests.building import table, write_file, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_claim(order_id: int, completed_at: str, **overrides) -> dict:
    return {
        "order_id": order_id,
        "invoice_id": order_id,
        "barcode": "b",
        "bill_type": "in",
        "order_status": "completed",
        "claim_status": "paid",
        "product": "carrier",
        "panel": "p",
        "payer_id": 1,
        "service_date": "2018-01-01",
        "completed_at": completed_at,
        "total_charges": 1000,
        "item_amount": 100,
    } | overrides


def test_close_accrues_from_history_and_rebuilds_only_stale_stages(
    spark, tmp_path, store
):
    # By the start of April, the insurer had paid 40% of January's four claims and the patients had paid 60 each.
    # 25% of patient cash was still outstanding, and April's invoice amounts are 50% higher.
    historical_ids = range(1, 5)
    remittances = [
        {"order_id": n, "date_paid": "2018-03-31", "paid": 400} for n in historical_ids
    ]
    data_dir = write_tables(
        tmp_path / "data",
        lab_orders=[
            *(make_claim(n, "2018-01-15") for n in historical_ids),
            make_claim(9, "2018-04-10", total_charges=500, item_amount=150),
        ],
        remittances=[
            *remittances,
            {"order_id": 1, "date_paid": "2018-04-01", "paid": 999},
        ],
        payments=[
            {"invoice_id": n, "pay_method": "cc", "paid_at": "2018-02-01", "amount": 60}
            for n in historical_ids
        ],
        reference_sheets=[
            {
                "sheet": "contract",
                "payer_id": 1,
                "product": "carrier",
                "start_date": "2018-01-01",
            },
            {
                "sheet": "lag_patient",
                "start_date": "2018-04-01",
                "horizon": 1,
                "factor": 0.25,
            },
        ],
    )
    fact_df = revenue.revenue_fact(spark, data_dir, store.root.path)
    assert_same_rows(
        collect_sorted_rows(
            fact_df.filter("revenue != 0").select("order_id", "revenue_type", "revenue")
        ),
        [(9, "inn_payer", 200.0), (9, "inn_patient", 80.0), (9, "inn_flux", 40.0)],
    )

    write_file(
        tmp_path / "data" / "remittances.parquet", "remittances", remittances[:2]
    )
    stages = refresh(
        upstream(close.STAGES, "revenue_fact"), Tables(spark, data_dir), store
    )
    assert {name for name, stage in stages.items() if not stage.rebuilt} == {
        "completed_claims",
        "invoice_flux_factor",
        "consignment_revenue",
        "self_pay_accrual",
    }
    assert collect_sorted_rows(
        stages["revenue_fact"]
        .rows.filter("revenue_type = 'inn_payer'")
        .selectExpr("sum(revenue)")
    ) == [(100.0,)]


def test_write_offs_are_fully_allocated_pro_rata_by_price(spark):
    orders = [
        make_claim(
            n,
            "2018-01-15",
            bill_type="cnsmt",
            invoice_id=7,
            clinic_id=3,
            item_amount=100 * n,
        )
        for n in (1, 2)
    ]
    accrual_periods = [
        {"sheet": "accrued_clinic", "clinic_id": 3, "start_date": start_date}
        for start_date in ("2017-01-01", "2018-01-15")
    ]
    write_off = {
        "invoice_id": 7,
        "pay_method": "comp",
        "paid_at": "2018-03-01",
        "amount": 10,
    }
    accruals_df = accrue_consignment(
        table(spark, "lab_orders", orders),
        table(spark, "payments", [write_off]),
        table(spark, "reference_sheets", accrual_periods),
    )
    assert_same_rows(
        collect_sorted_rows(
            accruals_df.filter("revenue_type = 'consignment_comp'").select(
                "order_id", "rec_date", "revenue"
            )
        ),
        [(1, date(2018, 3, 1), -10 / 3), (2, date(2018, 3, 1), -20 / 3)],
    )


def test_material_requirements_use_custom_scenarios(spark):
    orders_df = table(
        spark,
        "lab_orders",
        [make_claim(1, "2018-01-01"), make_claim(2, "2018-01-01", product=None)],
    )
    material = {
        "usage_per_batch": 2.0,
        "batch_size": 6,
        "controls": 1,
        "yield_rate": 0.5,
    }
    sheets_df = table(
        spark,
        "reference_sheets",
        [{"sheet": "material", "caption": "dye", "material": material}] * 2,
    )
    assert collect_sorted_rows(
        compute_material_requirements(orders_df, sheets_df, {"boom": {"carrier": 3}})
    ) == [("boom", "dye", 4.0, 20.0)]


def test_forecast_csv_overrides_reference_sheet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", lab_orders=[make_claim(1, "2018-01-07")])
    (tmp_path / "plan.csv").write_text(
        "product,start_date,amount\r\ncarrier,2018-01-01,4\r\ncarrier,2018-01-01,2\r\n"
    )
    comparison_df = laboratory.percent_to_plan(
        spark, data_dir, forecast_csv=str(tmp_path / "plan.csv")
    )
    assert collect_sorted_rows(comparison_df) == [
        (date(2018, 1, 1), "carrier", 1, 4, 25.0)
    ]


def test_headline_totals_are_cached_until_order_count_changes(spark, tmp_path, store):
    def collect_totals(*products: str) -> list[tuple]:
        orders = [
            make_claim(n, "2018-01-07", product=product, created_at="2018-01-01")
            for n, product in enumerate(products)
        ]
        return collect_sorted_rows(
            laboratory.headline_totals(
                spark,
                write_tables(tmp_path / "data", lab_orders=orders),
                store.root.path,
            )
        )

    assert collect_totals("carrier") == collect_totals("exome") == [("carrier", 1)]
    assert collect_totals("exome", "exome") == [("exome", 2)]
