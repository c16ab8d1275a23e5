"""Tests for subtotals, pivots, drill-through and display formats in metric model queries."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import banking, metrics, revenue, sales
from tallyhouse.metrics.filters import equal_to, other_than
from tallyhouse.metrics.formats import format_measures, format_number_sql
from tallyhouse.metrics.lab_billing import LAB_BILLING, LAB_ORDERS
from tallyhouse.metrics.measures import count_of, running_total_of
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import Tables
from tests.building import make_df, write_tables
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def claims_dir(tmp_path_factory) -> str:
    """Write claims data: order 1 spans two payment methods and years, order 2 has a null method, order 3 is unpaid."""
    orders = [(1, "exome", 800), (2, "exome", 200), (3, None, 0)]
    lines = [
        (1, 7, "ach", 2017, 10),
        (1, 7, "ach", 2017, 10),
        (1, 8, "chk", 2018, "-0.04"),
        (2, 7, None, 2018, None),
    ]
    lines += [(9, 7, "ach", 2018, 999)]
    return write_tables(
        tmp_path_factory.mktemp("claims"),
        lab_orders=[
            dict(zip(("order_id", "product", "total_charges"), order))
            for order in orders
        ],
        remittances=[
            {
                "remittance_id": n,
                "order_id": order_id,
                "batch_id": batch_id,
                "pay_method": method,
                "paid": paid,
            }
            | {"date_paid": f"{year}-12-31"}
            for n, (order_id, batch_id, method, year, paid) in enumerate(lines)
        ],
        opportunities=[
            {"opportunity_id": 1, "created_at": "2019-01-15", "is_deleted": False}
        ],
    )


def test_orders_count_once_per_rollup_level_and_null_groups_differ_from_subtotals(
    spark, claims_dir
):
    result = metrics.payer_cash_pivot(
        spark, claims_dir, ["product", "pay_method"], sort=["product"]
    )
    refund, net = Decimal("-0.04"), Decimal("19.96")
    assert list(map(tuple, result.collect())) == [
        (2, "exome", "ach", 1, 1, 800, 20, 20, None, None, 1, 0, 0, "2.50%"),
        (2, "exome", "chk", 1, 1, 800, refund, None, refund, None, 0, 1, 0, "-0.01%"),
        (2, "exome", None, 1, 1, 200, 0, None, 0, None, 0, 1, 0, "0.00%"),
        (1, "exome", None, 2, 2, 1000, net, 20, refund, None, 1, 2, 0, "2.00%"),
        (2, None, None, 1, 0, 0, 0, None, None, None, 0, 0, 0, None),
        (1, None, None, 1, 0, 0, 0, None, None, None, 0, 0, 0, None),
        (0, None, None, 3, 2, 1000, net, 20, refund, None, 1, 2, 0, "2.00%"),
    ]


def test_each_rollup_level_matches_standalone_query_across_two_fan_out_joins(
    spark, hostile_dir
):
    tables = Tables(spark, hostile_dir)
    dimensions = ["pay_method", "product", "is_duplicate"]
    measures = [
        "order_count",
        "avg_charges",
        "insurer_paid",
        "payment_count",
        "insurer_share",
        "share_of_total",
    ]
    filters = {"bill_type": other_than("cc")}
    expected = [
        (depth, *row[:depth], *[None] * (3 - depth), *row[depth:])
        for depth in range(4)
        for row in collect_sorted_rows(
            LAB_BILLING.query(tables, dimensions[:depth], measures, filters)
        )
    ]
    assert_same_rows(
        collect_sorted_rows(
            LAB_BILLING.query(tables, dimensions, measures, filters, subtotals=True)
        ),
        expected,
    )


def test_pivot_infers_values_in_declared_order_and_preserves_formats(
    spark, claims_dir, configure
):
    tables = Tables(spark, claims_dir)
    result = LAB_BILLING.query(tables, [], ["charges"], pivot=Pivot("charge_tier"))
    assert format_measures(result).first().asDict() == {
        "charges": "$1,000.00",
        "charges_under_500": "$200.00",
        "charges_500_999": "$800.00",
    }
    assert result.columns == ["charges", "charges_under_500", "charges_500_999"]
    explicit_pivot = LAB_BILLING.query(
        tables,
        [],
        [],
        pivot=Pivot("product", [None, "exome", "EXOME"], ["order_count"]),
    )
    assert explicit_pivot.first().asDict() == {
        "order_count_null": 1,
        "order_count_exome": 2,
        "order_count_EXOME_": 0,
    }
    configure({"spark.sql.pivotMaxValues": "1"})
    with pytest.raises(ValueError, match="more than 1 values"):
        LAB_BILLING.query(tables, [], ["charges"], pivot=Pivot("charge_tier"))


def test_running_total_accumulates_across_pivot_columns_and_excludes_subtotals(
    spark, claims_dir
):
    model = LAB_BILLING.extend(
        derived={"so_far": running_total_of("remittance_count", along="remitted_month")}
    )
    month_pivot = Pivot("remitted_month", [date(2017, 12, 1), date(2018, 12, 1)])
    result = model.query(
        Tables(spark, claims_dir),
        ["product"],
        ["so_far"],
        subtotals=True,
        pivot=month_pivot,
    )
    assert collect_sorted_rows(result) == [
        (0, None, 4, 2, 4),
        (1, None, 0, None, None),
        (1, "exome", 4, 2, 4),
    ]


def test_invalid_requests_are_rejected():
    with pytest.raises(ValueError, match="both down and across"):
        LAB_BILLING.query({}, ["product"], ["charges"], pivot=Pivot("product"))
    with pytest.raises(ValueError, match="running figure"):
        LAB_BILLING.query({}, ["product"], ["running_paid"], subtotals=True)
    with pytest.raises(ValueError, match="unknown field set"):
        replace(LAB_ORDERS, measures={"orders": count_of().drilling_to("nothing")})


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (revenue.booked_revenue_by_period, 1),
        (sales.opportunity_snapshot_explore, 4),
        (metrics.payer_cash_pivot, 4),
        (banking.cash_explore, 5),
    ],
)
def test_extra_grains_and_breakdowns_add_no_file_scans(spark, claims_dir, job, scans):
    assert get_physical_plan(job(spark, claims_dir)).count("FileScan") == scans


def test_drill_deduplicates_rows_per_cell_and_uses_null_safe_matching(
    spark, claims_dir
):
    tables = Tables(spark, claims_dir)
    december = date(2017, 12, 1)

    def get_drill_rows(
        months: list, measures: list[str], filters: dict | None = None
    ) -> list[tuple]:
        cells = make_df(
            spark,
            "remitted_month date, remark string",
            [(month, "ignored") for month in months],
        )
        return collect_sorted_rows(
            LAB_BILLING.drill(tables, cells, measures, filters).drop("barcode")
        )

    assert get_drill_rows([december, december], ["insurer_share"]) == [
        (december, "charges", None, 1, 800),
        (december, "insurer_paid", 0, None, 10),
        (december, "insurer_paid", 1, None, 10),
    ]
    assert get_drill_rows([None, december], ["order_count"]) == [
        (None, "order_count", 3, 1),
        (december, "order_count", 1, 1),
    ]
    assert get_drill_rows([None], ["order_count"], {"product": equal_to("exome")}) == []
    grand_total_details = LAB_BILLING.drill(
        tables, LAB_BILLING.query(tables, [], ["charges"]), ["charges"]
    )
    assert collect_sorted_rows(
        grand_total_details.select("order_id", "contribution")
    ) == [(1, 800), (2, 200), (3, 0)]


def test_cash_drill_rows_sum_to_each_report_cell(spark, sample_dir, tmp_path):
    measures = ["deposit_total", "cash_30", "charges", "eligible_claims_90"]
    request = {
        "dimensions": ["match_source", "network"],
        "measures": measures,
        "output_dir": str(tmp_path),
    }
    report = truncate_lineage(banking.cash_explore(spark, sample_dir, **request))
    details = banking.cash_variance_drill(
        spark, sample_dir, least_variance=0, **request
    )
    totals = (
        details.groupBy("match_source", "network")
        .pivot("measure_name", measures)
        .sum("contribution")
        .fillna(0.0)
    )
    assert_same_rows(
        collect_sorted_rows(totals),
        [(*row[:2], *map(float, row[2:])) for row in collect_sorted_rows(report)],
    )
    fan_out_check = details.filter("measure_name = 'deposit_total'").selectExpr(
        "count(*) > count(DISTINCT line_id)"
    )
    assert fan_out_check.first()[0], "no deposit reaches two cells"


@pytest.mark.parametrize(
    ("format", "cases"),
    [
        (
            "percent_2",
            {
                "12.345": "1234.50%",
                "-0.0025": "-0.25%",
                "0.00125D": "0.13%",
                "-0.00004": "0.00%",
            },
        ),
        (
            "percent_4",
            {
                "1 / 3": "33.3333%",
                "-0.0000005": "-0.0001%",
                "NULL": None,
                "double('NaN')": None,
            },
        ),
        ("usd_0", {"1234567.5": "$1,234,568", "-2.5": "-$3"}),
        ("decimal_2", {"1000": "1,000.00"}),
        (r"00.0\%", {"5.25": "05.3%"}),
        ("00.0%", {"0.05": "05.0%"}),
        ('$0,"K"', {"1234500": "$1235K", "499": "$0K"}),
        ('0.0#,," million"', {"2500000": "2.5 million", "2555000": "2.56 million"}),
    ],
)
def test_formats_numbers_by_name_and_by_mask(spark, format, cases):
    formatted = (
        spark.range(1)
        .selectExpr(*(format_number_sql(expr, format) for expr in cases))
        .first()
    )
    assert dict(zip(cases, formatted)) == cases


def test_misspelled_format_name_is_not_treated_as_mask():
    with pytest.raises(ValueError, match="unknown format"):
        format_number_sql("1", "percent0")
