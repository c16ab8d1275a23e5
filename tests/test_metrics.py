"""Tests for the metrics layer."""

from datetime import date

import pytest

from tallyhouse.metrics import top_payers
from tallyhouse.metrics.exploring import drill
from tallyhouse.metrics.filters import between, containing, equal_to, other_than
from tallyhouse.metrics.formats import format_measures
from tallyhouse.metrics.lab_billing import LAB_BILLING, LAB_ORDERS, PAYMENTS
from tallyhouse.metrics.measures import ratio_of
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.views import Cardinality, Join
from tallyhouse.metrics.order_book import ORDER_BOOK, REGIONAL_ORDER_BOOK
from tests.building import make_df, table, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def book(spark):
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": customer,
            "o_orderstatus": status,
            "o_totalprice": price,
            "o_orderdate": day,
        }
        for key, (customer, status, price, day) in enumerate(
            [
                (1, "F", 1000.0, "2019-01-05"),
                (1, "o", 1000.0, "2019-02-05"),
                (1, "P", 5.0, "2019-02-06"),
                (9, "F", 7.0, "2019-02-07"),
            ]
        )
    ]
    customers = [
        {"c_custkey": key, "c_mktsegment": "Retail", "c_acctbal": 50.0}
        for key in (1, 2)
    ]
    return {
        "orders": table(spark, "orders", orders),
        "customer": table(spark, "customer", customers),
    }


@pytest.fixture(scope="module")
def billing(spark):
    orders = [
        {
            "order_id": n,
            "invoice_id": invoice_id,
            "product": product,
            "total_charges": 100,
        }
        for n, (invoice_id, product) in enumerate(
            [(7, "a"), (7, "a"), (7, "b"), (None, "b")]
        )
    ]
    payments = [
        {"payment_id": n, "invoice_id": 7, "amount": 10, "pay_method": method}
        for n, method in enumerate(("cc", "cc", "ref"))
    ]
    return {
        "lab_orders": table(spark, "lab_orders", orders),
        "remittances": table(
            spark,
            "remittances",
            [{"remittance_id": n, "order_id": 0, "paid": 1} for n in range(5)],
        ),
        "payments": table(
            spark, "payments", [*payments, {"payment_id": 9, "amount": 999}]
        ),
    }


def test_query_reads_only_required_tables(book):
    assert collect_sorted_rows(
        REGIONAL_ORDER_BOOK.query({"orders": book["orders"]}, [], ["order_count"])
    ) == [(3,)]
    with pytest.raises(KeyError, match="nation"):
        REGIONAL_ORDER_BOOK.query(book, ["region_name"], ["order_count"])


@pytest.mark.parametrize(
    ("filters", "count"),
    [
        ({"order_status": None}, 4),
        ({"order_status": equal_to("P")}, 1),
        ({"order_status": other_than("F")}, 2),
        ({"order_date": between(date(2019, 2, 5))}, 2),
        ({"segment": containing("TAIL")}, 2),
    ],
)
def test_default_filter_applies_unless_overridden(book, filters, count):
    assert collect_sorted_rows(
        ORDER_BOOK.query(book, [], ["order_count"], filters)
    ) == [(count,)]


def test_many_to_one_join_avoids_double_counting_and_keeps_unmatched_rows(book):
    result_df = ORDER_BOOK.query(book, ["segment"], ["order_count", "account_balance"])
    assert collect_sorted_rows(result_df) == [(None, 1, 0.0), ("Retail", 2, 50.0)]


def test_multiple_to_many_joins_do_not_fan_out_measures(billing):
    result_df = LAB_BILLING.query(
        billing, ["product"], ["charges", "insurer_paid", "payment_total"]
    )
    assert collect_sorted_rows(result_df) == [("a", 200, 5, 30), ("b", 200, 0, 30)]
    assert collect_sorted_rows(LAB_BILLING.query(billing, [], ["payment_total"])) == [
        (30,)
    ]


def test_dimension_from_to_many_join_groups_measures_from_other_views(billing):
    result_df = LAB_BILLING.query(
        billing, ["pay_method"], ["order_count", "remittance_count", "payment_count"]
    )
    assert collect_sorted_rows(result_df) == [
        (None, 1, 0, 0),
        ("cc", 3, 5, 2),
        ("ref", 3, 5, 1),
    ]


def test_running_total_accumulates_over_required_dimension(book):
    assert [
        row[1]
        for row in collect_sorted_rows(
            ORDER_BOOK.query(book, ["order_month"], ["revenue_to_date"])
        )
    ] == [1000.0, 2007.0]
    with pytest.raises(ValueError, match="order_month"):
        ORDER_BOOK.query(book, ["segment"], ["revenue_to_date"])


def test_results_include_display_format_metadata(book):
    result_df = ORDER_BOOK.query(book, [], ["revenue_per_customer", "order_count"])
    assert result_df.schema["revenue_per_customer"].metadata == {"format": "usd"}
    assert collect_sorted_rows(format_measures(result_df)) == [("$1,003.50", "3")]


def test_extend_adds_and_hides_fields_without_mutating_base_model(book):
    extended_model = ORDER_BOOK.extend(
        derived={"ticket": ratio_of("revenue", "order_count")}, hide=["revenue"]
    )
    assert collect_sorted_rows(extended_model.query(book, [], ["ticket"])) == [(669.0,)]
    assert (
        "revenue" not in extended_model.measures and "ticket" not in ORDER_BOOK.measures
    )


@pytest.mark.parametrize(
    "request_parts",
    [
        (["colour"], []),
        ([], ["profit"]),
        (["revenue"], []),
        ([], [], {"colour": equal_to("red")}),
    ],
)
def test_rejects_unknown_fields_before_reading_tables(request_parts):
    with pytest.raises(ValueError, match="unknown"):
        ORDER_BOOK.query({}, *request_parts)


def test_drill_handles_duplicates_ties_and_small_groups(spark):
    unique_rows = [("large", n, n * 37 % 50) for n in range(400)] + [
        (None, 1000, 1),
        (None, 1001, 2),
    ]
    df = make_df(
        spark, "cell string, id int, amount int", unique_rows + unique_rows[::3]
    )
    top_df = drill(df, ["cell"], "id", "amount", count=3).select(
        "cell", "row_no", "id", "cell_total"
    )
    assert collect_sorted_rows(top_df) == [
        (None, 1, 1001, 3),
        (None, 2, 1000, 3),
        ("large", 1, 27, 9800),
        ("large", 2, 77, 9800),
        ("large", 3, 127, 9800),
    ]


def test_rejects_invalid_model_definitions():
    with pytest.raises(ValueError, match="primary key"):
        Model(
            LAB_ORDERS,
            (
                Join(
                    "lab_orders",
                    PAYMENTS,
                    {"invoice_id": "invoice_id"},
                    Cardinality.ONE_TO_MANY,
                ),
            ),
        )
    with pytest.raises(ValueError, match="joined once"):
        LAB_BILLING.extend(joins=LAB_BILLING.joins)
    with pytest.raises(ValueError, match="declared twice"):
        LAB_BILLING.extend(derived={"product": ratio_of("charges", "order_count")})


def test_query_sorts_by_measures_and_declared_category_order(spark):
    orders = [
        {"order_id": n, "total_charges": charges}
        for n, charges in enumerate((1000, 499, 500, 999, None))
    ]

    def query_tiers(*sort_fields: str, limit: int | None = None) -> list[str | None]:
        result_df = LAB_BILLING.query(
            {"lab_orders": table(spark, "lab_orders", orders)},
            ["charge_tier"],
            [],
            None,
            sort_fields,
            limit,
        )
        return [tier for (tier,) in result_df.collect()]

    assert query_tiers("charge_tier") == ["under 500", "500-999", "1000+", None]
    assert query_tiers("-charge_tier") == ["1000+", "500-999", "under 500", None]
    assert query_tiers("-order_count", limit=2) == ["500-999", "under 500"]
    assert query_tiers("order_count", "-avg_charges") == [
        "1000+",
        "under 500",
        None,
        "500-999",
    ]
    with pytest.raises(ValueError, match="unknown sort field"):
        query_tiers("product")


def test_limit_does_not_affect_running_totals_or_shares(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    orders = [
        {"order_id": n, "payer_id": payer, "total_charges": 100}
        for n, payer in enumerate((3, 2, 1, 1, 4, None))
    ]
    paid_amounts = [(0, 25), (0, 25), (1, 25), (2, 25), (5, 999), (77, 999)]
    remittances = [
        {"order_id": order_id, "paid": amount} for order_id, amount in paid_amounts
    ]
    remittances.append({"order_id": 4, "paid": 999, "duplicate_of_batch_id": 1})
    data_dir = write_tables(tmp_path, lab_orders=orders, remittances=remittances)
    expected = [
        (1, 3, 1, 100, 50, 50, 0.5),
        (2, 1, 2, 200, 25, 75, 0.25),
        (3, 2, 1, 100, 25, 100, 0.25),
        (4, 4, 1, 100, 0, 100, 0),
    ]
    for limit in (2, None):
        assert (
            list(map(tuple, top_payers(spark, data_dir, limit=limit).collect()))
            == expected[:limit]
        )
