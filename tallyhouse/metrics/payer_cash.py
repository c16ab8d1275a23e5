"""Payer cash model: lab orders, their remittance lines, and the contracts in effect on the service date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.grains import build_date_grains
from tallyhouse.functions.numbers import exact_ratio
from tallyhouse.laboratory.cash import exclude_duplicate_batches
from tallyhouse.metrics.filters import Filter, equal_to
from tallyhouse.metrics.formats import format_measures
from tallyhouse.metrics.lab_billing import LAB_ORDERS
from tallyhouse.metrics.measures import (
    DerivedMeasure,
    count_of,
    distinct_count_of,
    sum_of,
)
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.views import Cardinality, Join, ValidityRange, View
from tallyhouse.sources.tables import Tables, get_reference_sheet

PAID_LINES = View(
    "paid_lines",
    primary_key=("remittance_id",),
    dimensions={
        **build_date_grains("date_paid", "paid_"),
        "paid_date": "date_paid",
        "pay_method": "pay_method",
    },
    measures={
        "paid": sum_of("paid").drilling_to("line"),
        "batch_count": distinct_count_of("batch_id").drilling_to("batch"),
    },
    field_sets={
        "line": ("remittance_id", "batch_id", "order_id", "date_paid"),
        "batch": ("batch_id",),
    },
)
CONTRACTS = View(
    "contracts",
    primary_key=("payer_id", "product", "start_date", "end_date"),
    dimensions={"contract_start": "start_date", "contract_end": "end_date"},
    measures={"contract_count": count_of()},
)
PAYER_CASH = Model(
    LAB_ORDERS,
    joins=(
        Join(
            "lab_orders", PAID_LINES, {"order_id": "order_id"}, Cardinality.ONE_TO_MANY
        ),
        Join(
            "lab_orders",
            CONTRACTS,
            {"payer_id": "payer_id", "product": "product"},
            Cardinality.MANY_TO_MANY,
            during=ValidityRange(
                "contracts", "service_date", last="date_sub(end_date, 1)"
            ),
        ),
    ),
    derived={
        "paid_percent": DerivedMeasure(
            exact_ratio("paid", "charges"), ("paid", "charges"), "percent_2"
        )
    },
)


class PayerTables(Tables):
    """Source tables for the model, with resent batches excluded and contracts deduplicated."""

    def __getitem__(self, name: str) -> DataFrame:
        if name == PAID_LINES.table:
            return exclude_duplicate_batches(self["remittances"])
        if name == CONTRACTS.table:
            return get_reference_sheet(
                self["reference_sheets"], "contract", *CONTRACTS.primary_key
            ).distinct()
        return super().__getitem__(name)


def payer_cash_pivot(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("payer_id", "product", "pay_method"),
    pivot: Pivot = Pivot(
        "paid_year", ("2017", "2018", "2019"), ("paid", "order_count")
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
) -> DataFrame:
    """Report insurer payments by payer, product and pay method, with subtotals, pivoted by payment year.

    An order is counted once in each row and year where it has a remittance line, so counts and charges do not sum to
    their totals. ``paid_percent`` is the percentage of charges paid, formatted as a string.
    """
    measures = ("order_count", "batch_count", "charges", "paid", "paid_percent")
    tables = PayerTables(spark, data_dir)
    result = PAYER_CASH.query(
        tables, dimensions, measures, filters, sort, subtotals=True, pivot=pivot
    )
    return format_measures(result, only=["paid_percent"]).selectExpr(
        "* EXCEPT (paid_percent)", "paid_percent"
    )


def payer_contract_yield(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("payer_id", "product", "contract_start"),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
) -> DataFrame:
    """Report the percentage of charges that insurers paid under each contract and on claims with no contract.

    A claim covered by overlapping contracts is counted under each contract, but only once in subtotals.
    """
    claims_model = PAYER_CASH.extend(default_filters={"bill_type": equal_to("in")})
    measures = ("contract_count", "order_count", "charges", "paid", "paid_percent")
    return claims_model.query(
        PayerTables(spark, data_dir),
        dimensions,
        measures,
        filters,
        sort,
        subtotals=True,
    )
