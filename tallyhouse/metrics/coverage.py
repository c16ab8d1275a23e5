"""Contract coverage model: a timeline per payer and product, with claims joined to its segments."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import ordered_category
from tallyhouse.metrics.filters import Filter
from tallyhouse.metrics.lab_billing import LAB_ORDERS
from tallyhouse.metrics.measures import count_of
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.payer_cash import CONTRACTS, PAID_LINES, PAYER_CASH, PayerTables
from tallyhouse.metrics.views import Cardinality, Join, ValidityRange, View
from tallyhouse.operators.periods import segment_periods

_KEYS = {name: name for name in ("payer_id", "product")}

TIMELINE = View(
    "timeline",
    primary_key=(*_KEYS, "start_date"),
    dimensions={
        **{name: name for name in (*_KEYS, "start_date", "end_date")},
        "coverage": ordered_category(
            {
                "covered": "in_force = 1",
                "overlap": "in_force > 1",
                "gap": "end_date IS NOT NULL",
            },
            otherwise="lapsed",
        ),
    },
    measures={"stretch_count": count_of()},
)
CLAIMS = replace(
    LAB_ORDERS,
    table="claims",
    dimensions={
        name: sql for name, sql in LAB_ORDERS.dimensions.items() if name not in _KEYS
    },
)
COVERAGE = Model(
    TIMELINE,
    joins=(
        Join(
            "timeline",
            CLAIMS,
            _KEYS,
            Cardinality.ONE_TO_MANY,
            during=ValidityRange("timeline", "service_date"),
        ),
        Join("claims", PAID_LINES, {"order_id": "order_id"}, Cardinality.ONE_TO_MANY),
    ),
    derived=PAYER_CASH.derived,
)


class CoverageTables(PayerTables):
    """Source tables for the coverage model. Contracts with a null payer or product match no claims and are dropped."""

    def __getitem__(self, name: str) -> DataFrame:
        if name == TIMELINE.table:
            contracts_df = self[CONTRACTS.table].dropna(subset=list(_KEYS))
            periods_df = contracts_df.selectExpr(
                *_KEYS, "start_date", "date_sub(end_date, 1) AS end_date"
            )
            return segment_periods(periods_df, list(_KEYS))
        if name == CLAIMS.table:
            return self[LAB_ORDERS.table].filter("bill_type = 'in'")
        return super().__getitem__(name)


def contract_coverage(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = (
        "payer_id",
        "product",
        "start_date",
        "end_date",
        "coverage",
    ),
    measures: Sequence[str] = ("order_count", "charges", "paid"),
    filters: Mapping[str, Filter | None] | None = None,
    having: Mapping[str, Filter] | None = None,
    sort: Sequence[str] = (),
    subtotals: bool = False,
) -> DataFrame:
    """Report overlaps, gaps and lapses in payer contracts, with the claims and payments for each timeline segment.

    A timeline starts with the first contract for its payer and product. ``end_date`` is inclusive, and is null for
    the last segment. Claims in a gap or after a lapse are billed out of network.
    """
    tables = CoverageTables(spark, data_dir)
    return COVERAGE.query(
        tables, dimensions, measures, filters, sort, subtotals=subtotals, having=having
    )
