"""Order book model: sales orders joined to customers and their nations and regions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import fiscal_year, period_start
from tallyhouse.functions.text import is_word
from tallyhouse.metrics.filters import Filter, equal_to_ignore_case
from tallyhouse.metrics.measures import (
    average_of,
    count_of,
    distinct_count_of,
    ratio_of,
    running_total_of,
    sum_of,
)
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.views import Cardinality, Join, View
from tallyhouse.sources.tables import Tables

ORDERS = View(
    "orders",
    primary_key=("o_orderkey",),
    dimensions={
        "order_date": "date(o_orderdate)",
        **{
            f"order_{period}": period_start("o_orderdate", period)
            for period in ("week", "month", "quarter", "year")
        },
        "order_fiscal_year": fiscal_year("o_orderdate"),
        "order_status": "o_orderstatus",
        "order_priority": "o_orderpriority",
    },
    measures={
        "order_count": count_of(),
        "customer_count": distinct_count_of("o_custkey"),
        "revenue": sum_of("o_totalprice"),
        "avg_price": average_of("o_totalprice"),
        "urgent_orders": count_of(where=is_word("o_orderpriority", "1-urgent")),
    },
)
CUSTOMERS = View(
    "customer",
    primary_key=("c_custkey",),
    dimensions={"customer_name": "c_name", "segment": "c_mktsegment"},
    measures={"account_balance": sum_of("c_acctbal")},
)
NATIONS = View(
    "nation", primary_key=("n_nationkey",), dimensions={"nation_name": "n_name"}
)
REGIONS = View(
    "region", primary_key=("r_regionkey",), dimensions={"region_name": "r_name"}
)

ORDER_BOOK = Model(
    ORDERS,
    joins=(
        Join("orders", CUSTOMERS, {"o_custkey": "c_custkey"}, Cardinality.MANY_TO_ONE),
    ),
    derived={
        "revenue_per_customer": ratio_of("revenue", "customer_count", "usd"),
        "revenue_to_date": running_total_of("revenue", along="order_month"),
    },
    default_filters={"order_status": equal_to_ignore_case("f", "o")},
)
REGIONAL_ORDER_BOOK = ORDER_BOOK.extend(
    joins=(
        Join(
            "customer", NATIONS, {"c_nationkey": "n_nationkey"}, Cardinality.MANY_TO_ONE
        ),
        Join(
            "nation", REGIONS, {"n_regionkey": "r_regionkey"}, Cardinality.MANY_TO_ONE
        ),
    )
)


def model_query(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("order_month", "region_name", "segment"),
    measures: Sequence[str] = (
        "order_count",
        "customer_count",
        "revenue",
        "avg_price",
        "urgent_orders",
        "revenue_per_customer",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
    limit: int | None = None,
    subtotals: bool = False,
    pivot: Pivot | None = None,
) -> DataFrame:
    """Query the order book model. Defaults to finished and open orders by month, region and segment."""
    tables = Tables(spark, data_dir)
    return REGIONAL_ORDER_BOOK.query(
        tables, dimensions, measures, filters, sort, limit, subtotals, pivot
    )
