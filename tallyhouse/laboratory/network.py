"""Classify claims as in-network or out-of-network based on payer contracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.periods import with_covering_window_start
from tallyhouse.plans.store import Store
from tallyhouse.sources.schemas import conform_to_schema
from tallyhouse.sources.tables import read_tables, get_reference_sheet

CONTRACT_COLUMNS = "payer_id bigint, product string, start_date date, end_date date"


def with_network(orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``network`` and ``contract_start`` to orders.

    An order is 'INN' if a contract for its payer and product covers its service date, otherwise 'OON'.
    """
    contracts = conform_to_schema(
        get_reference_sheet(sheets, "contract", "*"),
        CONTRACT_COLUMNS,
        "the contract sheet",
    )
    enriched_orders = with_covering_window_start(
        orders, contracts, ["payer_id", "product"], "service_date", "contract_start"
    )
    return enriched_orders.selectExpr(
        "*", "if(contract_start IS NULL, 'OON', 'INN') AS network"
    )


def order_network_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each claim's network status on its service date, with the contract start date."""
    orders, sheets = read_tables(spark, data_dir, "lab_orders", "reference_sheets")
    claims = with_network(orders.filter("payer_id IS NOT NULL"), sheets)
    network_status = claims.select("order_id", "payer_id", "network", "contract_start")
    return Store(spark, output_dir).write("order_network_status", network_status)
