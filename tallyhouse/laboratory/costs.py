"""Testing costs: outsourced laboratory billing and material requirements."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import (
    array_of,
    decode,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.functions.numbers import total
from tallyhouse.sources.tables import read_table, read_tables, get_reference_sheet

# Volume multipliers by product; products not listed in a scenario default to 1.0.
Scenarios = Mapping[str, Mapping[str, float]]
SCENARIOS: Scenarios = {
    "a": {},
    "b": {"carrier": 1.25, "prenatal": 1.25},
    "c": {"carrier": 0.5, "exome": 2.0},
}


def summarize_vendor_billing(orders: DataFrame) -> DataFrame:
    """Count completed orders per product and month, broken down by how many times the vendor billed them."""
    bills = (
        orders.filter("completed_at IS NOT NULL")
        .select(
            "product",
            *named_columns(
                completed_month=month_start("completed_at"),
                bills="filter(vendor_bills, bill -> bill.bill_number IS NOT NULL)",
            ),
        )
        .selectExpr(
            "product", "completed_month", "posexplode_outer(bills) AS (position, bill)"
        )
    )
    return bills.groupBy("product", "completed_month").agg(
        *named_columns(
            order_count="count_if(position IS NULL OR position = 0)",
            invoiced="count_if(position = 0)",
            uninvoiced="count_if(position IS NULL)",
            billed_again="count_if(position = 1)",
            bill_count="count(DISTINCT bill.bill_number)",
            last_billed_on="max(bill.billed_on)",
        )
    )


def compute_material_requirements(
    orders: DataFrame, sheets: DataFrame, scenarios: Scenarios
) -> DataFrame:
    """Compute the required quantity of each material for each scenario's order volume."""
    if not scenarios:
        raise ValueError("give at least one scenario")
    volumes = array_of(
        struct_of(
            scenario=literal(name),
            volume=total(decode("product", multipliers, otherwise=1.0)),
        )
        for name, multipliers in scenarios.items()
    )
    usage_per_order = "material.usage_per_batch * (bigint(material.batch_size) - material.controls) * material.yield_rate"
    materials = (
        get_reference_sheet(sheets, "material", "caption AS item", "material")
        .distinct()
        .groupBy("item")
        .agg(*named_columns(per_order=f"sum({usage_per_order})"))
        .withColumn(
            "volumes",
            orders.filter("order_status != 'canceled'").selectExpr(volumes).scalar(),
        )
    )
    materials_by_scenario = materials.selectExpr("item", "per_order", "inline(volumes)")
    return materials_by_scenario.selectExpr(
        "scenario", "item", "volume", "per_order * volume AS requirement"
    )


def outsourced_lab_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed tests that the external laboratory has billed, not yet billed, or billed more than once."""
    return summarize_vendor_billing(read_table(spark, data_dir, "lab_orders"))


def material_requirements(
    spark: SparkSession, data_dir: str, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Plan material purchases for volume scenarios, each defined by per-product multipliers."""
    return compute_material_requirements(
        *read_tables(spark, data_dir, "lab_orders", "reference_sheets"), scenarios
    )
