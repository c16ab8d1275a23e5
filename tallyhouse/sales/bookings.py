"""Hardware bookings: shipments valued at sales order prices and allocated to end customers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import decode, named_columns, one_of
from tallyhouse.functions.numbers import ratio, snap_to_zero, total
from tallyhouse.functions.text import empty_to_null, fully_matches
from tallyhouse.operators.joins import with_match_flag, lookup, skew_aware_join
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table

# Channels whose shipments do not count as sales.
NON_SALES_CHANNELS = ("Beta", "Pre-Order", "RMA", "Marketing", "Legacy")
CHANNEL_CATEGORIES = {
    "Reseller": "Other Retail",
    "Partnerships": "Other Retail",
    "Distributor": "Other Retail",
    "Pro": "Pro",
    "Builder": "Pro",
    "E-commerce": "E-commerce",
    "ISP": "ISP",
}

_IS_SHIPPED_PRODUCT = f"""
    transaction_type = 'Item Fulfillment' AND tran_status = 'Shipped' AND gl_account = 'finished_goods'
    AND NOT startswith(sku, 'PKG-') AND NOT startswith(sku, 'QRN-') AND NOT {one_of('channel', NON_SALES_CHANNELS)}"""

# In a seven-character SKU, the sixth character is 1 for a variant and 0 for the original.
_ORIGINAL_SKU = f"if({fully_matches('sku', '(?s)[A-Za-z].{4}1.')}, overlay(sku PLACING '0' FROM 6), sku)"
_ALLOCATION_KEYS = ["transaction_id", "sku"]
_MEASURE_COLUMNS = ("quantity", "unit_count", "booked_amount")


def value_shipments(erp_lines: DataFrame) -> DataFrame:
    """Return shipped product lines, valued at the average rate of their SKU on the sales order."""
    rates = (
        erp_lines.filter("transaction_type = 'Sales Order' AND item_count != 0")
        .groupBy(*named_columns(created_from_id="transaction_id"), "sku")
        .agg(*named_columns(rate=ratio("sum(gross_amount)", "sum(item_count)")))
    )
    shipped = erp_lines.filter(_IS_SHIPPED_PRODUCT).selectExpr(
        "*", "-bigint(item_count) AS quantity"
    )
    return lookup(shipped, rates, ["created_from_id", "sku"]).select(
        "erp_line_id",
        *_ALLOCATION_KEYS,
        "customer_code",
        *named_columns(
            quarter_label="concat(quarter(tran_date), 'Q', lpad(year(tran_date) % 100, 2, '0'))",
            channel_category=decode("channel", CHANNEL_CATEGORIES, otherwise="Other"),
            original_sku=_ORIGINAL_SKU,
            quantity="quantity",
            unit_count="quantity * pack_size",
            rate="rate",
            booked_amount="quantity * rate",
        ),
    )


def compute_installed_shares(erp_lines: DataFrame) -> DataFrame:
    """Compute each customer's share (``allocation``) of the distinct serial numbers per transaction and SKU."""
    units = erp_lines.selectExpr(
        *_ALLOCATION_KEYS, "customer_code", "inline(units)"
    ).filter("serial IS NOT NULL")
    owner_expr = f"coalesce({empty_to_null('end_customer')}, customer_code)"
    # Emit each unit twice: once for its owner, and once with a null owner for the transaction and SKU total.
    exploded_units = units.selectExpr(
        *_ALLOCATION_KEYS,
        "serial",
        f"explode(array({owner_expr}, NULL)) AS end_customer",
    )
    serial_counts = exploded_units.groupBy(*_ALLOCATION_KEYS, "end_customer").agg(
        *named_columns(serials="count(DISTINCT serial)")
    )
    allocation = ratio(
        "serials", f"max(serials) OVER (PARTITION BY {', '.join(_ALLOCATION_KEYS)})"
    )
    return serial_counts.select(
        *_ALLOCATION_KEYS, "end_customer", *named_columns(allocation=allocation)
    ).filter("end_customer IS NOT NULL")


def allocate_to_end_customers(erp_lines: DataFrame) -> DataFrame:
    """Value shipments and allocate resold transactions to end customers in proportion to their units."""
    resold = erp_lines.filter("exists(units, unit -> unit.end_customer IS NOT NULL)")
    shipments = with_match_flag(
        value_shipments(erp_lines), resold, ["transaction_id"], "is_resold"
    )
    joined = skew_aware_join(
        shipments,
        compute_installed_shares(erp_lines),
        _ALLOCATION_KEYS,
        "left",
        where="is_resold",
    )
    share = "coalesce(allocation, 1)"
    return joined.filter("allocation IS NOT NULL OR NOT is_resold").select(
        *joined.drop("is_resold", "rate", "allocation", *_MEASURE_COLUMNS).columns,
        *named_columns(
            allocation=share,
            **{measure: f"{measure} * {share}" for measure in _MEASURE_COLUMNS},
        ),
    )


def aggregate_by_customer(allocated_bookings: DataFrame) -> DataFrame:
    """Aggregate allocated bookings by quarter, direct customer, original SKU and end customer."""
    return allocated_bookings.groupBy(
        "quarter_label", "customer_code", "original_sku", "end_customer"
    ).agg(
        *named_columns(
            shipments="count(DISTINCT transaction_id)",
            **{measure: snap_to_zero(total(measure)) for measure in _MEASURE_COLUMNS},
            unvalued_lines="count_if(booked_amount IS NULL)",
        )
    )


def fulfilment_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book every shipped line at its sales order's average rate, by quarter, channel and original SKU."""
    return value_shipments(read_table(spark, data_dir, "erp_lines")).drop(
        *_ALLOCATION_KEYS, "customer_code"
    )


def bookings_end_customer_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Value all shipments and allocate reseller purchases to the end customers who installed the units."""
    bookings = allocate_to_end_customers(
        read_table(spark, data_dir, "erp_lines")
    ).select(
        "erp_line_id",
        "end_customer",
        "quarter_label",
        "channel_category",
        "allocation",
        *_MEASURE_COLUMNS,
    )
    return Store(spark, output_dir).write("bookings_end_customer_allocation", bookings)


def bookings_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly bookings by direct customer, end customer and original SKU."""
    return aggregate_by_customer(
        allocate_to_end_customers(read_table(spark, data_dir, "erp_lines"))
    )
