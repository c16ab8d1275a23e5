"""Source table schemas and schema validation."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_MONEY = "decimal(18,2)"
_TIME = "timestamp_ntz"

SCHEMAS = {
    # A lab test order with its claim and invoice item. bill_type: in (insured), cc (self-pay) or cnsmt (clinic).
    "lab_orders": f"""
        order_id bigint, barcode string, product string, panel string, bill_type string,
        order_status string, is_internal boolean, clinic_id bigint, created_at {_TIME}, completed_at {_TIME},
        payer_id bigint, plan_type string, plan_name string, claim_status string, service_date date,
        total_charges {_MONEY}, patient_share {_MONEY},
        invoice_id bigint, invoiced_at {_TIME}, item_amount {_MONEY},
        estimates array<struct<is_current: boolean, allowed: {_MONEY}, out_of_pocket: {_MONEY}>>,
        booked array<struct<revenue_type: string, rec_date: date, revenue: {_MONEY}>>,
        vendor_bills array<struct<bill_number: string, billed_on: date>>""",
    # A posting on an invoice: a payment, a refund, a write-off or a transfer.
    "payments": f"""
        payment_id bigint, invoice_id bigint, pay_method string, transaction_id string, amount {_MONEY},
        paid_at {_TIME}, loaded_at {_TIME}, voided_by_payment_id bigint""",
    # A claim or adjustment line of an insurer's payment batch, with denormalized batch header fields.
    "remittances": f"""
        remittance_id bigint, batch_id bigint, payer_id bigint, trace_number string, pay_method string,
        date_paid date, duplicate_of_batch_id bigint, recorded_at {_TIME},
        order_id bigint, paid {_MONEY}, adjustment {_MONEY}""",
    # A line from one of four feeds: upload, lockbox, bank or gateway (cards). May contain duplicates.
    "bank_lines": f"""
        line_id bigint, feed string, posted_at {_TIME}, account_no string, type_code string,
        amount {_MONEY}, fee {_MONEY}, recon_key string, bank_ref string, caption string, memo string,
        transfer_id bigint, check_numbers array<string>,
        postings array<struct<ledger: int, entry_type: string, amount: {_MONEY}>>,
        related_count int, manual_batch_id bigint, hand_tag string, loaded_at {_TIME}""",
    # Manually maintained sheets and JSON exports of the reporting catalog. Each sheet uses a subset of the columns.
    "reference_sheets": f"""
        sheet string, payer_id bigint, clinic_id bigint, product string, rep string, caption string,
        start_date date, end_date date, horizon int, factor double, amount {_MONEY},
        material struct<usage_per_batch: double, batch_size: int, controls: int, yield_rate: double>,
        payload string""",
    # A gaming account. All of a player's amounts are in the account's currency.
    "players": f"""
        player_id bigint, site string, time_zone string, currency string, signup_at {_TIME},
        account_status string, kyc_passed_at {_TIME}, first_deposit_at {_TIME}, is_internal boolean""",
    # A sports bet, or a player's casino play aggregated by game and hour. May contain duplicates.
    "wagers": f"""
        wager_id bigint, player_id bigint, played_at {_TIME}, loaded_at {_TIME}, game_code string,
        game_type string, is_live_dealer boolean, bet_count int, stake {_MONEY}, bonus_stake {_MONEY},
        payout {_MONEY}, adjustment {_MONEY}, points int,
        bet_status int, reward_type string, boost {_MONEY}, is_retail boolean""",
    # A login, wallet entry, promotion, level change or poker entry. May contain duplicates.
    "player_events": f"""
        entry_id bigint, player_id bigint, kind string, occurred_at {_TIME}, loaded_at {_TIME},
        ended_at {_TIME}, requested_at {_TIME}, amount {_MONEY}, voided_amount {_MONEY}, pay_method string,
        entry_status string, product_code string, new_level int, prize string,
        poker struct<game: string, winnings: {_MONEY}, rake: {_MONEY}, ticket: {_MONEY}>""",
    # A sales opportunity with its current values.
    "opportunities": f"""
        opportunity_id bigint, account_name string, owner_code string, created_at {_TIME},
        is_deleted boolean, stage string, forecast_category string, close_date date,
        amount {_MONEY}, arr {_MONEY}, incremental_arr {_MONEY}""",
    # A change to one opportunity field, with the old and new values as strings. May contain duplicates.
    "opportunity_changes": f"""
        change_id bigint, opportunity_id bigint, changed_at {_TIME}, field_name string,
        old_value string, new_value string, is_deleted boolean, loaded_at {_TIME}""",
    # A subscription with its user's devices and managing partners.
    "subscriptions": f"""
        subscription_id string, user_id bigint, env string, plan_code string, price_cents int,
        sub_status string, created_at {_TIME}, ended_at {_TIME},
        devices array<struct<serial: string, joined_at: {_TIME}, revoked_at: {_TIME}>>,
        partners array<struct<partner: string, removed_on: date>>""",
    # A sales order or shipment line, with denormalized header fields. Goods sold are recorded as negative values.
    "erp_lines": f"""
        erp_line_id bigint, transaction_id bigint, transaction_type string, created_from_id bigint,
        tran_date date, tran_status string, customer_code string, channel string,
        gl_account string, sku string, pack_size int, item_count int, gross_amount {_MONEY},
        units array<struct<serial: string, end_customer: string>>""",
    # Orders and their customer, nation and region dimensions.
    "orders": f"""
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate {_TIME}, o_orderpriority string""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[table])


def check_schema(
    actual: StructType, expected: StructType, dataset_name: str, exact: bool = True
) -> None:
    """Validate a schema, raising a single ``SchemaError`` that lists all mismatches. Extra columns are allowed.

    If ``exact`` is false, ignore differences in integer width, decimal precision and whether timestamps
    are UTC-adjusted.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != expected_type and (
            exact
            or _normalize_type_name(actual_type) != _normalize_type_name(expected_type)
        ):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(
            f"{dataset_name} does not fit its declared schema: {'; '.join(errors)}"
        )


def conform_to_schema(df: DataFrame, schema_ddl: str, dataset_name: str) -> DataFrame:
    """Validate a DataFrame against a DDL schema and select only the declared columns, in schema order."""
    expected = StructType.fromDDL(schema_ddl)
    check_schema(df.schema, expected, dataset_name)
    return df.select(*expected.names)


def _normalize_type_name(type_name: str) -> str:
    """Strip integer widths, decimal precisions and ``_ntz`` timestamp suffixes from a type name."""
    return re.sub(
        r"\b(tiny|small|big)(?=int\b)|(?<=decimal\()\d+|(?<=timestamp)_ntz",
        "",
        type_name,
    )
