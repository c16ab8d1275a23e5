"""Builders for small test source tables. Rows are dicts, and omitted columns default to null."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plans.store import Store
from tallyhouse.sources.schemas import SCHEMAS


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema. Dates, timestamps and decimals may be given as strings."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(
            schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
        ),
        schema,
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named source table."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of a source table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(StructType.fromDDL(SCHEMAS[table_name]), rows), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_claim(
    order_id: int, completed_at: str | None = "2018-04-10", **overrides
) -> dict:
    """Build an insurance-billed order row with its own invoice."""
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
        "plan_type": "t",
        "plan_name": "n",
        "created_at": "2018-01-01",
        "completed_at": completed_at,
        "total_charges": 1000,
        "item_amount": 150,
    } | overrides


def make_booked_entries(*entries: tuple) -> list[dict]:
    """Build an order's booked revenue entries from ``(revenue_type, revenue[, rec_date])`` tuples."""
    return [
        entry
        and dict(zip(("revenue_type", "revenue", "rec_date"), (*entry, "2018-04-10")))
        for entry in entries
    ]


def inject_commit_failure(monkeypatch, table_name: str, after_commit: bool) -> None:
    """Make the run fail immediately before or after committing to the given table."""
    original_add = Store.add

    def failing_add(store, name, *args, **kwargs):
        if name != table_name or after_commit:
            original_add(store, name, *args, **kwargs)
        if name == table_name:
            raise InterruptedError("stopped")

    monkeypatch.setattr(Store, "add", failing_add)


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(arrow_schema)) for row in rows], arrow_schema
    )


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(item, data_type.field(name).type)
            for name, item in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value
