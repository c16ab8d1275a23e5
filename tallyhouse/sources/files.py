"""I/O helpers for CSV and JSON files exchanged with users and external systems."""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.documents import is_json_object, parse_object
from tallyhouse.functions.expressions import named_columns

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "". Whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with headers to a new path, partitioned by the columns in ``folders``.

    Array and struct columns are serialized as JSON.
    """
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | StructType)
    ]
    df = df.withColumns({name: to_json(name) for name in nested_columns})
    df.write.options(**_CSV_DIALECT, lineSep="\n").partitionBy(*folders).csv(path)


def csv_options(
    line_ending: str | None = None, unreadable_column: str | None = None
) -> dict:
    """Build reader options for CSV with an explicit schema. A header that does not match fails the read.

    Malformed records also fail the read, unless ``unreadable_column`` names a corrupt-record column in the schema.
    If ``line_ending`` is omitted, it is detected per file.
    """
    options = {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False}
    if line_ending is not None:
        options["lineSep"] = line_ending
    # Spark reads any value equal to nullValue as null. Use a random sentinel that appears in no file so
    # empty strings stay distinct from nulls.
    options["nullValue"] = uuid4().hex
    if unreadable_column is None:
        return options | {"mode": "FAILFAST"}
    return options | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": unreadable_column,
    }


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on mismatched headers or malformed records."""
    return spark.read.schema(schema).options(**csv_options()).csv(path)


class ParsedDocuments(NamedTuple):
    """Parsed JSON documents, with one column per field, and the raw ``payload`` of malformed documents."""

    parsed: DataFrame
    unreadable: DataFrame


def parse_documents(payloads: DataFrame, schema: str) -> ParsedDocuments:
    """Deduplicate the ``payload`` column and parse it as JSON with the given schema."""
    payloads = payloads.select("payload").distinct()
    documents = payloads.select(
        *named_columns(document=parse_object("payload", schema))
    )
    return ParsedDocuments(
        parsed=documents.filter("document IS NOT NULL").select("document.*"),
        unreadable=payloads.filter(f"NOT {is_json_object('payload')}"),
    )


def read_documents(
    spark: SparkSession, path: str, schema: str, separator: str | None = "\n"
) -> ParsedDocuments:
    """Read JSON documents delimited by ``separator``, or one document per file if it is ``None``."""
    raw_df = spark.read.text(path, wholetext=separator is None, lineSep=separator)
    return parse_documents(raw_df.withColumnRenamed("value", "payload"), schema)
