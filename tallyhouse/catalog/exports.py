"""Flatten a reporting catalog's JSON exports into CSV reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import decode, literal, named_columns
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.sources.files import (
    ParsedDocuments,
    parse_documents,
    read_documents,
    write_csv,
)
from tallyhouse.sources.folders import truncate_lineage, new_scratch_dir
from tallyhouse.sources.tables import read_table, get_reference_sheet

DOCUMENT_SCHEMAS = {
    "catalog_model": """
        name string, project_name string,
        explores array<struct<name: string, fields: struct<dimensions: array<struct<name: string>>>>>""",
    "catalog_user": "id string, email string, is_disabled boolean",
    "catalog_content": "id string, name string, content_type string",
    "catalog_favorite": "user_id string, content_metadata_id string",
}
CONTENT_KINDS = {"dashboard": "dashboard", "homepage": "board", "look": "look"}


def read_sheet_documents(sheets: DataFrame, sheet_name: str) -> ParsedDocuments:
    """Parse the JSON documents in a catalog sheet's ``payload`` column."""
    return parse_documents(
        get_reference_sheet(sheets, sheet_name, "payload"), DOCUMENT_SCHEMAS[sheet_name]
    )


def flatten_dimensions(models: DataFrame, project: str) -> DataFrame:
    """Flatten a project's models to one row per model, explore and dimension."""
    explores = models.filter(f"project_name = {literal(project)}").selectExpr(
        "name", "explode(explores) AS explore"
    )
    return explores.selectExpr(
        "name AS model_name",
        "explore.name AS explore_name",
        "explode(explore.fields.dimensions.name) AS dimension_name",
    )


def get_favorite_names(
    users: DataFrame, contents: DataFrame, favorites: DataFrame
) -> DataFrame:
    """Return enabled users' favorites as distinct ``email``, ``content_kind`` and ``content_name`` rows."""
    enabled_users = (
        users.filter("email != '' AND is_disabled IS NOT TRUE")
        .selectExpr("id AS user_id", "email")
        .distinct()
    )
    content_lookup = contents.select(
        *named_columns(
            content_metadata_id="id",
            content_kind=decode("content_type", CONTENT_KINDS),
            content_name="name",
        )
    )
    user_favorites = skew_aware_join(
        favorites.distinct(), enabled_users, ["user_id"]
    ).select("email", "content_metadata_id")
    named_favorites = skew_aware_join(
        user_favorites, content_lookup.dropna().distinct(), ["content_metadata_id"]
    )
    return named_favorites.drop("content_metadata_id").distinct()


def catalog_dimensions_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    project: str = "warehouse",
    json_dir: str | None = None,
    separator: str | None = "\n",
) -> DataFrame:
    """Export all dimensions in a project's models as CSV to ``<output_dir>/dimensions``.

    Models are read from ``separator``-delimited documents in ``json_dir`` if given, otherwise from the catalog
    sheet. Malformed documents go to ``<output_dir>/unreadable_models``. Existing exports are never overwritten.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    if json_dir is None:
        models = read_sheet_documents(
            read_table(spark, data_dir, "reference_sheets"), "catalog_model"
        )
    else:
        models = read_documents(
            spark, json_dir, DOCUMENT_SCHEMAS["catalog_model"], separator
        )
    dimensions = flatten_dimensions(models.parsed, project)
    write_csv(dimensions, f"{output_dir}/dimensions")
    write_csv(models.unreadable, f"{output_dir}/unreadable_models")
    return dimensions


def favorites_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export enabled users' favorites as CSV to ``<output_dir>/favorites``, partitioned by ``content_kind``.

    Malformed documents go to ``<output_dir>/unreadable_favorites``. Existing exports are never overwritten.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    sheets = read_table(spark, data_dir, "reference_sheets")
    exports = {
        name: read_sheet_documents(sheets, name)
        for name in ("catalog_user", "catalog_content", "catalog_favorite")
    }
    favorite_names = truncate_lineage(
        get_favorite_names(*(export.parsed for export in exports.values()))
    )
    write_csv(favorite_names, f"{output_dir}/favorites", folders=["content_kind"])
    malformed = union_with_label(
        {name: export.unreadable for name, export in exports.items()}, "sheet"
    )
    write_csv(malformed, f"{output_dir}/unreadable_favorites")
    return favorite_names.groupBy("email", "content_kind").agg(
        *named_columns(
            content_names="sort_array(collect_list(content_name))",
            name_count="int(count(*))",
        )
    )
