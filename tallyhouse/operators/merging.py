"""Merge inserts, updates and deletes into a keyed table using a single join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import case, first_matching_label, named_columns


def merge_rows(
    stored: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    delete_when: str,
    update_when: str,
    updates: Mapping[str, str],
) -> DataFrame:
    """Return every stored or new row with its merged values and an ``action``: inserted, deleted, updated or kept.

    Keys must be unique and non-null on both sides. Conditions and updates reference columns as ``stored.x`` and
    ``source.x``. A source row that matches ``delete_when`` is never inserted, and a stored row that is missing
    from the source is kept.
    """
    joined = (
        stored.selectExpr("*", "true AS _is_stored")
        .alias("stored")
        .join(
            source.selectExpr("*", "true AS _in_source").alias("source"),
            list(keys),
            "full",
        )
    )
    action = first_matching_label(
        {
            "deleted": f"_in_source AND ({delete_when})",
            "inserted": "_is_stored IS NULL",
            "updated": f"_in_source AND ({update_when})",
        },
        otherwise="kept",
    )
    values = {}
    for column in stored.columns:
        if column not in keys:
            update_branches = (
                [(f"{action} = 'updated'", updates[column])]
                if column in updates
                else []
            )
            values[column] = case(
                [("_is_stored IS NULL", f"source.{column}"), *update_branches],
                f"stored.{column}",
            )
    return joined.filter(f"_is_stored OR {action} = 'inserted'").select(
        *keys, *named_columns(**values, action=action)
    )


def count_actions(merged: DataFrame) -> dict[str, int]:
    """Count the rows per action in the output of :func:`merge_rows`."""
    counts = {
        action: f"count_if(action = '{action}')"
        for action in ("inserted", "deleted", "updated", "kept")
    }
    return merged.agg(*named_columns(**counts)).first().asDict()
