"""Sort and limit a query result, and add running totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tallyhouse.metrics.measures import RunningTotal
from tallyhouse.operators.ranking import running_total
from tallyhouse.sources.folders import truncate_lineage

# monotonically_increasing_id() stores the partition ID above the lower 33 bits.
_PARTITION_ID = "shiftright(_place, 33)"


def sort_and_limit(
    df: DataFrame,
    order: Mapping[str, bool],
    limit: int | None,
    running_totals: Mapping[str, RunningTotal],
) -> DataFrame:
    """Sort by columns, each mapped to whether it descends, keep the first ``limit`` rows, and add running figures.

    With a limit, each task passes on only its own first rows. Without one, the figures run within each sorted
    partition and are lifted by the totals of those before, so the result never has to fit one task.
    """
    if order:
        df = df.orderBy(
            *(
                (desc_nulls_last if descending else asc_nulls_last)(name)
                for name, descending in order.items()
            )
        )
    if limit is not None:
        df = df.limit(limit)
    if not running_totals:
        return df
    df = truncate_lineage(
        df.selectExpr("*", "monotonically_increasing_id() AS _place", "true AS _whole")
    )
    for name, measure in running_totals.items():
        value, data_type = (
            ("1", "int")
            if not measure.needs
            else (measure.needs[0], df.schema[measure.needs[0]].dataType)
        )
        with_total = running_total(
            df, ["_whole"], "_place", f"coalesce({value}, 0)", name, [_PARTITION_ID]
        )
        df = with_total.withColumn(name, col(name).cast(data_type))
    return df.orderBy("_place")
