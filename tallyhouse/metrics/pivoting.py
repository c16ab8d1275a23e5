"""Pivot a query result on one dimension."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import Value, literal, named_columns
from tallyhouse.metrics.measures import AnyMeasure
from tallyhouse.metrics.views import sort_key_name
from tallyhouse.sources.folders import truncate_lineage


@dataclass(frozen=True)
class Pivot:
    """A pivot that adds a ``<measure>_<value>`` column for each combination of ``measures`` and dimension ``values``.

    ``measures`` defaults to all requested measures. ``values`` defaults to the dimension's distinct values in sort
    order, in which case there may be at most ``spark.sql.pivotMaxValues``. The original measure columns are kept as
    totals over all values, including those not pivoted. Empty cells are 0 for counts and null for other measures.
    """

    dimension: str
    values: Sequence[Value] | None = None
    measures: Sequence[str] = ()

    def spread(
        self,
        df: DataFrame,
        keys: Sequence[str],
        is_cell: str,
        total_columns: Sequence[str],
        measures: Mapping[str, AnyMeasure],
    ) -> tuple[DataFrame, dict[str, AnyMeasure]]:
        """Pivot each key's total row and per-value rows into a single row.

        Return the pivoted DataFrame and a mapping from each new column to its measure.
        """
        values = self.values
        if values is None:
            df = truncate_lineage(df)
            values = self._occurring(df.filter(is_cell))
        aggregates = {
            name: f"max({name}) FILTER (WHERE NOT {is_cell})" for name in total_columns
        }
        measure_by_column = {}
        used_names = {name.lower() for name in df.columns}
        for name, measure in measures.items():
            for value in values:
                column = re.sub(
                    r"\W+", "_", f"{name}_{'null' if value is None else value}"
                )
                while column.lower() in used_names:
                    column += "_"
                used_names.add(column.lower())
                cell_expr = f"max({name}) FILTER (WHERE {is_cell} AND {self.dimension} <=> {literal(value)})"
                aggregates[column], measure_by_column[column] = (
                    f"coalesce({cell_expr}, {getattr(measure, 'absent', 'NULL')})",
                    measure,
                )
        return df.groupBy(*keys).agg(*named_columns(**aggregates)), measure_by_column

    def _occurring(self, cells: DataFrame) -> list[Value]:
        max_values = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        sort_columns = [
            name
            for name in (sort_key_name(self.dimension), self.dimension)
            if name in cells.columns
        ]
        values = [
            row[-1]
            for row in cells.select(*sort_columns)
            .distinct()
            .orderBy(*sort_columns)
            .limit(max_values + 1)
            .collect()
        ]
        if len(values) > max_values:
            raise ValueError(
                f"{self.dimension} has more than {max_values} values; name those to be shown"
            )
        return values
