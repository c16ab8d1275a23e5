"""Fan-out-safe joins that apply a query's dimensions and filters to the rows of one view.

Joined tables are never flattened into one row set, where a to-many join would double-count rows. The other views
contribute only their dimensions, deduplicated before the join. With subtotals, deduplication runs per grouping set,
so an order paid by two methods appears in both groups but is counted only once in their total.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import named_columns
from tallyhouse.metrics.filters import Filter
from tallyhouse.metrics.views import JoinTree, JoinEdge, View
from tallyhouse.operators.grouping import (
    GROUPING_SET_MASK,
    explode_grouping_sets,
    group_by_sets,
)
from tallyhouse.operators.intervals import join_dates_in_periods
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.pruning import prune_months_for_join, filter_with_pruning
from tallyhouse.sources.tables import Tables

Sources = Tables | Mapping[str, DataFrame]


def slot(dimension: str) -> str:
    """Return a dimension's internal column alias, prefixed to avoid collisions with source columns."""
    return f"_by_{dimension}"


@dataclass(frozen=True)
class Selection:
    """A filtered selection of rows, to be aggregated by each grouping set in ``sets``.

    ``cells`` is an optional materialized DataFrame of dimension values, with columns named by ``slot``.
    When given, only rows that match one of its combinations are selected.
    """

    tree: JoinTree
    sources: Sources
    sets: Sequence[Sequence[str]]
    filters: Mapping[str, Filter]
    cells: DataFrame | None = None

    def aggregated(
        self, view: View, columns: Sequence[str] = (), /, **aggregates: str
    ) -> DataFrame:
        """Aggregate the view's rows by the dimensions of each grouping set, plus any extra source ``columns``."""
        dedup_keys = (
            () if self.tree.days_of(view) <= set(view.primary_key) else view.primary_key
        )
        grouping_sets = [
            [*map(slot, grouping_set), *columns] for grouping_set in self.sets
        ]
        return explode_grouping_sets(
            group_by_sets(self.rows(view), grouping_sets, dedup_keys, **aggregates),
            len(grouping_sets),
        )

    def rows(
        self, view: View, from_view: View | None = None, filter_to_cells: bool = True
    ) -> DataFrame:
        """Return the view's rows, once for each combination of dimension values they belong to.

        Each view on the join path is first filtered to ``cells`` with a semi join. This is skipped for a left-joined
        view if any cell selects unmatched rows, because rows whose match was filtered out would also look unmatched.
        """
        groupings = view.groupings
        df = self._filtered(view).select(
            "*",
            *named_columns(
                **{slot(name): groupings[name] for name in self._among(groupings)}
            ),
        )
        filter_to_cells = filter_to_cells and self.cells is not None
        df = self._in_cells(df, df.columns) if filter_to_cells else df
        for edge in self.tree.links(view):
            if edge.other is from_view:
                continue
            dimension_cols = list(
                map(slot, self._among(self.tree.groupings_beyond(edge.other, view)))
            )
            is_filtered = self._is_filtered(edge, view)
            if not (
                dimension_cols
                or is_filtered
                or edge.towards_root
                and not self.tree.reaches_root(view)
            ):
                continue
            must_match = (
                edge.towards_root
                or is_filtered
                or filter_to_cells
                and self._all_cells_need(dimension_cols)
            )
            right_df = self._lent(
                self.rows(edge.other, view, filter_to_cells and must_match),
                edge,
                dimension_cols,
            )
            df = prune_months_for_join(df, right_df) if is_filtered else df
            df = _join_within_sets(
                df, right_df, list(edge.on), "inner" if must_match else "left"
            )
            df = self._in_cells(df, dimension_cols) if filter_to_cells else df
        return df

    def _among(self, groupings: Mapping[str, str] | set[str]) -> list[str]:
        return [name for name in dict.fromkeys(chain(*self.sets)) if name in groupings]

    def _is_filtered(self, edge: JoinEdge, view: View) -> bool:
        return not self.tree.groupings_beyond(edge.other, view).isdisjoint(self.filters)

    def _filtered(self, view: View) -> DataFrame:
        """Apply the view's own filters to its table. Validity periods join only to the other view's filtered dates."""
        df = self.sources[view.table]
        groupings = view.groupings
        for edge in self.tree.links(view):
            if (validity := edge.join.during) and validity.periods == view.table:
                dates_df = self._filtered(edge.other).select(*named_columns(**edge.on))
                join_keys = [key for key in edge.on if key != validity.day]
                is_optional = not (edge.towards_root or self._is_filtered(edge, view))
                df = join_dates_in_periods(
                    df,
                    dates_df,
                    join_keys,
                    validity.day,
                    validity.first,
                    validity.last,
                    is_optional,
                )
        return filter_with_pruning(
            df,
            [
                filter_fn(f"({groupings[name]})")
                for name, filter_fn in self.filters.items()
                if name in groupings
            ],
        )

    def _lent(
        self, right_df: DataFrame, edge: JoinEdge, dimension_cols: Sequence[str]
    ) -> DataFrame:
        """Project the right side of a join to its join keys and dimensions, deduplicated per grouping set."""
        right_df = right_df.select(
            *named_columns(**edge.on),
            *dimension_cols,
            *({GROUPING_SET_MASK} & set(right_df.columns)),
        )
        if not edge.to_many:
            return right_df
        grouping_sets = [
            [
                *edge.on,
                *(name for name in dimension_cols if name in map(slot, grouping_set)),
            ]
            for grouping_set in self.sets
        ]
        return (
            right_df.distinct()
            if all(cols == right_df.columns for cols in grouping_sets)
            else group_by_sets(right_df, grouping_sets)
        )

    def _in_cells(self, df: DataFrame, new_columns: Sequence[str]) -> DataFrame:
        """Semi join to ``cells`` on the shared dimension columns, if ``new_columns`` includes any of them."""
        if set(new_columns).isdisjoint(self.cells.columns):
            return df
        join_keys = [name for name in self.cells.columns if name in df.columns]
        return skew_aware_join(
            df,
            self.cells.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            nulls_match=True,
        )

    def _all_cells_need(self, dimension_cols: Sequence[str]) -> bool:
        """Return whether every cell is non-null in at least one of these columns, so none selects unmatched rows."""
        shared_cols = [name for name in dimension_cols if name in self.cells.columns]
        return (
            bool(shared_cols)
            and self.cells.filter(
                " AND ".join(f"{name} IS NULL" for name in shared_cols)
            ).isEmpty()
        )


def _join_within_sets(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two DataFrames and intersect their grouping set bitmasks."""
    if GROUPING_SET_MASK not in right_df.columns:
        return skew_aware_join(left_df, right_df, keys, how)
    combined_mask = f"{GROUPING_SET_MASK if GROUPING_SET_MASK in left_df.columns else '-1L'} & coalesce(_partner_sets, -1L)"
    joined_df = skew_aware_join(
        left_df,
        right_df.withColumnRenamed(GROUPING_SET_MASK, "_partner_sets"),
        keys,
        how,
    )
    return joined_df.withColumn(GROUPING_SET_MASK, expr(combined_mask)).drop(
        "_partner_sets"
    )
