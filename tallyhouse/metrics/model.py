"""Semantic model: dimensions, measures and joins are declared once and queried by name.

Each view's measures are aggregated over that view's own rows, so join fan-out never double-counts. Multiple grains,
subtotals and pivot cells are computed as grouping sets in a single pass over those rows. Totals are never summed
from other groups, which keeps distinct counts, averages and ratios correct at every level.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from graphlib import TopologicalSorter
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.expressions import OrderedLabel, all_of, decode, named_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.metrics.filters import Filter
from tallyhouse.metrics.joining import Selection, Sources, slot
from tallyhouse.metrics.measures import (
    AnyMeasure,
    DerivedMeasure,
    Measure,
    RunningTotal,
    ShareOfTotal,
)
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.sorting import sort_and_limit
from tallyhouse.metrics.views import Join, JoinTree, View, sort_key_name
from tallyhouse.operators.grouping import GROUPING_SET_ID, is_grouped_by
from tallyhouse.operators.stacking import union_by_name, union_with_label
from tallyhouse.parameters import resolve_choice, resolve_choices
from tallyhouse.sources.folders import truncate_lineage

Filters = Mapping[str, Filter | None] | None


@dataclass(frozen=True)
class Model(JoinTree):
    """A root view with a join tree. ``default_filters`` apply to dimensions that a query does not filter."""

    derived: Mapping[str, DerivedMeasure | ShareOfTotal | RunningTotal] = field(
        default_factory=dict
    )
    default_filters: Mapping[str, Filter] = field(default_factory=dict)
    hidden: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        super().__post_init__()
        names = [
            *self.derived,
            *(
                name
                for view in self.views
                for name in (*view.dimensions, *view.measures)
            ),
        ]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(f"fields are declared twice: {', '.join(duplicates)}")

    @property
    def dimensions(self) -> dict[str, str | OrderedLabel]:
        """The dimensions available to queries."""
        return {
            name: sql
            for view in self.views
            for name, sql in view.dimensions.items()
            if name not in self.hidden
        }

    @property
    def measures(self) -> dict[str, AnyMeasure]:
        """The measures available to queries."""
        return {
            name: measure
            for name, measure in self._all_measures.items()
            if name not in self.hidden
        }

    def extend(
        self,
        joins: Sequence[Join] = (),
        derived: (
            Mapping[str, DerivedMeasure | ShareOfTotal | RunningTotal] | None
        ) = None,
        default_filters: Mapping[str, Filter] | None = None,
        hide: Sequence[str] = (),
    ) -> "Model":
        """Return a copy of this model with additional joins, derived measures, default filters or hidden fields."""
        return replace(
            self,
            joins=(*self.joins, *joins),
            derived={**self.derived, **(derived or {})},
            default_filters={**self.default_filters, **(default_filters or {})},
            hidden=self.hidden | set(hide),
        )

    def query(
        self,
        sources: Sources,
        dimensions: Sequence[str],
        measures: Sequence[str],
        filters: Filters = None,
        sort: Sequence[str] = (),
        limit: int | None = None,
        subtotals: bool = False,
        pivot: Pivot | None = None,
        having: Mapping[str, Filter] | None = None,
    ) -> DataFrame:
        """Return one row per combination of dimension values, reading only the tables the query needs.

        A filter of ``None`` disables that dimension's default filter. ``sort`` accepts the query's dimensions or any
        measures, prefixed with ``-`` for descending order. Nulls sort last, and the dimensions break ties.
        ``limit`` only drops rows and never changes values. Each measure column stores its display format as metadata.

        ``subtotals`` adds a rollup over the dimensions, including the grand total. ``depth`` is the number of
        dimensions a row is grouped by, which distinguishes a subtotal from a group with null keys. Subtotals sort
        after their detail rows.

        ``having`` filters groups by measure values, whether or not those measures are selected. Subtotals and shares
        are computed before this filter, while the limit and running totals are applied after it.
        """
        pivot_dimensions = [pivot.dimension] if pivot else []
        active_filters, selected_measures = self._tests(
            [*dimensions, *pivot_dimensions], filters
        ), resolve_choices("measure", measures, self.measures)
        running_totals = {
            name: measure
            for name, measure in selected_measures.items()
            if isinstance(measure, RunningTotal)
        }
        if set(pivot_dimensions) & set(dimensions):
            raise ValueError(f"{pivot.dimension} cannot run both down and across")
        if running_totals and subtotals:
            raise ValueError(
                "a running figure would count the subtotals along with their parts"
            )
        sort_order = (
            self._order(dimensions, sort)
            if sort or running_totals or limit is not None
            else {}
        )
        pivot_measure_names = (
            (
                pivot.measures
                or [name for name in selected_measures if name not in running_totals]
            )
            if pivot
            else ()
        )
        pivot_measures = resolve_choices(
            "measure to pivot", pivot_measure_names, self._unordered_measures
        )
        having_measures = resolve_choices(
            "measure to filter", list(having or {}), self._unordered_measures
        )
        required_measures = self._with_needs(
            [
                *measures,
                *pivot_measures,
                *having_measures,
                *(name for name in sort_order if name in self.measures),
            ]
        )

        depths = range(0 if subtotals else len(dimensions), len(dimensions) + 1)
        grouping_sets = [
            self._with_orders(dimensions[:depth]) if sort_order else dimensions[:depth]
            for depth in depths
        ]
        keys = ["_depth", *grouping_sets[-1]]
        grouping_sets += [
            [*grouping_set, *self._with_orders(pivot_dimensions)]
            for grouping_set in grouping_sets
            if pivot
        ]
        df = self._grouped(sources, grouping_sets, required_measures, active_filters)
        df = df.withColumn(
            "_depth", expr(f"{depths[0]} + {GROUPING_SET_ID} % {len(depths)}")
        )
        if pivot:
            total_cols = [
                name for name in required_measures if name not in running_totals
            ]
            df, added_measures = pivot.spread(
                df,
                keys,
                f"({GROUPING_SET_ID} >= {len(depths)})",
                total_cols,
                pivot_measures,
            )
            selected_measures |= added_measures
        if having:
            df = df.filter(
                f"_depth < {len(dimensions)} OR {all_of(filter_fn(name) for name, filter_fn in having.items())}"
            )
        if sort_order:
            df = df.withColumns(
                {
                    _total_flag_name(name): col("_depth") <= index
                    for index, name in enumerate(dimensions)
                }
            )
        df = sort_and_limit(df, sort_order, limit, running_totals)
        return _with_format_metadata(
            df,
            [*(named_columns(depth="_depth") if subtotals else ()), *dimensions],
            selected_measures,
        )

    def query_sets(
        self,
        sources: Sources,
        grouping_sets: Mapping[str, Sequence[str]],
        measures: Sequence[str],
        filters: Filters = None,
    ) -> DataFrame:
        """Compute the same measures for several named grouping sets in a single pass.

        The ``request`` column holds each row's grouping set name. Dimensions outside that set are null.
        """
        dimensions = list(dict.fromkeys(chain(*grouping_sets.values())))
        active_filters = self._tests(dimensions, filters)
        selected_measures = resolve_choices(
            "measure", measures, self._unordered_measures
        )
        df = self._grouped(
            sources,
            list(grouping_sets.values()),
            self._with_needs(measures),
            active_filters,
        )
        return _with_format_metadata(
            df,
            [
                *named_columns(
                    request=decode(GROUPING_SET_ID, dict(enumerate(grouping_sets)))
                ),
                *dimensions,
            ],
            selected_measures,
        )

    def rows(
        self, sources: Sources, fields: Sequence[str], filters: Filters = None
    ) -> DataFrame:
        """Return the root view's filtered, unaggregated rows with the given source columns or model dimensions."""
        columns, dimensions = self._split_fields(sources, self.root, fields)
        df = Selection(
            self, sources, [dimensions], self._tests(dimensions, filters)
        ).rows(self.root)
        return df.select(
            *named_columns(
                **{name: name if name in columns else slot(name) for name in fields}
            )
        )

    def drill(
        self,
        sources: Sources,
        cells_df: DataFrame,
        measures: Sequence[str],
        filters: Filters = None,
    ) -> DataFrame:
        """Drill through from report cells to their detail rows, using the report's joins and ``filters``.

        The dimension columns of ``cells_df`` identify the cells, and are matched null-safely. For a subtotal, omit
        the rolled-up dimensions. The result has one row per ``measure_name``, cell and combination of the measure's
        detail fields, with the measure's value for that row as ``contribution``. For sums and counts, contributions
        add up to the cell value. A derived measure is expanded into its base measures.
        """
        dimensions = [name for name in cells_df.columns if name in self.dimensions]
        active_filters = self._tests(dimensions, filters)
        required_measures = self._with_needs(
            list(resolve_choices("measure", measures, self._unordered_measures))
        )
        dimension_cols = named_columns(**{slot(name): name for name in dimensions})
        cell_keys_df = (
            truncate_lineage(cells_df.select(*dimension_cols).distinct())
            if dimensions
            else None
        )

        def get_detail_rows(view: View, measure: Measure) -> DataFrame:
            detail_fields = [
                name for name in view.details_of(measure) if name not in dimensions
            ]
            columns, detail_dimensions = self._split_fields(
                sources, view, detail_fields
            )
            aggregated_df = Selection(
                self,
                sources,
                [[*dimensions, *detail_dimensions]],
                active_filters,
                cell_keys_df,
            ).aggregated(
                view,
                columns,
                _value=measure.aggregate,
                _counts=f"any({measure.where or 'true'})",
            )
            return aggregated_df.filter("_counts").select(
                *named_columns(
                    **{
                        name: name if name in columns else slot(name)
                        for name in (*dimensions, *detail_fields)
                    },
                    contribution=f"double(coalesce(_value, {measure.empty}))",
                )
            )

        view_by_measure = {name: view for view in self.views for name in view.measures}
        base_measure_names = [
            name
            for name in dict.fromkeys([*measures, *required_measures])
            if name in view_by_measure
        ]
        df = union_with_label(
            {
                name: get_detail_rows(view_by_measure[name], required_measures[name])
                for name in base_measure_names
            },
            "measure_name",
        )
        df = df.select(
            *dimensions, *df.drop(*dimensions, "contribution").columns, "contribution"
        )
        return df.filter("false") if cell_keys_df is None and cells_df.isEmpty() else df

    @property
    def _all_measures(self) -> dict[str, AnyMeasure]:
        return {
            name: measure
            for view in self.views
            for name, measure in view.measures.items()
        } | dict(self.derived)

    @property
    def _unordered_measures(self) -> dict[str, AnyMeasure]:
        return {
            name: measure
            for name, measure in self.measures.items()
            if not isinstance(measure, RunningTotal)
        }

    def _tests(self, dimensions: Iterable[str], filters: Filters) -> dict[str, Filter]:
        """Validate a query's dimensions and filters, and return the active filters, including defaults."""
        resolve_choices("dimension", [*dimensions, *(filters or {})], self.dimensions)
        return {
            name: filter_fn
            for name, filter_fn in {**self.default_filters, **(filters or {})}.items()
            if filter_fn
        }

    def _split_fields(
        self, sources: Sources, view: View, fields: Sequence[str]
    ) -> tuple[list[str], list[str]]:
        """Split ``fields`` into source columns of the view's table and model dimensions."""
        source_cols = {*sources[view.table].columns, *self.days_of(view)} - set(
            view.dimensions
        )
        dimensions = resolve_choices(
            "field",
            (name for name in fields if name not in source_cols),
            self.dimensions,
        )
        return [name for name in fields if name in source_cols], list(dimensions)

    def _with_orders(self, dimensions: Sequence[str]) -> list[str]:
        return [
            *dimensions,
            *(
                sort_key_name(name)
                for name in dimensions
                if isinstance(self.dimensions[name], OrderedLabel)
            ),
        ]

    def _with_needs(self, names: Sequence[str]) -> dict[str, AnyMeasure]:
        """Return the named measures and their transitive dependencies in topological order."""
        all_measures = self._all_measures
        dependencies = {}
        queue = list(names)
        while queue:
            name = queue.pop(0)
            dependencies[name] = getattr(
                resolve_choice("measure", name, all_measures), "needs", ()
            )
            queue += [
                dependency
                for dependency in dependencies[name]
                if dependency not in dependencies
            ]
        return {
            name: all_measures[name]
            for name in TopologicalSorter(dependencies).static_order()
        }

    def _order(self, dimensions: Sequence[str], sort: Sequence[str]) -> dict[str, bool]:
        """Return a deterministic sort order, mapping each column name to whether it sorts descending."""
        sortable_cols = {name: name for name in self._unordered_measures}
        sortable_cols |= {name: self._with_orders([name])[-1] for name in dimensions}
        sort_order: dict[str, bool] = {}
        for sort_field in (*sort, *dimensions):
            if (name := sort_field.removeprefix("-")) in dimensions:
                sort_order.setdefault(_total_flag_name(name), False)
            sort_order.setdefault(
                resolve_choice("sort field", name, sortable_cols),
                sort_field.startswith("-"),
            )
        return sort_order

    def _grouped(
        self,
        sources: Sources,
        grouping_sets: Sequence[Sequence[str]],
        required_measures: Mapping[str, AnyMeasure],
        filters: Mapping[str, Filter],
    ) -> DataFrame:
        """Aggregate by every grouping set, computing the measures that do not depend on the result's sort order."""
        selection = Selection(self, sources, grouping_sets, filters)
        dimensions = list(dict.fromkeys(chain(*grouping_sets)))
        view_dfs = []
        for view in self.views:
            aggregates = {
                name: view.measures[name].aggregate
                for name in required_measures
                if name in view.measures
            }
            if aggregates or view is self.root:
                view_dfs.append(
                    selection.aggregated(view, _rows="count(*)", **aggregates)
                )
        base_measures = {
            name: measure
            for name, measure in required_measures.items()
            if isinstance(measure, Measure)
        }
        df = union_by_name(view_dfs)
        if len(view_dfs) > 1:
            df = df.groupBy(GROUPING_SET_ID, *map(slot, dimensions)).agg(
                *named_columns(**{name: f"max({name})" for name in base_measures})
            )
        df = df.select(
            GROUPING_SET_ID,
            *named_columns(
                **{name: slot(name) for name in dimensions},
                **{
                    name: f"coalesce({name}, {measure.empty})"
                    for name, measure in base_measures.items()
                },
            ),
        )
        for name, measure in required_measures.items():
            if isinstance(measure, DerivedMeasure):
                df = df.select(
                    "*",
                    *named_columns(
                        **{
                            name: _derived_measure_sql(
                                measure, dimensions, grouping_sets
                            )
                        }
                    ),
                )
            elif isinstance(measure, ShareOfTotal):
                df = _with_share(truncate_lineage(df), name, *measure.needs)
        return df


def _with_format_metadata(
    df: DataFrame, keys: Sequence, measures: Mapping[str, AnyMeasure]
) -> DataFrame:
    measure_cols = (
        col(name).alias(name, metadata={"format": measure.format})
        for name, measure in measures.items()
    )
    return df.select(*keys, *measure_cols)


def _total_flag_name(dimension: str) -> str:
    return f"_is_total_of_{dimension}"


def _with_share(df: DataFrame, share_col: str, measure_col: str) -> DataFrame:
    totals_df = df.groupBy(GROUPING_SET_ID).agg(
        *named_columns(whole=f"sum({measure_col})")
    )
    totals_by_set = totals_df.selectExpr(
        f"map_from_entries(collect_list(struct({GROUPING_SET_ID}, whole)))"
    ).scalar()
    return df.withColumn(share_col, totals_by_set).withColumn(
        share_col, expr(ratio(measure_col, f"{share_col}[{GROUPING_SET_ID}]"))
    )


def _derived_measure_sql(
    measure: DerivedMeasure,
    dimensions: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
) -> str:
    expression = measure.expression
    if measure.along is not None:
        if measure.along not in dimensions:
            raise ValueError(
                f"a measure that runs along {measure.along} needs that dimension in the request"
            )
        partition_cols = (
            name
            for name in dimensions
            if name not in (measure.along, sort_key_name(measure.along))
        )
        expression = expression.format(
            window=f"PARTITION BY {', '.join([GROUPING_SET_ID, *partition_cols])} ORDER BY {measure.along}"
        )
    conditions = [
        f"NOT {is_grouped_by(name, grouping_sets)} OR {condition}"
        for name, condition in measure.only_if.items()
        if name in dimensions
    ]
    return f"if({all_of(conditions)}, {expression}, NULL)" if conditions else expression
