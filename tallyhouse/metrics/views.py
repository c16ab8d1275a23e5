"""Model definitions: views, their fields, and the joins between them."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import Enum

from tallyhouse.functions.expressions import OrderedLabel
from tallyhouse.metrics.measures import Measure
from tallyhouse.parameters import resolve_choice


class Cardinality(Enum):
    """Join cardinality, as a pair of flags: whether a join key can repeat in the parent and in the joined view."""

    ONE_TO_ONE = (False, False)
    MANY_TO_ONE = (True, False)
    ONE_TO_MANY = (False, True)
    MANY_TO_MANY = (True, True)


@dataclass(frozen=True)
class View:
    """A table and its fields. Dimensions are SQL expressions over the table's columns, with an optional sort order.

    ``field_sets`` are named lists of table columns or model dimensions, used for drilling down into measures.
    """

    table: str
    primary_key: tuple[str, ...]
    dimensions: Mapping[str, str | OrderedLabel] = field(default_factory=dict)
    measures: Mapping[str, Measure] = field(default_factory=dict)
    field_sets: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for measure in self.measures.values():
            self.details_of(measure)

    @property
    def groupings(self) -> dict[str, str]:
        """The SQL expression of each dimension and each explicit sort key, by name."""
        ordered = {
            name: value
            for name, value in self.dimensions.items()
            if isinstance(value, OrderedLabel)
        }
        labels = {name: value.label for name, value in ordered.items()}
        return {
            **self.dimensions,
            **labels,
            **{sort_key_name(name): value.order for name, value in ordered.items()},
        }

    def details_of(self, measure: Measure) -> tuple[str, ...]:
        """Return the measure's drill-down fields: its field set, or the primary key if it has none."""
        return (
            resolve_choice("field set", measure.details, self.field_sets)
            if measure.details
            else self.primary_key
        )


@dataclass(frozen=True)
class ValidityRange:
    """A date range join condition. Rows of the ``periods`` table are valid from ``first`` to ``last``, inclusive.

    A null ``last`` is open-ended. Each row is joined to the rows of the other table whose ``day`` column falls in its
    range, and gains a column of the same name. If its view's primary key includes that column, the row is counted once
    per date; otherwise it is counted once overall.
    """

    periods: str
    day: str
    first: str = "start_date"
    last: str = "end_date"


@dataclass(frozen=True)
class Join:
    """A left join from ``parent`` to ``view``. ``on`` maps the parent's join keys to the view's.

    ``during`` adds a validity range, which can be on either side. ``no_orphans`` declares that every row of the view
    has a match in the parent, which avoids reading the parent to check.
    """

    parent: str
    view: View
    on: Mapping[str, str]
    cardinality: Cardinality
    during: ValidityRange | None = None
    no_orphans: bool = False

    def __post_init__(self) -> None:
        if self.during and self.during.periods not in (self.parent, self.view.table):
            raise ValueError(
                f"{self.during.periods} is not a side of the join of {self.view.table}"
            )
        if not self.on and not self.during:
            raise ValueError(
                f"the join of {self.view.table} needs keys or a validity range"
            )


@dataclass(frozen=True)
class JoinEdge:
    """A directed edge from one view of a join to ``other``. ``on`` maps that view's join keys to the other's."""

    join: Join
    other: View
    on: Mapping[str, str]
    to_many: bool

    @property
    def towards_root(self) -> bool:
        """Whether the other view is the parent."""
        return self.other is not self.join.view


@dataclass(frozen=True)
class JoinTree:
    """A tree of views, each joined to the root or to a previously joined view."""

    root: View
    joins: tuple[Join, ...] = ()

    def __post_init__(self) -> None:
        tables = [self.root.table]
        for join in self.joins:
            if join.parent not in tables or join.view.table in tables:
                raise ValueError(
                    f"{join.view.table} must be joined once, to a view that is already in the model"
                )
            tables.append(join.view.table)
        for edge in (edge for view in self.views for edge in self.links(view)):
            if not edge.to_many and not set(edge.other.primary_key) <= set(
                edge.on.values()
            ):
                raise ValueError(
                    f"a join to one row of {edge.other.table} must use its primary key"
                )

    @property
    def views(self) -> list[View]:
        """The root and every joined view."""
        return [self.root, *(join.view for join in self.joins)]

    def links(self, view: View) -> Iterator[JoinEdge]:
        """Yield an outgoing edge for each join that involves ``view``."""
        for join in self.joins:
            many_parents, many_children = join.cardinality.value
            on = {
                **join.on,
                **({join.during.day: join.during.day} if join.during else {}),
            }
            if join.parent == view.table:
                other, to_many = join.view, many_children
            elif join.view is view:
                other = next(
                    candidate
                    for candidate in self.views
                    if candidate.table == join.parent
                )
                to_many = many_parents
                on = {child_key: parent_key for parent_key, child_key in on.items()}
            else:
                continue
            # An edge to a view of periods is always to-many: periods are exploded by date and may overlap.
            yield JoinEdge(join, other, on, to_many or bool(self.days_of(other)))

    def days_of(self, view: View) -> set[str]:
        """Return the date columns that validity range joins add to ``view``."""
        return {
            join.during.day
            for join in self.joins
            if join.during and join.during.periods == view.table
        }

    def groupings_beyond(self, view: View, previous_view: View) -> set[str]:
        """Return the grouping names of ``view`` and all views reachable from it, except through ``previous_view``."""
        next_views = (
            edge.other for edge in self.links(view) if edge.other is not previous_view
        )
        return set(view.groupings).union(
            *(self.groupings_beyond(other, view) for other in next_views)
        )

    def reaches_root(self, view: View) -> bool:
        """Return whether every join on the path from ``view`` to the root declares ``no_orphans``."""
        parent_edges = (edge for edge in self.links(view) if edge.towards_root)
        return all(
            edge.join.no_orphans and self.reaches_root(edge.other)
            for edge in parent_edges
        )


def sort_key_name(dimension: str) -> str:
    """Return the name of the sort key column for a dimension with an explicit sort order."""
    return f"_order_of_{dimension}"
