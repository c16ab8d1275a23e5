"""Match rows using a cascade of progressively looser join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import inline_structs, struct_of
from tallyhouse.operators.joins import Tolerance, tolerance_semi_join, tolerance_join
from tallyhouse.operators.ranking import first_per_key

_ALWAYS_MATCH = Tolerance("0", "0", 1)


@dataclass(frozen=True)
class MatchStep:
    """A match rule: both key expressions must give the same non-null, non-empty string, and all tolerances must hold."""

    left: str
    right: str
    tolerances: tuple[Tolerance, ...] = ()


def match_cascade(
    left: DataFrame, right: DataFrame, left_id: str, steps: Sequence[MatchStep]
) -> DataFrame:
    """Join each left row to all right rows that match at its first successful step.

    The result has the columns of both sides, whose names must not overlap, plus a 1-based ``match_step``. A right
    row may match multiple left rows.

    Two joins are used regardless of the number of steps. A semi join evaluates all steps at once to find each
    left row's first matching step without producing pairs. An inner join then produces the pairs for that step only.
    """
    slots = range(max(len(step.tolerances) for step in steps))
    tolerances = [
        Tolerance(f"_left_{slot}", f"_right_{slot}", f"_limit_{slot}") for slot in slots
    ]
    keys = ["match_step", "_key", *(tolerance.limit for tolerance in tolerances)]

    def explode_steps(df: DataFrame, side: str) -> DataFrame:
        step_structs = []
        for step_number, step in enumerate(steps, start=1):
            fields = {"match_step": str(step_number), "_key": getattr(step, side)}
            for slot, tolerance in zip_longest(
                tolerances, step.tolerances, fillvalue=_ALWAYS_MATCH
            ):
                fields |= {
                    getattr(slot, side): getattr(tolerance, side),
                    slot.limit: str(tolerance.limit),
                }
            step_structs.append(struct_of(**fields))
        return df.selectExpr("*", inline_structs(step_structs)).filter("_key != ''")

    right_by_step = explode_steps(right, "right")
    matched_steps = tolerance_semi_join(
        explode_steps(left, "left"), right_by_step, keys, tolerances
    )
    first_matches = first_per_key(matched_steps, [left_id], ["match_step"])
    return tolerance_join(first_matches, right_by_step, keys, tolerances).select(
        *left.columns, *right.columns, "match_step"
    )
