"""Extract trace numbers from free-text bank memos using an ordered list of rules."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import all_of, case, literal
from tallyhouse.functions.text import before, empty_to_null, strip_leading_zeros

_RULE_FIELDS = "marker string, until string, skip int, width int, remove string, prefix string, source string"


@dataclass(frozen=True)
class TraceRule:
    """Rule for extracting the trace number from a sender's memo format.

    The rule matches a line if its memo contains ``marker`` and the SQL condition ``when`` is true. The trace
    starts ``skip`` characters after the marker and runs for ``width`` characters, up to ``until``, or to the
    end. Matches of the regex ``remove`` are stripped and ``prefix`` is prepended. A rule without a marker
    may read a ``source`` column other than the memo. ``scope`` is an additional condition shared by a group of
    consecutive rules and evaluated only once per group.
    """

    marker: str = ""
    until: str | None = None
    skip: int = 0
    width: int | None = None
    remove: str | None = None
    prefix: str = ""
    source: str = "memo"
    when: str | None = None
    scope: str = "true"


def extract_traces(lines: DataFrame, rules: Sequence[TraceRule]) -> DataFrame:
    """Add ``rule_no``, the 1-based index of the first matching rule, and the ``trace`` that it extracts.

    Spaces, leading zeros and trailing '!' are stripped, and an empty trace becomes null. The rules are embedded
    as one constant array, so extraction uses a single expression regardless of the number of rules.
    """
    if not rules:
        raise ValueError("give at least one rule")
    rules_json = literal(json.dumps([asdict(rule) for rule in rules]))
    rule_expr = f"try_element_at(from_json({rules_json}, 'array<struct<{_RULE_FIELDS}>>'), rule_no)"
    source_columns = sorted({rule.source for rule in rules})
    source_expr = case(
        (f"_rule.source = {literal(column)}", column) for column in source_columns
    )
    start = "instr(_text, _rule.marker) + length(_rule.marker) + _rule.skip"
    steps = (
        f"substring(_text, {start}, coalesce(_rule.width, length(_text)))",
        f"if(_rule.until IS NULL, _text, {before('_text', '_rule.until')})",
        "concat(_rule.prefix, coalesce(regexp_replace(_text, _rule.remove, ''), _text))",
        "replace(_text, ' ', '')",
        empty_to_null(f"trim(TRAILING '!' FROM {strip_leading_zeros('_text')})"),
    )
    df = _with_first_matching_rule(lines, rules).selectExpr(
        "*", f"{rule_expr} AS _rule"
    )
    passthrough_columns = df.columns
    for text_expr in (source_expr, *steps):
        df = df.selectExpr(*passthrough_columns, f"{text_expr} AS _text")
    return df.drop("_rule").withColumnRenamed("_text", "trace")


def _with_first_matching_rule(
    lines: DataFrame, rules: Sequence[TraceRule]
) -> DataFrame:
    """Add ``rule_no``, the 1-based index of the first matching rule.

    Grouping rules by scope and making the memo non-nullable keep the generated code small enough for the JVM
    to compile.
    """

    def build_predicate(rule: TraceRule) -> str:
        has_marker = rule.marker and f"contains(_memo, {literal(rule.marker)})"
        return all_of(filter(None, (rule.when, has_marker)))

    scope_exprs = (
        case(
            [
                (
                    scope,
                    case(
                        (build_predicate(rule), str(rule_no))
                        for rule_no, rule in scoped_rules
                    ),
                )
            ]
        )
        for scope, scoped_rules in groupby(
            enumerate(rules, start=1), key=lambda indexed_rule: indexed_rule[1].scope
        )
    )
    with_memo = lines.selectExpr("*", "coalesce(memo, '') AS _memo")
    return with_memo.selectExpr(
        *lines.columns, f"coalesce({', '.join(scope_exprs)}) AS rule_no"
    )
