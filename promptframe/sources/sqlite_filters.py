"""Translate Spark data source filters into SQLite conditions with identical semantics."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import datasource as filters

# SQLite limits the number of bind parameters per statement.
MAX_IN_LIST_VALUES = 1_000

_EQUALITY_OPERATORS = {filters.EqualTo: "=", filters.EqualNullSafe: "IS"}
_COMPARISON_OPERATORS = {
    filters.GreaterThan: ">",
    filters.GreaterThanOrEqual: ">=",
    filters.LessThan: "<",
    filters.LessThanOrEqual: "<=",
}
_NULL_PREDICATES = {filters.IsNull: "IS NULL", filters.IsNotNull: "IS NOT NULL"}
# Applied to the result of instr(), because SQLite's LIKE is case-insensitive.
_SUBSTRING_PREDICATES = {filters.StringStartsWith: "= 1", filters.StringContains: "> 0"}


class Condition(NamedTuple):
    """A parameterized SQL predicate with a ``?`` placeholder for each of its ``values``."""

    sql: str
    values: tuple = ()


def combine_conditions(conditions: list[Condition], operator: str) -> Condition:
    """Combine conditions with AND or OR. An empty list matches every row."""
    sql = f" {operator} ".join(f"({condition.sql})" for condition in conditions) or "1"
    return Condition(
        sql, tuple(value for condition in conditions for value in condition.values)
    )


def translate(
    spark_filter: filters.Filter, column_exprs: Mapping[str, str], is_utf8: bool
) -> Condition | None:
    """Return the SQLite condition for a filter, or None if it cannot be pushed down.

    Args:
        column_exprs: Maps each column name to a SQL expression for its values as Spark reads them.
        is_utf8: Whether the database sorts text by UTF-8 bytes, as Spark does.
    """
    if isinstance(spark_filter, filters.Not):
        inner = translate(spark_filter.child, column_exprs, is_utf8)
        return inner and Condition(f"NOT ({inner.sql})", inner.values)
    filter_type = type(spark_filter)
    column = column_exprs.get(spark_filter.attribute[0])
    if column is None:
        return None
    if filter_type in _NULL_PREDICATES:
        return Condition(f"{column} {_NULL_PREDICATES[filter_type]}")
    values = (
        tuple(spark_filter.value)
        if filter_type is filters.In
        else (spark_filter.value,)
    )
    if len(values) > MAX_IN_LIST_VALUES or not all(map(_can_bind, values)):
        return None
    if filter_type is filters.In:
        return Condition(f"{column} IN ({', '.join('?' * len(values))})", values)
    if filter_type in _SUBSTRING_PREDICATES and spark_filter.value:
        return Condition(
            f"instr({column}, ?) {_SUBSTRING_PREDICATES[filter_type]}", values
        )
    has_same_ordering = is_utf8 or not isinstance(spark_filter.value, str)
    operator = {
        **_EQUALITY_OPERATORS,
        **(_COMPARISON_OPERATORS if has_same_ordering else {}),
    }.get(filter_type)
    return operator and Condition(f"{column} {operator} ?", values)


def _can_bind(value: object) -> bool:
    """Check that a value is safe to bind. SQLite treats NaN as null; Spark sorts it above all numbers."""
    if isinstance(value, float):
        return not math.isnan(value)
    return isinstance(value, int | str | None)
