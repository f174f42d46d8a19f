"""Named aggregates over warehouse tables, shared by reports and quality gates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from orderlens.frames import count_by_key, outer_join_aggregates
from orderlens.keys import find_duplicate_candidates


@dataclass(frozen=True)
class Measure:
    """A named aggregate over a single table.

    Attributes:
        value: the aggregate expression, as a SQL string or a function that returns a Column.
        per: if set, the input is pre-aggregated by these columns into one row per key, with a ``row_cnt`` column.
        of_repeats: whether the aggregate depends only on duplicate ``per`` keys, so unique keys can be filtered out.
    """

    name: str
    table: str
    value: str | Callable[[], Column]
    per: tuple[str, ...] = ()
    of_repeats: bool = False

    def column(self) -> Column:
        """Return the aggregate expression aliased to the measure's name."""
        return (
            expr(self.value) if isinstance(self.value, str) else self.value()
        ).alias(self.name)

    def named(self, name: str) -> Measure:
        """Return a copy of this measure with a new name."""
        return replace(self, name=name)


def group_measures_by_scan(measures: Iterable[Measure]) -> list[tuple[Measure, ...]]:
    """Group measures that can be computed in a single table scan."""
    measures_by_scan = defaultdict(list)
    for measure in measures:
        measures_by_scan[measure.table, measure.per].append(measure)
    return [tuple(group) for group in measures_by_scan.values()]


def aggregate(
    df: DataFrame, measures: Sequence[Measure], by: Sequence[str] = ()
) -> DataFrame:
    """Compute measures that share a table scan, returning one row per ``by`` group."""
    key_columns = measures[0].per
    if all(measure.of_repeats for measure in measures):
        df = find_duplicate_candidates(df, key_columns)
    agg_input = (
        count_by_key(df, *dict.fromkeys([*by, *key_columns])) if key_columns else df
    )
    return agg_input.groupBy(*by).agg(*(measure.column() for measure in measures))


def compute_measures(
    tables: Mapping[str, DataFrame], measures: Sequence[Measure], by: Sequence[str] = ()
) -> DataFrame:
    """Compute measures across tables, returning one column per measure and one row per ``by`` group."""
    aggregates = [
        aggregate(tables[group[0].table], group, by)
        for group in group_measures_by_scan(measures)
    ]
    return outer_join_aggregates(aggregates, by).select(
        *by, *(measure.name for measure in measures)
    )
