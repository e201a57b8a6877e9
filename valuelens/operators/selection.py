"""Values at given positions of an order, found without sorting the table.

A quantile sketch brackets the value at each position; exact counts below, at and
between the bracket's ends then find the value or leave a much smaller bracket for the
next round, until few rows are left.  Every pass is one aggregate for all positions, which combines before it
shuffles, and only its few numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Greatest rank error of a sketch is n / ACCURACY; about FEW rows inside a bracket are
# looked at as they are.
ACCURACY = 10_000
FEW = 5_000


@dataclass
class Search:
    """The value at ``position`` (from 1) of the rows where ``member`` holds, in
    ascending order of ``values``, nulls first.

    Once found, ``position`` counts among the ``n`` rows that have ``value``.
    """

    member: Column
    values: Column
    position: int
    n: int = 0
    value: Any = None
    found: bool = False
    slack: float = field(default_factory=lambda: 2 / ACCURACY)


def find(df: DataFrame, searches: Sequence[Search]) -> None:
    """Carry out all ``searches``, whose values are numbers."""
    if not searches:
        return
    kinds = [f.dataType for f in df.select([s.values.alias(str(i)) for i, s in enumerate(searches)]).schema]
    sizes = _numbers(df, [c for s in searches for c in (F.count_if(s.member & s.values.isNull()), F.count_if(s.member))])
    for s, missing, n in zip(searches, sizes[::2], sizes[1::2]):
        s.found = s.position <= missing or not n
        s.n = missing if s.found else n - missing
        s.position -= 0 if s.found else missing
        s.values = F.when(s.member, s.values)
    while pending := [(s, kind) for s, kind in zip(searches, kinds) if not s.found]:
        ends = [[min(1.0, max(0.0, (s.position - 0.5) / s.n + side * s.slack)) for side in (-1, 1)] for s, _ in pending]
        brackets = _numbers(df, [F.percentile_approx(s.values, own, ACCURACY) for (s, _), own in zip(pending, ends)])
        inner, counts = [], []
        for (s, kind), bracket in zip(pending, brackets):
            low, high = (F.lit(end).cast(kind) for end in bracket)
            inner.append(F.when((s.values > low) & (s.values < high), s.values))
            few = min(s.n, 4 * s.slack * s.n) <= FEW
            rows = F.collect_list(inner[-1]) if few else F.count(inner[-1])
            counts += [F.count_if(s.values < low), F.count_if(s.values == low), rows, F.count_if(s.values == high)]
        counts = _numbers(df, counts)
        for i, (s, kind) in enumerate(pending):
            below, at_low, rows, at_high = counts[4 * i : 4 * i + 4]
            inside = len(rows) if isinstance(rows, list) else rows
            place = s.position - below
            if 0 < place <= at_low:
                s.value, s.position, s.n, s.found = brackets[i][0], place, at_low, True
            elif at_low < place <= at_low + inside and isinstance(rows, list):
                s.value, s.found = sorted(rows)[place - at_low - 1], True
                s.position, s.n = place - at_low - sum(v < s.value for v in rows), rows.count(s.value)
            elif at_low < place <= at_low + inside < at_low + s.n:
                s.values, s.position, s.n, s.slack = inner[i], place - at_low, inside, 2 / ACCURACY
            elif 0 < place - at_low - inside <= at_high:
                s.value, s.position, s.n, s.found = brackets[i][1], place - at_low - inside, at_high, True
            elif s.slack < 1:
                s.slack *= 4  # sketches hold doubles, so they can miss among very long numbers
            else:
                raise ValueError(f"more than {FEW} values are equal as doubles but not as {kind.simpleString()}")


def _numbers(df: DataFrame, aggregates: Sequence[Column]) -> list:
    return list(df.agg(*[a.alias(str(i)) for i, a in enumerate(aggregates)]).first())


def buckets_by_edges(df: DataFrame, values: Sequence[Column], key: str, edges: Sequence[int]) -> list[Column]:
    """For each of ``values``, the bucket (from 1) of a row in ascending order of
    value and numeric key, nulls first, as an expression on ``df``.

    ``edges`` are the last positions of the buckets.  Where an edge parts rows of
    equal value, a second search finds the key at it.  ``df`` is read several times
    and should be cached.
    """
    kinds = [f.dataType for f in df.select([v.alias(str(i)) for i, v in enumerate(values)]).schema]
    ends = {(which, edge): Search(F.lit(True), value, edge) for which, value in enumerate(values) for edge in edges}
    find(df, list(ends.values()))
    same = {at: values[at[0]].eqNullSafe(F.lit(s.value).cast(kinds[at[0]])) for at, s in ends.items()}
    keys = {at: Search(same[at], F.col(key), s.position) for at, s in ends.items() if s.position < s.n}
    find(df, list(keys.values()))

    def above(which: int, edge: int) -> Column:
        own, last = [values[which]], [F.lit(ends[which, edge].value).cast(kinds[which])]
        if (which, edge) in keys:
            own.append(F.col(key))
            last.append(F.lit(keys[which, edge].value).cast(df.schema[key].dataType))
        return (F.struct(*own) > F.struct(*last)).cast("int")  # nulls come first in structs

    return [sum((above(which, edge) for edge in edges), F.lit(1)) for which in range(len(values))]
