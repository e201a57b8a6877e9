"""Exact global positions, buckets and ranks without a single-task sort.

An unpartitioned window (``Window.orderBy(...)``) sends every row to one task.
Instead we

1. range-partition on the full sort key, so each task holds one slice of the
   order, and sort inside each slice; adaptive execution sizes the slices;
2. tag every row with its slice and its index inside the slice
   (``monotonically_increasing_id`` keeps the in-partition record number in
   its low 33 bits);
3. checkpoint, because range bounds are sampled and a recomputation could
   move rows between slices;
4. add what lies in earlier slices, from a table with one row per slice.

The result is the same 1-based position a ``row_number()`` over the whole
table would give.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.session import cut_lineage

_LOW33 = (1 << 33) - 1
#: Greatest rank error of the sketches that bracket bucket edges is n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 3_000


def in_slices(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` in sorted range slices: ``_vl_pid`` numbers the slices in order,
    ``_vl_local`` the rows of a slice from 0."""
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return cut_lineage(
        ranged.sortWithinPartitions(*order)
        .withColumn("_vl_pid", F.spark_partition_id())
        .withColumn("_vl_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW33)))
    )


def with_slice_offset(slices: DataFrame, amount: Column) -> DataFrame:
    """Add ``_vl_offset``: the aggregate ``amount`` summed over earlier slices."""
    totals = slices.groupBy("_vl_pid").agg(amount.alias("_vl_total"))
    earlier = Window.orderBy("_vl_pid").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_vl_total").over(earlier), F.lit(0)).cast("bigint")
    # one row per slice, so no more rows than the shuffle has partitions
    return slices.join(F.broadcast(totals.select("_vl_pid", offset.alias("_vl_offset"))), "_vl_pid")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row in the total order
    ``order``.  The order should end with a unique key so positions are
    reproducible; remaining ties are resolved once and kept.  ``partitions``
    fixes the number of slices."""
    placed = with_slice_offset(in_slices(df, order, partitions), F.count(F.lit(1)))
    position = F.col("_vl_offset") + F.col("_vl_local") + 1
    return placed.select(*[F.col(f"`{c}`") for c in df.columns if c != name], position.alias(name))


def ntile_edges(n_rows: int, buckets: int = 5) -> list[int]:
    """Last positions of all equal-count buckets but the last; spare rows go to
    the first buckets (SQL ``NTILE``)."""
    size, spare = divmod(n_rows, buckets)
    return [j * size + min(j, spare) for j in range(1, buckets)]


def quantile_cut_edges(n_rows: int, buckets: int = 5) -> list[int]:
    """Last positions of all buckets but the last when ordinal ranks 1..N are
    cut at the quantile edges ``1 + j (N - 1) / n``, closed on the right."""
    return [1 + j * max(0, n_rows - 1) // buckets for j in range(1, buckets)]


def rank_within_groups(df: DataFrame, group: str, value: Column, key: str, name: str = "rank") -> DataFrame:
    """SQL ``RANK()`` of ``value`` descending (nulls last) within ``group``:
    1 plus the number of rows of the group with a strictly greater value.

    All rows are positioned once; a row's rank is the first position of its
    tie group, counted from the first of its group.  Both come from aggregates,
    so one hot group never lands in a single window task.
    """
    df = df.withColumn("_vl_value", value)
    placed = with_position(
        df, [F.col(group).asc_nulls_first(), F.col("_vl_value").desc_nulls_last(), F.col(key).asc_nulls_first()], "_vl_pos"
    )
    ties = placed.groupBy(F.col(group).alias("_vl_g"), F.col("_vl_value").alias("_vl_v")).agg(F.min("_vl_pos").alias("_vl_first"))
    starts = placed.groupBy(F.col(group).alias("_vl_g3")).agg(F.min("_vl_pos").alias("_vl_start"))
    ranked = placed.join(
        ties, F.col(group).eqNullSafe(F.col("_vl_g")) & F.col("_vl_value").eqNullSafe(F.col("_vl_v"))
    ).join(starts, F.col(group).eqNullSafe(F.col("_vl_g3")))
    rank = (F.col("_vl_first") - F.col("_vl_start") + 1).cast("int")
    return ranked.withColumn(name, rank).drop("_vl_value", "_vl_pos", "_vl_g", "_vl_v", "_vl_first", "_vl_g3", "_vl_start")


def ntile_edges_in_groups(df: DataFrame, group: str, values: dict[str, Column], key: str, buckets: int = 5) -> DataFrame:
    """The last rows of the equal-count buckets of each of ``values`` within ``group``.

    One row per group: ``_vl_group`` and, under each name of ``values``, the edges as
    an array of (``v``, ``k``), value and key.  Order is ascending by value, then key,
    nulls first.  Values are whole numbers or decimals, keys are numbers.

    Nothing is sorted but the rows near an edge.  Value and key are mapped to one
    double that never decreases in their order.  A sketch of it brackets each edge,
    and exact counts below the bracket tell which of the few rows inside it is the
    edge.  ``df`` is read several times and should be cached.
    """
    scale = {name: getattr(df.select(v.alias("v")).schema["v"].dataType, "scale", 0) for name, v in values.items()}
    units = {name: (v * F.lit(10 ** scale[name])).cast("double") for name, v in values.items()}
    least_key, last_key, *least = df.agg(F.min(key).cast("double"), F.max(key).cast("double"), *[F.min(u) for u in units.values()]).first()
    first, width = least_key or 0.0, (last_key or 0.0) - (least_key or 0.0)
    part = F.coalesce((F.col(key).cast("double") - first + 1) / (width + 2), F.lit(0.0))
    places = {name: F.coalesce(u, F.lit((low or 0.0) - 1)) + part for (name, u), low in zip(units.items(), least)}
    rows = df.select(
        F.col(group).alias("_vl_group"),
        F.col(key).alias("_vl_key"),
        *[v.alias(f"_vl_v_{name}") for name, v in values.items()],
        *[places[name].alias(f"_vl_at_{name}") for name in values],
    )

    slack, edges = 2 / SKETCH_ACCURACY, range(1, buckets)
    while True:
        ends = [min(1.0, max(0.0, j / buckets + side * slack)) for j in edges for side in (-1, 1)]
        brackets = cut_lineage(
            rows.groupBy("_vl_group").agg(
                F.count("*").alias("_vl_n"), *[F.percentile_approx(f"_vl_at_{name}", ends, SKETCH_ACCURACY).alias(f"_vl_ends_{name}") for name in values]
            )
        )
        each = [F.get(f"_vl_ends_{name}", F.lit(i)).alias(f"_vl_end_{name}_{i}") for name in values for i in range(len(ends))]
        each = brackets.select(F.col("_vl_group").alias("_vl_g"), "_vl_n", *each)
        known = rows.join(F.broadcast(each), F.col("_vl_group").eqNullSafe(F.col("_vl_g")))

        def end(name: str, j: int, side: int) -> Column:
            return F.col(f"_vl_end_{name}_{2 * (j - 1) + side}")

        below = known.groupBy("_vl_group").agg(
            F.first("_vl_n").alias("_vl_n"),
            *[F.count_if(F.col(f"_vl_at_{name}") < end(name, j, 0)).alias(f"_vl_below_{name}_{j}") for name in values for j in edges],
        )
        hits = {(name, j): F.col(f"_vl_at_{name}").between(end(name, j, 0), end(name, j, 1)) for name in values for j in edges}
        near = [F.when(hit, F.struct(F.lit(name).alias("name"), F.lit(j).alias("j"))) for (name, j), hit in hits.items()]
        # few rows are near an edge, so only they get a list of edges
        inside = known.where(reduce(or_, hits.values())).withColumn("_vl_near", F.array_compact(F.array(*near)))
        row = [F.struct(F.col(f"_vl_v_{name}").alias("v"), F.col("_vl_key").alias("k")).alias(name) for name in values]
        inside = inside.select("_vl_group", *row, F.inline("_vl_near"))
        own = {name: F.when(F.col("name") == name, F.col(name)) for name in values}
        order = Window.partitionBy("_vl_group", "name", "j").orderBy(*[own[name].asc_nulls_first() for name in values])
        placed = inside.withColumn("_vl_row", F.row_number().over(order))

        size = F.floor(F.col("_vl_n") / buckets)
        wanted = [
            F.struct(
                F.lit(name).alias("name"),
                F.lit(j).alias("j"),
                (size * j + F.least(F.lit(j), F.col("_vl_n") - size * buckets) - F.col(f"_vl_below_{name}_{j}")).alias("_vl_row"),
            )
            for name in values
            for j in edges
        ]
        wanted = below.select(F.col("_vl_group").alias("_vl_g"), F.inline(F.array(*wanted)))
        same = placed["_vl_group"].eqNullSafe(wanted["_vl_g"]) & (placed["name"] == wanted["name"]) & (placed["j"] == wanted["j"])
        last = placed.join(F.broadcast(wanted), same & (placed["_vl_row"] == wanted["_vl_row"])).select("_vl_group", placed["name"], *values)
        # equal edges, as in groups smaller than the number of buckets, count once
        found = last.groupBy("_vl_group").agg(
            F.count("*").alias("_vl_found"), *[F.collect_set(F.when(F.col("name") == name, F.col(name))).alias(name) for name in values]
        )
        found = cut_lineage(found)
        if found.agg(F.sum("_vl_found")).first()[0] == brackets.count() * len(values) * len(edges) or not brackets.count():
            return found.drop("_vl_found")
        slack *= 4  # a sketch missed an edge


def bucket_after(edges: Column, value: Column, key: str, buckets: int = 5) -> Column:
    """The bucket (from 1) of a row, given the ``edges`` of its group."""
    own = F.struct(value.alias("v"), F.col(key).alias("k"))
    return sum((F.when(F.get(edges, F.lit(j)) < own, 1).otherwise(0) for j in range(buckets - 1)), F.lit(1))


def with_ntile_in_groups(df: DataFrame, group: str, values: dict[str, Column], key: str, buckets: int = 5) -> DataFrame:
    """Add the equal-count bucket of each of ``values`` within ``group``.

    Each row is compared with the rows at its group's edges (``ntile_edges_in_groups``).
    """
    edges = ntile_edges_in_groups(df, group, values, key, buckets)
    edges = edges.select("_vl_group", *[F.col(name).alias(f"_vl_edges_{name}") for name in values])
    joined = df.join(F.broadcast(edges), F.col(group).eqNullSafe(F.col("_vl_group")), "left")
    found = {name: bucket_after(F.col(f"_vl_edges_{name}"), value, key, buckets) for name, value in values.items()}
    return joined.withColumns(found).drop(*edges.columns)
