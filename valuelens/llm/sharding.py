"""Deal documents into shards of equal size by histogram sort.

Documents are ordered by a key made from their text and id.  Aggregates count
the exact bytes below candidate boundaries in that order; the candidates next
to each wanted boundary are refined until it is close enough.  Only then do
rows move, once, to the range their key falls in.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.llm.frames import packed_row, read_table, small_table, unpacked
from valuelens.session import cut_lineage

#: Key parts are hashes of 62 bits, so differences of two never overflow.
KEY_BITS = 62
#: Cells of the first histogram, as bits of the first key part.
CELL_BITS = 12
#: Candidate boundaries that one round puts between two known ones.
PROBES = 16


@dataclass(frozen=True)
class Boundary:
    """A key with the exact bytes and rows that lie below it."""

    key: tuple[int, int]
    bytes_below: int
    rows_below: int


@dataclass(frozen=True)
class Span:
    """Keys between two boundaries: from ``low`` to ``high``, both taken."""

    low: tuple[int, int]
    high: tuple[int, int]
    start: Boundary
    size: int
    rows: int


def _key(first: str | Column, second: str | Column) -> Column:
    """Two key parts as one value that compares in order."""
    as_column = [F.col(part) if isinstance(part, str) else part for part in (first, second)]
    return F.struct(as_column[0].alias("k1"), as_column[1].alias("k2"))


def _hashed(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def _counted(keys: DataFrame, by: list[Column]) -> list:
    """Bytes, rows and outermost keys of each group, in key order."""
    rows = keys.groupBy(*by).agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.min(_key("k1", "k2")).alias("low"),
        F.max(_key("k1", "k2")).alias("high"),
    )
    return sorted(rows.collect(), key=lambda r: (r["low"]["k1"], r["low"]["k2"]))


def _spans(rows: list, start: Boundary) -> list[Span]:
    """Counted groups as consecutive spans from ``start``."""
    spans = []
    for r in rows:
        low, high = (r["low"]["k1"], r["low"]["k2"]), (r["high"]["k1"], r["high"]["k2"])
        spans.append(Span(low, high, Boundary(low, start.bytes_below, start.rows_below), r["size"], r["rows"]))
        start = Boundary(high, start.bytes_below + r["size"], start.rows_below + r["rows"])
    return spans


def _refined(spark: SparkSession, keys: DataFrame, spans: list[Span]) -> dict[Span, list[Span]]:
    """Each span split at up to ``PROBES`` evenly spread keys, counted anew.

    A span whose first key part is one value, as that of equal texts, is split
    along the second.  The joined table has one row per open span, so never
    more rows than there are boundaries to find.
    """
    steps = []
    for i, s in enumerate(spans):
        one_text = s.low[0] == s.high[0]
        width = s.high[one_text] - s.low[one_text]
        own = {"span": i, "cell": s.low[0] >> (KEY_BITS - CELL_BITS), "one_text": one_text, "step": width // PROBES + 1}
        steps.append(own | dict(zip(("l1", "l2", "h1", "h2"), (*s.low, *s.high))))
    schema = "span:int, cell:long, l1:long, l2:long, h1:long, h2:long, one_text:boolean, step:long"
    open_spans = small_table(spark, steps, schema)
    within = (_key("k1", "k2") >= _key("l1", "l2")) & (_key("k1", "k2") <= _key("h1", "h2"))
    split = keys.join(F.broadcast(open_spans), "cell").where(within)
    part = F.floor(F.when(F.col("one_text"), F.col("k2") - F.col("l2")).otherwise(F.col("k1") - F.col("l1")) / F.col("step"))
    found: dict[Span, list] = {s: [] for s in spans}
    for r in _counted(split, [F.col("span"), part.alias("part")]):
        found[spans[r["span"]]].append(r)
    return {s: _spans(rows, s.start) for s, rows in found.items()}


def split_points(keys: DataFrame, n_ranges: int, tolerance: float) -> tuple[list[Boundary], int]:
    """Boundaries that cut the keys into ``n_ranges`` ranges of equal bytes.

    ``keys`` has ``k1``, ``k2``, ``size`` and ``cell`` (the top bits of k1).
    A boundary is off by at most ``tolerance`` of a range, or by half a row or
    group of rows equal in both key parts.  Also returns the bytes in total.
    """
    spans = _spans(_counted(keys, [F.col("cell")]), Boundary((0, 0), 0, 0))
    total = sum(s.size for s in spans)
    wanted = [total * i // n_ranges for i in range(1, n_ranges)]  # can repeat in a tiny table
    slack = tolerance * total / n_ranges
    cells = {target: spans for target in wanted}
    chosen: dict[int, Boundary] = {}
    while len(chosen) < len(set(wanted)):
        open_spans: dict[int, Span] = {}
        for target in wanted:
            if target in chosen:
                continue
            spans = cells[target]
            at = bisect.bisect_right([s.start.bytes_below for s in spans], target) - 1
            span = spans[at]
            after = Boundary((span.high[0], span.high[1] + 1), span.start.bytes_below + span.size, span.start.rows_below + span.rows)
            near = min(span.start, after, key=lambda b: abs(b.bytes_below - target))
            if abs(near.bytes_below - target) <= slack or span.low == span.high:
                chosen[target] = near
            else:
                open_spans[target] = span
        if open_spans:
            finer = _refined(keys.sparkSession, keys, list(dict.fromkeys(open_spans.values())))
            cells |= {target: finer[span] for target, span in open_spans.items()}
    return [chosen[target] for target in wanted], total


def shard_documents(
    documents: DataFrame,
    n_shards: int = 16,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    tolerance: float = 0.001,
    range_bytes: int = 32 << 20,
) -> DataFrame:
    """Documents with their ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one for its end; a null text has
    size 1.  Shards are equal in bytes up to ``tolerance`` and one document.
    ``slot`` numbers the rows of a shard from 0 without gaps.  Equal texts lie
    next to each other in this order.  Each shard is sorted in ranges of about
    ``range_bytes``, so no task holds a whole shard.  Rows that repeat in text
    and id share a key and stay in one range.  An empty table gives an empty
    result.
    """
    body, name = F.col("__row").getField(text), F.col("__row").getField(id_column)
    keyed = documents.select(packed_row(documents)).select(
        "__row",
        (F.coalesce(F.octet_length(body), F.lit(0)) + 1).cast("long").alias("size"),
        _hashed(body).alias("k1"),
        _hashed(name, body).alias("k2"),
    )
    cell = F.shiftright("k1", KEY_BITS - CELL_BITS).alias("cell")
    keys = cut_lineage(keyed.select("size", "k1", "k2", cell))
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (n_shards * range_bytes)))
    points, _ = split_points(keys, n_shards * per_shard, tolerance) if total else ([], 0)

    # every cell knows the ranges that start in it; one row per cell and range
    starts = [0, *[p.rows_below for p in points]]
    in_cell: list[list[dict]] = [[] for _ in range(1 << CELL_BITS)]
    for i, p in enumerate(points, start=1):
        in_cell[min(p.key[0] >> (KEY_BITS - CELL_BITS), len(in_cell) - 1)].append({"k1": p.key[0], "k2": p.key[1], "range": i})
    first, cells = 0, []
    for c, own in enumerate(in_cell):
        cells.append({"cell": c, "first": first, "points": own})
        first = own[-1]["range"] if own else first
    spark = documents.sparkSession
    cell_table = small_table(spark, cells, "cell:long, first:int, points:array<struct<k1:long,k2:long,range:int>>")
    before = [n - starts[i - i % per_shard] for i, n in enumerate(starts)]
    offsets = small_table(
        spark,
        [{"range": i, "shard": i // per_shard, "rows_before": n} for i, n in enumerate(before)],
        "range:int, shard:int, rows_before:long",
    )
    passed = F.filter("points", lambda p: _key(p["k1"], p["k2"]) <= _key("k1", "k2"))
    ranged = (
        keyed.withColumn("cell", cell)
        .join(F.broadcast(cell_table), "cell")
        .withColumn("range", F.coalesce(F.array_max(F.transform(passed, lambda p: p["range"])), F.col("first")))
        .join(F.broadcast(offsets), "range")
    )
    order = Window.partitionBy("range").orderBy("k1", "k2")
    return unpacked(
        ranged.withColumn("place", F.row_number().over(order) - 1),
        documents.columns,
        {"size": F.col("size"), "shard": F.col("shard"), "slot": F.col("rows_before") + F.col("place")},
    )


def sharded_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents in 16 shards of equal bytes."""
    documents = read_table(spark, tables_dir, "documents")
    narrow = documents.select("doc_id", "text", F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    return shard_documents(narrow).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
