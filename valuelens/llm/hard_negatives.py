"""Hard negatives of anchors: differently labelled vectors that score almost as high.

Anchors are joined to a spanning tree by their distances.  A score changes between
two anchors by at most their distance times the other vector's length, so the scores
at a parent anchor bound those at its children.  Only vectors whose bounds reach the
wanted window are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.llm.vectors import matrix, one_of_each_id
from valuelens.operators.ranking import with_position
from valuelens.session import cut_lineage


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree that joins all points, from the first one outwards.

    Returns the points' places in an order with parents first, each one's parent as
    a place in that order (-1 for the first), and the distance to it.
    """
    n = len(points)
    order, parent, edge = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    nearest, length = np.zeros(n, np.int64), np.full(n, np.inf)
    free = np.ones(n, bool)
    for place in range(n):
        if place:
            order[place] = np.where(free, length, np.inf).argmin()
            parent[place], edge[place] = nearest[order[place]], length[order[place]]
        free[order[place]] = False
        apart = np.linalg.norm(points - points[order[place]], axis=1)
        nearest[apart < length] = place
        length = np.minimum(length, apart)
    return order, parent, edge


def bounded_scores(
    anchors: pd.DataFrame, found: pd.DataFrame, wanted: Callable[[pd.Series, pd.DataFrame, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[pd.Series, np.ndarray, np.ndarray]]:
    """For each anchor of a tree the ids in ``found`` that it wants, best first, and
    their exact scores.

    ``wanted`` gets an anchor, ``found``, and the least and greatest score that each
    row can have, and tells which rows to score.  Whole-number scores below 2**53
    are exact.
    """
    if anchors.empty or found.empty:
        return
    anchors = anchors.sort_values("place")
    points, data, ids = matrix(anchors["vector"]), matrix(found["vector"]), found["id"].to_numpy()
    sizes = np.linalg.norm(data, axis=1)
    low, high = np.empty((2, len(points), len(data)))
    for place, (_, anchor) in enumerate(anchors.iterrows()):
        if anchor["parent"] < 0:
            low[place] = high[place] = data @ points[place]
        else:
            slack = anchor["edge"] * sizes * (1 + 1e-9) + 1e-3
            low[place], high[place] = low[anchor["parent"]] - slack, high[anchor["parent"]] + slack
        rows = np.flatnonzero(wanted(anchor, found, low[place], high[place]))
        scores = data[rows] @ points[place]
        low[place, rows] = high[place, rows] = scores
        order = np.lexsort((ids[rows], -scores))
        yield anchor, ids[rows][order], scores[order].astype(np.int64)


def _in_trees(anchors: DataFrame, most: int) -> tuple[DataFrame, int]:
    """``anchors`` in blocks of ``most`` near ones, each block a spanning tree.

    Anchors lie together if they are nearest to the same of at most 256 others.
    Adds ``block``, ``place``, ``parent`` and ``edge``; also returns how many blocks
    there are.
    """
    n = anchors.count()
    middles = anchors.orderBy(F.xxhash64("id"), "id").limit(min(256, n // most + 1)).toPandas()["vector"]

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            region = np.zeros(len(batch), np.int64)
            for length in set(batch["length"]):
                some = [m for m in middles if len(m) == length]
                if some:
                    own, others = matrix(batch["vector"][batch["length"] == length]), np.array(some, dtype=np.float64)
                    region[batch["length"] == length] = ((others**2).sum(axis=1) - 2 * own @ others.T).argmin(axis=1)
            yield batch.assign(region=region)

    def tree(block: pd.DataFrame) -> pd.DataFrame:
        order, parent, edge = spanning_tree(matrix(block["vector"]))
        return block.iloc[order].assign(place=range(len(order)), parent=parent, edge=edge)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    placed = with_position(anchors.mapInPandas(near, f"{schema}, region long"), [F.col(c) for c in ("length", "region", "id")])
    placed = placed.withColumn("block", F.floor((F.col("position") - 1) / most).cast("int")).drop("region", "position")
    trees = placed.groupBy("block", "length").applyInPandas(tree, f"{schema}, block int, place int, parent int, edge double")
    return cut_lineage(trees), -(-n // most)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    *,
    tree: int = 512,
    part: int = 8192,
) -> DataFrame:
    """Hard negatives for each of ``anchors`` and each of its best positives.

    Both tables have ``id``, ``label`` and whole-number ``vector`` (see
    ``whole_vectors``).  Scores are inner products; equal scores go to the smaller
    id.  An anchor's positives are its ``n_positives`` best others of the same
    label; each one's negatives are the ``n_negatives`` best vectors of other labels
    whose score is between the two percentages ``window`` of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Null labels take no part, vectors of different lengths are not compared, and
    rows with the same id count as one.  An empty table gives no rows.

    Blocks of ``tree`` anchors meet parts of about ``part`` vectors, each pair in a
    task call of its own.
    """
    prepared = (one_of_each_id(t.select("id", "label", "vector")).where("label is not null").withColumn("length", F.size("vector")) for t in (vectors, anchors))
    vectors, anchors = (cut_lineage(t) for t in prepared)
    least, most = window
    trees, blocks = _in_trees(anchors, tree)
    parts = max(1, -(-vectors.count() // part))
    # keys of both sides need the same types, or equal ones go to different tasks
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))
    keys = ["block", "part", "length"]

    def meet(anchors: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        anchors = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return anchors.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInPandas(compare, schema)

    def positives(anchors: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        def wanted(anchor: pd.Series, found: pd.DataFrame, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = ((found["label"] == anchor["label"]) & (found["id"] != anchor["id"])).to_numpy()
            sure = low[same]
            return same & (high >= np.partition(sure, -n_positives)[-n_positives]) if len(sure) > n_positives else same

        rows = []
        for anchor, ids, scores in bounded_scores(anchors, found, wanted):
            rows += [(anchor["id"], *pair) for pair in zip(ids[:n_positives], scores)]
        return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score"])

    def negatives(anchors: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        def wanted(anchor: pd.Series, found: pd.DataFrame, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            scores = [p["positive_score"] for p in anchor["positives"]] or [-1]
            other = (found["label"] != anchor["label"]).to_numpy()
            return other & (100 * high >= least * min(scores)) & (100 * low <= most * max(scores)) & (max(scores) >= 0)

        rows = []
        for anchor, ids, scores in bounded_scores(anchors, found, wanted):
            for positive in anchor["positives"]:
                start = np.searchsorted(-100 * scores, -most * positive["positive_score"])
                end = np.searchsorted(-100 * scores, -least * positive["positive_score"], "right")
                first = slice(start, min(end, start + n_negatives))
                pair = (anchor["id"], positive["positive_id"], positive["positive_score"])
                rows += [(*pair, *other) for other in zip(ids[first], scores[first])]
        return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = meet(trees, positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_positives)
    pairs = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    trees = cut_lineage(trees.join(pairs.withColumnRenamed("anchor_id", "id"), "id", "left").withColumn("positives", F.coalesce("positives", F.array())))
    found = meet(trees, negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
