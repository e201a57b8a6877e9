"""Score text quality with a sparse ensemble of rules.

Shallow trees fitted to labelled documents suggest rules: each path is a
conjunction of comparisons over text statistics.  Lasso logistic regression
weights the rules and drops most of them.  What remains is a short Spark column
expression, so the fitted model can be read, stored and applied anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import and_, eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from valuelens.llm.frames import packed_row, read_table, unpacked
from valuelens.session import cut_lineage

STATISTICS = [
    "log_words",  # natural logarithm of 1 + words
    "word_length",  # characters per word
    "distinct_words",  # distinct words per word
    "top_word",  # share of the most frequent word
    "repeated_words",  # share of words equal to the one before
    "one_letter_words",  # share of words of one character
    "distinct_lines",  # distinct lines per line
    "words_per_line",  # natural logarithm of 1 + words per line
    "upper_case",  # capital A-Z per byte
    "digits",
    "stops",  # . , ; : ? per byte
    "symbols",  # other ASCII characters per byte
    "beyond_ascii",
]

_CLASS = np.full(256, 4)  # capitals, digits, stops, symbols, and the rest
_CLASS[[*range(33, 127)]] = 3
_CLASS[[*range(97, 123)]] = 4
_CLASS[[*range(65, 91)]] = 0
_CLASS[[*range(48, 58)]] = 1
_CLASS[[ord(c) for c in ".,;:?"]] = 2
_CLASS[128:] = 5


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; all 0 for a blank one."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, lines = len(words), text.split("\n")
    counts = Counter(words)
    kinds = np.bincount(_CLASS[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)], minlength=6)
    shares = kinds / kinds.sum()
    return [
        log(1 + n),
        len(text) / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(c for w, c in counts.items() if len(w) == 1) / n,
        len(set(lines)) / len(lines),
        log(1 + n / len(lines)),
        *shares[[0, 1, 2, 3, 5]].tolist(),
    ]


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t or "") for t in texts], columns=STATISTICS, dtype=float)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, whether at most, bound) and its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, statistics: str) -> Column:
        """Whether the rule holds for a row's statistics."""
        value = F.col(statistics).getField
        return reduce(and_, [value(n) <= b if at_most else value(n) > b for n, at_most, b in self.conditions])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; their sum is the log odds of good quality."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistics: str) -> Column:
        """The probability of good quality as a Spark expression."""
        held = [F.when(r.column(statistics), F.lit(r.weight)).otherwise(F.lit(0.0)) for r in self.rules]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, held, F.lit(self.intercept))))


def tree_rules(described_trees: str) -> list[Rule]:
    """The distinct paths, inner ones included, of Spark's printed trees."""
    rules: dict[tuple, None] = {}
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in described_trees.splitlines():
        step = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            depth = len(step[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (STATISTICS[int(step[2])], step[3] == "<=", float(step[4]))))
            rules[tuple(sorted(condition for _, condition in path))] = None
    return [Rule(conditions) for conditions in rules]


def fit_rules(labelled: DataFrame, *, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble to rows with ``statistics`` and ``label`` (0 or 1).

    Labels of one kind only, or none, give a constant score: their share of 1,
    with one more row of each kind.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    found = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    good, bad = found.get(1.0, 0), found.get(0.0, 0)
    if not good or not bad:
        return RuleEnsemble(log((good + 1) / (bad + 1)), ())
    values = F.array(*[F.col("statistics").getField(name) for name in STATISTICS])
    data = labelled.withColumn("features", array_to_vector(values))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=seed, labelCol="label").fit(data)
    rules = tree_rules(forest.toDebugString)
    held = F.array(*[r.column("statistics").cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, tol=1e-5, labelCol="label")
    model = lasso.fit(labelled.select("label", array_to_vector(held).alias("features")))
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w]
    return RuleEnsemble(float(model.intercept), tuple(weighted))


def held_out(id_column: Column) -> Column:
    """A fixed quarter of all ids, kept from every fit to measure it."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int, text: str = "text") -> DataFrame:
    """Statistics and labels of at most ``max_rows`` documents, never held out.

    The rows are those first in the order of their id's hash, so the sample
    is the same in every run.  An id labelled both ways counts as bad.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = documents.select("doc_id", F.col(f"`{text}`").alias("text")).join(F.broadcast(chosen), "doc_id")
    return rows.select("label", _statistics("text").alias("statistics"))


def score_quality(
    documents: DataFrame, labels: DataFrame, *, text: str = "text", max_rows: int = 20_000, threshold: float = 0.7
) -> DataFrame:
    """Documents with ``score`` (0 to 1) and ``predicted`` (1: keep).

    ``labels`` has ``doc_id`` and ``quality``; the model is fitted to at most
    ``max_rows`` labelled documents and sees their texts' statistics only.
    Null, empty and blank texts have statistics of 0 and are scored by them.
    """
    sample = cut_lineage(labelled_sample(documents, labels, max_rows, text)).coalesce(2)
    model = fit_rules(sample)
    packed = documents.select(packed_row(documents))
    scored = packed.withColumn("statistics", _statistics(F.col("__row").getField(text))).withColumn("score", model.score("statistics"))
    return unpacked(
        scored, documents.columns, {"score": F.col("score"), "predicted": (F.col("score") >= threshold).cast("int")}
    )


def quality_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every stored document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
