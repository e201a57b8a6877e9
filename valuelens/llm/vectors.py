"""Vectors as whole numbers and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are counted in steps of 1 / SCALE.
SCALE = 256

#: Larger components would overflow sums of squared distances.
GREATEST = 4096.0


def finite_vectors(table: DataFrame, id_column: str, vector: str, **others: Column) -> DataFrame:
    """``id``, ``vector`` and ``others`` of the rows whose vector can be compared.

    Left out are rows with a null id, and vectors that are null, empty, or have a
    component that is null or not finite.
    """
    rows = table.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector}`").alias("vector"), *[c.alias(n) for n, c in others.items()])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("id is not null and size(vector) > 0").where(finite)


def whole_vectors(table: DataFrame, id_column: str, vector: str, **others: Column) -> DataFrame:
    """``finite_vectors`` with each component x as floor(256 x).

    Vectors with a component of 4096 or more in size are left out as well.
    """
    rows = finite_vectors(table, id_column, vector, **others).where(F.forall("vector", lambda x: F.abs(x) < GREATEST))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def one_of_each_id(vectors: DataFrame) -> DataFrame:
    """One row for each ``id``, the least if they differ."""
    others = [c for c in vectors.columns if c != "id"]
    return vectors.groupBy("id").agg(F.min(F.struct(*others)).alias("one")).select("id", "one.*")


def matrix(vectors: pd.Series, kind: type = np.float64) -> np.ndarray:
    """One row for each vector; all have the same length."""
    return np.array([np.asarray(v) for v in vectors], dtype=kind)
