"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that must cut lineage (exact distributed ranking, iterative k-means,
streaming state) write into the folder the cluster names in
``spark.checkpoint.dir``.  The library never invents a machine-local folder;
a session without that setting is an error the caller must fix.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is also installed as the SparkContext checkpoint directory, so
    ``DataFrame.checkpoint()`` writes there.  Only a local-mode session
    without the setting gets a fresh folder of its own; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and (sc.master == "local" or sc.master.startswith("local[")):
        # a single-machine session has no cluster folder; its own disk is shared
        root = tempfile.mkdtemp(prefix="run-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example an object-store or HDFS path)"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return it.

    Used where a plan is evaluated more than once and must give the same rows
    each time (sampled range bounds, iterative algorithms), and to keep the
    plan short.  Survives executor loss, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
