"""Session settings and the shared work folder.

Jobs that materialise intermediate tables or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``. Only a
``local[...]`` session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every query here relies on.

    Hour, day and ISO text renderings are defined in UTC, and adaptive
    execution re-plans joins (runtime broadcast of small sides, skew splits)
    from measured shuffle sizes.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", UTC)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # Request bodies are read as JSON usually is: a repeated key keeps its last value.
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="logsieve-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    return f"{work_root(spark)}/logsieve/{purpose}-{uuid.uuid4().hex[:12]}"
