"""Session helpers: recommended settings and the shared working folder.

Jobs that write intermediate or final tables put them under the folder named by
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).  On a
cluster that folder must be shared storage; this module never falls back to a
machine-local folder unless Spark itself runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_local_session(app_name: str = "ledgerlens", cores: int | str = "*",
                        shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the library is tuned for (tests, benchmarks)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only when neither is set and Spark runs in local mode is a private
    temporary folder created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running jobs")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return os.path.join(checkpoint_root(spark), "ledgerlens", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Write ``df`` as Parquet in the shared checkpoint folder and return a frame
    reading it back, so later stages (and recovery from a lost executor)
    start from those files instead of recomputing the whole plan.  Unlike those of
    Spark's own checkpoints, the files are compressed and only the columns used are read."""
    path = run_folder(df.sparkSession, "cut")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
