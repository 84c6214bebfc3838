"""Session-derived locations and run identity.

Intermediate results are staged as Parquet under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for reliable
checkpoints, so a lost executor never loses a staged layer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; staging needs one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; staging needs a shared checkpoint folder")
    return root.rstrip("/")


def new_token() -> str:
    return uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/salesmart/{purpose}-{new_token()}"


class Stager:
    """Writes intermediate layers as Parquet and reads them back.

    Reading a staged layer cuts the lineage: later actions start from the
    staged files instead of recomputing the plan from the raw extracts.
    """

    def __init__(self, spark: SparkSession, purpose: str = "stage"):
        self.spark = spark
        self.root = scratch_path(spark, purpose)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def discard(self, *names: str) -> None:
        """Delete layers staged here that no later action reads; without names, all of them."""
        for path in [f"{self.root}/{name}" for name in names] or [self.root]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
