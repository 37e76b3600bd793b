"""Where jobs write their tables.

Intermediate and final tables go to a folder every executor can reach. The
folder comes from the session: ``spark.checkpoint.dir`` (or the checkpoint
directory set on the SparkContext). Only a local-mode session without one
gets a fresh temporary folder, since there the one machine is the cluster;
on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="fullyear-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder that every executor can reach"
    )


class TableStore:
    """A folder of Parquet tables written by one job.

    ``write`` replaces the table of that name in the store and returns it
    read back from storage, so later steps start from the written files
    rather than from the lineage that produced them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def new_run(cls, spark: SparkSession, label: str) -> TableStore:
        """A store in a new folder of its own under the session's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/fullyear/{label}-{uuid.uuid4().hex}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(
        self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.read(table, df)

    def read(self, table: str, like: DataFrame) -> DataFrame:
        """Read a stored table with the schema and column order of ``like``."""
        stored = self.spark.read.schema(like.schema).parquet(self.path(table))
        return stored.select(*like.columns)
