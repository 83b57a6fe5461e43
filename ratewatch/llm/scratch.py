"""Tables an operator writes once and reads several times."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Scratch:
    """A new folder for one run's intermediate tables, in the cluster's shared checkpoint folder.

    A written table cuts lineage and outlives lost executors.  Where the session
    names no checkpoint folder, a local session uses a temporary one and a
    cluster its warehouse folder.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            local = spark.sparkContext.master.split("[")[0] == "local"
            base = tempfile.mkdtemp(prefix="scratch-") if local else spark.conf.get("spark.sql.warehouse.dir")
        self.folder = f"{base.rstrip('/')}/tables-{uuid.uuid4().hex}"

    def store(self, name: str, frame: DataFrame) -> DataFrame:
        """The same rows, written to the folder and read back."""
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing will read again."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
