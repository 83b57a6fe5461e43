"""A topic kept as files: appended records get a partition, an offset and a time, as from a broker."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratewatch.sources.sinks import materialize
from ratewatch.sources.topic import RECORD_SCHEMA, read_records

#: Rows that monotonically_increasing_id leaves room for in each task.
_TASK_ROWS = 1 << 33


def append_to_topic(values: DataFrame, folder: str, topic: str, partitions: int = 2, column: str = "value") -> None:
    """Append each row's `column` as one record; offsets go on from those in the folder.

    The rows of a task stay together in one partition.  One append at a time.
    """
    spark = values.sparkSession
    number = F.monotonically_increasing_id()
    rows = materialize(values.select(F.col(column).cast("binary").alias("value"), number.alias("_n")))
    task, place = F.floor(F.col("_n") / _TASK_ROWS), F.pmod(F.col("_n"), F.lit(_TASK_ROWS))
    try:
        ends = {r["partition"]: r["end"] for r in read_topic(spark, folder).groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    except AnalysisException:
        ends = {}
    starts = []  # of each task's rows
    for row in rows.groupBy(task.alias("task")).count().orderBy("task").collect():
        partition = row["task"] % partitions
        starts.append((row["task"], partition, ends.get(partition, 0)))
        ends[partition] = ends.get(partition, 0) + row["count"]
    placed = spark.createDataFrame(starts, "_task bigint, partition int, _start bigint")
    records = rows.withColumn("_task", task).join(F.broadcast(placed), "_task").select(
        F.lit(topic).alias("topic"), "partition", (F.col("_start") + place).alias("offset"), F.current_timestamp().alias("timestamp"), "value"
    )
    records.write.parquet(os.path.join(folder, f"append={uuid.uuid4().hex}"))


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the topic, earliest to latest."""
    return read_records(spark, folder).select(*RECORD_SCHEMA.names)
