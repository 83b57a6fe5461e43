"""Topic records as DataFrames: Kafka, or a table of records a broker handed out.

A topic record has the Kafka source schema: topic, partition, offset, timestamp
(broker time) and a binary value.  The same functions serve a live broker and a
stored copy of its records, so every job can replay history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

POSITION = ["partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table stored as <data_dir>/<name>.parquet."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of topic records with the Kafka source schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topic records as a stream; `path` is one file or a folder, where each new file is new input."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file).isFile():
        # a file source watches folders, so the one file is picked from its own
        return reader.option("pathGlobFilter", file.getName()).parquet(file.getParent().toString())
    return reader.parquet(path)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str | None = None,
    starting_timestamp: int | None = None,
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if starting_timestamp is not None:
        opts["startingTimestamp"] = str(starting_timestamp)
    else:
        opts["startingOffsets"] = starting_offsets
    if ending_offsets is not None:
        opts["endingOffsets"] = ending_offsets
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """One snapshot of a topic, earliest to latest offsets by default."""
    opts = kafka_options(bootstrap_servers, topic, ending_offsets=options.pop("ending_offsets", "latest"), **options)
    return spark.read.format("kafka").options(**opts).load().select(*RECORD_SCHEMA.names)


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """A topic as a stream; a query without a checkpoint starts at the latest offsets."""
    options.setdefault("starting_offsets", "latest")
    opts = kafka_options(bootstrap_servers, topic, **options)
    return spark.readStream.format("kafka").options(**opts).load().select(*RECORD_SCHEMA.names)
