"""Writers for job outputs: tables, alert folders or topics, report documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_payloads(payloads: DataFrame, folder: str, column: str = "payload") -> None:
    """Append one JSON line per row to an alert folder; nothing is written for no rows."""
    payloads.select(F.col(column).alias("value")).write.mode("append").text(folder)


def publish_payloads(
    payloads: DataFrame, bootstrap_servers: str, topic: str, column: str = "payload", retries: int = 3
) -> None:
    """Append one unkeyed record per row to a Kafka topic with acks=all (at least once; consumers dedupe)."""
    (
        payloads.select(F.col(column).alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("kafka.retries", str(retries))
        .option("topic", topic)
        .save()
    )


def write_lines(lines: DataFrame, folder: str, column: str = "line") -> None:
    """Overwrite a folder of text files with one line per row."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(folder)


def publish_lines(lines: DataFrame, bootstrap_servers: str, topic: str, column: str = "line") -> None:
    """Append one record per line to a Kafka topic with acks=all."""
    publish_payloads(lines, bootstrap_servers, topic, column)


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one UTF-8 file; readers see the old file or the new one, never a part."""
    fs = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    system = fs.Path(path).getFileSystem(conf)
    target = system.makeQualified(fs.Path(path))
    draft = fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = system.create(draft)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)


def write_document(df: DataFrame, path: str) -> None:
    """Replace the file at `path` with the one row of `df` as an indented JSON object."""
    doc = F.to_json(F.struct(*df.columns), {"pretty": "true"})
    (row,) = df.select(doc.alias("value")).collect()
    replace_file(df.sparkSession, path, row["value"] + "\n")


def materialize(df: DataFrame) -> DataFrame:
    """Fix a result once: a reliable checkpoint in the shared checkpoint folder when one is set."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist()
    kept.count()
    return kept
