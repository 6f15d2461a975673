"""Writing messages as JSON Lines and preparing them as topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "key bigint, value string"


def write_json_lines(
    messages: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    replace: str = "all",
    compression: str = "gzip",
) -> None:
    """Write rows as JSON Lines into ``path``.

    ``replace="all"`` replaces everything the folder held;
    ``replace="partitions"`` replaces only the partitions present in
    ``messages`` (for example one load date) and keeps the others.  A null
    field is left out of its line.  Spark's commit protocol publishes a task's
    file only once, so a lost executor neither drops nor doubles rows.
    ``compression`` (``none``, ``gzip``, ``zstd``, ...) compresses each file;
    Spark reads compressed JSON Lines back transparently.  Events repeat their
    field names in every element, so plain text takes several times the room.
    """
    writer = messages.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    elif replace != "all":
        raise ValueError("replace must be 'all' or 'partitions'")
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """Read a JSON Lines folder with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Records for a message topic: ``topic``, text ``key`` and JSON ``value``.

    Topic sinks take text or binary keys, so a numeric key becomes its decimal
    text; a null key stays null.
    """
    return messages.select(
        F.lit(topic).alias("topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value"),
    )


def publish_to_topic(records: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Publish topic records with Spark's Kafka sink; the connector must be on the classpath.

    The records carry their topic per row.  Spark's Kafka writer delivers at
    least once: a retried task may send its records again.  Each record
    therefore carries its event identifier as the ``eventIdentifier`` header,
    and the records should be materialized first (as ``topic_records_job``
    does), so a resent record is the very same record and consumers can drop
    repeats by that header.  The idempotent producer removes repeats within
    one producer session.
    """
    event_id = F.get_json_object("value", "$.eventHeader.eventIdentifier")
    with_headers = records.select(
        "topic", "key", "value",
        F.array(F.struct(F.lit("eventIdentifier").alias("key"), event_id.cast("binary").alias("value"))).alias(
            "headers"
        ),
    )
    writer = (
        with_headers.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.enable.idempotence", "true")
        .option("kafka.acks", "all")
    )
    for name, value in options.items():
        writer = writer.option(name, value)
    writer.save()
