"""Reading message topics in batch or as a stream.

Messages come from a broker (Kafka) or from captured message files
(Parquet with ``topic, msg_partition, msg_offset, msg_timestamp,
msg_value``).  Both are normalised to those five columns, with the value
as UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.sources.fs import is_folder

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

#: Limits of one micro-batch.
FILES_PER_TRIGGER, OFFSETS_PER_TRIGGER = 1000, 50_000_000

RIDES = "rides"
GREEN_TRIPS = "green-trips"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("value").cast("string").alias("msg_value"),
    )


def _message_files(spark: SparkSession, folder: str, file_glob: str) -> tuple[str, str]:
    """The folder and name pattern of message files; ``file_glob`` may name one file or a folder of files."""
    named = f"{folder.rstrip('/')}/{file_glob}"
    return (named, "*") if is_folder(spark, named) else (folder, file_glob)


def read_messages(spark: SparkSession, folder: str, topic: str, file_glob: str = "*.parquet") -> DataFrame:
    """All captured messages of ``topic`` from the earliest offset (batch)."""
    folder, file_glob = _message_files(spark, folder, file_glob)
    df = spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob).parquet(folder)
    return df.where(F.col("topic") == topic)


def read_message_stream(
    spark: SparkSession,
    folder: str,
    topic: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Captured message files of ``topic`` as a stream; new files are new input.

    Files are taken in order of arrival, a limited number per micro-batch,
    so draining a long backlog needs no more memory than keeping up.
    """
    folder, file_glob = _message_files(spark, folder, file_glob)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    limited = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return limited.parquet(folder).where(F.col("topic") == topic)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = OFFSETS_PER_TRIGGER,
) -> DataFrame:
    """A Kafka topic as a stream (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        .load()
    )
    return _from_kafka(raw)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a ``value`` column to a Kafka topic, without keys (batch)."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
