"""Kafka topic readers.

``kafka_stream`` subscribes to a live topic.  ``landed_messages_stream``
reads Kafka-shaped rows that were landed as files (the columns a Kafka source
returns), which is how a topic is replayed from storage and how the jobs run
where no broker is reachable.  Both return the same columns, so every
downstream transform accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.sources.files import file_stream

# Columns of a Kafka source row.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def security_options(username: str | None, password: str | None) -> dict[str, str]:
    """SASL_SSL / PLAIN client options with host-name checking.

    Credentials are arguments; nothing is read from the source code or the
    environment.
    """
    if username is None and password is None:
        return {}
    if not username or not password:
        raise ValueError("both username and password are needed for a secured connection")
    jaas = f'{PLAIN_LOGIN_MODULE} required username="{username}" password="{password}";'
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
        "kafka.ssl.endpoint.identification.algorithm": "https",
    }


def source_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    username: str | None = None,
    password: str | None = None,
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(security_options(username, password))
    return opts


def sink_options(
    servers: str, topic: str, username: str | None = None, password: str | None = None
) -> dict[str, str]:
    """Options of a Kafka sink writing to one topic."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update(security_options(username, password))
    return opts


def kafka_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """A stream of one Kafka topic (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**source_options(servers, topic, **kwargs)).load()


def landed_messages_stream(
    spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed Kafka-shaped files, restricted to one topic."""
    stream = file_stream(spark, path, KAFKA_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return stream.where(F.col("topic") == F.lit(topic))


def landed_messages(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The same rows as ``landed_messages_stream``, read as a batch."""
    return spark.read.schema(KAFKA_SCHEMA).parquet(path).where(F.col("topic") == F.lit(topic))
