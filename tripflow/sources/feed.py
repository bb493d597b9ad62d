"""The trip feed: one CSV line per message of the trip topic.

Records are (``record_offset``, ``published_at``, ``line``); publish order
is (published_at, record_offset).  The feed is read as a batch table, as a
stream of Parquet segments, or from Kafka.  A record may carry
``end_of_feed = true``: a control record a finite replay ends with, which
lets the streaming jobs close every open window (it is neither an event
nor a reject).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.session import use_utc

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("end_of_feed", T.BooleanType()),
    ]
)

# What a broker keeps of a record.
TOPIC_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def decode_feed(records: DataFrame) -> DataFrame:
    """Records that carry a line, unchanged: record_offset, published_at, line."""
    return records.where(F.col("line").isNotNull()).select("record_offset", "published_at", "line")


def read_feed_segments(spark: SparkSession, folder: str, segments_per_trigger: int | None = 1) -> DataFrame:
    """The feed as a stream over a folder of Parquet segments.

    Segments are taken oldest first (by modification time), a fixed number
    per micro-batch, so micro-batches follow publish order when segments
    were written in that order.  With None a micro-batch takes all new
    segments, which suits a job that runs after each append.
    """
    use_utc(spark)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if segments_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", segments_per_trigger)
    return reader.parquet(folder)


def decode_records(records: DataFrame) -> DataFrame:
    """Broker records as feed records; offsets are unique within a topic's partition only.

    ``records`` has the columns of TOPIC_SCHEMA and may have others, which are
    dropped.  The value is decoded as UTF-8 text; the record key is not read.
    The broker's offset and append time become record_offset and published_at.
    """
    return records.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("line"),
        F.lit(False).alias("end_of_feed"),
    )


def read_topic_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Several topics, exported as Parquet files of broker records, as one stream.

    One query over the stream tracks the files of every folder in its one
    checkpoint.
    """
    use_utc(spark)
    topics = [spark.readStream.schema(TOPIC_SCHEMA).parquet(folder) for folder in folders]
    return decode_records(reduce(DataFrame.unionByName, topics))


def read_kafka_feed(spark: SparkSession, servers: str, *topics: str, **options: str) -> DataFrame:
    """The feed as a stream from Kafka topics (needs the Kafka connector).

    Offsets of every partition are tracked in the query checkpoint, not in a
    consumer group.  Publish order holds within a partition only.
    """
    use_utc(spark)
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    for k, v in options.items():
        reader = reader.option(k, v)
    return decode_records(reader.load())
