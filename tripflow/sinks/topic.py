"""Publishing keyed records to the trip topic.

``SegmentTopic`` keeps a topic as a folder of Parquet segments: every
publish writes one sub-folder of range-partitioned files whose names follow
``seq`` order, so a reader taking files in name order replays the records in
sequence.  ``publish_kafka`` writes to a Kafka topic (needs the connector);
Kafka keeps order per partition only.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame


class SegmentTopic:
    def __init__(self, folder: str, records_per_segment: int = 1_000_000):
        self.folder = folder.rstrip("/")
        self.records_per_segment = records_per_segment

    def publish(self, records: DataFrame, segments: int | None = None) -> str:
        """Write records (``seq``, ``key``, ``value``) as one ordered publish."""
        if segments is None:
            segments = max(1, -(-records.count() // self.records_per_segment))
        path = f"{self.folder}/publish={time.time_ns()}"
        ordered = records.repartitionByRange(segments, "seq").sortWithinPartitions("seq")
        ordered.write.parquet(path)
        return path


def publish_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Write records to Kafka; the key is the string hash, the value the line."""
    (
        records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
