"""Kafka and Parquet message logs that share the same envelope schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally import storage
from epitally.operators.offsets import POSITIONS_SCHEMA, next_offsets, skip_consumed
from epitally.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA

# Sentinel in Kafka's offset options for the earliest retained offset of a partition.
_KAFKA_EARLIEST = -2


class MessageLog(Protocol):
    """A message source. Offsets are rows of `topic`, `partition` and the next `offset` to read."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self, start_offsets_df: DataFrame | None = None) -> DataFrame:
        """Read messages as a stream. Those before `start_offsets_df` may be skipped."""

    def end_offsets(self) -> DataFrame:
        """Return the current end offset of each partition."""


@dataclass(frozen=True)
class ParquetLog:
    """A captured log stored as a single Parquet file or a folder that receives new files.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger`. `spread_over`
    repartitions messages into that many partitions, for logs with too few files to use all cores.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    spread_over: int | None = None

    def read(self) -> DataFrame:
        return self._spread(self._files())

    def stream(self, start_offsets_df: DataFrame | None = None) -> DataFrame:
        path = self.path
        if storage.is_file(self.spark, path):
            # The file source requires a folder or a glob, so use a glob matching only this file.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        reader = self.spark.readStream.schema(ENVELOPE_SCHEMA).options(**self.options)
        messages_df = reader.parquet(path)
        return self._spread(
            messages_df
            if start_offsets_df is None
            else skip_consumed(messages_df, start_offsets_df)
        )

    def end_offsets(self) -> DataFrame:
        return next_offsets(self._files())

    def _files(self) -> DataFrame:
        return (
            self.spark.read.schema(ENVELOPE_SCHEMA)
            .options(**self.options)
            .parquet(self.path)
        )

    def _spread(self, messages_df: DataFrame) -> DataFrame:
        if not self.spread_over:
            return messages_df
        # Hashing the file row index distributes rows as evenly as round-robin and avoids a sort.
        return messages_df.repartition(
            self.spread_over, "offset", "_metadata.row_index"
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a single Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector. `minPartitions` splits a hot partition across tasks,
    `maxOffsetsPerTrigger` limits the batch size, and `startingOffsets` (default: latest) applies to
    new streams that are given no start offsets. `connector` is the source's format name.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self) -> DataFrame:
        return self._load(self.spark.read, startingOffsets="earliest")

    def stream(self, start_offsets_df: DataFrame | None = None) -> DataFrame:
        if start_offsets_df is None:
            return self._load(self.spark.readStream)
        # The connector requires exactly the existing partitions, so collect at most one row for each.
        partitions = list(self._latest())
        partition_exists = (col("topic") == self.topic) & col("partition").isin(
            partitions
        )
        known_offsets = dict(
            start_offsets_df.filter(partition_exists)
            .select("partition", "offset")
            .collect()
        )
        offsets = {
            partition: known_offsets.get(partition, _KAFKA_EARLIEST)
            for partition in partitions
        }
        return self._load(
            self.spark.readStream, startingOffsets=json.dumps({self.topic: offsets})
        )

    def end_offsets(self) -> DataFrame:
        rows = [(self.topic, *position) for position in self._latest().items()]
        return self.spark.createDataFrame(rows, POSITIONS_SCHEMA)

    def _latest(self) -> dict[int, int]:
        """Fetch the brokers' end offsets by running a short-lived query from the latest offsets."""
        probe_query = (
            self._load(self.spark.readStream, startingOffsets="latest")
            .writeStream.format("noop")
            .option(
                "checkpointLocation", storage.work_folder(self.spark, "end-offsets")
            )
            .trigger(availableNow=True)
            .start()
        )
        probe_query.awaitTermination()
        end_offsets = json.loads(probe_query.lastProgress.json)["sources"][0][
            "endOffset"
        ]
        return {
            int(partition): offset
            for partition, offset in end_offsets[self.topic].items()
        }

    def _load(self, reader, **overrides: str) -> DataFrame:
        subscription = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
        }
        options = {**self.options, **subscription, **overrides}
        messages_df = reader.format(self.connector).options(**options).load()
        return messages_df.select(*ENVELOPE_COLUMNS).withColumn(
            "partition", col("partition").cast("long")
        )
