"""Test KafkaLog against a fake source with the Kafka connector's option and offset semantics."""

import json

import pytest
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from epitally.schemas import ENVELOPE_SCHEMA, LEDGER_LAYOUT, OFFSETS_LAYOUT
from epitally.sources.logs import KafkaLog
from epitally.streaming.runtime import DRAIN
from epitally.streaming.supply_jobs import start_running_ledger
from epitally.streaming.supply_service import start_supply_service
from tests.support import BOUGHT, START_TIME, create_df, rows


@pytest.fixture(scope="module")
def topic(spark):
    """Return a factory for topics with given end offsets. Each message is a one-item purchase."""

    class FakeKafkaStreamReader(DataSourceStreamReader):
        def __init__(self, options):
            self.topic = options["subscribe"]
            self.ends = json.loads(options["ends"])
            self.start = options.get("startingOffsets", "latest")

        def initialOffset(self):
            if self.start == "latest":
                return self.latestOffset()
            start_offsets = json.loads(self.start)[self.topic]
            if start_offsets.keys() != self.ends.keys():
                raise ValueError(
                    "startingOffsets must name exactly the topic's partitions"
                )
            return {
                self.topic: {
                    p: 0 if offset == -2 else offset
                    for p, offset in start_offsets.items()
                }
            }

        def latestOffset(self):
            return {self.topic: self.ends}

        def partitions(self, start, end):
            start_offsets = start[self.topic]
            return [
                InputPartition((p, start_offsets.get(p, 0), end_offset))
                for p, end_offset in end[self.topic].items()
            ]

        def read(self, partition):
            partition_id, start_offset, end_offset = partition.value
            for offset in range(start_offset, end_offset):
                value = json.dumps(
                    {"name": f"from {partition_id}", "from": BOUGHT, "count": 1}
                )
                yield None, value.encode(), self.topic, int(
                    partition_id
                ), offset, START_TIME, 0

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "stand-in"

        def schema(self):
            envelope_schema = ENVELOPE_SCHEMA.replace(
                "partition BIGINT", "partition INT"
            )
            return f"{envelope_schema}, timestampType INT"

        def streamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

    spark.dataSource.register(FakeKafkaSource)
    return lambda end_offsets: KafkaLog(
        spark,
        "broker.invalid:9092",
        "supplies",
        {"ends": json.dumps(end_offsets)},
        FakeKafkaSource.name(),
    )


def test_envelope_schema_matches_file_source(topic, inbox):
    assert topic({0: 1}).stream().dtypes == inbox.log.stream().dtypes


def test_end_offsets_are_fetched_from_brokers(topic):
    end_offsets = topic({0: 5, 1: 3_000_000_000}).end_offsets()
    assert rows(end_offsets) == [("supplies", 0, 5), ("supplies", 1, 3_000_000_000)]


def test_new_stream_starts_from_latest_offsets(topic, work):
    ledger_table = work.table("ledger", LEDGER_LAYOUT)
    for end_offsets in ({0: 5}, {0: 7}):
        start_running_ledger(
            topic(end_offsets), ledger_table, work.restart_dir, DRAIN
        ).wait()
    assert rows(ledger_table.read(), "name", "stock") == [("from 0", 2)]


def test_supply_service_resumes_from_stored_offsets(spark, topic, work):
    large_offset = 3_000_000_000
    partition_offsets = [
        ("supplies", 0, large_offset),
        ("supplies", 9, 1),
        ("trial", 1, 1),
    ]
    stored_offsets = [
        (topic_name, partition, "ledger", offset)
        for topic_name, partition, offset in partition_offsets
    ]
    offsets_table = work.table(
        "offsets",
        OFFSETS_LAYOUT,
        create_df(spark, stored_offsets, OFFSETS_LAYOUT.schema),
    )
    ledger_table = work.table("ledger", LEDGER_LAYOUT)
    log = topic({0: large_offset + 2, 1: 4})
    start_supply_service(
        log,
        "ledger",
        ledger_table,
        offsets_table,
        work.rejects(),
        work.restart_dir,
        DRAIN,
    ).wait()
    assert rows(ledger_table.read(), "name", "stock") == [("from 0", 2)]
    assert rows(offsets_table.read()) == [
        ("supplies", 0, "ledger", large_offset + 2),
        ("supplies", 1, "ledger", 4),
        *stored_offsets[1:],
    ]
