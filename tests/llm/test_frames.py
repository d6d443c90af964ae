from functools import partial

import pytest
from pyspark.sql.functions import col, length, lit, repeat, when

from epitally.llm import frames
from epitally.operators.joins import broadcast_if_small
from tests.llm.corpus import physical_plan


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        frames, "broadcast_if_small", partial(broadcast_if_small, limit_bytes=0)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = session.range(0, 60_000, numPartitions=4).withColumn("key", skewed_key)
    joined = df.join(
        frames.prepare_skew_join(df.groupBy("key").count(), "counts"), "key"
    )
    assert len(joined.collect()) == 60_000 and "skew=true" in physical_plan(joined)


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    df = spark.range(100).select(
        (col("id") % 2).alias("key"), lit("same").alias("text")
    )
    numbered_rows = (
        frames.with_row_number(df, ["key"], ["text"]).select("key", "number").collect()
    )
    assert sorted(numbered_rows) == [
        (key, number) for key in range(2) for number in range(50)
    ]


def test_bounded_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(3000).select(repeat(col("id").cast("string"), 20).alias("text"))
    sample = frames.bounded_sample(df, length("text"), 20_000)
    assert sum(len(row.text) + 8 for row in sample) == pytest.approx(18_500, abs=1500)
    assert frames.bounded_sample(df.repartition(7), length("text"), 20_000) == sample
    assert len(frames.bounded_sample(df.union(df), length("text"), 10**6)) == 3000
