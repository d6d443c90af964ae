"""Quarantine for rejected messages, which are held in a struct column alongside decoded rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct, when

from epitally.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, Layout

REJECTED_COL = "rejected"
REJECTS_LAYOUT = Layout(
    f"{ENVELOPE_SCHEMA}, reason STRING", ("topic", "partition", "offset")
)

# Rejected supply messages later repaired and applied to the ledger, with the resulting movements.
REDRIVEN_LAYOUT = Layout(
    "topic STRING, partition BIGINT, offset BIGINT, name STRING, category STRING, count INT",
    REJECTS_LAYOUT.keys,
)


def with_reject_struct(inspected: DataFrame) -> DataFrame:
    """Add `REJECTED_COL` with the envelope, raw bytes and reason, or null if not rejected."""
    reject = when(isnotnull("reason"), struct(*ENVELOPE_COLUMNS, "reason"))
    return inspected.withColumn(REJECTED_COL, reject)


def extract_rejects(df: DataFrame) -> DataFrame:
    """Return the rejected messages in `df`, with the `REJECTS_LAYOUT` schema."""
    return df.filter(isnotnull(REJECTED_COL)).select(f"{REJECTED_COL}.*")
