"""Test helpers for building small message logs and comparing results."""

import json
import os
import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.operators.decode import ENTRY_MEASURES
from epitally.plans import sql
from epitally.schemas import CATEGORIES, COUNT_COLUMNS, LEDGER_TOTALS, columns_ddl
from epitally.sinks.parquet import ParquetTable
from epitally.sources.logs import ParquetLog

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
BOUGHT, ALLOCATED, DONATED, USED, NEEDED = (category.label for category in CATEGORIES)
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

_TEXT, _LONG = pa.string(), pa.int64()
_LOG_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "value": pa.binary(),
        "topic": _TEXT,
        "partition": _LONG,
        "offset": _LONG,
        "timestamp": pa.timestamp("us", "UTC"),
    }
)
_CAPTURE_SCHEMAS = {
    "report_log": _LOG_SCHEMA,
    "supply_log": _LOG_SCHEMA,
    "stored_offsets": pa.schema(
        {"topic": _TEXT, "partition": _LONG, "groupid": _TEXT, "offset": _LONG}
    ),
    "stored_ledger": pa.schema({"name": _TEXT, **dict.fromkeys(LEDGER_TOTALS, _LONG)}),
    "stored_provinces": pa.schema(
        {"datetime": _TEXT, "locationId": _LONG, "provinceShortName": _TEXT}
        | dict.fromkeys(COUNT_COLUMNS, pa.int32())
    ),
    "province_population": pa.schema(
        {"locationId": _LONG, "provinceShortName": _TEXT, "population": _LONG}
    ),
}


def make_timestamp(**timedelta_kwargs) -> datetime:
    return START_TIME + timedelta(**timedelta_kwargs)


def make_date(day_offset: int) -> date:
    """Return the date `day_offset` days after Monday, 1 January 2024."""
    return make_timestamp(days=day_offset).date()


def make_message(payload, offset=0, partition=0, sent=None, topic="supplies") -> tuple:
    """Build a log row, serializing the payload as JSON unless it is a string, bytes or None."""
    if payload is not None and not isinstance(payload, str | bytes):
        payload = json.dumps(payload, ensure_ascii=False)
    value = payload.encode() if isinstance(payload, str) else payload
    return (
        None,
        value,
        topic,
        partition,
        offset,
        sent or make_timestamp(seconds=offset % 10**6),
    )


def make_messages(payloads, first_offset=0, **envelope) -> list[tuple]:
    """Build consecutive messages for one partition, one second apart by default."""
    return [
        make_message(payload, offset, **envelope)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_movement(name, category, count) -> dict:
    return {"name": name, "from": category, "count": count}


def make_province_report(
    report_date, location_id, name="P", history=(), **fields
) -> dict:
    history_json = history if isinstance(history, str) else json.dumps(list(history))
    id_fields = {
        "datetime": report_date,
        "locationId": location_id,
        "provinceShortName": name,
    }
    return {**id_fields, "statisticsData": history_json, **fields}


def make_city_report(
    report_date, pid, name, location_id=0, province_name="P", **fields
) -> dict:
    id_fields = {
        "datetime": report_date,
        "pid": pid,
        "cityName": name,
        "locationId": location_id,
    }
    return {**id_fields, "provinceShortName": province_name, **fields}


def create_df(spark, records, schema: str | pa.Schema) -> DataFrame:
    if isinstance(schema, str):
        schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(_create_arrow_table(records, schema))


def create_log_df(spark, log_rows) -> DataFrame:
    return create_df(spark, log_rows, _LOG_SCHEMA)


def create_series_df(spark, entries) -> DataFrame:
    """Create a daily time series from (locationId, day offset, measures) tuples."""
    records = [
        (
            location_id,
            make_date(day_offset),
            *(measures.get(name, 0) for name in ENTRY_MEASURES),
        )
        for location_id, day_offset, measures in entries
    ]
    schema = f"locationId BIGINT, stat_date DATE, {columns_ddl(ENTRY_MEASURES, 'INT')}"
    return create_df(spark, records, schema)


def write_capture(folder: Path, **tables) -> str:
    """Write a capture as Parquet files and return its path. Omitted tables are written empty."""
    for name, schema in _CAPTURE_SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class MicroBatchSource:
    """File-based streaming source where each `deliver` call produces one micro-batch."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.log = ParquetLog(spark, str(folder), {"maxFilesPerTrigger": "1"})
        self._deliveries = 0

    def deliver(self, log_rows) -> None:
        self._deliveries += 1
        temp_path = self.folder / "_unfinished"
        pq.write_table(_create_arrow_table(log_rows, _LOG_SCHEMA), temp_path)
        # The file source orders files by modification time, so each needs a distinct mtime.
        mtime = time.time() + self._deliveries
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.folder / f"{self._deliveries}.parquet")


class FailOnceTable(ParquetTable):
    """Table whose `nth` write raises before committing, or after committing if `after` is set."""

    def __init__(self, workspace, name, layout, nth=1, after=False):
        super().__init__(workspace.spark, workspace.path(name), layout)
        self._writes_left, self._after = nth, after

    def _write(self, changes, whole):
        self._writes_left -= 1
        if self._writes_left != 0 or self._after:
            super()._write(changes, whole)
        if self._writes_left == 0:
            raise OSError("storage went away")


def count_state_rows(spark, job) -> int:
    """Count the state store rows across all stateful operators of the job's last query."""
    query = job.queries[-1]
    checkpoint_dir = query._jsq.streamingQuery().resolvedCheckpointRoot()
    operator_ids = range(len(query.lastProgress.stateOperators))
    return sum(
        spark.read.load(checkpoint_dir, "statestore", operatorId=op_id).count()
        for op_id in operator_ids
    )


def count_records_read(spark, action) -> int:
    """Count the input records read by Spark tasks while `action` runs."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_input_records_by_stage() -> dict[int, int]:
        spark_context.listenerBus().waitUntilEmpty()
        store = spark_context.statusStore()
        defaults = (getattr(store, f"stageList$default${n}")() for n in range(2, 6))
        stages = store.stageList(None, *defaults).take(300).iterator()
        record_counts = {}
        while stages.hasNext():
            stage = stages.next()
            record_counts[stage.stageId()] = stage.inputRecords()
        return record_counts

    last_stage_id = max(get_input_records_by_stage())
    action()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id > last_stage_id
    )


def collect_ordered_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in their existing order, with timestamps in UTC."""
    return list(zip(*_to_arrow_utc(result).to_pydict().values(), strict=True))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect sorted rows, nulls first. The sort key excludes floats, which may vary slightly."""
    if columns:
        result = result.select(list(columns))
    return sorted(
        collect_ordered_rows(result),
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def run_sql(name: str, capture_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in _CAPTURE_SCHEMAS:
            connection.read_parquet(f"{capture_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.load_statement(name)).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, name: str, capture_dir: str
) -> None:
    actual = _to_arrow_utc(result)
    expected = _to_arrow_utc(run_sql(name, capture_dir))
    assert actual.schema == expected.schema
    assert rows(actual) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows(expected)
    ]


def _to_arrow_utc(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _create_arrow_table(records, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in records], schema
    )
