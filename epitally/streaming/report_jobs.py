"""Additional jobs on the report stream: downstream feeds, rankings and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, pmod, unix_date, xxhash64

from epitally.functions.dates import parse_iso_date
from epitally.operators import archive, decode, reports, silences, targets
from epitally.schemas import COUNT_COLUMNS, REPORT_FIELDS, Layout, columns_ddl
from epitally.sinks.parquet import ParquetTable
from epitally.sinks.table import KeyedTable
from epitally.sources.logs import MessageLog
from epitally.storage import cached
from epitally.streaming.runtime import (
    AS_FAST_AS_POSSIBLE,
    Job,
    parquet_append_writer,
    foreach_batch_writer,
    start_job,
    upsert_writer,
)

RANKING_LAYOUT = Layout(
    "rank_no BIGINT, datetime STRING, provinceShortName STRING, pid BIGINT, confirmedCount BIGINT",
    ("rank_no",),
)
LATEST_TOTALS_LAYOUT = Layout(
    f"datetime STRING, provinces BIGINT, reports BIGINT, {columns_ddl(COUNT_COLUMNS, 'BIGINT')}",
    ("datetime",),
)
IMPORTED_SHARE_LAYOUT = Layout(
    "datetime STRING, locationId BIGINT, confirmedCount BIGINT, imported_count BIGINT, "
    "local_count BIGINT, imported_share DOUBLE",
    reports.PROVINCE_KEYS,
)
SILENCES_LAYOUT = Layout(
    "locationId BIGINT, last_seen TIMESTAMP, resumed_at TIMESTAMP",
    ("locationId", "last_seen"),
)
_SNAPSHOTS_LAYOUT = Layout(
    f"datetime STRING, locationId BIGINT, reports BIGINT, {columns_ddl(COUNT_COLUMNS, 'INT')}",
    reports.PROVINCE_KEYS,
)

# Dates share a partition only when about eleven years apart. Invalid dates hash to a few partitions.
_DATE_SLICES = 4096
_INVALID_DATE_SLICES = 4


def start_decoded_feed(
    log: MessageLog,
    output_dir: str,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
) -> Job:
    """Append every valid report to `output_dir` as a typed row."""
    decoded_df = decode.decode_reports(log.stream())
    feed_df = decoded_df.select("partition", "offset", "timestamp", *REPORT_FIELDS)
    return start_job(
        log.spark, restart_dir, refresh, feed=parquet_append_writer(output_dir, feed_df)
    )


def start_snapshot_feed(
    log: MessageLog,
    output_dir: str,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
) -> Job:
    """Append every province snapshot to `output_dir` exactly once."""
    feed_df = reports.province_snapshots(decode.decode_province_reports(log.stream()))
    return start_job(
        log.spark, restart_dir, refresh, feed=parquet_append_writer(output_dir, feed_df)
    )


def start_quarantine(
    log: MessageLog,
    output_dir: str,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
) -> Job:
    """Append messages that the dashboard cannot use to `output_dir`, including duplicates."""
    writer = parquet_append_writer(output_dir, targets.report_rejects(log.stream()))
    return start_job(log.spark, restart_dir, refresh, rejects=writer)


def start_archive(
    log: MessageLog,
    output_dir: str,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
    compact: bool = True,
) -> Job:
    """Decode the feed into `output_dir/archive=<province|city|history>/sent_date=<UTC date>`.

    Invalid messages are quarantined in the `archive=rejected` partition in the same atomic append.

    `compact` rebalances each batch to avoid small files. Disable it for a large backlog, where each
    task holds many rows from a few dates and already writes well-sized files.
    """
    archive_df = archive.build_archive_rows(log.stream())
    if compact:
        archive_df = archive_df.hint("rebalance", *archive.PARTITION_COLUMNS)
    writer = parquet_append_writer(
        output_dir, archive_df, partition_by=archive.PARTITION_COLUMNS
    )
    return start_job(log.spark, restart_dir, refresh, archive=writer)


def start_imported_ranking(
    log: MessageLog,
    ranking: KeyedTable,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
) -> Job:
    """Overwrite `ranking` with the full ranking of imported cases after each batch."""

    def write_ranking(batch_df: DataFrame) -> None:
        ranking.replace_all(reports.rank_imported(batch_df))

    totals_df = reports.imported_totals(decode.decode_imported_reports(log.stream()))
    writer = foreach_batch_writer(totals_df, write_ranking, "complete")
    return start_job(log.spark, restart_dir, refresh, totals=writer)


def start_latest_totals(
    log: MessageLog,
    totals: KeyedTable,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
) -> Job:
    """Maintain daily totals computed from each province's latest snapshot.

    Spark cannot chain two aggregations in update mode, so the first (the latest snapshot per
    province and date) is materialized in a table partitioned by date. Each batch reads and sums
    only the affected dates.
    """
    epoch_day = unix_date(parse_iso_date(col("datetime")))
    date_partition = pmod(
        coalesce(epoch_day, xxhash64("datetime") % _INVALID_DATE_SLICES), _DATE_SLICES
    )
    snapshots_table = ParquetTable(
        log.spark,
        f"{restart_dir}/snapshots",
        _SNAPSHOTS_LAYOUT,
        slice_by=date_partition,
    )

    def upsert_totals(batch_df: DataFrame) -> None:
        with cached(batch_df) as changes_df:
            if partitions := set(
                changes_df.agg(collect_set(date_partition)).first()[0]
            ):
                snapshots_table.upsert(changes_df)
                dates_df = changes_df.select("datetime").distinct()
                totals.upsert(
                    reports.latest_daily_totals(
                        snapshots_table.read(dates_df, partitions)
                    )
                )

    latest_df = reports.latest_snapshots_with_report_count(
        decode.decode_province_reports(log.stream())
    )
    return start_job(
        log.spark,
        restart_dir,
        refresh,
        newest=foreach_batch_writer(latest_df, upsert_totals),
    )


def start_imported_share(
    log: MessageLog,
    shares: KeyedTable,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
) -> Job:
    """Upsert a province's breakdown of local and imported cases whenever either count changes."""
    shares_df = reports.imported_share(decode.decode_reports(log.stream()))
    return start_job(
        log.spark, restart_dir, refresh, pairs=upsert_writer(shares, shares_df)
    )


def start_silence_alerts(
    log: MessageLog,
    alerts: KeyedTable,
    restart_dir: str,
    refresh: str = AS_FAST_AS_POSSIBLE,
    patience: timedelta = silences.INACTIVITY_THRESHOLD,
) -> Job:
    """Maintain a table of each province's reporting gaps longer than `patience`.

    Any report can advance event time for all provinces, so each batch recomputes the alerts from
    state. This also retracts alerts invalidated by late-arriving reports.
    """

    def write_alerts(batch_df: DataFrame) -> None:
        with cached(batch_df) as cached_df:
            alerts.replace_all(silences.find_reporting_gaps(cached_df, patience))

    sessions_df = silences.sessionize_reports(
        decode.decode_province_reports(log.stream()), patience
    )
    return start_job(
        log.spark,
        restart_dir,
        refresh,
        spans=foreach_batch_writer(sessions_df, write_alerts, "complete"),
    )
