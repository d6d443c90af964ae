from collections import Counter

from pyspark.sql.functions import spark_partition_id

from epitally.schemas import ENVELOPE_COLUMNS
from epitally.sources.logs import ParquetLog
from epitally.streaming.runtime import DRAIN, parquet_append_writer, start_job
from tests.support import make_message, make_messages, rows


def run_stream_to_df(spark, work, stream_df):
    start_job(
        spark,
        work.restart_dir,
        DRAIN,
        copy=parquet_append_writer(work.path("out"), stream_df),
    ).wait()
    return spark.read.parquet(work.path("out"))


def test_single_file_stream_ignores_sibling_files(spark, inbox, work):
    inbox.deliver(make_messages(["wanted"]))
    inbox.deliver(make_messages(["other"]))
    log = ParquetLog(spark, str(inbox.folder / "1.parquet"))
    assert (
        rows(run_stream_to_df(spark, work, log.stream()))
        == rows(log.read())
        == make_messages(["wanted"])
    )


def test_repartitioning_distributes_duplicate_rows_evenly(spark, inbox, work):
    inbox.deliver([make_message("copy")] * 400)
    log = ParquetLog(spark, str(inbox.folder), spread_over=4)
    assert log.read().columns == log.stream().columns == list(ENVELOPE_COLUMNS)

    partition_id = spark_partition_id().alias("task")
    for df in (
        log.read().select(partition_id),
        run_stream_to_df(spark, work, log.stream().select(partition_id)),
    ):
        partition_sizes = Counter(rows(df)).values()
        assert sum(partition_sizes) == 400 and max(partition_sizes) < 130
