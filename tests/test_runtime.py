import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from epitally.operators.targets import TOTALS
from epitally.schemas import LEDGER_LAYOUT, OFFSETS_LAYOUT
from epitally.streaming import runtime
from epitally.streaming.report_service import start_report_service
from epitally.streaming.supply_service import start_supply_service
from tests.support import make_messages


def create_noop_writer(inbox):
    return inbox.log.stream().writeStream.format("noop")


def start(spark, work, **outputs):
    return runtime.start_job(
        spark, work.restart_dir, runtime.AS_FAST_AS_POSSIBLE, **outputs
    )


def get_stream_execution(job):
    return job.queries[0]._jsq.streamingQuery()


def test_sink_failure_stops_all_queries(spark, inbox, work):
    def raise_sink_error(_batch):
        raise OSError("sink went away")

    failing_writer = runtime.foreach_batch_writer(inbox.log.stream(), raise_sink_error)
    job = start(spark, work, fine=create_noop_writer(inbox), bad=failing_writer)
    inbox.deliver(make_messages([None]))
    with pytest.raises(StreamingQueryException, match="sink went away"):
        job.wait()
    assert spark.streams.active == []


def test_startup_failure_leaves_no_active_queries(spark, inbox, work):
    unsupported_writer = create_noop_writer(inbox).outputMode("complete")
    with pytest.raises(AnalysisException):
        start(spark, work, fine=create_noop_writer(inbox), bad=unsupported_writer)
    assert spark.streams.active == []


def test_stream_settings_apply_to_query_without_changing_session(spark, inbox, work):
    with start(spark, work, output=create_noop_writer(inbox)) as job:
        query_conf = get_stream_execution(job).sparkSessionForStream().conf()
        assert {
            name: query_conf.get(name) for name in runtime.STREAM_SETTINGS
        } == runtime.STREAM_SETTINGS
        assert all(
            spark.conf.get(name, None) is None for name in runtime.STREAM_SETTINGS
        )


def test_default_trigger_is_immediate_for_reports_and_five_seconds_for_supplies(
    inbox, work
):
    report_tables = {TOTALS: work.table("totals", TOTALS.layout)}
    with start_report_service(
        inbox.log, report_tables, None, work.path("reports")
    ) as job:
        assert get_stream_execution(job).trigger().intervalMs() == 0
    supply_tables = (
        work.table("ledger", LEDGER_LAYOUT),
        work.table("offsets", OFFSETS_LAYOUT),
        None,
    )
    with start_supply_service(
        inbox.log, "ledger", *supply_tables, work.path("supplies")
    ) as job:
        assert get_stream_execution(job).trigger().intervalMs() == 5000
