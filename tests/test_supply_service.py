import pytest
from pyspark.errors import StreamingQueryException

from epitally import storage
from epitally.operators.offsets import EARLIEST
from epitally.operators.quarantine import REDRIVEN_LAYOUT, REJECTS_LAYOUT
from epitally.schemas import LEDGER_LAYOUT, OFFSETS_LAYOUT
from epitally.streaming.runtime import DRAIN
from epitally.streaming.supply_service import start_supply_service
from epitally.streaming.supply_upkeep import redrive, rewind_ledger
from tests.support import (
    BOUGHT,
    USED,
    FailOnceTable,
    make_timestamp,
    create_df,
    make_messages,
    make_movement,
    rows,
    count_state_rows,
)

LARGE_OFFSET = 3_000_000_000
STORED_LEDGER = [("idle", 5, 0, 0, 0, 0, 5), ("mask", 100, 0, 0, 0, 0, 90)]
UNRELATED_OFFSET_ROWS = [("supplies", 0, "Ledger", 1), ("trial", 0, "ledger", 7)]


def make_purchases(*amounts, name="mask"):
    return [make_movement(name, BOUGHT, amount) for amount in amounts]


class SupplyServiceHarness:
    """Run the supply service with a consumer group at offset `LARGE_OFFSET + 2` in partition 0."""

    def __init__(self, spark, inbox, work):
        self.inbox = inbox
        self.work = work
        self.rejects = work.rejects()
        stored_offsets = [
            ("supplies", 0, "ledger", LARGE_OFFSET + 2),
            *UNRELATED_OFFSET_ROWS,
        ]
        self.ledger = work.table(
            "ledger",
            LEDGER_LAYOUT,
            create_df(spark, STORED_LEDGER, LEDGER_LAYOUT.schema),
        )
        self.offsets = work.table(
            "offsets",
            OFFSETS_LAYOUT,
            create_df(spark, stored_offsets, OFFSETS_LAYOUT.schema),
        )

    def drain(self, run="", **options):
        tables = self.ledger, self.offsets, self.rejects
        restart_dir = self.work.restart_dir + run
        job = start_supply_service(
            self.inbox.log, "ledger", *tables, restart_dir, DRAIN, **options
        )
        job.wait()
        return job

    def rewind(self, timestamp):
        tables = self.ledger, self.offsets
        rewind_ledger(
            self.inbox.log, "ledger", timestamp, *tables, self.work.restart_dir
        )

    def stock(self):
        return dict(rows(self.ledger.read(), "name", "stock"))

    def committed(self):
        offset_rows = rows(self.offsets.read())
        assert [
            row for row in offset_rows if row in UNRELATED_OFFSET_ROWS
        ] == UNRELATED_OFFSET_ROWS
        return {
            row[1]: row[3] for row in offset_rows if row not in UNRELATED_OFFSET_ROWS
        }


@pytest.fixture
def service(spark, inbox, work):
    return SupplyServiceHarness(spark, inbox, work)


def test_resumes_from_stored_offset_and_totals(inbox, service):
    # The malformed payloads are synthetic test data.
    payloads = [
        "{old",
        *make_purchases(1, 10),
        make_movement("gown", USED, 3),
        *make_purchases(7, name=None),
        "{new",
    ]
    inbox.deliver(make_messages(payloads, LARGE_OFFSET))
    service.drain()
    assert rows(service.ledger.read()) == [
        ("gown", 0, 0, 0, -3, 0, -3),
        ("idle", 5, 0, 0, 0, 0, 5),
        ("mask", 110, 0, 0, 0, 0, 100),
    ]
    assert service.committed() == {0: LARGE_OFFSET + 6}
    rejects_df = service.rejects.read()
    assert rows(rejects_df, "offset", "reason") == [
        (LARGE_OFFSET + 4, "null_key"),
        (LARGE_OFFSET + 5, "malformed"),
    ]


def test_partition_without_stored_offset_skips_only_backlog(inbox, service):
    inbox.deliver(make_messages(make_purchases(1, 2), partition=1))
    service.drain()
    assert (service.stock()["mask"], service.committed()) == (
        90,
        {0: LARGE_OFFSET + 2, 1: 2},
    )

    inbox.deliver(
        make_messages(make_purchases(100), 2, partition=1)
        + make_messages(make_purchases(1000), partition=2)
    )
    service.drain()
    assert (service.stock()["mask"], service.committed()) == (
        1190,
        {0: LARGE_OFFSET + 2, 1: 3, 2: 1},
    )


def test_partition_without_stored_offset_can_start_from_earliest(inbox, service):
    inbox.deliver(make_messages(make_purchases(1, 2), partition=1))
    service.drain(missing=EARLIEST)
    assert service.stock()["mask"] == 93


def test_empty_batch_does_not_write_ledger_or_offsets(spark, inbox, service):
    def list_table_dirs():
        return [
            storage.list_names(spark, t.path) for t in (service.ledger, service.offsets)
        ]

    dirs_before = list_table_dirs()
    inbox.deliver([])
    service.drain()
    assert list_table_dirs() == dirs_before


@pytest.mark.parametrize(
    ("batch", "stock", "offset"),
    [(1, 91, LARGE_OFFSET + 2), (2, 101, LARGE_OFFSET + 3)],
)
def test_crash_before_offset_commit_does_not_double_count(
    inbox, work, service, batch, stock, offset
):
    messages = make_messages(make_purchases(1, 10, 100), LARGE_OFFSET + 2)
    service.offsets = FailOnceTable(work, "offsets", OFFSETS_LAYOUT, nth=batch)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        for message in messages[:batch]:
            inbox.deliver([message])
            service.drain()
    assert (service.stock()["mask"], service.committed()) == (stock, {0: offset})

    inbox.deliver(messages[batch:])
    service.drain()
    assert (service.stock(), service.committed()) == (
        {"idle": 5, "mask": 201},
        {0: LARGE_OFFSET + 5},
    )


def test_offset_is_not_committed_until_invalid_message_is_quarantined(
    inbox, work, service
):
    service.rejects = FailOnceTable(work, "rejects", REJECTS_LAYOUT)
    inbox.deliver(make_messages([None], LARGE_OFFSET + 2))
    with pytest.raises(StreamingQueryException, match="storage went away"):
        service.drain()
    assert service.committed() == {0: LARGE_OFFSET + 2}
    service.drain()
    assert (service.committed(), service.rejects.read().count()) == (
        {0: LARGE_OFFSET + 3},
        1,
    )


def test_cache_eviction_between_writes_does_not_double_count(spark, inbox, service):
    def upsert_then_evict_cache(df, upsert=service.ledger.upsert):
        upsert(df)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    service.ledger.upsert = upsert_then_evict_cache
    inbox.deliver(make_messages(make_purchases(1), LARGE_OFFSET + 2))
    inbox.deliver(make_messages(make_purchases(10), LARGE_OFFSET + 3))
    service.drain()
    assert (service.stock()["mask"], service.committed()) == (
        101,
        {0: LARGE_OFFSET + 4},
    )


def test_skips_invalid_messages_without_rejects_table(inbox, service):
    service.rejects = None
    inbox.deliver(make_messages([*make_purchases(1), None], LARGE_OFFSET + 2))
    service.drain()
    assert (service.stock()["mask"], service.committed()) == (91, {0: LARGE_OFFSET + 4})


def test_resumes_from_ledger_and_offsets_without_checkpoint(inbox, service):
    inbox.deliver(make_messages(make_purchases(1), LARGE_OFFSET + 2))
    service.drain()
    service.drain()
    inbox.deliver(make_messages(make_purchases(10), LARGE_OFFSET + 3))
    service.drain(run="-elsewhere")
    assert (service.stock()["mask"], service.committed()) == (
        101,
        {0: LARGE_OFFSET + 4},
    )


def test_strict_mode_does_not_commit_invalid_batch(inbox, service):
    inbox.deliver(
        make_messages(
            [None, *make_purchases(1), *make_purchases(1, name=None)], LARGE_OFFSET + 1
        )
    )
    inbox.deliver(make_messages(make_purchases(10, "ten"), LARGE_OFFSET + 4))
    with pytest.raises(
        StreamingQueryException, match=f"bad_count .* offset {LARGE_OFFSET + 5}"
    ):
        service.drain(strict=True)
    assert (service.stock()["mask"], service.committed()) == (91, {0: LARGE_OFFSET + 4})


def test_invalid_messages_do_not_grow_state_store(spark, inbox, service):
    inbox.deliver(make_messages([*make_purchases(1), None], LARGE_OFFSET + 2))
    state_rows_before = count_state_rows(spark, service.drain())
    # The malformed payloads are synthetic test data.
    inbox.deliver(
        make_messages((f"broken {n}" for n in range(10_000)), LARGE_OFFSET + 4)
    )
    assert count_state_rows(spark, service.drain()) == state_rows_before
    assert service.rejects.read().count() == 10_001


def test_startup_fails_after_manual_offset_rewind(spark, inbox, service):
    inbox.deliver(make_messages(make_purchases(1, 10), LARGE_OFFSET + 2))
    service.drain()
    rewound_df = create_df(
        spark, [("supplies", 0, "ledger", LARGE_OFFSET + 3)], OFFSETS_LAYOUT.schema
    )
    service.offsets.upsert(rewound_df)
    with pytest.raises(
        RuntimeError, match=f"moved back from offset {LARGE_OFFSET + 4}"
    ):
        service.drain()


def test_rewind_is_idempotent_after_interruption(inbox, work, service):
    recent_messages = make_messages(
        make_purchases(10, 100), LARGE_OFFSET + 3, sent=make_timestamp(days=9)
    )
    inbox.deliver(make_messages(make_purchases(1), LARGE_OFFSET + 2) + recent_messages)
    service.drain()
    service.offsets = FailOnceTable(work, "offsets", OFFSETS_LAYOUT)
    with pytest.raises(OSError):
        service.rewind(make_timestamp(days=5))
    for _ in range(2):
        service.rewind(make_timestamp(days=5))
        assert (service.stock()["mask"], service.committed()) == (
            91,
            {0: LARGE_OFFSET + 3},
        )
    service.drain()
    assert (service.stock()["mask"], service.committed()) == (
        201,
        {0: LARGE_OFFSET + 5},
    )


def test_rewind_fails_after_partially_committed_batch(inbox, work, service):
    inbox.deliver(make_messages(make_purchases(1), LARGE_OFFSET + 2))
    service.offsets = FailOnceTable(work, "offsets", OFFSETS_LAYOUT)
    with pytest.raises(StreamingQueryException):
        service.drain()
    with pytest.raises(RuntimeError, match="stopped within a batch"):
        service.rewind(make_timestamp())


def test_redrive_applies_each_repaired_message_exactly_once(inbox, work, service):
    repairable = [
        {"NAME": "mask", "From": " 採購 ", "count": "1,000"},
        make_movement("gown", f"{USED} ", 2),
    ]
    unrepairable = [
        {"Name": "a", "NAME": "a", "from": USED, "count": 1},
        make_movement("a", USED, "1.5"),
    ]
    unrepairable += [{"name": None, "Name": "a", "from": USED, "count": 1}]
    unrepairable += [make_movement("a", f"{USED}\t", 1)]
    inbox.deliver(
        make_messages(
            [*make_purchases(1), *repairable, *unrepairable], LARGE_OFFSET + 2
        )
    )
    service.drain()
    rejects_before = rows(service.rejects.read())

    tables = (
        service.rejects,
        service.ledger,
        FailOnceTable(work, "redriven", REDRIVEN_LAYOUT),
    )
    with pytest.raises(OSError):
        redrive(*tables, work.restart_dir)
    with pytest.raises(RuntimeError, match="interrupted; run it again"):
        service.drain()
    redrive(*tables, work.restart_dir)
    service.rewind(make_timestamp())
    service.drain()
    redrive(*tables, work.restart_dir)
    assert service.stock() == {"gown": -2, "idle": 5, "mask": 1091}
    assert rows(service.rejects.read()) == rejects_before
