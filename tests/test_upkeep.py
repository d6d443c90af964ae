from epitally.operators.ledger import totals
from epitally.plans import upkeep
from tests.support import BOUGHT, make_messages, make_movement, rows, write_capture


def test_redrive_does_not_cache_valid_messages(spark, tmp_path, monkeypatch):
    calls = []

    def spy_totals(movements_df):
        plan = movements_df._jdf.queryExecution().optimizedPlan().toString()
        calls.append(("InMemoryRelation" in plan, rows(movements_df, "count", "value")))
        return totals(movements_df)

    monkeypatch.setattr(upkeep, "totals", spy_totals)
    log = make_messages(
        make_movement("mask", BOUGHT, count) for count in (1, 20, "3,000", "many")
    )
    result_df = upkeep.movement_redrive(spark, write_capture(tmp_path, supply_log=log))
    assert rows(result_df) == [
        (0, 2, "bad_count", None, "mask", BOUGHT, 3000, 3021),
        (0, 3, "bad_count", "bad_count", None, None, None, None),
    ]
    assert calls == [(False, [(1, None), (20, None)])]
