-- uses: stock_levels
-- The replay is done literally here, one movement after the other.
WITH replayed AS (
    SELECT name, list_reduce(
        list(
            {balance: change, unmet: 0::BIGINT, short: 0::BIGINT, since: "timestamp"} ORDER BY step
        ),
        lambda so_far, next: {
            balance: greatest(so_far.balance + next.balance, 0),
            unmet: so_far.unmet - least(so_far.balance + next.balance, 0),
            short: so_far.short + (so_far.balance + next.balance < 0)::BIGINT,
            since: coalesce(so_far.since, if(so_far.balance + next.balance < 0, next.since, NULL))
        },
        {balance: 0::BIGINT, unmet: 0::BIGINT, short: 0::BIGINT, since: NULL::TIMESTAMP}
    ) AS outcome
    FROM stock_levels GROUP BY name
)
SELECT name, outcome.balance AS on_hand, outcome.unmet AS unmet,
    outcome.short AS short_movements, outcome.since AS first_short_at
FROM replayed
