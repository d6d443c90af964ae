-- uses: named_lines, offsets_rewind
WITH reread AS (
    SELECT * FROM named_lines JOIN offsets_rewind USING (topic, "partition")
    WHERE "offset" >= new_offset
), bookings AS (
    SELECT *, 0 AS step, 1 AS sign FROM stored_ledger
    UNION ALL BY NAME
    SELECT *, 1 AS step, -1 AS sign FROM reread WHERE "offset" < old_offset
    UNION ALL BY NAME
    SELECT *, 2 AS step, 1 AS sign FROM reread
)
SELECT phase, name,
    sum(sign * purchased)::BIGINT AS purchased, sum(sign * allocated)::BIGINT AS allocated,
    sum(sign * donated)::BIGINT AS donated, sum(sign * consumed)::BIGINT AS consumed,
    sum(sign * demanded)::BIGINT AS demanded, sum(sign * stock)::BIGINT AS stock,
    count(*) FILTER (step = last_step) AS movements
FROM bookings JOIN (VALUES ('rewound', 1), ('resumed', 2)) AS phases(phase, last_step)
    ON step <= last_step
GROUP BY phase, name
