-- uses: named_lines
WITH joined AS (
    SELECT "partition", min("offset") AS start_offset
    FROM supply_log WHERE "timestamp" >= TIMESTAMPTZ '2024-02-01 00:00:00+00' GROUP BY ALL
)
SELECT name,
    sum(purchased)::BIGINT AS purchased, sum(allocated)::BIGINT AS allocated,
    sum(donated)::BIGINT AS donated, sum(consumed)::BIGINT AS consumed,
    sum(demanded)::BIGINT AS demanded, sum(stock)::BIGINT AS stock
FROM named_lines JOIN joined USING ("partition")
WHERE "offset" >= start_offset
GROUP BY name
