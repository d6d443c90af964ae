-- uses: named_lines, ledger_positions
SELECT name,
    sum(purchased)::BIGINT AS purchased, sum(allocated)::BIGINT AS allocated,
    sum(donated)::BIGINT AS donated, sum(consumed)::BIGINT AS consumed,
    sum(demanded)::BIGINT AS demanded, sum(stock)::BIGINT AS stock,
    count("offset") AS movements
FROM (
    SELECT * FROM stored_ledger
    UNION ALL BY NAME
    SELECT * FROM named_lines LEFT JOIN ledger_positions USING (topic, "partition")
    WHERE start_offset IS NULL OR "offset" >= start_offset
)
GROUP BY name
