-- uses: offset_lookup
WITH moved AS (
    SELECT topic, "partition", s."offset" AS old_offset, least(s."offset",
        min(m."offset") FILTER (m."timestamp" >= TIMESTAMPTZ '2024-01-10 00:00:00+00')
    ) AS new_offset
    FROM offset_lookup s LEFT JOIN supply_log m USING (topic, "partition")
    GROUP BY topic, "partition", s."offset"
)
SELECT topic, "partition", old_offset, new_offset,
    count(*) FILTER ("offset" >= new_offset AND "offset" < old_offset) AS replayed
FROM moved LEFT JOIN supply_log USING (topic, "partition")
GROUP BY ALL
