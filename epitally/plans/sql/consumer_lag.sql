-- uses: distinct_messages
SELECT topic, "partition", groupid, max(m."offset") + 1 AS until_offset,
    count(*) FILTER (m."offset" >= s."offset") AS pending,
    min(m."timestamp") FILTER (m."offset" >= s."offset") AS oldest_pending,
    CASE
        WHEN until_offset IS NULL THEN 'idle'
        WHEN s."offset" < min(m."offset") THEN 'expired'
        WHEN s."offset" > until_offset THEN 'ahead'
        WHEN s."offset" = until_offset THEN 'current'
        ELSE 'behind'
    END AS status
FROM stored_offsets s LEFT JOIN distinct_messages m USING (topic, "partition")
GROUP BY topic, "partition", groupid, s."offset"
