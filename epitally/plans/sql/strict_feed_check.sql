-- uses: report_messages, checked_histories, supply_messages, distinct_messages
WITH fatal AS (
    SELECT 'report_log' AS log_name, "partition", "offset"
    FROM report_messages WHERE reason IS NOT NULL
    UNION
    SELECT 'report_log', "partition", "offset" FROM checked_histories WHERE NOT good
    UNION
    SELECT 'supply_log', "partition", "offset" FROM supply_messages WHERE reason IS NOT NULL
), failures AS (
    SELECT log_name, "partition", min("offset") AS first_bad_offset, count(*) AS bad
    FROM fatal GROUP BY ALL
)
SELECT log_name, "partition", first_bad_offset IS NULL AS passed, first_bad_offset,
    count(*) FILTER (first_bad_offset IS NULL OR "offset" < first_bad_offset) AS good_before,
    coalesce(bad, 0) AS bad_messages
FROM distinct_messages LEFT JOIN failures USING (log_name, "partition")
GROUP BY ALL
